"""Jobs over stored tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armwatch.llm import language_id, quality_classifier, toxicity
from armwatch.llm.exact_duplicates import duplicate_verdicts
from armwatch.llm.labelled import held_out
from armwatch.llm.main_text import main_texts
from armwatch.llm.mixing import mix
from armwatch.llm.near_duplicates import near_duplicate_groups
from armwatch.llm.packing import pack
from armwatch.llm.quality_rules import judge_quality
from armwatch.llm.url_rules import judge_urls
from armwatch.llm.whitening import whiten
from armwatch.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
#: Prefix rules for crawled pages: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its group of equal texts and whether it is the one to keep."""
    return duplicate_verdicts(read_table(spark, data_dir, "documents"))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: text measures and the verdict of the quality rules."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page: the url rule that applies and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def _scored(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the probability of good quality, and the prediction at 0.3."""
    documents = read_table(spark, data_dir, "documents")
    model = quality_classifier.train(documents, read_table(spark, data_dir, "labels"))
    return _scored(documents, quality_classifier.quality_score(model, F.col("text")), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the probability of being toxic, and the prediction at 0.5."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train(documents, read_table(spark, data_dir, "labels"))
    return _scored(documents, toxicity.toxicity_score(model, F.col("text")), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the size of its set of four-word shingles and its group at a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as the source mixture reads them: one row per document and pass."""
    mixed = mix(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix.*").select(
        "doc_id", "source", "weight", "tokens", "pass", F.col("order.block").alias("block_order"),
        F.col("order.draw").alias("draw_order"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack(read_table(spark, data_dir, "documents"), added_tokens=True).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of each embedding, one row for each component."""
    rows = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return rows.select("vec_id", "whitening.*").withColumn("deviation", F.col("deviation").try_cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document's text, learned from three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    kept_back = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(documents.where(~kept_back).select(F.col("doc_id").alias("id"), "text", "lang"))
    return documents.select("doc_id", kept_back.alias("held_out"), language_id.language(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
