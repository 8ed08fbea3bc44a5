"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored
as Parquet and read again as the next stage's documents:

1. quality         drop what the quality classifier rejects
2. exact_dedup     keep one of equal texts
3. near_dedup      keep one of each group of near duplicates
4. mixing          repeat the smaller sources up to their target weights
5. packing         cut the documents into full training sequences

Defined results: a null text counts as empty everywhere; of equal texts the document with the largest id stays, of near
duplicates the one with the smallest, and of repeated rows one; further columns are handed on as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armwatch.llm import exact_duplicates, mixing, near_duplicates, packing, quality_classifier
from armwatch.llm.jobs import QUALITY_THRESHOLD, read_table
from armwatch.llm.storage import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_classifier.quality_score(model, F.col("text")) >= QUALITY_THRESHOLD)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_duplicates.keep_one(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs, into="_mixture").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack(docs, added_tokens=True)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
