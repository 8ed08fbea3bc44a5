"""The stages from raw documents to packed sequences, each on what the one before it kept."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from armwatch.llm.jobs import read_table
from armwatch.llm.storage import written


def test_stages_keep_what_they_should(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    stored = read_table(spark, data_dir, "documents")
    # Made-up rows: a null and an empty text, a repeated row, and an exact copy of another document.
    odd = stored.limit(2).withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lit("")))
    copies = stored.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    docs = written(stored.unionByName(odd).unionByName(stored.limit(3)).unionByName(copies).withColumn("mix", F.lit("extra")), "docs")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, written(stage(spark, docs, data_dir), name)
        kept[name] = docs
        if name != "packing":
            assert docs.columns == before.columns
            assert docs.where("mix != 'extra'").isEmpty()
            assert docs.select("doc_id", "text").exceptAll(before.select("doc_id", "text")).isEmpty() or name == "mixing"
    texts = lambda name: Counter(r.text or "" for r in kept[name].select("text").collect())
    assert set(texts("exact_dedup")) == set(texts("quality")) and max(texts("exact_dedup").values()) == 1
    assert 0 < len(texts("near_dedup")) <= len(texts("exact_dedup"))
    assert set(texts("mixing")) == set(texts("near_dedup"))
    read = Counter(r.doc_id for r in kept["mixing"].select("doc_id").collect())
    packed = kept["packing"].groupBy("doc_id").agg(F.sum("length").alias("length"), F.first("doc_tokens").alias("tokens")).collect()
    assert {r.doc_id: r.length for r in packed} == {r.doc_id: r.tokens * read[r.doc_id] for r in packed}
    assert len(packed) == len(read)
