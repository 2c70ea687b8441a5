"""The whole chain from raw documents to the training mix."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from riskloom.llm.benchmark_automaton import item_matches
from riskloom.llm.ordinal_quality import keep_good
from riskloom.llm.signature_trees import near_duplicates


def test_every_stage_takes_effect(spark, sf001, scratch_dir):
    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    docs = tables["documents"]
    # Copies of some documents under new ids are made up for this test.
    copies = docs.where("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    whole = docs.unionByName(copies)
    for name, table in (tables | {"documents": whole}).items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    mix = corpus_pipeline.run(spark, scratch_dir).cache()
    left = {r.doc_id for r in mix.select("doc_id").distinct().collect()}
    good = {r.doc_id for r in keep_good(whole, whole, tables["labels"]).select("doc_id").collect()}
    assert left and left <= good and max(left) < 1_000_000
    groups = near_duplicates(whole.where(F.col("doc_id").isin(list(good)))).where(F.col("id").isin(list(left)))
    assert groups.groupBy("component_id").count().where("count > 1").isEmpty()
    assert item_matches(docs.select("doc_id", "text"), tables["benchmark"]).where("size(spans) > 0").count() > 0
    assert item_matches(mix.select("doc_id", "text"), tables["benchmark"]).where("size(spans) > 0").isEmpty()
    assert mix.groupBy("doc_id", "slot").count().where("count > 2").isEmpty()
