"""The corpus pipeline: each stage keeps the documents' columns and does what it is for."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from trafficflow.llm.common import staged


def test_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # Columns of the caller that share names with those the stages form.
    extra = ["_m", "_words", "_windows", "_kept", "_good", "_gone", "gone", "_id", "id", "_times", "times", "_copy", "col", "row"]
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in extra})
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "test")
        assert docs.columns == columns, name
        counts.append(docs.count())
        assert docs.where(" OR ".join(f"{c} <> concat('{c}', doc_id)" for c in extra)).isEmpty(), name
    assert counts[0] > counts[1] > counts[2] > counts[3]
    assert docs.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 2
    assert corpus_pipeline.deal(spark, docs, folder).count() == counts[-1]


def test_stages_accept_an_empty_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
