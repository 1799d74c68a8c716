"""Stages of the corpus pipeline over small invented texts."""

import corpus_pipeline


def test_one_row_of_each_group(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(1, text), (1, text), (2, text), (3, "something else that no other document says"), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(found, key=str) == [1, 3, None, None]
