"""Stages of the corpus pipeline on small rows made up here."""

from __future__ import annotations

from corpus_pipeline import keep_one_of_each_group


def test_repeated_rows_leave_near_dedup_once(spark):
    one, other = " ".join(f"word{i}" for i in range(90)), " ".join(f"term{i * 7}" for i in range(90))
    rows = [(1, one), (1, one), (1, one), (2, one), (3, other), (3, other), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept if r.text) == [1, 3]
    assert sum(r.text is None for r in kept) == 1
