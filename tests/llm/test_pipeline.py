"""Pipeline stages on small made-up documents."""

from __future__ import annotations

from corpus_pipeline import drop_copies, drop_near_duplicates


def test_copies_go_and_columns_stay(spark):
    prose = " ".join(f"word{i} of a longer line" for i in range(60))
    rows = [("x", 1, prose), ("y", 2, prose), ("z", 3, prose + " end"), ("w", None, "alone"), ("v", 5, None)]
    docs = spark.createDataFrame(rows, "dropped string, doc_id long, text string")
    once = drop_copies(spark, docs, "")
    assert once.columns == docs.columns and {r.dropped for r in once.collect()} == {"x", "z", "w", "v"}
    assert {r.dropped for r in drop_near_duplicates(spark, once, "").collect()} == {"x", "w", "v"}
