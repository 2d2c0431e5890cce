"""Rows are only set aside if no key can match them."""

from sheetstar.llm.key_filter import split_by_keys


def test_rows_are_split_without_loss(spark):
    rows = spark.createDataFrame([(k if k % 7 else None, f"text {k}") for k in range(500)], "doc_id int, __text string")
    keys = spark.createDataFrame([(k,) for k in (1, 2, 2, 3, 900)], "doc_id long")
    maybe, others = ({tuple(row) for row in part.collect()} for part in split_by_keys(rows, keys))
    assert {(k, f"text {k}") for k in (1, 2, 3)} <= maybe and len(maybe) < 10
    assert not maybe & others and maybe | others == {tuple(row) for row in rows.collect()}


def test_no_keys_match_nothing(spark):
    rows = spark.createDataFrame([(1,), (None,)], "doc_id long")
    maybe, others = split_by_keys(rows, rows.limit(0))
    assert maybe.isEmpty() and others.count() == 2
