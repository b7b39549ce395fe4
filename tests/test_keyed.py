"""Key-set filters, keyed deletes and upserts on small tables built here."""

from docfold.operators.changes import filter_by_keys
from docfold.operators.index import delete_keys, upsert


def test_filter_by_keys_keeps_repeats_and_ignores_unknown_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "id string, v int")
    keys = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "id string")
    assert sorted(r.v for r in filter_by_keys(rows, keys).collect()) == [1, 2]


def test_delete_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    keys = spark.createDataFrame([("b",), ("missing",)], "id string")
    assert sorted(r.id for r in delete_keys(rows, keys).collect()) == ["a", "c"]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "id string, v int, w string")
    delta = spark.createDataFrame([("b", 20, None), ("c", 30, "z")], "id string, v int, w string")
    once = upsert(target, delta)
    twice = upsert(once, delta)
    expected = [("a", 1, "x"), ("b", 20, None), ("c", 30, "z")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected
