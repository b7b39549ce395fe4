"""Paging: keyset pages walk the whole index in order; sliced reads return every id once."""

import os

from pyspark.sql import functions as F

from docfold.operators.index import page, page_after
from docfold.sources.paged_index import read_index_ids
from docfold.sources.tables import read_table


def test_keyset_pages_equal_offset_pages(spark, data_dir):
    index = read_table(spark, os.path.join(data_dir, "sf0.01"), "film_index").cache()
    after = (None, None)
    for number in range(4):
        keyset = [(r.id, r.created) for r in page_after(index, *after, size=15).collect()]
        offset = [(r.id, r.created) for r in page(index, number, 15).orderBy("position").collect()]
        assert keyset == offset
        after = (keyset[-1][1], keyset[-1][0])
    total = index.count()
    seen, after = 0, (None, None)
    while True:
        rows = page_after(index, *after, size=400).collect()
        if not rows:
            break
        seen += len(rows)
        after = (rows[-1].created, rows[-1].id)
    assert seen == total


def test_sliced_read_returns_every_id(spark):
    ids = [f"doc-{i:04d}" for i in range(1000)]

    def fetch(slice_id, slices, after):
        # An in-process stand-in for a search service: slices by position, pages of 37 ids.
        mine = [d for n, d in enumerate(ids) if n % slices == slice_id]
        start = after or 0
        page_ids = mine[start:start + 37]
        return page_ids, (start + 37 if start + 37 < len(mine) else None)

    got = read_index_ids(spark, fetch, slices=7)
    assert got.rdd.getNumPartitions() == 7
    assert sorted(r.id for r in got.collect()) == ids
    assert got.groupBy("id").count().where(F.col("count") > 1).count() == 0


def test_deep_pages_equal_the_whole_order(spark):
    # Made-up documents: many in one second, some without a readable time, several days.
    times = ["2021-01-01 10:00:00", "2021-01-01 10:00:00.5", "2021-01-02 00:00:00", "2021-01-02 23:59:59", "None", None]
    rows = [(f"d{n:03d}", times[n * n % 6]) for n in range(120)]
    index = spark.createDataFrame(rows, "id string, created string")
    ordered = sorted(rows, key=lambda r: (r[1] in (None, "None"), "" if r[1] in (None, "None") else r[1], r[0]))
    for number in (0, 3, 7, 11, 12, 30):
        got = [(r.position, r.id, r.created) for r in page(index, number, 10).orderBy("position").collect()]
        assert got == [(number * 10 + i, *r) for i, r in enumerate(ordered[number * 10 : number * 10 + 10])]
    assert page(index.limit(0), 2, 10).count() == 0
