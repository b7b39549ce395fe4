"""The command line runs the jobs end to end."""

import datetime as dt
import json
import os

from docfold.cli import main
from docfold.plans.snapshot import copy_of
from tests.golden import write_catalog


def test_snapshots_of_two_days(spark, scratch):
    root, out = write_catalog(os.path.join(scratch, "cat")), os.path.join(scratch, "copies")
    for day in ("2021-06-01", "2021-06-02", "2021-06-02"):
        main(["snapshot", "--catalog", root, "--out", out, "--date", day])
    for day in ("2021-06-01", "2021-06-02"):
        copy = copy_of(spark, out, dt.date.fromisoformat(day))
        for name in ("film_work", "person", "genre", "person_film_work", "genre_film_work"):
            source = spark.read.parquet(f"{root}/{name}.parquet")
            assert copy.read(name).columns == source.columns and sorted(map(repr, copy.read(name).collect())) == sorted(map(repr, source.collect()))
