"""Estimated reach of edits against exact counts, and bulk files that appear only when the job succeeds."""

import json
import os

import pytest
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.operators.changes import DEFAULT_MARK, affected_films
from docfold.operators.reach import edit_sketches, joint_reach, reach_by_day
from docfold.sinks.bulk_files import BulkFiles
from docfold.sinks.ndjson import read_ndjson


def test_estimates_are_near_the_exact_counts(spark, data_dir):
    catalog = Catalog.read(spark, os.path.join(data_dir, "sf0.1"))
    sketches = edit_sketches(catalog, DEFAULT_MARK).cache()
    exact = affected_films(catalog, DEFAULT_MARK).count()
    assert joint_reach(sketches).first()["films"] == pytest.approx(exact, rel=0.03)
    days = reach_by_day(sketches).orderBy("day").collect()
    assert sum(d.edits for d in days) == sketches.count() and days[-1].films == pytest.approx(exact, rel=0.03)
    half = days[len(days) // 2]
    until = dict.fromkeys(("film_work", "person", "genre"), f"{half.day} 23:59:59.999999")
    assert half.films == pytest.approx(affected_films(catalog, DEFAULT_MARK, until=until).count(), rel=0.03)
    assert tuple(joint_reach(sketches.where("false")).first()) == (0, 0)


def test_bulk_files_hold_every_action_once(spark, scratch):
    spark.dataSource.register(BulkFiles)
    out = os.path.join(scratch, "out")
    rows = [(json.dumps({"index": {"_index": "m", "_id": str(i)}}), json.dumps({"id": str(i), "title": "é" * (i % 50)})) for i in range(500)]
    rows.append((json.dumps({"delete": {"_index": "m", "_id": "gone"}}), None))
    frame = spark.createDataFrame(rows, "action string, source string").repartition(3)
    frame.write.format("bulk_files").option("max_bytes", 4000).mode("append").save(out)
    files = [os.path.join(out, name) for name in os.listdir(out)]
    assert len(files) > 10 and all(os.path.getsize(f) <= 4000 for f in files)
    found = read_ndjson(spark, out).select("action", "source").collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_a_failed_job_shows_no_files(spark, scratch):
    spark.dataSource.register(BulkFiles)
    out = os.path.join(scratch, "out")
    fails = F.when(F.col("id") == 999, F.raise_error(F.lit("made up for the test"))).otherwise(F.lit('{"delete":{}}'))
    with pytest.raises(Exception, match="made up for the test"):
        spark.range(1000).repartition(4, "id").select(fails.alias("action")).write.format("bulk_files").mode("append").save(out)
    assert not os.path.isdir(out) or [name for name in os.listdir(out) if not name.startswith("_")] == []
