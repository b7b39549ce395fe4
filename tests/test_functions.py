"""Column functions: trimming, name forms, timestamp text, checkpoint instants, JSON."""

import datetime as dt
import json


from docfold.functions import checkpoint_instant, full_name, person_label, timestamp_text, trim_unicode
from docfold.functions.names import UNICODE_WHITESPACE


def test_trim_set_is_python_whitespace():
    assert len(UNICODE_WHITESPACE) == 29
    assert all(c.isspace() for c in UNICODE_WHITESPACE)


def test_trim_and_names(spark):
    rows = [("　Ann\t", "Lee \n"), ("Cy", None), (None, None), ("  ", " ")]
    df = spark.createDataFrame(rows, "first string, last string")
    out = df.select(
        trim_unicode(full_name("first", "last")).alias("name"), person_label("first", "last").alias("label")
    ).collect()
    assert [r.name for r in out] == ["Ann\t Lee", None, None, ""]
    assert [r.label for r in out] == ["Lee \n　Ann\t", "Cy", "", "   "]
    for first, last in rows:
        if first is not None and last is not None:
            assert (first + " " + last).strip() in [r.name for r in out]


def test_timestamp_text(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP_NTZ'2021-06-01 00:00:00'), (TIMESTAMP_NTZ'2021-06-01 00:00:00.25'),"
        " (TIMESTAMP_NTZ'2016-01-05 21:13:32.000001'), (CAST(NULL AS TIMESTAMP_NTZ)) AS t(ts)"
    )
    got = [r[0] for r in df.select(timestamp_text("ts")).collect()]
    assert got == ["2021-06-01 00:00:00", "2021-06-01 00:00:00.250000", "2016-01-05 21:13:32.000001", None]


def test_checkpoint_instant(spark):
    texts = [
        "2021-06-01 10:00:00+03:00",
        "2021-06-01 00:02:15.862190+03:00",
        "2021-06-01T20:08:10.701041",
        "2021-06-01 10:00:00-01:30",
        "2021-06-01 10:00:00.5",
        "2021-02-30 10:00:00",
        "yesterday",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(checkpoint_instant("t")).collect()]
    assert got == [
        dt.datetime(2021, 6, 1, 7, 0),
        dt.datetime(2021, 5, 31, 21, 2, 15, 862190),
        dt.datetime(2021, 6, 1, 20, 8, 10, 701041),
        dt.datetime(2021, 6, 1, 11, 30),
        dt.datetime(2021, 6, 1, 10, 0, 0, 500000),
        None,
        None,
        None,
    ]
