"""Delivery to a live service: the marks advance only when every request was accepted."""

import datetime as dt
import json
import os

import pytest

from docfold.catalog import Catalog
from docfold.plans.delivery import  find_undelivered
from docfold.plans.sync import resend_actions
from docfold.sources.schemas import BULK_RESPONSES, FILM
from docfold.sources.tables import conform
from tests.golden import MARK, NEW, write_catalog


def accepts(body: bytes) -> str | None:
    # An in-process stand-in for the service: bodies of over two lines are too large, film f1 is rejected.
    lines = body.decode().splitlines()
    if len(lines) > 2:
        return None
    action, meta = next(iter(json.loads(lines[0]).items()))
    return json.dumps({"items": [{action: meta | ({"error": "no room"} if meta["_id"] == "f1" else {"status": 200})}]})


def refuses(body: bytes) -> str:
    # An in-process stand-in for a service that is down.
    return '{"error": {"type": "busy"}, "status": 503}'


def test_changes_that_never_arrived(spark, scratch):
    catalog = Catalog.read(spark, write_catalog(os.path.join(scratch, "cat")))
    item = lambda action, film, **more: {action: {"_index": "movies", "_id": film, **more}}
    later = NEW + dt.timedelta(hours=1)
    sent = [  # made-up responses: f1 accepted afterwards, f3 rejected afterwards, f4 accepted at the moment of its edit
        (1, later, "movies", json.dumps({"items": [item("index", "f1"), item("index", "f3", error="full"), item("delete", "f4")]})),
        (2, NEW, "movies", json.dumps({"items": [item("index", "f4", error=None)]})),
        (3, later, "movies", '{"items": [{"index": {"_index": "movies", "_id": "f3"'),
    ]
    rows = find_undelivered(catalog, spark.createDataFrame(sent, BULK_RESPONSES), MARK).collect()
    assert sorted(map(tuple, rows)) == [("f3", NEW, None), ("f4", NEW, NEW)]


def test_resend_knows_its_own_indexes_and_no_others(spark, scratch):
    catalog = Catalog.read(spark, write_catalog(os.path.join(scratch, "cat")))
    pending = spark.createDataFrame([("movie_test", "f1"), ("genre", "gone"), ("persons", "p1")], "index string, id string")
    assert sorted((r["index"], r.id, r.op) for r in resend_actions(catalog, pending).collect()) == [
        ("genre", "gone", "delete"), ("movie_test", "f1", "index"), ("persons", "p1", "index"),
    ]
    with pytest.raises(ValueError, match="other"):
        resend_actions(catalog, spark.createDataFrame([("other", "x")], "index string, id string"))


def test_missing_source_columns_fail(spark):
    with pytest.raises(ValueError, match="modified"):
        conform(spark.createDataFrame([("f", "t", "d", 1.0, "movie", NEW)], "id string, title string, description string, rating double, type string, created timestamp_ntz"), FILM)
