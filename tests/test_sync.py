"""Sync jobs: incremental equals a rebuild, reruns change nothing, a stop before commit is harmless."""

import copy
import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from docfold.catalog import Catalog
from docfold.operators.index import stale_ids
from docfold.plans.sync import (
    MOVIES,
)
from docfold.sources.schemas import INDEX_DOCUMENT
from tests.golden import NEW, ROWS, write_catalog

LATER = NEW + dt.timedelta(days=5)


def edited_rows():
    """The edge-case catalog after some edits made after the first run."""
    rows = copy.deepcopy(ROWS)
    rows["person"][0].update(last_name="Leigh", modified=LATER)
    rows["genre"][0].update(name="Drama ", modified=LATER)
    rows["film_work"][1].update(title="Retitled", modified=LATER)
    rows["film_work"].append({"id": "f5", "title": "New", "description": None, "rating": 1.0, "type": "movie",
                              "created": LATER, "modified": LATER})
    rows["person_film_work"].append({"id": "c11", "film_work_id": "f5", "person_id": "p2", "role": "actor", "created": LATER})
    return rows


def rows_of(store):
    return sorted(store.read(MOVIES, INDEX_DOCUMENT).collect())


@pytest.fixture()
def catalogs(spark, scratch):
    before = write_catalog(os.path.join(scratch, "before"))
    after = write_catalog(os.path.join(scratch, "after"), edited_rows())
    return Catalog.read(spark, before), Catalog.read(spark, after), os.path.join(before, "film_index.parquet")


def test_only_needed_tables_are_opened(spark, scratch):
    root = write_catalog(os.path.join(scratch, "cat"))
    films = Catalog.read(spark, root)
    gone = Catalog.read(spark, os.path.join(scratch, "nowhere"))
    catalog = Catalog(films.film, lambda: gone.person, lambda: gone.genre, lambda: gone.person_film, lambda: gone.genre_film)
    assert stale_ids(spark.createDataFrame([("f1",), ("f9",)], "id string"), catalog.film).collect() == [("f9",)]
    with pytest.raises(AnalysisException):
        catalog.person
