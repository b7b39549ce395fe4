"""Dated copies of the source tables, for index builds and for comparing links between runs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.session import run_dir
from docfold.sinks.store import IndexStore

COLUMNS = [
    "source", "id", "title", "description", "rating", "type", "first_name", "last_name", "name",
    "film_work_id", "person_id", "genre_id", "role", "created", "modified",
]


def copy_of(spark: SparkSession, folder: str, day: dt.date) -> IndexStore:
    """Where the copy of a day lies; its tables have the names of :func:`source_tables`."""
    return IndexStore(spark, f"{folder.rstrip('/')}/{day.isoformat()}")


def source_tables(catalog: Catalog) -> dict[str, DataFrame]:
    """The five source tables by name."""
    return {
        "film_work": catalog.film,
        "person": catalog.person,
        "genre": catalog.genre,
        "person_film_work": catalog.person_film,
        "genre_film_work": catalog.genre_film,
    }


def take_snapshot(spark: SparkSession, catalog: Catalog, folder: str, day: dt.date) -> IndexStore:
    """Copy the source tables, each with its own columns, under the date of the copy.

    The five tables become readable together once all are written. A second copy on one day
    takes the place of the first, whose files stay; copies of other days are not touched.
    """
    store = copy_of(spark, folder, day)
    store.commit(store.stage_all(source_tables(catalog)), note="snapshot")
    return store


def source_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the source tables and read the copy back: all rows in one table, named by source."""
    catalog = Catalog.read(spark, root)
    store = take_snapshot(spark, catalog, run_dir(spark, "source_snapshot"), dt.date.today())
    rows = [store.read(name).withColumn("source", F.lit(name)) for name in source_tables(catalog)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows).select(COLUMNS)
