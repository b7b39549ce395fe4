"""Sync runs that overlap: what an older run read never replaces what a newer one read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from docfold.catalog import Catalog
from docfold.operators import documents as docs
from docfold.operators import index as ix
from docfold.operators.changes import DEFAULT_MARK, Mark
from docfold.operators.versions import live_documents, newest_writes, versioned_writes
from docfold.plans.changes import delta_documents
from docfold.session import run_dir
from docfold.sinks.store import IndexStore
from docfold.sources.schemas import INDEX_DOCUMENT, TABLES
from docfold.sources.tables import conform, table_path

VERSIONS = "movies_versions"


def merge_writes(store: IndexStore, writes: DataFrame) -> int:
    """Merge a run's versioned writes into the store's documents; return the commit's seq."""
    stored = [store.read(VERSIONS)] if store.table_path(VERSIONS) else []
    return store.commit({VERSIONS: store.stage(VERSIONS, newest_writes(*stored, writes))}, note="versions")


def concurrent_sync(
    spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK, older: Mark = DEFAULT_MARK, newer: Mark = dt.datetime(2021, 7, 1)
) -> DataFrame:
    """The film index after two overlapping runs, of which the older one writes last.

    The older run read the link tables as they were before and writes every film, and the stored documents of other ids. The
    newer one writes the films changed since the mark and deletes the documents whose film is gone.
    """
    catalog = Catalog.read(spark, root)
    before = {n: conform(spark.read.parquet(table_path(root, f"{n}_before")), TABLES[n]) for n in ("person_film_work", "genre_film_work")}
    as_it_was = Catalog(catalog.film, catalog.person, catalog.genre, before["person_film_work"], before["genre_film_work"])
    stored = spark.read.schema(INDEX_DOCUMENT).parquet(table_path(root, "film_index"))
    old = ix.upsert(stored, docs.to_index_form(docs.build_documents(as_it_was)))
    gone = ix.stale_ids(stored.select("id"), catalog.film)
    store = IndexStore(spark, f"{run_dir(spark, 'concurrent_sync')}/store")
    merge_writes(store, versioned_writes(delta_documents(catalog, mark), newer, gone))
    merge_writes(store, versioned_writes(old, older))
    return live_documents(store.read(VERSIONS))
