"""Jobs that follow the links between dated copies of the link tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from docfold.catalog import Catalog
from docfold.operators import documents as docs
from docfold.operators.changes import Mark
from docfold.operators.link_counts import LINK_COUNTS, all_links, as_entries, counted_catalog, link_changes, update_counts
from docfold.operators.link_history import HISTORY, add_copy
from docfold.plans.sync import MOVIES
from docfold.session import materialize, run_dir
from docfold.sinks.store import IndexStore
from docfold.sources.schemas import INDEX_DOCUMENT, TABLES
from docfold.sources.tables import conform, read_table, table_path

COUNTS = "link_counts"
LINK_HISTORY = "link_history"
LINK_COPY = "link_copy"  # the mark that holds the time of the latest copy


def links_before(spark: SparkSession, root: str) -> DataFrame:
    """The links as the previous run read them."""
    tables = (conform(spark.read.parquet(table_path(root, f"{n}_before")), TABLES[n]) for n in ("person_film_work", "genre_film_work"))
    return all_links(*tables)


def links_now(spark: SparkSession, root: str) -> DataFrame:
    """The current links."""
    return all_links(read_table(spark, root, "person_film_work"), read_table(spark, root, "genre_film_work"))


def apply_link_changes(store: IndexStore, catalog: Catalog, changes: DataFrame, compact_after: int = 20) -> int:
    """Bring the documents of films whose links changed up to date, from the stored counts; return the commit's seq.

    ``changes`` are as ``link_changes`` gives them. Counts and documents advance in one commit: a run stopped before
    it can be repeated, and the same changes are never counted twice by it.
    """
    changes = materialize(changes)
    counts = materialize(update_counts(store.read(COUNTS, LINK_COUNTS), changes))
    documents = docs.to_index_form(docs.build_documents(counted_catalog(catalog, counts)))
    seq = store.commit({}, segments=store.stage_all({COUNTS: counts, MOVIES: documents}), note="links")
    store.compact_from(COUNTS, LINK_COUNTS, compact_after)
    return store.compact_from(MOVIES, INDEX_DOCUMENT, compact_after) or seq


def link_delta_sync(spark: SparkSession, root: str) -> DataFrame:
    """The film index after the links added and removed since the previous run were applied to that run's documents."""
    store, catalog = IndexStore(spark, f"{run_dir(spark, 'link_delta_sync')}/store"), Catalog.read(spark, root)
    before = links_before(spark, root)
    nothing = before.where("false")
    counts = materialize(as_entries(link_changes(before, nothing)))
    linked = docs.build_documents(counted_catalog(catalog, counts.unionByName(catalog.film.select("id").join(counts, "id", "left_anti").selectExpr("id", "array() as entries"))))
    store.commit(store.stage_all({COUNTS: counts, MOVIES: docs.to_index_form(linked)}), note="previous run")
    apply_link_changes(store, catalog, link_changes(links_now(spark, root), before))
    return store.read(MOVIES, INDEX_DOCUMENT)


def record_links(store: IndexStore, links: DataFrame, at: dt.datetime) -> int:
    """Add a dated copy of the links to the store's history; return the commit's seq. Copies come in order of time."""
    previous = (store.marks() or {}).get(LINK_COPY)
    if previous is not None and previous >= at:
        raise ValueError(f"the history already holds a copy of {previous}")
    history = add_copy(store.read(LINK_HISTORY, HISTORY), links, at, previous)
    return store.commit({LINK_HISTORY: store.stage(LINK_HISTORY, history)}, marks={LINK_COPY: at}, note="link copy")


def link_history(
    spark: SparkSession, root: str, before: Mark = dt.datetime(2021, 6, 1), now: Mark = dt.datetime(2021, 7, 1)
) -> DataFrame:
    """When each credit and genre link was valid, from the previous run's copy of the links and the current one."""
    store = IndexStore(spark, f"{run_dir(spark, 'link_history')}/store")
    record_links(store, links_before(spark, root), before)
    record_links(store, links_now(spark, root), now)
    return store.read(LINK_HISTORY, HISTORY)
