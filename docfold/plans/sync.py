"""Jobs that write: full rebuild, incremental sync, delete reconciliation, lookups, exports.

Each job reads the source catalog and the current index version, writes new
versions into an ``IndexStore`` and commits them, with the marks the next
incremental run starts from, in one record after every write succeeded.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.operators import bulk, changes
from docfold.operators import documents as docs
from docfold.operators import index as ix
from docfold.operators.changes import DEFAULT_MARK, Mark
from docfold.plans.changes import DEFAULT_INDEX, delta_documents
from docfold.session import materialize, run_dir
from docfold.sinks.bulk_files import BulkFiles
from docfold.sinks.bulk_send import SpoolSender, send_bulk
from docfold.sinks.ndjson import read_ndjson, write_ndjson
from docfold.sinks.store import IndexStore
from docfold.sources.schemas import INDEX_DOCUMENT
from docfold.sources.sync_state import last_committed_mark
from docfold.sources.tables import table_path

MOVIES = "movies"
GENRES = "genre"
PERSONS = "person"
DELTA = "movies_delta"
LINKS = "link_keys"

DELETES = "movies_deletes"

SOURCES = ("film_work", "person", "genre")
BEGINNING = dt.datetime(1970, 1, 1)

LOOKUP_SCHEMA = "id string, name string"


class EmptySourceError(RuntimeError):
    """Raised when delete reconciliation would empty the index from an empty source."""


def start_marks(marks: dict[str, Mark | None] | Mark | None) -> dict[str, Mark] | None:
    """A mark for every source. One that had no edit time yet is read from the beginning; None is a full load."""
    if marks is not None and not isinstance(marks, dict):
        return {source: marks for source in SOURCES}
    return {s: marks.get(s) or BEGINNING for s in SOURCES} if marks and any(marks.values()) else None


def collect_marks(marks_df: DataFrame) -> dict[str, dt.datetime | None]:
    """The (three-row) high-water marks as a dict, for the commit record."""
    return {row["source"]: row["high_water"] for row in marks_df.collect()}


def genre_lookup(catalog: Catalog) -> DataFrame:
    """Flat ``{id, name}`` genre documents, names as stored."""
    return catalog.genre.select("id", "name").distinct()


def person_lookup(catalog: Catalog) -> DataFrame:
    """Flat ``{id, name}`` person documents named last name first."""
    return docs.person_names(catalog.person).select("id", F.col("label").alias("name")).distinct()


def resume_marks(store: IndexStore, state_log: DataFrame | None = None) -> dict[str, dt.datetime] | None:
    """Where the next incremental run starts: the store's committed marks.

    Before this store's first commit, the last finished checkpoint of an
    earlier sync job's state log (``state_log``, rows like ``sync_state``)
    serves as the mark of every source. None means a full load.
    """
    marks = store.marks()
    if marks or state_log is None:
        return marks
    row = last_committed_mark(state_log).first()
    if row is None or row["mark"] is None:
        return None
    return {source: row["mark"] for source in SOURCES}


def rebuild_index(store: IndexStore, catalog: Catalog) -> int:
    """Rebuild every film's document and upsert all of them; return the commit seq.

    Documents of ids the source lacks stay as stored (reconciliation deletes
    them). The marks committed are the newest edit times read.
    """
    marks = collect_marks(changes.high_water_marks(catalog, None))
    fresh = docs.to_index_form(docs.build_documents(catalog))
    merged = ix.upsert(store.read(MOVIES, INDEX_DOCUMENT), fresh)
    return store.commit({MOVIES: store.stage(MOVIES, merged)}, marks=marks, note="rebuild")


def sync_incremental(
    store: IndexStore,
    catalog: Catalog,
    mark: Mark | dict[str, Mark] | None = None,
    lookback: dt.timedelta = dt.timedelta(0),
    extra_ids: DataFrame | None = None,
    refresh_lookups: bool = True,
    state_log: DataFrame | None = None,
    track_links: bool = False,
    compact_after: int = 20,
) -> int:
    """Rebuild and upsert the films changed since the mark; advance the marks; return the seq.

    The mark is ``mark`` when given (one for all sources or one per source),
    else the store's committed marks, else the last finished checkpoint of
    ``state_log``; with none of them, the run is a full load.
    The new upper marks are fixed before the changes are read, and changes
    are taken in (mark - lookback, upper], so rows committed while the run is
    going wait for the next run. Only the changed documents are written, as a
    segment of the film index, and ``compact_after`` segments are merged into one version, so reading the index
    takes as many scans at most. Lookup indexes are rewritten in full. The
    commit comes last: a run stopped before it leaves the previous state,
    and a rerun gives the same index.

    With ``track_links`` the run keeps a snapshot of the link keys and
    rebuilds, as well, the films whose links were added or removed since the
    previous snapshot, or whose linked person or genre was deleted: changes
    that move no edit time. It costs one scan of the link tables per run.
    """
    marks = start_marks(resume_marks(store, state_log) if mark is None else mark)
    upper = collect_marks(changes.high_water_marks(catalog, marks))
    tables: dict[str, str] = {}
    if track_links:
        previous_links = store.table_path(LINKS)
        tables[LINKS] = store.stage(LINKS, changes.link_keys(catalog))
        if previous_links is not None:
            moved = changes.films_with_changed_links(
                store.spark.read.parquet(previous_links), store.spark.read.parquet(tables[LINKS])
            )
            extra_ids = moved if extra_ids is None else extra_ids.select("id").unionByName(moved)
    if marks is None:
        delta = docs.to_index_form(docs.build_documents(catalog))
    else:
        lower = {s: (m if isinstance(m, dt.datetime) else dt.datetime.fromisoformat(str(m))) - lookback for s, m in marks.items()}
        delta = delta_documents(catalog, lower, until=upper, extra_ids=extra_ids)
    tables[DELTA] = store.stage(DELTA, delta)
    changed = not store.spark.read.schema(INDEX_DOCUMENT).parquet(tables[DELTA]).isEmpty()
    writes = {}
    if refresh_lookups:
        writes[GENRES] = genre_lookup(catalog)
        writes[PERSONS] = person_lookup(catalog)
    tables.update(store.stage_all(writes))
    seq = store.commit(tables, marks=upper, segments={MOVIES: tables[DELTA]} if changed else None, note="incremental")
    return store.compact_from(MOVIES, INDEX_DOCUMENT, compact_after) or seq


def upsert_changed(store: IndexStore, catalog: Catalog, mark: Mark) -> int:
    """Insert or replace the documents of films edited after ``mark``; return the seq."""
    changed = changes.changed_since(catalog.film, mark).select("id")
    delta = docs.to_index_form(docs.build_documents(catalog.scoped(changed)))
    merged = ix.upsert(store.read(MOVIES, INDEX_DOCUMENT), delta)
    return store.commit({MOVIES: store.stage(MOVIES, merged)}, note="upsert")


def reconcile(
    store: IndexStore,
    catalog: Catalog,
    actions_path: str | None = None,
    index_name: str = DEFAULT_INDEX,
    allow_empty_source: bool = False,
    max_actions_per_file: int = 10_000,
) -> int:
    """Remove documents whose film is gone; write their delete actions; return the seq.

    The stale ids are found once, and both the actions and the new index version follow from
    them. Each run writes its actions to a new folder below ``actions_path``, which the commit
    names as the table ``movies_deletes``, so a run stopped before its commit can be repeated. An empty source is
    refused unless ``allow_empty_source``: it would delete every document.
    """
    index = store.read(MOVIES, INDEX_DOCUMENT)
    source_ids = catalog.film.select("id")
    if not allow_empty_source and source_ids.isEmpty():
        raise EmptySourceError("the source has no films; pass allow_empty_source=True to empty the index")
    stale = materialize(ix.stale_ids(index.select("id"), source_ids))
    tables = {MOVIES: store.stage(MOVIES, ix.delete_keys(index, stale).select(index.columns))}
    if actions_path is not None:
        tables[DELETES] = f"{actions_path.rstrip('/')}/run-{uuid.uuid4().hex}"
        write_ndjson(bulk.delete_actions(stale, index_name), tables[DELETES], max_actions_per_file)
    return store.commit(tables, note="reconcile")


def refresh_lookups(store: IndexStore, catalog: Catalog) -> int:
    """Rewrite the genre and person lookup indexes in full; return the seq."""
    return store.commit(
        store.stage_all({GENRES: genre_lookup(catalog), PERSONS: person_lookup(catalog)}), note="lookups"
    )


def lookup_rows(store: IndexStore) -> DataFrame:
    """``index, id, name``: both lookup indexes as one table."""
    return store.read(GENRES, LOOKUP_SCHEMA).select(F.lit("genre").alias("index"), "id", "name").unionByName(
        store.read(PERSONS, LOOKUP_SCHEMA).select(F.lit("person").alias("index"), "id", "name")
    )


def _store(spark: SparkSession, root: str, job: str) -> IndexStore:
    return IndexStore(spark, f"{run_dir(spark, job)}/store", seeds={MOVIES: table_path(root, "film_index")})


def film_index_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The film index after rebuilding and upserting every film's document."""
    store = _store(spark, root, "film_index_rebuild")
    rebuild_index(store, Catalog.read(spark, root))
    return store.read(MOVIES, INDEX_DOCUMENT)


def index_upsert(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """The film index after upserting the documents of films edited after the mark."""
    store = _store(spark, root, "index_upsert")
    upsert_changed(store, Catalog.read(spark, root), mark)
    return store.read(MOVIES, INDEX_DOCUMENT)


def incremental_sync(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """The film index after one incremental run from the mark."""
    store = _store(spark, root, "incremental_sync")
    sync_incremental(store, Catalog.read(spark, root), mark)
    return store.read(MOVIES, INDEX_DOCUMENT)


def reconcile_deletes(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """The film index after removing every document whose film is gone."""
    folder = run_dir(spark, "reconcile_deletes")
    store = IndexStore(spark, f"{folder}/store", seeds={MOVIES: table_path(root, "film_index")})
    reconcile(store, Catalog.read(spark, root), actions_path=f"{folder}/deletes", index_name=index_name)
    return store.read(MOVIES, INDEX_DOCUMENT)


def lookup_index_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Both lookup indexes after rewriting them in full."""
    store = IndexStore(spark, f"{run_dir(spark, 'lookup_index_refresh')}/store")
    refresh_lookups(store, Catalog.read(spark, root))
    return lookup_rows(store)


def lookup_upsert_actions(
    spark: SparkSession, root: str, genre_index: str = "genre", person_index: str = "person"
) -> DataFrame:
    """Bulk index action and ``{id, name}`` document for every lookup document."""
    catalog = Catalog.read(spark, root)
    rows = genre_lookup(catalog).select(F.lit("genre").alias("index"), "id", "name").unionByName(
        person_lookup(catalog).select(F.lit("person").alias("index"), "id", "name")
    )
    return bulk.lookup_actions(rows, {"genre": genre_index, "person": person_index})


def bulk_export(
    spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX, max_actions_per_file: int = 10_000
) -> DataFrame:
    """Every film document as bulk index actions in NDJSON files, read back from the files."""
    path = f"{run_dir(spark, 'bulk_export')}/ndjson"
    fresh = docs.to_index_form(docs.build_documents(Catalog.read(spark, root)))
    write_ndjson(bulk.upsert_actions(fresh, index_name), path, max_actions_per_file)
    return read_ndjson(spark, path).select("id", "action", "source")


def bulk_files_export(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX, max_bytes: int = 5_000_000) -> DataFrame:
    """Every film document as bulk index actions in files of bounded bytes that appeared together, read back from the files."""
    path = f"{run_dir(spark, 'bulk_files_export')}/ndjson"
    fresh = docs.to_index_form(docs.build_documents(Catalog.read(spark, root)))
    spark.dataSource.register(BulkFiles)
    bulk.upsert_actions(fresh, index_name).write.format("bulk_files").option("max_bytes", max_bytes).mode("append").save(path)
    return read_ndjson(spark, path).select("id", "action", "source")


def bulk_delete_actions(
    spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX, max_actions_per_file: int = 10_000
) -> DataFrame:
    """A delete action per stale index document, in NDJSON files, read back from the files."""
    path = f"{run_dir(spark, 'bulk_delete_actions')}/ndjson"
    catalog = Catalog.read(spark, root)
    index = spark.read.schema(INDEX_DOCUMENT).parquet(table_path(root, "film_index"))
    stale = ix.stale_ids(index.select("id"), catalog.film.select("id"))
    write_ndjson(bulk.delete_actions(stale, index_name), path, max_actions_per_file)
    return read_ndjson(spark, path).select("id", "action")


def bulk_send(
    spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX, max_actions: int = 500, max_bytes: int = 5_000_000
) -> DataFrame:
    """Every film document sent in bounded bulk bodies; one row per body with the response.

    Without a service to reach, bodies go to a spool folder in the shared
    folder; pass an ``HttpSender`` to ``send_bulk`` to deliver them directly.
    """
    spool = SpoolSender(f"{run_dir(spark, 'bulk_send')}/spool")
    fresh = docs.to_index_form(docs.build_documents(Catalog.read(spark, root)))
    return send_bulk(bulk.upsert_actions(fresh, index_name), spool, index_name, max_actions, max_bytes)


def sync_bulk_files(
    spark: SparkSession,
    root: str,
    mark: Mark = DEFAULT_MARK,
    index_name: str = DEFAULT_INDEX,
    max_actions_per_file: int = 10_000,
) -> DataFrame:
    """What one incremental run sends to a live index, as NDJSON files read back.

    Upserts of every film affected since the mark, then deletes of every
    index document whose film is gone, in files of at most
    ``max_actions_per_file`` actions. Columns ``op, index, id, action, source``.
    """
    path = f"{run_dir(spark, 'sync_bulk_files')}/ndjson"
    catalog = Catalog.read(spark, root)
    upserts = bulk.upsert_actions(delta_documents(catalog, mark), index_name)
    index = spark.read.schema(INDEX_DOCUMENT).parquet(table_path(root, "film_index"))
    deletes = bulk.delete_actions(ix.stale_ids(index.select("id"), catalog.film.select("id")), index_name)
    actions = upserts.unionByName(deletes.withColumn("source", F.lit(None).cast("string")))
    write_ndjson(actions, path, max_actions_per_file)
    return read_ndjson(spark, path)


# Index names in bulk responses and the kind of document each holds.
RESPONSE_INDEX_KINDS = {
    "movies": "film", "genres": "genre", "persons": "person",
    DEFAULT_INDEX: "film", GENRES: "genre", PERSONS: "person",
}


def resend_actions(
    catalog: Catalog, pending: DataFrame, index_kinds: dict[str, str] = RESPONSE_INDEX_KINDS
) -> DataFrame:
    """``index, id, op, action, source``: the current state of every document still pending.

    ``pending`` holds ``index, id`` (as ``pending_retries`` gives). A
    document whose source row exists is sent again as an index action with
    its document built now (films are rebuilt from only the pending ids);
    one whose source row is gone becomes a delete, whatever action failed.
    A pending id of any other index is an error. The pending ids are computed once.
    """
    pending = materialize(pending.select("index", "id").distinct())
    names = [row["index"] for row in pending.select("index").distinct().limit(len(index_kinds) + 1).collect()]
    if unknown := sorted(str(name) for name in names if name not in index_kinds):
        raise ValueError(f"rejected documents of unknown indexes: {', '.join(unknown)}")
    out = None
    for index_name in names or list(index_kinds)[:1]:
        kind = index_kinds[index_name]
        ids = pending.where(F.col("index") == index_name).select("id").distinct()
        if kind == "film":
            current = docs.to_index_form(docs.build_documents(catalog.scoped(ids)))
            upserts = bulk.upsert_actions(current, index_name)
        else:
            lookup = genre_lookup(catalog) if kind == "genre" else person_lookup(catalog)
            current = lookup.join(ids, "id", "left_semi")
            upserts = bulk.lookup_actions(
                current.select(F.lit(kind).alias("index"), "id", "name"), {kind: index_name}
            ).select("id", "action", "source")
        gone = ids.join(current.select("id"), "id", "left_anti")
        part = upserts.select(
            F.lit(index_name).alias("index"), "id", F.lit("index").alias("op"), "action", "source"
        ).unionByName(
            bulk.delete_actions(gone, index_name).select(
                F.lit(index_name).alias("index"),
                "id",
                F.lit("delete").alias("op"),
                "action",
                F.lit(None).cast("string").alias("source"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def retry_actions(spark: SparkSession, root: str) -> DataFrame:
    """Bulk actions that resend, in their current state, the documents whose latest outcome was a rejection."""
    from docfold.sources.bulk_responses import pending_retries
    from docfold.sources.tables import read_table

    pending = pending_retries(read_table(spark, root, "bulk_responses"))
    return resend_actions(Catalog.read(spark, root), pending)
