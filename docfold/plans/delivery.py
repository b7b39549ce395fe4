"""Bring a live search service in step with the source, and find what it still misses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.operators import bulk, changes
from docfold.operators import documents as docs
from docfold.operators import index as ix
from docfold.operators.changes import DEFAULT_MARK, Mark
from docfold.plans.changes import DEFAULT_INDEX
from docfold.plans.sync import GENRES, MOVIES, PERSONS, collect_marks, genre_lookup, person_lookup, start_marks
from docfold.session import materialize, run_dir
from docfold.sinks.bulk_send import Sender, SpoolSender, send_bulk
from docfold.sinks.store import IndexStore
from docfold.sources.bulk_responses import answered_actions, bulk_errors, bulk_items
from docfold.sources.schemas import INDEX_DOCUMENT
from docfold.sources.tables import read_table, table_path

CREDIT_KEY = ["film_work_id", "person_id", "role"]
GENRE_KEY = ["film_work_id", "genre_id"]


class RefusedError(RuntimeError):
    """Raised when the service refused a whole bulk request, so the marks must stay."""


def moved_links(now: DataFrame, before: DataFrame, key: list[str]) -> DataFrame:
    """Links that only one of two snapshots holds: film_work_id, and whether it was removed.

    Null parts of a key are equal. Repeated links are aggregated before the shuffle.
    """
    both = now.select(*key, F.lit(True).alias("now")).unionByName(before.select(*key, F.lit(False).alias("now")))
    sides = both.groupBy(*key).agg(F.bool_or("now").alias("is_now"), F.bool_and("now").alias("only_now"))
    return sides.where("only_now or not is_now").select("film_work_id", (~F.col("is_now")).alias("removed"))


def films_with_removed_links(catalog: Catalog, credits_before: DataFrame, genres_before: DataFrame) -> DataFrame:
    """``id, via_credit, via_genre``: existing films that lost a link of either kind."""
    lost = [
        moved_links(now, before, key).where("removed").select(F.col("film_work_id").alias("id"), F.lit(credit).alias("credit"))
        for now, before, key, credit in (
            (catalog.person_film, credits_before, CREDIT_KEY, True),
            (catalog.genre_film, genres_before, GENRE_KEY, False),
        )
    ]
    kinds = lost[0].unionByName(lost[1]).groupBy("id").agg(F.bool_or("credit").alias("via_credit"), F.bool_or(~F.col("credit")).alias("via_genre"))
    return kinds.join(catalog.film.select("id"), "id", "left_semi")


def compare_lookup(stored: DataFrame, current: DataFrame, index_name: str) -> DataFrame:
    """``index, id, problem, stored_name, current_name`` for lookup documents that differ from the source."""
    s = stored.select("id", F.col("name").alias("stored_name"), F.lit(True).alias("_stored"))
    c = current.select("id", F.col("name").alias("current_name"), F.lit(True).alias("_current"))
    problem = F.when(F.col("_stored").isNull(), "missing").when(F.col("_current").isNull(), "gone").otherwise("changed")
    differs = F.col("_stored").isNull() | F.col("_current").isNull() | ~F.col("stored_name").eqNullSafe(F.col("current_name"))
    return s.join(c, "id", "full").where(differs).select(F.lit(index_name).alias("index"), "id", problem.alias("problem"), "stored_name", "current_name")


def live_actions(
    catalog: Catalog,
    stored: dict[str, DataFrame],
    mark: dict[str, Mark] | Mark | None,
    links_before: tuple[DataFrame, DataFrame] | None = None,
    film_index: str = DEFAULT_INDEX,
    allow_empty_source: bool = False,
) -> DataFrame:
    """Everything a live service must be sent: ``index, id, operation, action, source``, each id once.

    ``stored`` holds the ids of the film, genre and person index by name. Films go out if they changed since
    the mark (all of them without one) or if a link was added or removed since ``links_before``; lookup
    documents always. Documents whose row is gone are deleted, but an empty source table
    deletes nothing unless ``allow_empty_source``.
    """
    if mark is None:
        films = catalog.film.select("id")
    else:
        films = changes.affected_films(catalog, mark).select("id")
        if links_before is not None:
            for now, before, key in zip((catalog.person_film, catalog.genre_film), links_before, (CREDIT_KEY, GENRE_KEY)):
                films = films.unionByName(moved_links(now, before, key).select(F.col("film_work_id").alias("id")))
    fresh = docs.to_index_form(docs.build_documents(catalog.scoped(materialize(films.distinct()))))
    parts = [bulk.upsert_actions(fresh, film_index).withColumn("index", F.lit(film_index))]
    lookups = ((GENRES, genre_lookup(catalog)), (PERSONS, person_lookup(catalog)))
    parts += [bulk.lookup_actions(rows.withColumn("index", F.lit(name)), {}) for name, rows in lookups]
    parts = [p.withColumn("operation", F.lit("index")) for p in parts]
    for name, table in ((film_index, catalog.film), (GENRES, catalog.genre), (PERSONS, catalog.person)):
        if name in stored and (allow_empty_source or not table.isEmpty()):
            gone = bulk.delete_actions(ix.stale_ids(stored[name], table), name)
            parts.append(gone.select("*", F.lit(name).alias("index"), F.lit("delete").alias("operation"), F.lit(None).cast("string").alias("source")))
    return reduce(DataFrame.unionByName, [p.select("index", "id", "operation", "action", "source") for p in parts])


def deliver(
    store: IndexStore,
    catalog: Catalog,
    stored: dict[str, DataFrame],
    send: Sender,
    mark: Mark | None = None,
    links_before: tuple[DataFrame, DataFrame] | None = None,
    max_actions: int = 500,
    max_bytes: int = 5_000_000,
    allow_empty_source: bool = False,
) -> DataFrame:
    """Send all changes to a live service, then advance the marks; returns the actions sent.

    Starts from ``mark``, else from the committed mark of each source; without any it is a full load. The new
    marks are read before the changes. Responses and rejected items are kept as tables of the
    store. Rejected items do not stop the run, but a refused request does, which is one whose response does not
    answer every action: the marks then stay, and the next run sends everything again, which upserts by id absorb.
    """
    start = start_marks(store.marks() if mark is None else mark)
    marks = collect_marks(changes.high_water_marks(catalog, start))
    actions = materialize(live_actions(catalog, stored, start, links_before, allow_empty_source=allow_empty_source))
    responses = send_bulk(actions.select("action", "source"), send, DEFAULT_INDEX, max_actions, max_bytes)
    tables = {"responses": store.stage("responses", responses), "rejects": store.stage("rejects", bulk_errors(responses))}
    refused = responses.where(answered_actions(F.col("body")) < F.col("actions")).count()
    if refused:
        raise RefusedError(f"the service refused {refused} requests; their responses are in {tables['responses']}")
    store.commit(tables, marks=marks, note="deliver")
    return actions


def latest_changes(catalog: Catalog, mark: Mark) -> DataFrame:
    """``id, changed_at``: films affected since the mark, with the latest edit of the film, its people or its genres.

    Older edits cannot be the latest of an affected film, so they are left out before any join.
    """
    edits = [changes.changed_since(catalog.film, mark).select("id", "modified")]
    for links, target, fk in ((catalog.person_film, catalog.person, "person_id"), (catalog.genre_film, catalog.genre, "genre_id")):
        edited = changes.changed_since(target, mark).select(F.col("id").alias(fk), "modified")
        edits.append(links.select("film_work_id", fk).join(edited, fk).select(F.col("film_work_id").alias("id"), "modified"))
    latest = reduce(DataFrame.unionByName, edits).groupBy("id").agg(F.max("modified").alias("changed_at"))
    return latest.join(catalog.film.select("id"), "id", "left_semi")


def find_undelivered(catalog: Catalog, responses: DataFrame, mark: Mark, index_name: str = MOVIES) -> DataFrame:
    """``id, changed_at, written_at``: films whose latest change no accepted write has followed.

    ``written_at`` is the latest response that accepted the film's document, null if none did. ``index_name``
    is the film index as the responses name it.
    """
    accepted = bulk_items(responses).where((F.col("index") == index_name) & (F.col("action") != "delete") & ~F.col("rejected"))
    written = accepted.groupBy("id").agg(F.max("sent_at").alias("written_at"))
    late = F.col("written_at").isNull() | (F.col("written_at") <= F.col("changed_at"))
    return latest_changes(catalog, mark).join(written, "id", "left").where(late)


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def removed_links(spark: SparkSession, root: str) -> DataFrame:
    """Films that lost a credit or genre link since the previous run."""
    before = (_read(spark, root, f"{name}_before") for name in ("person_film_work", "genre_film_work"))
    return films_with_removed_links(Catalog.read(spark, root), *before)


def undelivered_films(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Films whose latest change never reached the search service, though the mark may have moved past it."""
    return find_undelivered(Catalog.read(spark, root), read_table(spark, root, "bulk_responses"), mark)


def lookup_drift(spark: SparkSession, root: str) -> DataFrame:
    """Genre and person lookup documents that differ from what the source gives now."""
    catalog = Catalog.read(spark, root)
    genres = compare_lookup(_read(spark, root, "genre_index"), genre_lookup(catalog), GENRES)
    return genres.unionByName(compare_lookup(_read(spark, root, "person_index"), person_lookup(catalog), PERSONS))


def live_index_sync(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """All actions of one delivery run; without a service to reach, the bodies go to a spool folder."""
    folder = run_dir(spark, "live_index_sync")
    stored = {
        DEFAULT_INDEX: spark.read.schema(INDEX_DOCUMENT).parquet(table_path(root, "film_index")),
        GENRES: _read(spark, root, "genre_index"),
        PERSONS: _read(spark, root, "person_index"),
    }
    before = tuple(_read(spark, root, f"{name}_before") for name in ("person_film_work", "genre_film_work"))
    store = IndexStore(spark, f"{folder}/store")
    sent = deliver(store, Catalog.read(spark, root), stored, SpoolSender(f"{folder}/spool"), mark, before)
    return sent.select("index", "id", "operation", "source")
