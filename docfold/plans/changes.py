"""Jobs that find what changed since a mark and build what an incremental run sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.catalog import Catalog
from docfold.operators import bulk, changes
from docfold.operators import documents as docs
from docfold.operators.changes import DEFAULT_MARK, Mark
from docfold.operators.reach import edit_sketches, reach_by_day
from docfold.session import materialize

DEFAULT_INDEX = "movie_test"


def changed_films(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Films edited after the mark: the direct branch of an incremental run."""
    return changes.changed_since(Catalog.read(spark, root).film, mark).select("id", "modified")


def changed_persons(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Persons edited after the mark, whose films must be rebuilt."""
    return changes.changed_since(Catalog.read(spark, root).person, mark).select("id", "modified")


def changed_genres(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Genres edited after the mark, whose films must be rebuilt."""
    return changes.changed_since(Catalog.read(spark, root).genre, mark).select("id", "modified")


def films_by_changed_person(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Films credited to a person edited after the mark."""
    return changes.films_by_changed_person(Catalog.read(spark, root), mark)


def films_by_changed_genre(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Films linked to a genre edited after the mark."""
    return changes.films_by_changed_genre(Catalog.read(spark, root), mark)


def affected_films(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Every film an incremental run rebuilds, with the change paths that reached it."""
    return changes.affected_films(Catalog.read(spark, root), mark)


def oldest_changed_persons(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK, k: int = 100) -> DataFrame:
    """The k longest-waiting person edits after the mark."""
    return changes.oldest_changes(Catalog.read(spark, root).person, mark, k)


def oldest_changed_genres(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK, k: int = 100) -> DataFrame:
    """The k longest-waiting genre edits after the mark."""
    return changes.oldest_changes(Catalog.read(spark, root).genre, mark, k)


def oldest_affected_films(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK, k: int = 100) -> DataFrame:
    """Per change branch, the k affected films edited longest ago."""
    return changes.oldest_affected_films(Catalog.read(spark, root), mark, k)


def change_fanout(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """How many films each edited person or genre forces to rebuild."""
    return changes.change_fanout(Catalog.read(spark, root), mark)


def films_by_new_links(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Films that gained a credit or genre link after the mark."""
    return changes.films_by_new_links(Catalog.read(spark, root), mark)


def high_water_marks(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Per source table, the mark the next incremental run starts from."""
    return changes.high_water_marks(Catalog.read(spark, root), mark)


def delta_documents(catalog: Catalog, mark: dict[str, Mark] | Mark, until=None, extra_ids: DataFrame | None = None) -> DataFrame:
    """Index-form documents of every affected film, built from all its current links.

    The affected ids are computed once into the shared checkpoint folder:
    three semi joins (films, credits, genre links) read them.
    """
    affected = materialize(changes.affected_films(catalog, mark, until=until, extra_ids=extra_ids).select("id"))
    return docs.to_index_form(docs.build_documents(catalog.scoped(affected)))


def scoped_wide_rows(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """Wide rows of only the affected films, with all their links."""
    catalog = Catalog.read(spark, root)
    return docs.wide_rows(catalog.scoped(materialize(changes.affected_films(catalog, mark).select("id"))))


def sync_delta(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """The fresh index documents one incremental run sends."""
    return delta_documents(Catalog.read(spark, root), mark)


def bulk_upsert_actions(
    spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK, index_name: str = DEFAULT_INDEX
) -> DataFrame:
    """Bulk index action and document per affected film."""
    return bulk.upsert_actions(delta_documents(Catalog.read(spark, root), mark), index_name)


def rebuild_forecast(spark: SparkSession, root: str, mark: Mark = DEFAULT_MARK) -> DataFrame:
    """For each day after the mark, about how many films a run would rebuild if it took all edits up to then."""
    return reach_by_day(edit_sketches(Catalog.read(spark, root), mark))
