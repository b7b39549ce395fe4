"""Which films an incremental run must rebuild, and where the next run starts.

Every change set is a DataFrame of ids built with semi joins, never an id list
on the driver: a single edited genre can reach a large share of all films.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.functions.timestamps import ntz

# Default mark of the named jobs: the instant after which edits count.
DEFAULT_MARK = dt.datetime(2021, 6, 1)

Mark = dt.datetime | str


def changed_since(df: DataFrame, mark: Mark, column: str = "modified", until: Mark | None = None) -> DataFrame:
    """Rows with ``column > mark`` (strict; null never matches), optionally ``<= until``.

    The bound is a ``timestamp_ntz`` literal, so the filter reaches the
    Parquet scan as a pushed predicate and does not depend on the session zone.
    """
    cond = F.col(column) > ntz(mark)
    if until is not None:
        cond = cond & (F.col(column) <= ntz(until))
    return df.where(cond)


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str = "id", keys_column: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``; a semi join, never an IN list."""
    return df.join(keys.select(F.col(keys_column).alias(key)), key, "left_semi")


def _film_ids(catalog: Catalog) -> DataFrame:
    return catalog.film.select(F.col("id").alias("film_work_id"))


def films_linked_to(links: DataFrame, changed: DataFrame, fk: str, catalog: Catalog) -> DataFrame:
    """Distinct ids of existing films with a link row whose ``fk`` is in ``changed.id``.

    Links of any role text count. The semi join reduces the link table to
    the changed targets first; adaptive execution broadcasts the changed
    side when it turns out small and splits skewed partitions otherwise.
    """
    hits = links.select("film_work_id", fk).join(
        changed.select(F.col("id").alias(fk)), fk, "left_semi"
    )
    return catalog.film.select("id").join(
        hits.select(F.col("film_work_id").alias("id")), "id", "left_semi"
    )


def films_by_changed_person(catalog: Catalog, mark: Mark, until: Mark | None = None) -> DataFrame:
    """Films credited to a person edited after ``mark``."""
    return films_linked_to(
        catalog.person_film, changed_since(catalog.person, mark, until=until), "person_id", catalog
    )


def films_by_changed_genre(catalog: Catalog, mark: Mark, until: Mark | None = None) -> DataFrame:
    """Films linked to a genre edited after ``mark``."""
    return films_linked_to(
        catalog.genre_film, changed_since(catalog.genre, mark, until=until), "genre_id", catalog
    )


def affected_films(
    catalog: Catalog,
    marks: dict[str, Mark] | Mark,
    until: dict[str, Mark] | None = None,
    extra_ids: DataFrame | None = None,
) -> DataFrame:
    """``id, direct, via_person, via_genre``: every film a run must rebuild.

    ``marks`` is one mark for all sources or a mark per source table
    (``film_work``, ``person``, ``genre``). ``extra_ids`` adds films changed in
    ways no edit time shows (added or removed links); they count as direct.
    The three branches are tagged, unioned and folded with one aggregation.
    """
    catalog.open_all()
    if not isinstance(marks, dict):
        marks = {"film_work": marks, "person": marks, "genre": marks}
    until = until or {}

    def tagged(ids: DataFrame, direct: bool, person: bool, genre: bool) -> DataFrame:
        return ids.select(
            "id",
            F.lit(direct).alias("direct"),
            F.lit(person).alias("via_person"),
            F.lit(genre).alias("via_genre"),
        )

    direct = changed_since(catalog.film, marks["film_work"], until=until.get("film_work")).select("id")
    person_links = catalog.person_film.join(
        changed_since(catalog.person, marks["person"], until=until.get("person")).select(
            F.col("id").alias("person_id")
        ),
        "person_id",
        "left_semi",
    ).select(F.col("film_work_id").alias("id"))
    genre_links = catalog.genre_film.join(
        changed_since(catalog.genre, marks["genre"], until=until.get("genre")).select(
            F.col("id").alias("genre_id")
        ),
        "genre_id",
        "left_semi",
    ).select(F.col("film_work_id").alias("id"))
    parts = tagged(direct, True, False, False).unionByName(
        tagged(person_links, False, True, False)
    ).unionByName(tagged(genre_links, False, False, True))
    if extra_ids is not None:
        parts = parts.unionByName(tagged(extra_ids.select("id"), True, False, False))
    folded = parts.groupBy("id").agg(
        F.bool_or("direct").alias("direct"),
        F.bool_or("via_person").alias("via_person"),
        F.bool_or("via_genre").alias("via_genre"),
    )
    return folded.join(catalog.film.select("id"), "id", "left_semi")


def films_by_new_links(catalog: Catalog, mark: Mark) -> DataFrame:
    """``id, via_credit, via_genre``: films that gained a link created after ``mark``.

    Such a change moves no ``modified`` on films, persons or genres, so an
    incremental run passes these ids in as extra affected films.
    """
    credit = changed_since(catalog.person_film, mark, column="created").select(
        F.col("film_work_id").alias("id"), F.lit(True).alias("via_credit"), F.lit(False).alias("via_genre")
    )
    genre = changed_since(catalog.genre_film, mark, column="created").select(
        F.col("film_work_id").alias("id"), F.lit(False).alias("via_credit"), F.lit(True).alias("via_genre")
    )
    folded = credit.unionByName(genre).groupBy("id").agg(
        F.bool_or("via_credit").alias("via_credit"), F.bool_or("via_genre").alias("via_genre")
    )
    return folded.join(catalog.film.select("id"), "id", "left_semi")


def ranked_first(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k.

    The limit runs as a distributed top-k (each partition keeps its best k),
    so only k rows ever meet in one task for the numbering.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def oldest_changes(df: DataFrame, mark: Mark, k: int = 100) -> DataFrame:
    """``rank, id, modified``: the k longest-waiting edits after ``mark``, ties by id."""
    changed = changed_since(df, mark).select("id", "modified")
    return ranked_first(changed, [F.col("modified").asc(), F.col("id").asc()], k).select(
        F.col("rank").cast("int").alias("rank"), "id", "modified"
    )


def oldest_affected_films(catalog: Catalog, mark: Mark, k: int = 100) -> DataFrame:
    """``branch, rank, id, modified``: per change branch, the k affected films edited longest ago."""
    order = [F.col("modified").asc_nulls_last(), F.col("id").asc()]
    out = None
    for branch, ids in (
        ("person", films_by_changed_person(catalog, mark)),
        ("genre", films_by_changed_genre(catalog, mark)),
    ):
        films = catalog.film.select("id", "modified").join(ids, "id", "left_semi")
        ranked = ranked_first(films, order, k).select(
            F.lit(branch).alias("branch"), F.col("rank").cast("int").alias("rank"), "id", "modified"
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def change_fanout(catalog: Catalog, mark: Mark) -> DataFrame:
    """``kind, id, films``: how many distinct existing films each edited person or genre reaches.

    Links are first reduced to the edited targets and existing films, then
    made distinct per (target, film) and counted; both steps aggregate
    partially before their shuffle, so a target linked to a large share of
    the films still ends as a handful of partial counts.
    """
    out = None
    for kind, table, links, fk in (
        ("person", catalog.person, catalog.person_film, "person_id"),
        ("genre", catalog.genre, catalog.genre_film, "genre_id"),
    ):
        changed = changed_since(table, mark).select(F.col("id").alias(fk))
        reach = (
            links.select(fk, "film_work_id")
            .join(changed, fk, "left_semi")
            .join(_film_ids(catalog), "film_work_id", "left_semi")
            .distinct()
            .groupBy(fk)
            .agg(F.count("*").alias("films"))
        )
        counted = changed.join(reach, fk, "left").select(
            F.lit(kind).alias("kind"),
            F.col(fk).alias("id"),
            F.coalesce(F.col("films"), F.lit(0)).cast("bigint").alias("films"),
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def high_water_marks(catalog: Catalog, marks: dict[str, Mark | None] | Mark | None) -> DataFrame:
    """``source, high_water``: the greatest ``modified`` beyond each source's mark.

    A source whose rows all lie at or before its mark keeps the mark, so the
    mark never moves back; with no mark the greatest ``modified`` is taken.
    Each row is a global aggregate, partially computed in every task.
    """
    if not isinstance(marks, dict):
        marks = {"film_work": marks, "person": marks, "genre": marks}
    out = None
    for source, table in (("film_work", catalog.film), ("person", catalog.person), ("genre", catalog.genre)):
        mark = marks.get(source)
        rows = table if mark is None else changed_since(table, mark)
        newest = F.max("modified")
        high = newest if mark is None else F.coalesce(newest, ntz(mark))
        row = rows.agg(high.alias("high_water")).select(F.lit(source).alias("source"), "high_water")
        out = row if out is None else out.unionByName(row)
    return out


LINK_KEYS = ["kind", "film_work_id", "target_id", "role", "target_exists"]


def link_keys(catalog: Catalog) -> DataFrame:
    """The distinct links as keys: ``kind, film_work_id, target_id, role, target_exists``.

    A snapshot of these, kept by each run, lets the next run find films
    whose links were added or removed, and links whose person or genre was
    deleted: changes that move no edit time.
    """
    people = catalog.person.select(F.col("id").alias("target_id"), F.lit(True).alias("_exists"))
    genres = catalog.genre.select(F.col("id").alias("target_id"), F.lit(True).alias("_exists"))
    credits = (
        catalog.person_film.select(
            F.lit("credit").alias("kind"), "film_work_id", F.col("person_id").alias("target_id"), "role"
        )
        .join(people, "target_id", "left")
    )
    genre_links = (
        catalog.genre_film.select(
            F.lit("genre").alias("kind"),
            "film_work_id",
            F.col("genre_id").alias("target_id"),
            F.lit(None).cast("string").alias("role"),
        )
        .join(genres, "target_id", "left")
    )
    return (
        credits.unionByName(genre_links)
        .select(
            "kind", "film_work_id", "target_id", "role",
            F.coalesce(F.col("_exists"), F.lit(False)).alias("target_exists"),
        )
        .distinct()
    )


def films_with_changed_links(previous: DataFrame, current: DataFrame) -> DataFrame:
    """``id``: films with a link key in one snapshot but not the other (null roles match)."""

    def missing(a: DataFrame, b: DataFrame) -> DataFrame:
        cond = [a[k].eqNullSafe(b[k]) for k in LINK_KEYS]
        return a.join(b, cond, "left_anti").select(F.col("film_work_id").alias("id"))

    prev = previous.select(*LINK_KEYS)
    cur = current.select(*LINK_KEYS)
    return missing(cur, prev).unionByName(missing(prev, cur)).distinct()
