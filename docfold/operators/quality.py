"""Reports on the source catalog: what the documents lose, and links that point nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.operators.documents import ROLES, named_credits


def films_without_credits(catalog: Catalog) -> DataFrame:
    """``id, credit_links``: films whose documents carry no actor, writer or director.

    Each credit link is flagged as counting (exact role, existing person with
    both name parts) by one left join to the persons; one aggregation per
    film then gives both the link count and whether any link counts.
    """
    named = catalog.person.select(
        F.col("id").alias("person_id"),
        (F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).alias("_named"),
    )
    per_film = (
        catalog.person_film.select("film_work_id", "person_id", "role")
        .join(named, "person_id", "left")
        .groupBy("film_work_id")
        .agg(
            F.count("*").alias("credit_links"),
            F.bool_or(F.col("role").isin(list(ROLES)) & F.coalesce(F.col("_named"), F.lit(False))).alias("_any"),
        )
    )
    return (
        catalog.film.select("id")
        .join(per_film.withColumnRenamed("film_work_id", "id"), "id", "left")
        .where(~F.coalesce(F.col("_any"), F.lit(False)))
        .select("id", F.coalesce(F.col("credit_links"), F.lit(0)).cast("bigint").alias("credit_links"))
    )


def films_without_genres(catalog: Catalog) -> DataFrame:
    """``id, genre_links``: films whose documents carry no genre."""
    named = catalog.genre.where(F.col("name").isNotNull()).select(
        F.col("id").alias("genre_id"), F.lit(True).alias("_named")
    )
    per_film = (
        catalog.genre_film.select("film_work_id", "genre_id")
        .join(named, "genre_id", "left")
        .groupBy("film_work_id")
        .agg(F.count("*").alias("genre_links"), F.bool_or("_named").alias("_any"))
    )
    return (
        catalog.film.select("id")
        .join(per_film.withColumnRenamed("film_work_id", "id"), "id", "left")
        .where(~F.coalesce(F.col("_any"), F.lit(False)))
        .select("id", F.coalesce(F.col("genre_links"), F.lit(0)).cast("bigint").alias("genre_links"))
    )


def namesake_collapses(catalog: Catalog) -> DataFrame:
    """``film_work_id, role, name, person_ids, kept_id``: distinct people a document merges.

    One row per (film, role, trimmed name) with two or more person ids;
    ``kept_id`` is the smallest, the one the document keeps.
    """
    credits = named_credits(catalog).join(
        catalog.film.select(F.col("id").alias("film_work_id")), "film_work_id", "left_semi"
    )
    return (
        credits.groupBy("film_work_id", "role", "name")
        .agg(F.array_sort(F.collect_set("person_id")).alias("person_ids"))
        .where(F.size("person_ids") >= 2)
        .select("film_work_id", "role", "name", "person_ids", F.col("person_ids")[0].alias("kept_id"))
    )


def unknown_roles(person_film: DataFrame, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """``role, links``: credit links per role text other than the document roles; null is one group."""
    return (
        person_film.where(F.col("role").isNull() | ~F.col("role").isin(list(roles)))
        .groupBy("role")
        .agg(F.count("*").alias("links"))
    )


def _dangling(links: DataFrame, table: str, fk: str, targets: DataFrame, films: DataFrame) -> DataFrame:
    film_ids = films.select(F.col("id").alias("film_work_id"), F.lit(True).alias("_film"))
    target_ids = targets.select(F.col("id").alias(fk), F.lit(True).alias("_target"))
    flagged = (
        links.select(F.col("id").alias("link_id"), "film_work_id", fk)
        .join(film_ids, "film_work_id", "left")
        .join(target_ids, fk, "left")
        .select(
            F.lit(table).alias("link_table"),
            "link_id",
            "film_work_id",
            F.col(fk).alias("target_id"),
            F.col("_film").isNull().alias("missing_film"),
            F.col("_target").isNull().alias("missing_target"),
        )
    )
    return flagged.where(F.col("missing_film") | F.col("missing_target"))


def dangling_links(catalog: Catalog) -> DataFrame:
    """Credit and genre links whose film or target row does not exist, with which side is missing.

    Film, person and genre ids are keys, so the left joins add no rows.
    """
    return _dangling(catalog.person_film, "person_film_work", "person_id", catalog.person, catalog.film).unionByName(
        _dangling(catalog.genre_film, "genre_film_work", "genre_id", catalog.genre, catalog.film)
    )


def duplicate_links(catalog: Catalog) -> DataFrame:
    """``link_table, film_work_id, target_id, role, copies``: links stored more than once.

    Credits group on film, person and role as stored (null roles together);
    genre links on film and genre, with a null role.
    """
    credits = catalog.person_film.groupBy("film_work_id", F.col("person_id").alias("target_id"), "role").agg(
        F.count("*").alias("copies")
    )
    genres = catalog.genre_film.groupBy("film_work_id", F.col("genre_id").alias("target_id")).agg(
        F.count("*").alias("copies")
    )
    return (
        credits.select(F.lit("person_film_work").alias("link_table"), "film_work_id", "target_id", "role", "copies")
        .unionByName(
            genres.select(
                F.lit("genre_film_work").alias("link_table"),
                "film_work_id",
                "target_id",
                F.lit(None).cast("string").alias("role"),
                "copies",
            )
        )
        .where(F.col("copies") >= 2)
    )
