"""Keep each film's links as counted entries, and update them from added and removed links alone.

An entry is a person in a role or a genre, with the number of links that say so. Removing one of two equal
links leaves the entry; removing the last one drops it. Documents follow from the entries, so a change of a few
links reads these films' entries and no link table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.catalog import Catalog

ENTRY = ["kind", "target_id", "role"]
LINK_COUNTS = "id string, entries array<struct<kind:string,target_id:string,role:string,links:bigint>>"


def all_links(credits: DataFrame, genres: DataFrame) -> DataFrame:
    """Both link tables as one: ``kind, film_work_id, target_id, role, created``; genres have no role."""
    return credits.select(F.lit("credit").alias("kind"), "film_work_id", F.col("person_id").alias("target_id"), "role", "created").unionByName(
        genres.select(F.lit("genre").alias("kind"), "film_work_id", F.col("genre_id").alias("target_id"), F.lit(None).cast("string").alias("role"), "created")
    )


def link_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """What was added and removed between two copies of ``all_links``: ``id, kind, target_id, role, links``.

    ``links`` is how many more (or, below 0, fewer) links an entry has. Entries with as many as before are left out.
    """
    both = now.withColumn("links", F.lit(1)).unionByName(before.withColumn("links", F.lit(-1)))
    return both.groupBy(F.col("film_work_id").alias("id"), *ENTRY).agg(F.sum("links").alias("links")).where("links <> 0")


def as_entries(changes: DataFrame) -> DataFrame:
    """Fold changes to one row per film, keeping the entries that have links; a film without any has an empty array."""
    entry = F.when(F.col("links") > 0, F.struct(*ENTRY, "links"))
    return changes.groupBy("id").agg(F.collect_list(entry).alias("entries"))


def update_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """The new ``id, entries`` of every film in ``changes``; other films stay as they are."""
    stored = counts.join(changes.select("id").distinct(), "id", "left_semi").select("id", F.inline("entries"))
    total = stored.unionByName(changes).groupBy("id", *ENTRY).agg(F.sum("links").alias("links"))
    return as_entries(total)


def counted_catalog(catalog: Catalog, counts: DataFrame) -> Catalog:
    """The catalog of the films in ``counts``, with their entries in place of the link tables."""
    entries = counts.select(F.col("id").alias("film_work_id"), F.inline("entries"))
    unknown = lambda name, kind: F.lit(None).cast(kind).alias(name)
    links = lambda kind, fk: entries.where(F.col("kind") == kind).select(
        unknown("id", "string"), "film_work_id", F.col("target_id").alias(fk), "role", unknown("created", "timestamp_ntz")
    )
    return Catalog(
        film=lambda: catalog.film.join(counts.select("id"), "id", "left_semi"),
        person=lambda: catalog.person,
        genre=lambda: catalog.genre,
        person_film=links("credit", "person_id"),
        genre_film=links("genre", "genre_id").drop("role"),
    )
