"""Jobs about persons: their films, and names that may be one person's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.operators.documents import ROLES, person_names
from docfold.operators.similar_names import similar_names as find_similar


def filmographies(catalog: Catalog) -> DataFrame:
    """``id, name, actor_films, writer_films, director_films``: one document per person, with sorted film ids.

    Credits are made distinct before the shuffle by person, and a person's films meet only as ids.
    """
    films = catalog.film.select(F.col("id").alias("film_work_id"))
    credits = catalog.person_film.where(F.col("role").isin(*ROLES)).select("person_id", "film_work_id", "role").join(films, "film_work_id", "left_semi")
    of_role = lambda role: F.array_sort(F.collect_set(F.when(F.col("role") == role, F.col("film_work_id")))).alias(f"{role}_films")
    by_person = credits.groupBy(F.col("person_id").alias("id")).agg(*map(of_role, ROLES))
    people = person_names(catalog.person).select("id", F.col("full_name").alias("name"))
    listed = [F.coalesce(f"{role}_films", F.array().cast("array<string>")).alias(f"{role}_films") for role in ROLES]
    return people.join(by_person, "id", "left").select("id", "name", *listed)


def likely_doubles(catalog: Catalog, least: float = 0.6) -> DataFrame:
    """Pairs of person names spelt nearly alike, each with the number of films that credit a person of that name."""
    people = person_names(catalog.person).where("full_name is not null").select(F.col("id").alias("person_id"), F.col("full_name").alias("name"))
    credits = catalog.person_film.select("person_id", F.col("film_work_id").alias("id")).join(catalog.film.select("id"), "id", "left_semi")
    films = credits.join(people, "person_id").select("name", "id").distinct().groupBy("name").agg(F.count("*").alias("films"))
    pairs = find_similar(people, least).join(films, "name", "left")
    pairs = pairs.join(films.select(F.col("name").alias("other_name"), F.col("films").alias("other_films")), "other_name", "left")
    return pairs.select("name", "other_name", "similarity", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("films", "other_films")])


def person_filmographies(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per person with the films of each role."""
    return filmographies(Catalog.read(spark, root))


def similar_names(spark: SparkSession, root: str) -> DataFrame:
    """Persons probably entered twice under slightly different spellings."""
    return likely_doubles(Catalog.read(spark, root))
