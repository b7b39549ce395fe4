"""Jobs that report on the source catalog's links and what documents lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.catalog import Catalog
from docfold.operators import quality


def films_without_credits(spark: SparkSession, root: str) -> DataFrame:
    """Films whose documents carry no actor, writer or director."""
    return quality.films_without_credits(Catalog.read(spark, root))


def films_without_genres(spark: SparkSession, root: str) -> DataFrame:
    """Films whose documents carry no genre."""
    return quality.films_without_genres(Catalog.read(spark, root))


def namesake_collapses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people with one name in one film and role, merged by the document."""
    return quality.namesake_collapses(Catalog.read(spark, root))


def unknown_roles(spark: SparkSession, root: str) -> DataFrame:
    """Credit links per role text that documents do not use."""
    return quality.unknown_roles(Catalog.read(spark, root).person_film)


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Credit and genre links that point to a missing film, person or genre."""
    return quality.dangling_links(Catalog.read(spark, root))


def duplicate_links(spark: SparkSession, root: str) -> DataFrame:
    """Links stored more than once under different link ids."""
    return quality.duplicate_links(Catalog.read(spark, root))
