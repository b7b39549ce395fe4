"""Jobs that build film documents and their parts from the source catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.functions.json import json_object
from docfold.functions.timestamps import timestamp_text as ts_text
from docfold.operators import documents as docs


def film_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested search document per film, timestamps as timestamps."""
    return docs.build_documents(Catalog.read(spark, root))


def film_wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each film joined to all its credit and genre links, one row per pairing."""
    return docs.wide_rows(Catalog.read(spark, root))


def fold_wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """The wide join rows folded back into one document per film."""
    return docs.fold_wide(docs.wide_rows(Catalog.read(spark, root)))


def film_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each film's distinct, sorted genre ``{id, name}`` list; empty when none."""
    catalog = Catalog.read(spark, root)
    return (
        catalog.film.select("id")
        .join(docs.genre_refs(catalog).withColumnRenamed("film_work_id", "id"), "id", "left")
        .select("id", F.coalesce("genre", docs.empty_refs()).alias("genre"))
    )


def _people(spark: SparkSession, root: str, dedupe: str) -> DataFrame:
    catalog = Catalog.read(spark, root)
    people = docs.people_by_role(docs.named_credits(catalog), dedupe=dedupe)
    return (
        catalog.film.select("id")
        .join(people.withColumnRenamed("film_work_id", "id"), "id", "left")
        .select("id", *[F.coalesce(f"{r}s", docs.empty_refs()).alias(f"{r}s") for r in docs.ROLES])
    )


def film_people_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Each film's actors, writers and directors, namesakes collapsed to the smallest id."""
    return _people(spark, root, "name")


def film_people_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Each film's people per role, one entry per distinct person id."""
    return _people(spark, root, "id")


def film_names_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Each film's plain name lists per role, aligned with its people lists."""
    people = _people(spark, root, "name")
    return people.select(
        "id",
        *[F.transform(f"{r}s", lambda p: p["name"]).alias(f"{r}s_names") for r in docs.ROLES],
    )


def valid_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credit links that can appear in a document, with the person's trimmed name."""
    return docs.valid_credits(Catalog.read(spark, root))


def person_names(spark: SparkSession, root: str) -> DataFrame:
    """Both name forms of every person: document name and lookup label."""
    return docs.person_names(Catalog.read(spark, root).person)


def genre_documents(spark: SparkSession, root: str) -> DataFrame:
    """Flat ``{id, name}`` documents for the genre lookup index."""
    return Catalog.read(spark, root).genre.select("id", "name").distinct()


def person_documents(spark: SparkSession, root: str) -> DataFrame:
    """Flat ``{id, name}`` documents for the person lookup index, last name first."""
    names = docs.person_names(Catalog.read(spark, root).person)
    return names.select("id", F.col("label").alias("name")).distinct()


def timestamp_text(spark: SparkSession, root: str) -> DataFrame:
    """Each film's created and modified times as document text."""
    film = Catalog.read(spark, root).film
    return film.select(
        "id", ts_text("created").alias("created_text"), ts_text("modified").alias("modified_text")
    )


def film_document_json(spark: SparkSession, root: str) -> DataFrame:
    """Each film document as one JSON text, nulls kept."""
    return docs.document_json(docs.to_index_form(docs.build_documents(Catalog.read(spark, root))))


def document_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per film, the UTF-8 size of its JSON document and the length of each array.

    For spotting documents that approach the search service's request or
    field limits before a bulk body is cut around them.
    """
    index_docs = docs.to_index_form(docs.build_documents(Catalog.read(spark, root)))
    return index_docs.select(
        "id",
        F.octet_length(json_object(*docs.DOCUMENT_COLUMNS)).cast("bigint").alias("bytes"),
        F.size("genre").alias("genres"),
        F.size("actors").alias("actors"),
        F.size("writers").alias("writers"),
        F.size("directors").alias("directors"),
    )
