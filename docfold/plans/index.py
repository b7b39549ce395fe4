"""Jobs that read the film index and compare it with the source catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.catalog import Catalog
from docfold.operators import documents as docs
from docfold.operators import index as ix
from docfold.sources.tables import read_table


def _index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "film_index")


def source_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every film id of the source catalog."""
    return ix.distinct_ids(Catalog.read(spark, root).film)


def index_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document id of the film index, the whole index."""
    return ix.distinct_ids(_index(spark, root))


def index_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of documents the film index holds."""
    return ix.document_count(_index(spark, root))


def index_page(spark: SparkSession, root: str, page: int = 2, size: int = 15) -> DataFrame:
    """One fixed-size page of the film index in creation order."""
    return ix.page(_index(spark, root), page, size)


def stale_ids(spark: SparkSession, root: str) -> DataFrame:
    """Index ids whose film no longer exists in the source."""
    index_side = _index(spark, root).select("id")
    return ix.stale_ids(index_side, Catalog.read(spark, root).film.select("id"))


def unindexed_films(spark: SparkSession, root: str) -> DataFrame:
    """Source films without a document in the film index."""
    film = Catalog.read(spark, root).film.select("id", "modified")
    return ix.unindexed(film, _index(spark, root).select("id"))


def index_drift(spark: SparkSession, root: str) -> DataFrame:
    """Index documents that differ from a fresh build, and which fields differ."""
    fresh = docs.to_index_form(docs.build_documents(Catalog.read(spark, root)))
    return ix.drift(_index(spark, root), fresh)
