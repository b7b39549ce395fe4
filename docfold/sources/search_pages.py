"""Read document ids and fields back out of raw pages of paged index reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_BODY = (
    "struct<hits:struct<total:struct<value:bigint>,"
    "hits:array<struct<_id:string,_source:struct<title:string,created:string>>>>>"
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``readable`` (the body holds an array at hits.hits) and ``total`` to each page row."""
    parsed = pages.withColumn("_body", F.from_json("body", PAGE_BODY))
    return parsed.select(
        "*",
        F.col("_body.hits.hits").isNotNull().alias("readable"),
        F.col("_body.hits.total.value").alias("total"),
    )


def page_hits(pages: DataFrame) -> DataFrame:
    """Every hit of every readable page: ``scan_id, page_id, pos, id, title, created``."""
    readable = parse_pages(pages).where("readable")
    return readable.select(
        "scan_id", "page_id", F.posexplode("_body.hits.hits").alias("pos", "_hit")
    ).select(
        "scan_id",
        "page_id",
        "pos",
        F.col("_hit._id").alias("id"),
        F.col("_hit._source.title").alias("title"),
        F.col("_hit._source.created").alias("created"),
    )


def search_hits(pages: DataFrame) -> DataFrame:
    """``scan_id, id, title, created``: one row per document seen by a read.

    Fields come from the copy on the smallest page (first in that page); the
    choice is a ``min`` over (page_id, pos), so repeated pages and hits
    repeated on neighbouring pages collapse in partial aggregation.
    """
    first = page_hits(pages).groupBy("scan_id", "id").agg(
        F.min(F.struct("page_id", "pos", "title", "created")).alias("_first")
    )
    return first.select("scan_id", "id", "_first.title", "_first.created")


def search_totals(pages: DataFrame) -> DataFrame:
    """``scan_id, pages, failed_pages, reported_total, ids_seen``: completeness of each read.

    Bodies are parsed once; each page row carries the ids of its hits
    (none when unreadable), and one aggregation per read counts pages,
    readable pages and distinct ids. The distinct counts are spread over
    (read, value) before the final per-read step, so one read holding a
    large share of all pages still splits across tasks.
    """
    parsed = parse_pages(pages)
    rows = parsed.select(
        "scan_id",
        "page_id",
        "readable",
        "total",
        F.explode_outer(F.when(F.col("readable"), F.col("_body.hits.hits._id"))).alias("id"),
    )
    counted = rows.groupBy("scan_id").agg(
        F.count_distinct("page_id").alias("pages"),
        F.count_distinct(F.when(F.col("readable"), F.col("page_id"))).alias("_readable_pages"),
        F.max(F.when(F.col("readable"), F.col("total"))).alias("reported_total"),
        F.count_distinct("id").alias("ids_seen"),
    )
    return counted.select(
        "scan_id",
        "pages",
        (F.col("pages") - F.col("_readable_pages")).alias("failed_pages"),
        "reported_total",
        "ids_seen",
    )
