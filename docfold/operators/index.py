"""Keyed maintenance of a document index held as a table: upsert, delete, compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfold.operators.documents import DOCUMENT_COLUMNS


def upsert(target: DataFrame, delta: DataFrame, key: str = "id") -> DataFrame:
    """Insert each ``delta`` row, or replace the stored row of the same key as a whole.

    Stored rows whose key is in the delta are dropped with an anti join and
    the delta is appended, so applying one delta twice gives the same table.
    """
    delta = delta.select(*target.columns)
    return target.join(delta.select(key), key, "left_anti").unionByName(delta)


def delete_keys(target: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """``target`` without the rows whose key is in ``keys``; unknown keys change nothing."""
    return target.join(keys.select(key), key, "left_anti")


def distinct_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """The distinct keys of ``df`` as one ``id`` column."""
    return df.select(F.col(key).alias("id")).distinct()


def stale_ids(index_ids: DataFrame, source_ids: DataFrame) -> DataFrame:
    """Index ids with no source row: the documents delete reconciliation removes."""
    return index_ids.select("id").distinct().join(source_ids.select("id"), "id", "left_anti")


def unindexed(source: DataFrame, index_ids: DataFrame) -> DataFrame:
    """Source rows with no index document (the direction reconciliation leaves alone)."""
    return source.join(index_ids.select("id"), "id", "left_anti")


def document_count(index: DataFrame) -> DataFrame:
    """One row: the number of distinct ids in the index, 0 when empty."""
    return index.agg(F.count_distinct("id").alias("documents"))


def _from_position(keyed: DataFrame, position: int) -> tuple[DataFrame, int]:
    """The rows from the second of ``_ts`` on that holds a position, and how many lie before it.

    Counts per day, then per second of one day, so the counts stay few. Rows without a time come last.
    """
    day = F.to_date("_ts")
    second = F.hour("_ts") * 3600 + F.minute("_ts") * 60 + F.second("_ts")
    skipped, found = 0, []
    for slot in (day, second):
        same_day = keyed.where(day.eqNullSafe(F.lit(found[0]).cast("date"))) if found else keyed
        running = F.sum("n").over(Window.orderBy(F.col("slot").asc_nulls_last()))
        slots = same_day.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).withColumn("before", running - F.col("n"))
        first = slots.where(F.col("before") <= position - skipped).orderBy(F.desc("before")).first()
        if first is None:
            return keyed, 0
        found.append(first.slot)
        skipped += first.before
    if found[0] is None:
        return keyed.where(day.isNull()), skipped
    return keyed.where(day.isNull() | (day > F.lit(found[0])) | ((day == F.lit(found[0])) & (second >= found[1]))), skipped


def page(index: DataFrame, page_no: int = 2, size: int = 15) -> DataFrame:
    """``position, id, created``: one page of the index in creation order.

    ``created`` text is read as a timestamp; null or unreadable text sorts
    last, ties by id. Documents are counted by creation time first, so ranking
    starts in the second that holds the page's first row, however deep the page lies.
    """
    if page_no < 0 or size <= 0:
        raise ValueError("page_no must be >= 0 and size > 0")
    order = [F.col("_ts").asc_nulls_last(), F.col("id").asc()]
    keyed = index.select("id", "created", F.col("created").try_cast("timestamp_ntz").alias("_ts"))
    later, skipped = _from_position(keyed, page_no * size)
    top = later.orderBy(*order).limit((page_no + 1) * size - skipped)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)) - 1 + skipped)
    return numbered.where(F.col("position") >= page_no * size).select(
        F.col("position").cast("bigint").alias("position"), "id", "created"
    )


def page_after(index: DataFrame, after_created: str | None, after_id: str | None, size: int = 15) -> DataFrame:
    """``id, created``: the next ``size`` documents after a (created, id) position.

    Keyset paging: each page filters past the last position of the previous
    one and takes a top-k of ``size``, so a page deep into the index costs
    the same as the first. ``after_created=None`` with ``after_id=None``
    starts at the beginning; positions with unreadable ``created`` sort last.
    """
    ts = F.col("created").try_cast("timestamp_ntz")
    keyed = index.select("id", "created", ts.alias("_ts"))
    if after_id is not None:
        after_ts = F.lit(after_created).try_cast("timestamp_ntz") if after_created is not None else F.lit(None).cast("timestamp_ntz")
        later = F.when(
            after_ts.isNull(),
            F.col("_ts").isNull() & (F.col("id") > F.lit(after_id)),
        ).otherwise(
            F.col("_ts").isNull()
            | (F.col("_ts") > after_ts)
            | ((F.col("_ts") == after_ts) & (F.col("id") > F.lit(after_id)))
        )
        keyed = keyed.where(later)
    return keyed.orderBy(F.col("_ts").asc_nulls_last(), F.col("id").asc()).limit(size).select("id", "created")


ARRAY_FIELDS = {"genre", "actors_names", "actors", "writers_names", "writers", "directors", "directors_names"}


def drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """``id, fields``: documents whose stored fields differ from a fresh build.

    Scalars compare exactly (null equals only null); arrays compare as sets,
    ignoring order and repeats. ``fields`` lists the differing names sorted.
    """
    fields = sorted(c for c in DOCUMENT_COLUMNS if c != "id")
    s = stored.select("id", *[F.col(c).alias(f"s_{c}") for c in fields])
    f = fresh.select("id", *[F.col(c).alias(f"f_{c}") for c in fields])
    joined = s.join(f, "id")

    def differs(c: str):
        a, b = F.col(f"s_{c}"), F.col(f"f_{c}")
        if c in ARRAY_FIELDS:
            a, b = F.array_sort(F.array_distinct(a)), F.array_sort(F.array_distinct(b))
        return ~a.eqNullSafe(b)

    listed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in fields]))
    return joined.select("id", listed.alias("fields")).where(F.size("fields") > 0)
