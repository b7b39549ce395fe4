"""Scans of the source tables: Parquet folders or a JDBC database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.sources.schemas import TABLES

Bound = int | float | str | dt.datetime


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lies in a catalog folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a catalog folder in its declared schema; a missing column is an error."""
    return conform(spark.read.parquet(table_path(root, name)), TABLES[name])


def require_columns(df: DataFrame, schema: T.StructType) -> dict[str, str]:
    """The column of ``df`` for each lower-case name. A missing column is an error: without
    ``modified``, for example, no change would ever be found."""
    present = {c.lower(): c for c in df.columns}
    if missing := [f.name for f in schema.fields if f.name.lower() not in present]:
        raise ValueError(f"the source table lacks the columns {', '.join(missing)}")
    return present


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; names match case-insensitively (databases
    often fold unquoted names to upper case)."""
    present = require_columns(df, schema)
    return df.select([F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def range_conditions(column: str, lower: Bound, upper: Bound, parts: int) -> list[str]:
    """SQL conditions that deal the values of a column into ``parts`` ranges; the outer ones are open and take in nulls."""
    is_number = isinstance(lower, (int, float))
    low, high = (lower, upper) if is_number else (dt.datetime.fromisoformat(str(b)) for b in (lower, upper))
    cuts = [low + (high - low) * k / parts for k in range(1, parts)]
    texts = [str(c) if is_number else f"'{c:%Y-%m-%d %H:%M:%S}'" for c in cuts]
    if not texts:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(texts, texts[1:])]
    return [f"{column} < {texts[0]} OR {column} IS NULL", *inner, f"{column} >= {texts[-1]}"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    lower_bound: Bound | None = None,
    upper_bound: Bound | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table in parallel over JDBC and conform it to ``schema``.

    With ``partition_column`` (a numeric, date or timestamp column) and bounds,
    ``num_partitions`` range queries run at once instead of one
    cursor; filters on the result are pushed into each query's WHERE clause.
    From PostgreSQL, timestamps arrive as the wall-clock values they are, whatever the time zone of the Java
    processes; for other databases these must run in UTC, as Spark reads their timestamps so.
    Credentials travel in ``properties`` and are never logged.
    """
    options = {**(properties or {}), "preferTimestampNTZ": "true"}
    whole = spark.read.jdbc(url, table, properties=options)
    if partition_column is None:
        return conform(whole, schema)
    stored = {c.lower(): c for c in whole.columns}[partition_column.lower()]
    quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(stored)
    ranges = range_conditions(quoted, lower_bound, upper_bound, num_partitions or 1)
    return conform(spark.read.jdbc(url, table, predicates=ranges, properties=options), schema)
