"""Newline-delimited JSON bulk files: written in bounded files, read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.operators.bulk import ndjson_lines

ACTION_LINE = "map<string,struct<_index:string,_id:string>>"

# Bulk actions, and those whose next line is the document they write.
ACTIONS = ("index", "create", "update", "delete")
WITH_DOCUMENT = ("index", "create", "update")


def write_ndjson(actions: DataFrame, path: str, max_actions_per_file: int = 10_000, compression: str | None = None) -> str:
    """Write bulk actions as NDJSON text files under ``path``; return ``path``.

    Each action row becomes its action line followed at once by its document
    line, written as one record, so the pair is never split across files.
    Every line ends with a newline; ``max_actions_per_file`` bounds the
    actions per file, so each file is a bounded bulk request body.
    """
    if max_actions_per_file <= 0:
        raise ValueError("max_actions_per_file must be positive")
    writer = ndjson_lines(actions).write.mode("errorifexists").option("maxRecordsPerFile", max_actions_per_file)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return path


def read_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """Read bulk NDJSON files back: ``op, index, id, action, source``.

    Files are bounded by the writer, so each is read whole and its lines are
    paired by position inside array functions: an index, create or update
    line owns the next line as its document; a delete line owns none.
    """
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.split(F.regexp_replace("value", r"\n$", ""), "\n").alias("lines"))

    def op_of(line):
        keys = F.map_keys(F.from_json(line, ACTION_LINE))
        return F.when(
            (F.size(keys) == 1) & keys[0].isin(*ACTIONS), keys[0]
        )

    with_ops = lines.select("lines", F.transform("lines", op_of).alias("ops"))
    ops, text = F.col("ops"), F.col("lines")

    def entry(line, i):
        op = F.get(ops, i)
        meta = F.element_at(F.from_json(line, ACTION_LINE), op)
        return F.struct(
            op.alias("op"),
            meta["_index"].alias("index"),
            meta["_id"].alias("id"),
            line.alias("action"),
            F.when(op.isin(*WITH_DOCUMENT), F.get(text, i + 1)).alias("source"),
            F.get(ops, i - 1).alias("prev"),
        )

    # Every output field is computed inside the lambda, so the exploded struct
    # holds plain fields only. A line right after an action that owns a
    # document is that document, whatever it looks like.
    entries = with_ops.select(
        F.explode(
            F.filter(
                F.transform("lines", entry),
                lambda e: e["op"].isNotNull() & ~F.coalesce(e["prev"].isin(*WITH_DOCUMENT), F.lit(False)),
            )
        ).alias("e")
    )
    return entries.select("e.op", "e.index", "e.id", "e.action", "e.source")
