"""Bulk action rows for the search service: one row per action, document in the same row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.json import bulk_action, json_object
from docfold.operators.documents import DOCUMENT_COLUMNS


def upsert_actions(index_docs: DataFrame, index_name: str) -> DataFrame:
    """``id, action, source``: an index action and the document it writes, kept together."""
    return index_docs.select(
        "id",
        bulk_action("index", index_name, "id").alias("action"),
        json_object(*DOCUMENT_COLUMNS).alias("source"),
    )


def delete_actions(ids: DataFrame, index_name: str) -> DataFrame:
    """``id, action``: one delete action per id; a delete carries no document line."""
    return ids.select("id", bulk_action("delete", index_name, "id").alias("action"))


def lookup_actions(lookup_docs: DataFrame, index_names: dict[str, str]) -> DataFrame:
    """``index, id, action, source`` for flat ``{id, name}`` lookup documents.

    ``lookup_docs`` has ``index, id, name``; ``index_names`` maps each kind
    to the name of the index it is written to.
    """
    target = F.col("index")
    for kind, name in index_names.items():
        target = F.when(F.col("index") == kind, F.lit(name)).otherwise(target)
    return lookup_docs.select(
        "index",
        "id",
        bulk_action("index", target, "id").alias("action"),
        json_object("id", "name").alias("source"),
    )


def ndjson_lines(actions: DataFrame) -> DataFrame:
    """One ``value`` per action: the action line, then its document line if any."""
    if "source" in actions.columns:
        return actions.select(F.concat_ws("\n", "action", "source").alias("value"))
    return actions.select(F.col("action").alias("value"))
