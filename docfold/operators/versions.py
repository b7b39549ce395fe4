"""Writes that carry a version, so that runs may overlap: the newest version of a document wins, whenever it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.changes import Mark


def versioned_writes(documents: DataFrame, version: Mark, deleted: DataFrame | None = None) -> DataFrame:
    """``id, version, document`` for each document a run writes, and with a null document for each id it deletes."""
    at = F.lit(version).cast("timestamp_ntz").alias("version")
    writes = documents.select("id", at, F.struct(*documents.columns).alias("document"))
    if deleted is None:
        return writes
    return writes.unionByName(deleted.select("id", at, F.lit(None).cast(writes.schema["document"].dataType).alias("document")))


def newest_writes(*writes: DataFrame) -> DataFrame:
    """One write per id: that of the highest version, as a whole.

    Deletes stay as writes without a document, so an older write that arrives later can't bring the document
    back. The result is the state to merge later writes into. Merging is the same in any order and changes nothing when repeated; of
    two writes with one id and version a document wins over a delete.
    """
    merged = writes[0]
    for more in writes[1:]:
        merged = merged.unionByName(more)
    order = F.struct("version", F.col("document").isNotNull(), F.xxhash64("document"))
    return merged.groupBy("id").agg(F.max_by(F.struct("version", "document"), order).alias("w")).select("id", "w.version", "w.document")


def live_documents(state: DataFrame) -> DataFrame:
    """The documents that aren't deleted, each with its version."""
    return state.where("document is not null").select("document.*", "version")
