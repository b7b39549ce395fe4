"""The state log an earlier sync job saved: checkpoints, runs and the mark to resume from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.functions.timestamps import checkpoint_instant


def checkpoint_instants(state: DataFrame) -> DataFrame:
    """``state_id, mark``: each saved checkpoint text as the UTC instant it denotes."""
    return state.select("state_id", checkpoint_instant("last_work_time").alias("mark"))


def last_committed_mark(state: DataFrame) -> DataFrame:
    """One row ``state_id, run_id, mark``: the latest finished run's checkpoint.

    Candidates are rows with ``loading`` false and readable text; the latest
    ``saved_at`` wins, ties to the larger state_id. A global ``max_by`` keeps
    this one partial aggregate per task and always yields one row (all null
    when nothing qualifies, meaning a full load).
    """
    marked = state.select(
        "state_id", "run_id", "saved_at", "loading", checkpoint_instant("last_work_time").alias("mark")
    )
    candidates = marked.where((F.col("loading") == F.lit(False)) & F.col("mark").isNotNull())
    best = candidates.agg(
        F.max_by(F.struct("state_id", "run_id", "mark"), F.struct("saved_at", "state_id")).alias("_best")
    )
    return best.select("_best.state_id", "_best.run_id", "_best.mark")


def sync_run_history(state: DataFrame) -> DataFrame:
    """``run_id, started, finished, status, mark``: one row per sync run.

    A run saves ``loading`` true when it starts and ``loading`` false when it
    finishes; runs with only the first row stopped midway.
    """
    done = F.col("loading") == F.lit(False)
    runs = state.groupBy("run_id").agg(
        F.min(F.when(F.col("loading") == F.lit(True), F.col("saved_at"))).alias("started"),
        F.max(F.when(done, F.col("saved_at"))).alias("finished"),
        F.max(F.when(done, F.struct("saved_at", "state_id", "last_work_time"))).alias("_last"),
    )
    return runs.select(
        "run_id",
        "started",
        "finished",
        F.when(F.col("finished").isNotNull(), F.lit("finished")).otherwise(F.lit("stopped")).alias("status"),
        checkpoint_instant(F.col("_last.last_work_time")).alias("mark"),
    )
