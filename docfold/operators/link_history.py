"""The history of links, built from dated copies of the link tables: what a film's links were at any time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.operators.changes import Mark

LINK = ["kind", "film_work_id", "target_id", "role"]
HISTORY = "kind string, film_work_id string, target_id string, role string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def add_copy(history: DataFrame, links: DataFrame, at: Mark, previous: Mark | None) -> DataFrame:
    """``history`` after the links as they were at ``at`` (rows of ``all_links``); ``previous`` is the time of the copy before.

    A link that was valid and is in the copy stays so. One that isn't ends at ``at``. A new one starts when its earliest
    row since the previous copy was created, else at ``at``. Equal links are one, whatever their ids, and null roles are equal.
    One aggregation by link joins the copy with the valid links; repeated links are reduced before its shuffle.
    """
    at = F.lit(at).cast("timestamp_ntz")
    since = F.col("created") <= at if previous is None else (F.col("created") <= at) & (F.col("created") > F.lit(previous).cast("timestamp_ntz"))
    time = lambda value, name: value.cast("timestamp_ntz").alias(name)
    valid = history.where("valid_to is null").select(*LINK, "valid_from", time(F.lit(None), "born"), F.lit(False).alias("there"))
    copied = links.select(*LINK, time(F.lit(None), "valid_from"), time(F.when(since, F.col("created")), "born"), F.lit(True).alias("there"))
    link = valid.unionByName(copied).groupBy(*LINK).agg(F.max("valid_from").alias("known"), F.min("born").alias("born"), F.bool_or("there").alias("there"))
    current = link.select(*LINK, F.coalesce("known", "born", at).alias("valid_from"), F.when(~F.col("there"), at).alias("valid_to"))
    return history.where("valid_to is not null").unionByName(current)


def links_at(history: DataFrame, films: DataFrame, at: dt.datetime | str) -> DataFrame:
    """The links that the films in ``films`` (id) had at a time."""
    at = F.lit(at).cast("timestamp_ntz")
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid.join(films.select(F.col("id").alias("film_work_id")).distinct(), "film_work_id", "left_semi").select(*LINK)
