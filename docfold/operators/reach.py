"""Estimate how many films sets of edits touch together, from sketches that can be merged.

An edit's sketch stands for the set of films it reaches and takes a few kilobytes at most, however many these are. The
union of any edits is a merge of their sketches, so questions about other sets of edits need no further look at the links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.operators.changes import Mark, changed_since

LOG_SIZE = 14  # standard error of an estimate: about 1.04 / sqrt(2 ** LOG_SIZE), 0.8 %


def edit_sketches(catalog: Catalog, mark: Mark) -> DataFrame:
    """``kind, id, modified, films``: each edit after ``mark`` with a sketch of the films it forces to rebuild.

    Sketches are built in each task first, so a person or genre linked to a large share of the films costs a sketch a task.
    """
    films = catalog.film.select("id", "modified")
    parts = [changed_since(films, mark).select(F.lit("film").alias("kind"), "id", "modified", F.col("id").alias("film"))]
    for kind, links, targets, fk in (("person", catalog.person_film, catalog.person, "person_id"), ("genre", catalog.genre_film, catalog.genre, "genre_id")):
        edited = changed_since(targets, mark).select("id", "modified")
        reached = links.select(F.col(fk).alias("id"), F.col("film_work_id").alias("film")).join(edited, "id")
        parts.append(reached.join(films.select(F.col("id").alias("film")), "film", "left_semi").select(F.lit(kind).alias("kind"), "id", "modified", "film"))
    return reduce(DataFrame.unionByName, parts).groupBy("kind", "id", "modified").agg(F.hll_sketch_agg("film", LOG_SIZE).alias("films"))


def joint_reach(sketches: DataFrame) -> DataFrame:
    """One row ``edits, films``: how many edits there are and about how many films they touch together."""
    return sketches.agg(F.count("*").alias("edits"), F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("films")), F.lit(0)).cast("bigint").alias("films"))


def reach_by_day(sketches: DataFrame) -> DataFrame:
    """``day, edits, films``: about how many films a run would rebuild if it took all edits up to the end of a day.

    ``edits`` counts those of the day alone. Days are merged first, so that only one sketch of each meets the others.
    """
    days = sketches.groupBy(F.to_date("modified").alias("day")).agg(F.count("*").alias("edits"), F.hll_union_agg("films").alias("films"))
    so_far = F.hll_union_agg("films").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.select("day", "edits", F.hll_sketch_estimate(so_far).alias("films"))
