"""Find names that are spelt nearly alike, without comparing every two of them in full.

A name becomes the set of its three-letter runs. Two sets that have enough in common share one of their rarest runs, and the
smaller set has it among still fewer of its own, so names meet by these runs alone. What travels to a meeting is small, however
long the name: its number, its size and a bitmap of its runs. Two bitmaps differ in no more bits than the sets do in runs, which
rules out nearly all pairs that are not similar; the rest are compared in full.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.session import materialize

# The runs are made in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITMAP_WORDS = 4  # of 64 bits each
BITS = [f"bits{k}" for k in range(BITMAP_WORDS)]
CELL = 20_000  # names that share a run, for each cell


def letter_runs(name: str) -> list[str]:
    """Every run of three code points of a name's words, each with two spaces before and one after it.

    Accents and case are dropped first: the name is decomposed, without its nonspacing marks, and case-folded.
    """
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").casefold()
    padded = (f"  {word} " for word in plain.split())
    return sorted({word[i : i + 3] for word in padded for i in range(len(word) - 2)})


@F.pandas_udf(T.ArrayType(T.LongType()))
def runs_of(names: pd.Series) -> pd.Series:
    """The letter runs of each name, each as one number made of its three code points."""
    return names.map(lambda name: [ord(a) << 42 | ord(b) << 21 | ord(c) for a, b, c in letter_runs(name)])


def bitmap(run: Column) -> list[Column]:
    """Aggregates that set one of ``64 * BITMAP_WORDS`` bits for each run of a group."""
    place = F.pmod(F.xxhash64(run), F.lit(64 * BITMAP_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(64)).cast("int"))
    return [F.bit_or(F.when(F.floor(place / 64) == k, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"bits{k}") for k in range(BITMAP_WORDS)]


def similar_names(names: DataFrame, least: float = 0.6) -> DataFrame:
    """``name, other_name, similarity``: every pair of different names that share at least ``least`` of their runs.

    ``similarity`` is the number of runs both have over the number that at least one has; the first name precedes the
    other in code point order. ``names`` has a column ``name``; nulls, repeats and names without runs give no pairs.
    """
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    distinct = names.select("name").where("name is not null").distinct()
    runs = materialize(distinct.select(F.monotonically_increasing_id().alias("id"), "name", runs_of("name").alias("runs")))
    each = runs.select("id", F.explode("runs").alias("run"))
    # Sizes of tables with arrays are guessed far too low, so joins are told not to send a side to every task.
    counted = each.join(each.groupBy("run").agg(F.count("*").alias("names")).hint("merge"), "run")
    # The rarest runs first; equally common ones in one fixed order.
    ordered = counted.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("names", "run"))).alias("rarest"), *bitmap(F.col("run")))
    ordered = materialize(ordered.withColumn("size", F.size("rarest")))
    together = least / (1 + least)  # similar sets have this share of their summed sizes in common
    # A run that very many names have is dealt out in cells: each larger set goes to one of them, the smaller sets to all.
    cells = F.floor(F.col("run.names") / CELL)
    meeting = lambda share: ordered.select("id", "size", *BITS, F.explode(F.slice("rarest", 1, F.col("size") - F.ceil(F.col("size") * share - 1e-9).cast("int") + 1)).alias("run"))
    larger = meeting(least).select("id", "size", *BITS, F.col("run.run").alias("run"), F.pmod(F.col("id"), cells + 1).alias("cell"))
    smaller = meeting(2 * together).select("id", "size", *BITS, F.col("run.run").alias("run"), F.explode(F.sequence(F.lit(0).cast("bigint"), cells)).alias("cell"))
    smaller = smaller.toDF("other_id", "other_size", *(f"other_{b}" for b in BITS), "run", "cell")
    # A given number of partitions, as few bytes make many meetings.
    parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    larger, smaller = (side.repartition(parts, "run", "cell") for side in (larger, smaller))
    differing = reduce(Column.__add__, [F.bit_count(F.col(b).bitwiseXOR(F.col(f"other_{b}"))) for b in BITS])
    sizes = F.col("size") + F.col("other_size")
    met = larger.join(smaller.hint("merge"), ["run", "cell"]).where(
        (differing <= sizes * (1 - 2 * together) + 1e-9)
        & ((F.col("size") > F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("id") > F.col("other_id"))))
    )
    pairs = met.select("id", "other_id").distinct()
    of = lambda prefix: runs.select(F.col("id").alias(f"{prefix}id"), F.col("name").alias(f"{prefix}name"), F.col("runs").alias(f"{prefix}runs"))
    compared = pairs.join(of("").hint("merge"), "id").join(of("other_").hint("merge"), "other_id")
    both = F.size(F.array_intersect("runs", "other_runs"))
    similarity = both / (F.size("runs") + F.size("other_runs") - both)
    in_order = [F.least("name", "other_name").alias("name"), F.greatest("name", "other_name").alias("other_name")]
    return compared.select(*in_order, similarity.alias("similarity")).where(F.col("similarity") >= least)
