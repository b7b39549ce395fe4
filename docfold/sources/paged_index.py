"""Read every document id of a live search index through its paged search interface.

The index is cut into slices (as sliced scrolls or point-in-time searches
do); each Spark task owns one slice and pages through it with a
search-after position until the slice is exhausted, holding one page at a
time. The ids never pass through the driver, and a retried task rereads only
its own slice.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# The paging loop runs in Python workers, which need not have this package
# installed: ship this module's code with each task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# fetch(slice_id, slices, after) -> (ids of the next page, position to pass next, or None when done)
PageFetcher = Callable[[int, int, object], tuple[list[str], object]]


def read_index_ids(spark: SparkSession, fetch: PageFetcher, slices: int) -> DataFrame:
    """``slice, id``: every id the service returns, one Spark task per slice."""
    if slices <= 0:
        raise ValueError("slices must be positive")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for slice_id in frame["id"]:
                after = None
                while True:
                    ids, after = fetch(int(slice_id), slices, after)
                    if ids:
                        yield pd.DataFrame({"slice": int(slice_id), "id": list(ids)})
                    if not ids or after is None:
                        break

    return spark.range(slices, numPartitions=slices).mapInPandas(run, "slice long, id string")
