"""Streams whose keyed state has timers: how they are started, and times as plain numbers.

State holds times as microseconds since 1970 on the wall clock, which need no time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docfold.functions.timestamps import ntz

EPOCH = dt.datetime(1970, 1, 1)
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def micros(at: Column) -> Column:
    """A wall-clock time as a number, taken from its fields: a difference of times would depend on the session's zone."""
    days = F.datediff(at.cast("date"), F.lit(EPOCH.date())).cast("bigint")
    seconds = (days * 24 + F.hour(at)) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("bigint")


def from_micros(n: str) -> Column:
    """The wall-clock time of a column of such numbers."""
    return F.timestamp_add("MICROSECOND", F.col(n), ntz(EPOCH))


def span(period: dt.timedelta) -> int:
    """A period in microseconds."""
    return period // dt.timedelta(microseconds=1)


def start_stateful(stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream with timers. These need the RocksDB state store, which the session gets for this start only."""
    conf = stream.sparkSession.conf
    before = conf.get(PROVIDER, None)
    conf.set(PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(PROVIDER) if before is None else conf.set(PROVIDER, before)
