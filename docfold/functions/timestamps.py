"""Timestamps as document text, mark literals, and saved checkpoint text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def timestamp_text(c: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.ffffff' only when the microseconds are not zero.

    Casting a timestamp to text drops trailing fraction zeros ('.25'); the
    fraction is padded back to six digits. Null stays null.
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(
        F.instr(text, ".") > 0,
        F.concat(
            F.substring_index(text, ".", 1),
            F.lit("."),
            F.rpad(F.substring_index(text, ".", -1), 6, "0"),
        ),
    ).otherwise(text)


# Saved checkpoint text: date, a space or 'T', time with an optional fraction of
# one to six digits, then an optional '+HH:MM' or '-HH:MM' offset.
CHECKPOINT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
    r"(?:([+-])(\d{2}):(\d{2}))?$"
)


def checkpoint_instant(c: Column | str) -> Column:
    """The instant a checkpoint text denotes, as UTC wall time (``timestamp_ntz``).

    With an offset the local time is moved to UTC ('10:00:00+03:00' gives
    07:00:00); without one it is taken as UTC. Unreadable text gives null.
    """
    text = F.col(c) if isinstance(c, str) else c
    local = F.concat(
        F.regexp_extract(text, CHECKPOINT_PATTERN, 1),
        F.lit(" "),
        F.regexp_extract(text, CHECKPOINT_PATTERN, 2),
    ).try_cast("timestamp_ntz")
    sign = F.regexp_extract(text, CHECKPOINT_PATTERN, 3)
    offset_minutes = F.regexp_extract(text, CHECKPOINT_PATTERN, 4).try_cast("int") * 60 + F.regexp_extract(
        text, CHECKPOINT_PATTERN, 5
    ).try_cast("int")
    shifted = F.when(sign == "+", local - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)).when(
        sign == "-", local + F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes)
    ).otherwise(local)
    return F.when(text.rlike(CHECKPOINT_PATTERN), shifted)
