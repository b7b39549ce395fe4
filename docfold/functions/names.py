"""Person names as film documents and the person lookup index show them."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts (29 of them): the set
# that document names are trimmed of, so tabs, newlines, no-break, em and
# ideographic spaces go too. Plain SQL trim only removes the ASCII space.
UNICODE_WHITESPACE = "".join(
    ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace()
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip Unicode white space at both ends; inner spaces stay."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def full_name(first: Column | str, last: Column | str, separator: str = " ") -> Column:
    """First name, a separator, last name; null when either part is null. Not trimmed."""
    return F.concat(_col(first), F.lit(separator), _col(last))


def person_label(first: Column | str, last: Column | str, separator: str = "") -> Column:
    """Last name then first name, null parts skipped, never null, nothing trimmed."""
    return F.concat_ws(separator, _col(last), _col(first))
