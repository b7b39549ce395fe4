"""Checkpoint text to instant, against a plain Python reading of the same grammar."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docfold.functions.timestamps import checkpoint_instant

GRAMMAR = re.compile(r"(\d{4}-\d{2}-\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(?:([+-])(\d{2}):(\d{2}))?")


def python_instant(text):
    if text is None:
        return None
    m = GRAMMAR.fullmatch(text)
    if not m:
        return None
    date, hh, mm, ss, frac, sign, oh, om = m.groups()
    try:
        local = dt.datetime.fromisoformat(f"{date} {hh}:{mm}:{ss}")
    except ValueError:
        return None
    if frac:
        local += dt.timedelta(microseconds=int(frac[1:].ljust(6, "0")))
    if sign:
        offset = dt.timedelta(hours=int(oh), minutes=int(om))
        local = local - offset if sign == "+" else local + offset
    return local


digits = lambda n: st.text("0123456789", min_size=n, max_size=n)


@st.composite
def texts(draw):
    kind = draw(st.integers(0, 3))
    if kind == 0:
        return draw(st.none() | st.text(max_size=12))
    year = draw(st.integers(1990, 2030))
    month, day = draw(st.integers(0, 13)), draw(st.integers(0, 32))
    hour, minute, second = draw(st.integers(0, 25)), draw(st.integers(0, 60)), draw(st.integers(0, 60))
    text = f"{year:04d}-{month:02d}-{day:02d}{draw(st.sampled_from([' ', 'T', '_']))}{hour:02d}:{minute:02d}:{second:02d}"
    if draw(st.booleans()):
        text += "." + draw(digits(draw(st.integers(1, 7))))
    if draw(st.booleans()):
        text += draw(st.sampled_from(["+", "-"])) + f"{draw(st.integers(0, 14)):02d}:{draw(st.sampled_from([0, 30, 45])):02d}"
    return text


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts(), min_size=20, max_size=60))
def test_matches_python_reading(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(checkpoint_instant("t")).collect()]
    assert got == [python_instant(v) for v in values]
