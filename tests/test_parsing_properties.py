"""Spark's parsers agree with a plain-Python statement of the same rules on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from requestflow.functions.parsing import parse_coordinate, parse_key, parse_timestamp

WS = " \t\n\r\f\v"


def model_key(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t):
        return None
    value = int(t.split(".")[0])
    return value if -(2**63) <= value < 2**63 else None


def model_coordinate(text):
    if text is None:
        return None
    t = text.strip(WS)
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def model_timestamp(text):
    if text is None:
        return None
    t = text.strip(WS)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?Z?", t)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    micros = int((m.group(7) or ".0")[1:].ljust(6, "0"))
    try:
        return dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None


numbers = st.text(alphabet="0123456789+-. \tZe,", max_size=12)
keys = st.one_of(numbers, st.integers(min_value=-(2**64), max_value=2**64).map(str),
                 st.integers(min_value=0, max_value=10**6).map(lambda i: f"{i}.{'0' * (i % 3)}"))
stamps = st.one_of(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31)).map(
        lambda d: d.isoformat(sep="T" if d.second % 2 else " ", timespec="microseconds" if d.microsecond % 3 else "seconds")
    ),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?Z?\Z"),
    st.text(alphabet="0123456789-:T Z.", max_size=26),
)


def spark_values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), keys), min_size=1, max_size=40))
def test_keys_match_model(spark, values):
    assert spark_values(spark, values, parse_key) == [model_key(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), numbers, st.floats(allow_nan=False, allow_infinity=False).map(repr)),
                min_size=1, max_size=40))
def test_coordinates_match_model(spark, values):
    assert spark_values(spark, values, parse_coordinate) == [model_coordinate(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), stamps), min_size=1, max_size=40))
def test_timestamps_match_model(spark, values):
    assert spark_values(spark, values, parse_timestamp) == [model_timestamp(v) for v in values]
