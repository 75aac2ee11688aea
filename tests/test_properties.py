"""Properties: typing agrees with a plain Python statement of the rules on generated text,
distance is symmetric, and repartitioning the input changes no result."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pedalwork.functions.geo import great_circle_km
from pedalwork.functions.text import text_to_bigint, text_to_double
from pedalwork.plans import trips

_LONG = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")

texts = st.text(alphabet=" +-.0123456789eExdDfFNaIny\t", max_size=12)


def _py_bigint(t):
    if t is None:
        return None
    s = t.strip(" ")
    if not _LONG.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def _py_double(t):
    if t is None:
        return None
    s = t.strip(" ")
    return float(s) if _DOUBLE.fullmatch(s) else None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=300))
def test_text_typing_matches_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(text_to_bigint("v").alias("b"), text_to_double("v").alias("d")).collect()
    for v, r in zip(values, got):
        assert r.b == _py_bigint(v)
        want = _py_double(v)
        if want is None or math.isinf(want):
            assert r.d is None or math.isinf(r.d)
        else:
            assert math.isclose(r.d, want, rel_tol=1e-15)


coords = st.floats(min_value=-89.9, max_value=89.9, allow_nan=False)
lons = st.floats(min_value=-179.9, max_value=179.9, allow_nan=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(coords, lons, coords, lons), min_size=1, max_size=50))
def test_distance_symmetric_and_bounded(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(great_circle_km("a", "b", "c", "d").alias("x"), great_circle_km("c", "d", "a", "b").alias("y")).collect()
    for r in out:
        assert math.isclose(r.x, r.y, rel_tol=1e-12, abs_tol=1e-9)
        assert 0.0 <= r.x <= math.pi * 6371.0 + 1e-6


def test_repartitioning_changes_no_statistics(spark, mid_dir):
    curated = trips.read_curated(spark, f"{mid_dir}/trip_curated.parquet")
    base = sorted(map(tuple, trips.station_year_statistics(curated).collect()), key=str)
    spread = sorted(map(tuple, trips.station_year_statistics(curated.repartition(7)).collect()), key=str)
    assert len(base) == len(spread)
    for a, b in zip(base, spread):
        assert a[:3] == b[:3] and a[4] == b[4]
        for x, y in zip(a[3:], b[3:]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12)
