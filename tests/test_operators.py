"""Edge cases of the generic operators on small frames built here, with odd values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pedalwork.functions.geo import great_circle_km
from pedalwork.functions.text import normalize_user_type, text_kind, text_to_bigint, text_to_double
from pedalwork.functions.time import date_prefix_year, parse_wall_clock, year_with_us_fallback
from pedalwork.operators.aggregate import preview, summarize
from pedalwork.operators.mapping import FieldRule, apply_mapping, map_or_set_aside, mark_failures
from pedalwork.operators.schema import describe_schema, drop_null_fields, resolve_choice


def test_text_typing(spark):
    values = ["12", " 12 ", "12.5", "NULL", "\\N", "612.0", "-3", "+7", "1e3", "NaN", "", None,
              "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(text_to_bigint("v").alias("b"), text_to_double("v").alias("d"), text_kind("v").alias("k")).collect()
    assert [r.b for r in rows] == [12, 12, None, None, None, None, -3, 7, None, None, None, None, None]
    assert [r.d for r in rows][:3] == [12.0, 12.0, 12.5]
    assert rows[8].d == 1000.0 and rows[9].d is None
    assert [r.k for r in rows] == ["long", "long", "double", "string", "string", "double", "long", "long",
                                   "double", "string", "string", None, "double"]


def test_time_rules(spark):
    cases = [
        ("2019-12-31 23:30:00-05:00", 2019, 2019),
        ("2019-01-01 00:00:00.1230", 2019, 2019),
        ("1/2/2015 0:01", None, 2015),
        ("12/31/2019 23:59:59", None, 2019),
        ("2017", 2017, 2017),
        ("2019-12-31 25:00:00", 2019, 2019),
        ("2019-02-30", None, None),
        ("N/A", None, None),
        ("2019-03-04T05:06:07", 2019, 2019),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(date_prefix_year("t").alias("a"), year_with_us_fallback("t").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(c[1], c[2]) for c in cases]
    ts = df.select(parse_wall_clock("t").alias("ts")).collect()
    assert ts[1].ts.microsecond == 123000 and ts[2].ts.hour == 0 and ts[2].ts.minute == 1
    assert ts[0].ts is None and ts[4].ts is None and ts[6].ts is None


def test_distance_laws(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (40.685, -73.99, 40.685, -73.99),
         (None, 0.0, 0.0, 1.0), (float("nan"), 0.0, 0.0, 1.0), (0.0, 179.5, 0.0, -179.5)],
        "a double, b double, c double, d double",
    )
    out = df.select(great_circle_km("a", "b", "c", "d").alias("x"), great_circle_km("c", "d", "a", "b").alias("y")).collect()
    assert out[0].x == pytest.approx(111.194927, abs=1e-6)
    assert out[1].x == pytest.approx(20015.086796, abs=1e-6)
    assert out[2].x == 0.0
    assert out[3].x is None and out[4].x is None
    assert out[5].x == pytest.approx(111.194927, abs=1e-6)
    assert all((r.x is None and r.y is None) or math.isclose(r.x, r.y, abs_tol=1e-9) for r in out)


def test_user_type_normalisation(spark):
    df = spark.createDataFrame([(" Customer ",), ("subscriber",), ("Dependent",), (None,)], "u string")
    assert [r[0] for r in df.select(normalize_user_type("u")).collect()] == ["Customer", "Subscriber", "Unknown", "Unknown"]


def test_apply_mapping_rules(spark):
    df = spark.createDataFrame([("12", "x", "extra"), (" 12 ", "y", "e"), ("12.5", None, "e"), ("NULL", "z", "e")],
                               "`birth year` string, name string, ignored string")
    rules = [FieldRule("birth year", "bigint", "birth_year", "bigint"),
             FieldRule("name", "string", "name", "string"),
             FieldRule("missing", "double", "missing", "double"),
             FieldRule("birth year", "long", "as_double", "double")]
    out = apply_mapping(df, rules)
    assert out.columns == ["birth_year", "name", "missing", "as_double"]
    assert out.schema["missing"].dataType.simpleString() == "double"
    assert [r.birth_year for r in out.collect()] == [12, 12, None, None]
    assert [r.as_double for r in out.collect()] == [12.0, 12.0, None, None]
    with pytest.raises(ValueError):
        apply_mapping(df, rules + [FieldRule("name", "string", "name", "string")])
    failed = mark_failures(df, rules[:2]).select("failed_column", "failed_value", "n_failed").collect()
    assert [tuple(r) for r in failed] == [(None, None, 0), (None, None, 0), ("birth year", "12.5", 1), ("birth year", "NULL", 1)]


def test_mapping_accepts_underscored_columns(spark):
    df = spark.createDataFrame([("5",)], "start_station_id string")
    out = apply_mapping(df, [FieldRule("start station id", "bigint", "start_station_id", "bigint")])
    assert out.first()[0] == 5


def test_drop_null_fields_rules(spark):
    df = spark.createDataFrame([(None, "", 0.0, None), (None, "", float("nan"), 1)], "a string, b string, c double, d long")
    out = drop_null_fields(df)
    assert out.columns == ["b", "c", "d"] and out.count() == 2
    empty = spark.createDataFrame([], "a string, b long")
    assert drop_null_fields(empty).columns == ["a", "b"]
    with pytest.raises(ValueError):
        drop_null_fields(spark.createDataFrame([(None,)], "a string"))
    nested = spark.createDataFrame([((1, None),)], "s struct<x:long,y:string>")
    assert drop_null_fields(nested).schema["s"].dataType.simpleString() == "struct<x:bigint>"


def test_resolve_choice_on_variants(spark):
    df = spark.createDataFrame([('1',), ('1.5',), ('"abc"',), ('null',), (None,)], "j string")
    df = df.select(F.try_parse_json("j").alias("v"))
    out = resolve_choice(df)
    assert out.schema["v"].dataType.simpleString() == "struct<double:double,string:string>"
    rows = [r.v for r in out.collect()]
    assert (rows[0].double, rows[0].string) == (1.0, None)
    assert (rows[1].double, rows[1].string) == (1.5, None)
    assert (rows[2].double, rows[2].string) == (None, "abc")
    assert rows[4] is None


def test_summarize_and_preview(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", None, None), (None, 3, 4.0), ("b", None, None)],
                               "k string, m long, n double")
    got = {r.k: r for r in summarize(df, ["k"], ["m", "n"]).collect()}
    assert list(summarize(df, ["k"], ["m", "n"]).columns) == ["k", "min_m", "avg_m", "max_m", "min_n", "avg_n", "max_n"]
    assert (got["a"].min_m, got["a"].avg_m, got["a"].max_m) == (1, 1.0, 1)
    assert got["b"].avg_m is None and got[None].max_n == 4.0
    first = preview(df, 2, ["k", "m"]).collect()
    assert [(r.position, r.k, r.m) for r in first] == [(1, None, 3), (2, "a", None)]
    assert [tuple(r) for r in describe_schema(df).collect()] == [(1, "k", "string"), (2, "m", "bigint"), (3, "n", "double")]


def test_rows_are_mapped_or_set_aside_as_marked(spark):
    rules = [
        FieldRule("a b", "double", "a", "bigint"),
        FieldRule("c", "string", "c", "bigint"),
        FieldRule("d", "bigint", "d", "string"),
        FieldRule("gone", "bigint", "gone", "bigint"),
    ]
    values = [("1", "2", "3"), ("5.5", "2", "3"), ("1", "x", "y"), (None, None, None), (" 7 ", "99999999999999999999", "3")]
    df = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], "id int, a_b string, c string, d string")
    both = map_or_set_aside(df, rules, keep=("id",))
    marked = mark_failures(df, rules)
    assert sorted(both.filter("set_aside IS NOT NULL").select("set_aside.*").collect()) == sorted(
        marked.filter("n_failed > 0").collect()
    )
    good = both.filter("set_aside IS NULL").drop("set_aside", "id")
    assert sorted(map(str, good.collect())) == sorted(map(str, apply_mapping(marked.filter("n_failed = 0"), rules).collect()))
    assert [r.id for r in both.filter("set_aside IS NULL").orderBy("id").collect()] == [0, 3]
