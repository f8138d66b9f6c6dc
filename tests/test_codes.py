"""Rule encoders on edge values, in lenient and strict mode."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from incident_analytics.functions import codes


def _apply(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    rows = df.select("i", expr_fn(F.col("x")).alias("y")).orderBy("i").collect()
    return [r["y"] for r in rows]


CASES = [
    (codes.day_part, ["00:00:00", "05:59:59", "06:00:00", "11:59:59", "12:00:00", "17:11:00",
                      "18:00:00", "23:59:59", "24:00:00", "-1:00:00", "+5:00:00", "7:05:00",
                      " 7:05", "", "1", None],
     [0, 0, 1, 1, 2, 2, 2, 2, -1, -1, 0, -1, -1, -1, -1, -1]),
    (codes.vehicle_code, ["02 - Automobile", "29 - Unknown", "30 - Other", "MD", "2 - Car", "2",
                          "", "00", None],
     [2, 29, -1, -1, -1, -1, -1, 0, -1]),
    (codes.model_year, ["1940", "2017", "1939", "2018", "3503", "0", "", " 2008", "19X5",
                        "199 ", "20011", "2e03", None],
     [1940, 2017, 2001, 2001, 2001, 2001, 2001, 2001, 2001, 2001, 2001, 2001, 2001]),
    (codes.out_of_state, ["MD", "VA", "md", "No", None], [0, 1, 1, 1, 1]),
    (codes.race_code, ["WHITE", "ASIAN", "BLACK", "OTHER", "No", "NATIVE AMERICAN", "HISPANIC",
                       "white", "", None],
     [0, 1, 2, 3, 4, 5, 6, -1, -1, -1]),
    (codes.gender_code, ["M", "F", "U", "f", "", None], [0, 1, -1, -1, -1, -1]),
    (codes.violation_code, ["Citation", "Warning", "citation", "Other", "Safety Order", None],
     [0, 1, -1, -1, -1, -1]),
    (codes.yes_no, ["Yes", "No", "YES", "Yes ", "N", "", None], [1, 0, -1, -1, -1, -1, -1]),
    (codes.injury_label, ["Yes", "No", "", "YES", None], [1.0, 0.0, 0.0, 0.0, 0.0]),
    (codes.gender_label, ["F", "M", "U", "f", None], [1.0, 0.0, 0.0, 0.0, 0.0]),
]


@pytest.mark.parametrize("fn,values,expected", CASES, ids=[c[0].__name__ for c in CASES])
def test_encoder_edge_values(spark, fn, values, expected):
    assert _apply(spark, values, fn) == expected


def test_gender_name(spark):
    assert _apply(spark, [1.0, 0.0, -1.0, None], codes.gender_name, "double") == \
        ["Female", "Male", "Male", "Male"]


def test_evening_code_argument(spark):
    assert _apply(spark, ["19:00:00", "13:00:00"],
                  lambda c: codes.day_part(c, evening_code=3)) == [3, 2]


def test_well_formed_state(spark):
    assert _apply(spark, ["MD", " ", "MD ", "X", None], codes.well_formed_state) == \
        [True, False, False, False, None]


@pytest.mark.parametrize("fn,value", [
    (codes.day_part, "7:05:00"),
    (codes.day_part, ""),
    (codes.vehicle_code, "2 - Car"),
    (codes.vehicle_code, "2"),
    (codes.model_year, "19X5"),
])
def test_strict_mode_raises_where_the_rule_cannot_read(spark, fn, value):
    df = spark.createDataFrame([(value,)], "x string")
    with pytest.raises(PySparkException):
        df.select(fn(F.col("x"), strict=True)).collect()


@pytest.mark.parametrize("fn,value,expected", [
    (codes.day_part, "24:00:00", -1),
    (codes.vehicle_code, "MD", -1),
    (codes.vehicle_code, "", -1),
    (codes.model_year, "3503", 2001),
    (codes.model_year, "", 2001),
])
def test_strict_mode_keeps_readable_values(spark, fn, value, expected):
    df = spark.createDataFrame([(value,)], "x string")
    assert df.select(fn(F.col("x"), strict=True)).first()[0] == expected


def _hour(text):
    head = text[:2]
    if len(head) == 2 and (head[0].isascii() and (head[0].isdigit() or head[0] in "+-")) \
            and head[1].isascii() and head[1].isdigit():
        return int(head)
    return None


def day_part_rule(text):
    h = _hour(text) if text is not None else None
    if h is None:
        return -1
    return 0 if 0 <= h <= 5 else 1 if 6 <= h <= 11 else 2 if 12 <= h <= 23 else -1


def vehicle_rule(text):
    if text is None or len(text) < 2:
        return -1
    a, b = text[0], text[1]
    return int(text[:2]) if a in "012" and b.isascii() and b.isdigit() else -1


def year_rule(text):
    if text is not None and len(text) == 4 and all(c in "0123456789" for c in text):
        return int(text) if 1940 <= int(text) <= 2017 else 2001
    return 2001


_DIRT = st.one_of(st.none(), st.text(alphabet="0123456789+- :X٣\t", max_size=8),
                  st.sampled_from(["1940", "2017", "2018", " 2008", "19X5", "+200", "-1:00",
                                   "24:00:00", "07:05:00", "29 - Bus", "30 - Car"]))


@settings(max_examples=30, deadline=None)
@given(st.lists(_DIRT, min_size=1, max_size=25))
def test_parsing_encoders_match_their_rules(spark, values):
    got_day = _apply(spark, values, codes.day_part)
    got_vehicle = _apply(spark, values, codes.vehicle_code)
    got_year = _apply(spark, values, codes.model_year)
    assert got_day == [day_part_rule(v) for v in values]
    assert got_vehicle == [vehicle_rule(v) for v in values]
    assert got_year == [year_rule(v) for v in values]
