"""Cell parsing, label normalisation and calendar keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarterline.functions.cells import is_bad_cell, parse_number
from quarterline.functions.labels import area_label, loose_label, norm_label
from quarterline.functions.periods import (format_quarter_id, month_number, parse_quarter_id,
                                           quarter_id, quarter_id_to_period, utc_day)

CELLS = [
    ("12.5", 12.5, False), (" 7 ", 7.0, False), (" 3.25 ", 3.25, False),
    ("-0.4", -0.4, False), ("+2", 2.0, False), (".", None, False), ("..", None, False),
    ("...", None, False), ("-", None, False), ("", None, False), (None, None, False),
    ("  ..  ", None, False), ("n/a", None, True), ("NA", None, True), ("12,4", None, True),
    ("x", None, True), ("NaN", None, True), ("1e5", None, True), ("inf", None, True),
]


def test_parse_number_and_bad_cells(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CELLS], "cell string")
    got = df.select("cell", parse_number("cell").alias("v"), is_bad_cell("cell").alias("bad")).collect()
    expected = {c: (v, bad) for c, v, bad in CELLS}
    assert len(got) == len(CELLS)
    for r in got:
        assert (r["v"], r["bad"]) == expected[r["cell"]], r["cell"]


@pytest.mark.parametrize("raw,norm,area,loose", [
    ("....Metro  Region", "....metro region", "metro region", "metro region"),
    ("  Entire Country ", "entire country", "entire country", "entire country"),
    ("01.1 - Food", "01.1 - food", "01.1 - food", "food"),
    ("..0 - ALL ITEMS", "..0 - all items", "0 - all items", "all items"),
    ("Grain", "grain", "grain", "grain"),
    ("Entire\u00a0Country\u00a0", "entire country", "entire country", "entire country"),
])
def test_labels(spark, raw, norm, area, loose):
    r = spark.createDataFrame([(raw,)], "l string").select(
        norm_label("l").alias("n"), area_label("l").alias("a"), loose_label("l").alias("o")).first()
    assert (r["n"], r["a"], r["o"]) == (norm, area, loose)


def test_month_names_are_exact(spark):
    df = spark.createDataFrame([("January",), ("january",), (" April",), ("Annual",), ("December",)],
                               "m string")
    got = dict(df.select("m", month_number("m").alias("n")).collect())
    assert got == {"January": 1, "january": None, " April": None, "Annual": None, "December": 12}


def test_quarter_ids_round_trip(spark):
    periods = [parse_quarter_id(q) for q in ("1994Q1", "2005Q2", "2025Q4")]
    df = spark.createDataFrame([(p,) for p in periods], "p int")
    out = df.select("p", quarter_id("p").alias("q"),
                    quarter_id_to_period(quarter_id("p")).alias("back")).collect()
    assert [(r["q"], r["back"]) for r in out] == [(format_quarter_id(p), p) for p in periods]
    assert format_quarter_id(parse_quarter_id("2005Q2")) == "2005Q2"
    empty = spark.createDataFrame([(None,)], "p int").select(quarter_id("p").alias("q")).first()
    assert empty["q"] is None


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2026, 5, 28, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Manila")
        assert df.select(utc_day("t").alias("d")).first()["d"] == dt.date(2026, 5, 28)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert df.select(F.lit(1)).count() == 1
