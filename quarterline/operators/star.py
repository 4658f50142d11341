"""The indicator catalogue and the quarterly star schema.

Tables, all keyed by ``area`` in addition to the reference layout:

- ``dim_quarter``: calendar of the publication window.
- ``dim_indicator``: the fourteen indicators with their source dataset and cube.
- ``fact_indicator_quarter``: dense fact, one row per area, window quarter and
  indicator, missing values kept as rows with status ``missing``.
- ``analysis_quarterly``: one row per area and window quarter: calendar,
  indicators in catalogue order, previous-quarter lags of the model inputs
  (taken on the full span) and the zero no-change forecast.

The indicator frame is assembled with a single shuffle on ``area``: the
observations of a quarter are merged into one row, missing quarters are
filled in and the window derivations run, all on the same partitioning. An
area has at most one observation per indicator and quarter, so the calendar
bounds its size, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions.labels import area_label
from quarterline.functions.periods import (period_quarter, period_year, quarter_end,
                                           quarter_id, quarter_start, round_month_name)
from quarterline.operators import derive
from quarterline.session import deal

# The indicator catalogue, in catalogue order:
# (code, label, unit, source dataset, native frequency, aggregation method, model input).
CATALOGUE = (
    ("underemployment_change_qoq", "Underemployment rate, quarter-on-quarter change", "pp",
     "lfs_underemployment", "derived", "computed", False),
    ("underemployment_rate", "Underemployment rate", "percent",
     "lfs_underemployment", "quarterly", "round_month", False),
    ("unemployment_rate", "Unemployment rate", "percent",
     "lfs_underemployment", "quarterly", "round_month", False),
    ("employment_rate", "Employment rate", "percent",
     "lfs_underemployment", "quarterly", "round_month", False),
    ("lfpr", "Labor force participation rate", "percent",
     "lfs_underemployment", "quarterly", "round_month", False),
    ("underemployment_change_yoy", "Underemployment rate, year-on-year change", "pp",
     "lfs_underemployment", "derived", "computed", False),
    ("gdp_growth_yoy", "GDP growth, year-on-year", "percent",
     "qna_gdp_growth", "quarterly", "as_published", True),
    ("gdp_growth_yoy_accel", "GDP growth acceleration, quarter-on-quarter", "pp",
     "qna_gdp_growth", "derived", "computed", True),
    ("gdp_level", "GDP at constant 2018 prices", "million_php_const2018",
     "qna_gdp_levels", "quarterly", "as_published", False),
    ("gdp_growth_qoq", "GDP growth, quarter-on-quarter (NOT seasonally adjusted)", "percent",
     "qna_gdp_levels", "derived", "computed", False),
    ("cpi_index", "Consumer price index", "index_2018=100",
     "cpi_index_2018_2025", "monthly", "quarter_mean", False),
    ("inflation_yoy", "Inflation, year-on-year", "percent",
     "cpi_index_2018_2025", "derived", "computed", True),
    ("inflation_yoy_accel", "Inflation acceleration, quarter-on-quarter", "pp",
     "cpi_index_2018_2025", "derived", "computed", True),
    ("growth_employment_gap", "Growth-employment gap", "pp",
     "qna_gdp_growth", "derived", "computed", False),
)
CODES = tuple(row[0] for row in CATALOGUE)
# Indicators read from a publication; the others are derived.
OBSERVED = ("underemployment_rate", "unemployment_rate", "employment_rate", "lfpr",
            "gdp_growth_yoy", "gdp_level")
MODEL_INPUTS = tuple(row[0] for row in CATALOGUE if row[6])
LAG_COLUMNS = tuple(f"{c}_lag1" for c in MODEL_INPUTS)
# Leading NULLs each indicator has in a complete series: one for a one-quarter
# change, four for a year-on-year change; zero otherwise.
EXPECTED_LEADING_NULLS = {"underemployment_change_qoq": 1, "underemployment_change_yoy": 4,
                          "growth_employment_gap": 4}
# Base observed series feeding the frame, by the column name they carry.
BASE_COLUMNS = ("underemployment_rate", "unemployment_rate", "employment_rate", "lfpr",
                "gdp_growth_yoy", "gdp_level", "cpi_index")
DATASET_TABLE = {"lfs_underemployment": "survey_extract", "qna_gdp_growth": "gdp_growth_wide",
                 "qna_gdp_levels": "gdp_level_wide", "cpi_index_2018_2025": "cpi_current_wide"}


def catalogue(spark: SparkSession) -> DataFrame:
    """The catalogue as a small DataFrame with its ordinal (fixed size: 14 rows)."""
    rows = [(i + 1, *row) for i, row in enumerate(CATALOGUE)]
    return spark.createDataFrame(
        rows, "ordinal int, indicator_code string, indicator_label string, unit string, "
              "source_dataset string, native_frequency string, aggregation_method string, "
              "is_model_input boolean")


def dim_indicator(spark: SparkSession, pull_log: DataFrame) -> DataFrame:
    """Indicator dimension sorted by code, with the cube id of its source dataset.

    The cube id is read from the pull records of the dataset (the name
    before ``_a<group>``); a dataset never pulled leaves it NULL.
    """
    cubes = (pull_log.select(F.regexp_extract("name", r"^(.*)_a[0-9]+$", 1).alias("source_dataset"),
                             "table_id")
             .groupBy("source_dataset").agg(F.min("table_id").alias("source_table_id")))
    return (catalogue(spark).join(F.broadcast(cubes), "source_dataset", "left")
            .select("indicator_code", "indicator_label", "unit", "source_dataset",
                    "source_table_id", "native_frequency", "aggregation_method",
                    "is_model_input")
            .orderBy("indicator_code"))


def dim_quarter(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Calendar of quarters ``lo .. hi``: id, year, number, first and last day, round month."""
    p = F.col("id").cast("int")
    return (spark.range(lo, hi + 1)
            .select(quarter_id(p).alias("quarter_id"), period_year(p).alias("year"),
                    period_quarter(p).alias("quarter_num"),
                    quarter_start(p).alias("quarter_start_date"),
                    quarter_end(p).alias("quarter_end_date"),
                    round_month_name(p).alias("lfs_round_month")))


def fill_quarters(observed: DataFrame, values, lo: int, hi: int) -> DataFrame:
    """One row per area and quarter of ``lo .. hi``; quarters without a row hold NULLs.

    ``observed`` is unique on ``(area, period)`` with periods inside the span.
    Each row also makes the empty quarters up to the area's next row, and the
    first one those before it, so the grid needs no join and no shuffle beyond
    the one on ``area``.
    """
    area = derive.series_window(["area"])
    spread = observed.select(
        "*", F.when(F.lag("period").over(area).isNull(), lo).otherwise(F.col("period")).alias("_from"),
        (F.lead("period", 1, hi + 1).over(area) - 1).alias("_to"))
    own = F.col("_quarter") == F.col("period")
    return (spread.select("area", "period", *values, F.explode(F.sequence("_from", "_to")).alias("_quarter"))
            .select("area", F.col("_quarter").alias("period"), *[F.when(own, F.col(v)).alias(v) for v in values]))


def indicator_frame(survey_both: DataFrame, gdp_growth: DataFrame, gdp_level: DataFrame,
                    cpi_headline: DataFrame, span_lo: int, span_hi: int, cells: int = 0) -> DataFrame:
    """The fourteen indicators per area on the dense full span.

    Inputs are unique on ``(area, period)``: ``survey_both`` carries the four
    rates, ``gdp_growth`` column ``g``, ``gdp_level`` column ``y`` and
    ``cpi_headline`` column ``c``. Areas are those with any input row, also
    one outside the span, whose values are left out. ``cells`` is about how
    many values the frame holds, which sizes the tasks.
    """
    inside = F.col("period").between(span_lo, span_hi)

    def observations(df, columns):
        return df.select("area", F.when(inside, F.col("period")).otherwise(span_lo).alias("period"),
                         *[(F.when(inside, F.col(columns[code])) if code in columns else F.lit(None))
                           .cast("double").alias(code) for code in BASE_COLUMNS])

    observed = (observations(survey_both, {c: c for c in BASE_COLUMNS[:4]})
                .unionByName(observations(gdp_growth, {"gdp_growth_yoy": "g"}))
                .unionByName(observations(gdp_level, {"gdp_level": "y"}))
                .unionByName(observations(cpi_headline, {"cpi_index": "c"})))
    merged = (deal(observed, cells, "area").groupBy("area", "period")
              .agg(*[F.max(c).alias(c) for c in BASE_COLUMNS]))
    base = fill_quarters(merged, BASE_COLUMNS, span_lo, span_hi)
    keys = ["area"]
    u, g = "underemployment_rate", "gdp_growth_yoy"
    infl = derive.pct_change("cpi_index", 4, keys)
    with_rates = base.select(
        "*",
        derive.period_diff(u, 1, keys).alias("underemployment_change_qoq"),
        derive.period_diff(u, 4, keys).alias("underemployment_change_yoy"),
        derive.period_diff(g, 1, keys).alias("gdp_growth_yoy_accel"),
        derive.pct_change("gdp_level", 1, keys).alias("gdp_growth_qoq"),
        infl.alias("inflation_yoy"))
    full = with_rates.select(
        "*",
        derive.period_diff("inflation_yoy", 1, keys).alias("inflation_yoy_accel"),
        (F.col(g) + F.col("underemployment_change_yoy")).alias("growth_employment_gap"))
    return full.select("area", "period", *CODES)


def with_lags(frame: DataFrame) -> DataFrame:
    """Add the previous-quarter value of each model input, on the full span."""
    return frame.select("*", *[derive.lag_exact(c, 1, ["area"]).alias(f"{c}_lag1")
                               for c in MODEL_INPUTS])


def lineage(current_tables: dict[str, DataFrame], latest: DataFrame) -> DataFrame:
    """``area, source_dataset, source_file``: first current file holding the area.

    Per area and dataset, the current file of the dataset's table with the
    lowest chunk number in the pull records, the smallest name on a tie.
    """
    chunks = latest.groupBy("output_file").agg(F.min("chunk").alias("chunk"))
    parts = []
    for dataset, table in DATASET_TABLE.items():
        rows = current_tables[table]
        parts.append(rows.select(area_label("geolocation").alias("area"),
                                 F.col("source_file").alias("output_file"))
                     .distinct().withColumn("source_dataset", F.lit(dataset)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.join(chunks, "output_file", "left")
            .groupBy("area", "source_dataset")
            .agg(F.min(F.struct(F.coalesce("chunk", F.lit(2 ** 31 - 1)), "output_file"))
                 .getField("output_file").alias("source_file")))


def attach_lineage(spark: SparkSession, area_datasets: DataFrame) -> DataFrame:
    """``area, indicator_code, source_file`` for every indicator of each dataset."""
    cat = catalogue(spark).select("indicator_code", "source_dataset")
    return (area_datasets.join(F.broadcast(cat), "source_dataset")
            .select("area", "indicator_code", "source_file"))


def build_fact(frame: DataFrame, lineage_df: DataFrame, lo: int, hi: int, cells: int = 0) -> DataFrame:
    """Dense fact of the window: value, status and dataset-level source file.

    Files meet the frame by area, before its quarters are unpivoted, so the long rows stay in the
    frame's tasks; ``cells`` is the frame's.
    """
    files = deal(lineage_df, cells, "area").groupBy("area").agg(F.struct(*[
        F.max(F.when(F.col("indicator_code") == c, F.col("source_file"))).alias(c) for c in CODES]).alias("_files"))
    long = derive.clip(frame, lo, hi).join(files, "area", "left").select("area", "period", F.inline(F.array(*[
        F.struct(F.lit(c).alias("indicator_code"), F.col(c).alias("value"), F.col("_files")[c].alias("source_file"))
        for c in CODES])))
    status = (F.when(F.col("value").isNull(), "missing")
              .when(F.col("indicator_code").isin(*OBSERVED), "observed")
              .otherwise("derived"))
    return long.select("area", quarter_id("period").alias("quarter_id"), "indicator_code",
                       "value", status.alias("value_status"), "source_file", "period")


def build_analysis(frame_with_lags: DataFrame, lo: int, hi: int) -> DataFrame:
    """Analysis table for the window from the full-span frame with lags."""
    p = F.col("period")
    return (derive.clip(frame_with_lags, lo, hi)
            .select("area", quarter_id(p).alias("quarter_id"), period_year(p).alias("year"),
                    period_quarter(p).alias("quarter_num"),
                    quarter_start(p).alias("quarter_start_date"),
                    *CODES, *LAG_COLUMNS, F.lit(0.0).alias("naive_forecast_change_pp"), "period"))
