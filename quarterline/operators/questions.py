"""Analytical questions over the published indicators, per area.

Each is a grouped aggregation or a per-group top-k over data keyed by area
and quarter. Rounded outputs are rounded half away from zero (Spark's
``round`` on doubles); rankings always use unrounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.periods import period_year, quarter_id, round_month_name
from quarterline.operators.derive import densify

# Headline-inflation band edges (percent); a value on an edge goes to the upper band.
BAND_EDGES = (2.0, 4.0, 6.0)
BAND_LABELS = ("1. under 2%", "2. 2 to 4%", "3. 4 to 6%", "4. over 6%")
GROWTH_WITHOUT_GAINS = "growth without job-quality gains"
JOB_QUALITY_IMPROVED = "job quality improved"


def assign_band(c, edges=BAND_EDGES, labels=BAND_LABELS):
    """Band label of a value; NULL stays NULL instead of landing in the last band."""
    x = F.col(c) if isinstance(c, str) else c
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(x < edge, label)
    return expr.otherwise(labels[-1])


def annual_growth_verdict(growth: DataFrame, change: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per area and year: mean growth, mean underemployment, net QoQ change, verdict.

    ``growth``: ``area, period, g``; ``change``: ``area, period, u, change_qoq``.
    Years whose rounded mean growth is not above 0 are dropped; the verdict
    uses the unrounded sum (zero and NULL count as improvement).
    """
    g = growth.where(F.col("period").between(lo, hi)).select("area", "period", "g")
    c = change.where(F.col("period").between(lo, hi)).select("area", "period", "u", "change_qoq")
    both = g.join(c, ["area", "period"], "full")
    per_year = both.groupBy("area", period_year("period").alias("year")).agg(
        F.avg("g").alias("g_mean"), F.avg("u").alias("u_mean"), F.sum("change_qoq").alias("net"))
    return (per_year.where(F.round("g_mean", 2) > 0)
            .select("area", "year",
                    F.round("g_mean", 2).alias("avg_gdp_growth_pct"),
                    F.round("u_mean", 2).alias("avg_underemployment_pct"),
                    F.round("net", 2).alias("net_change_pp"),
                    F.when(F.col("net") > 0, GROWTH_WITHOUT_GAINS)
                    .otherwise(JOB_QUALITY_IMPROVED).alias("verdict")))


def growth_employment_gap(growth: DataFrame, change: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per area with both series anywhere, every window quarter: g + change_yoy."""
    areas = growth.select("area").distinct().join(change.select("area").distinct(), "area")
    frame = densify(growth.select("area", "period", "g"), ["area"], lo, hi, areas=areas)
    frame = frame.join(change.select("area", "period", "change_yoy")
                       .where(F.col("period").between(lo, hi)), ["area", "period"], "left")
    return frame.select("area", "period", quarter_id("period").alias("quarter_id"),
                        F.col("g").alias("gdp_growth_yoy"),
                        F.col("change_yoy").alias("underemployment_change_yoy"),
                        (F.col("g") + F.col("change_yoy")).alias("gap"))


def jobless_growth_spells(gap: DataFrame) -> DataFrame:
    """Per area, the unbroken runs of quarters in which output grew while underemployment rose.

    ``gap`` comes from ``growth_employment_gap``. Any other quarter ends a run, also one that is
    NULL or absent. ``ongoing`` marks the run that reaches the area's last quarter with a gap.
    """
    area = Window.partitionBy("area")
    last = F.max(F.when(F.col("gap").isNotNull(), F.col("period"))).over(area)
    jobless = gap.withColumn("_last", last).where("gdp_growth_yoy > 0 and underemployment_change_yoy > 0")
    # Within a run, the quarter and its number among the area's jobless quarters rise together.
    run = F.col("period") - F.row_number().over(area.orderBy("period"))
    peak = F.min(F.struct((-F.col("gap")).alias("g"), "period"))["period"]
    return (jobless.withColumn("_run", run).groupBy("area", "_run", "_last")
            .agg(F.min("period").alias("first"), F.max("period").alias("last"),
                 F.count(F.lit(1)).cast("int").alias("quarters"), F.avg("gap").alias("mean_gap"),
                 peak.alias("peak"))
            .select("area", quarter_id("first").alias("first_quarter"),
                    quarter_id("last").alias("last_quarter"), "quarters", "mean_gap",
                    quarter_id("peak").alias("peak_quarter"),
                    (F.col("last") == F.col("_last")).alias("ongoing")))


def widest_gap_quarters(gap: DataFrame, k: int = 10) -> DataFrame:
    """Per area, the k quarters with the largest unrounded gap (ties: earlier first)."""
    w = Window.partitionBy("area").orderBy(F.desc("gap"), "period")
    return (gap.where(F.col("gap").isNotNull())
            .select("*", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("area", F.col("rank").cast("int").alias("rank"), "quarter_id",
                    round_month_name("period").alias("survey_round"),
                    F.round("gdp_growth_yoy", 2).alias("gdp_growth_yoy_pct"),
                    F.round("underemployment_change_yoy", 2).alias("underemployment_change_yoy_pp"),
                    F.round("gap", 2).alias("growth_employment_gap")))


def inflation_band_profile(inflation: DataFrame, change: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per area and band of headline inflation: quarters and means.

    ``inflation``: ``area, period, i``; ``change``: ``area, period, u, change_qoq``.
    """
    i = inflation.where(F.col("period").between(lo, hi) & F.col("i").isNotNull())
    c = change.where(F.col("period").between(lo, hi) & F.col("change_qoq").isNotNull())
    both = i.join(c, ["area", "period"], "inner")
    return (both.groupBy("area", assign_band("i").alias("inflation_band"))
            .agg(F.count(F.lit(1)).alias("quarters"), F.avg("i").alias("_i"),
                 F.avg("u").alias("_u"), F.avg("change_qoq").alias("_c"))
            .select("area", "inflation_band", "quarters",
                    F.round("_i", 2).alias("avg_inflation_pct"),
                    F.round("_u", 2).alias("avg_underemployment_pct"),
                    F.round("_c", 3).alias("avg_qoq_change_pp")))


def incomplete_indicators(dim_indicator: DataFrame, fact: DataFrame, areas: DataFrame,
                          codes) -> DataFrame:
    """Per area, indicators with missing window quarters.

    The fact is aggregated per (area, indicator) before meeting the
    dimension, so the preserved side of the outer join is small. An
    indicator with no fact rows for an area counts 0 present and 1 missing.
    """
    per = fact.groupBy("area", "indicator_code").agg(
        F.count("value").alias("present"),
        (F.count(F.lit(1)) - F.count("value")).alias("missing"),
        F.min(F.when(F.col("value").isNotNull(), F.col("period"))).alias("first_period"))
    grid = (areas.select("area").distinct()
            .select("area", F.explode(F.array(*[F.lit(c) for c in codes])).alias("indicator_code"))
            .join(F.broadcast(dim_indicator.select("indicator_code", "unit", "is_model_input")),
                  "indicator_code"))
    return (grid.join(per, ["area", "indicator_code"], "left")
            .select("area", "indicator_code", "unit", "is_model_input",
                    F.coalesce("present", F.lit(0)).cast("bigint").alias("quarters_present"),
                    F.coalesce("missing", F.lit(1)).cast("bigint").alias("quarters_missing"),
                    quarter_id("first_period").alias("first_quarter"))
            .where(F.col("quarters_missing") > 0))


def top_areas(values: DataFrame, value_col: str, k: int = 10) -> DataFrame:
    """Per quarter, the k areas with the highest value (ties: area ascending).

    A per-quarter group holds every area, so the rank is computed with a
    window-group limit: each task keeps only its local top k before the
    shuffle.
    """
    w = Window.partitionBy("period").orderBy(F.desc(value_col), "area")
    return (values.where(F.col(value_col).isNotNull())
            .select("area", "period", value_col, F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select(quarter_id("period").alias("quarter_id"), F.col("rank").cast("int").alias("rank"),
                    "area", value_col))


def quantiles_across_areas(values: DataFrame, value_col: str, accuracy: int = 10000) -> DataFrame:
    """Per quarter: count and approximate quartiles across areas.

    ``percentile_approx`` builds mergeable sketches map-side, so a quarter
    holding every area is never gathered in one task; rank error is at most
    ``n / accuracy``.
    """
    v = F.col(value_col)
    return (values.where(v.isNotNull()).groupBy("period")
            .agg(F.count(v).alias("n"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("q"))
            .select(quarter_id("period").alias("quarter_id"), "n",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))
