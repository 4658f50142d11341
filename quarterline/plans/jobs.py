"""Whole jobs over a folder of landed tables, one per output or check.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` and reads
the landed tables under ``base_dir`` (``<base_dir>/<table>.parquet``). The
returned DataFrame is lazy; callers decide whether to collect, write or
count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions.labels import area_label, loose_label, norm_label
from quarterline.functions.periods import month_start, parse_quarter_id, quarter_id
from quarterline.operators import (checks, cube, derive, forecast, profile, pulls, questions,
                                   reconcile, reshape, revisions, series)
from quarterline.plans.landed import BOTH_SEXES, CPI_HEADLINE, GDP_TOTAL, Landed
from quarterline.plans.publish import Star
from quarterline.session import fresh_dir
from quarterline.sources import landing
from quarterline.sources import tables as T

# Chronological split of the forecast evaluation.
TRAIN_SPAN = ("2005Q2", "2020Q4")
TEST_SPAN = ("2021Q1", "2025Q4")
# Labels of the default price-index slice.
DEFAULT_SLICE = ("0 - ALL ITEMS", "01 - FOOD AND NON-ALCOHOLIC BEVERAGES")
# Default selection: label lists per cube variable; variables not listed keep all values.
DEFAULT_SELECTION = {"Sex": ["Both sexes"], "Rates": None,
                     "Commodity Description": ["0 - ALL ITEMS"]}


def _q(df: DataFrame, *cols) -> DataFrame:
    """Replace the integer ``period`` by its ``quarter_id`` and order columns."""
    return df.withColumn("quarter_id", quarter_id("period")).select(*cols)


# -- pulls and current rows --------------------------------------------------

def latest_pull_files(spark: SparkSession, base: str) -> DataFrame:
    return Landed(spark, base).latest_files


def manifest_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge every pull record into one manifest row per (name, chunk, UTC day).

    The merge is written as a new manifest version under the shared work
    folder and read back from there.
    """
    root = fresh_dir(spark, "manifest")
    version = pulls.write_manifest_version(spark, root, Landed(spark, base).pull_log)
    return spark.read.schema(pulls.MANIFEST_SCHEMA).parquet(f"{root}/v={version}")


def pull_revisions(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return revisions.pull_revisions(L.pull_log, {t: L.table(t) for t in T.DATA_TABLES})


def survey_vintages(spark: SparkSession, base: str) -> DataFrame:
    """Versions of the survey's rates over both deliveries of pull records and rows."""
    L = Landed(spark, base)
    records = L.pull_log.unionByName(L.table(T.PULL_LOG_NEXT))
    return revisions.survey_vintages(records, L.table(T.SURVEY).unionByName(L.table(T.SURVEY_NEXT)))


def landing_inventory(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return landing.inventory({t: L.table(t) for t in T.DATA_TABLES}, L.pull_log)


# -- survey ------------------------------------------------------------------

def survey_typed_rows(spark: SparkSession, base: str) -> DataFrame:
    return Landed(spark, base).survey_typed


def survey_round_month_quarters(spark: SparkSession, base: str) -> DataFrame:
    return _q(Landed(spark, base).survey_quarters, "area", "sex", "quarter_id", *T.SURVEY_RATES)


def densify_quarters(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    s = L.survey_both.select("area", "period", F.col("underemployment_rate").alias("value"))
    return _q(derive.densify(s, ["area"], L.lo, L.hi), "area", "quarter_id", "value")


def underemployment_change(spark: SparkSession, base: str) -> DataFrame:
    return _q(Landed(spark, base).underemployment_change, "area", "quarter_id", "change_qoq",
              "change_yoy")


def estimator_bias(spark: SparkSession, base: str) -> DataFrame:
    typed = Landed(spark, base).survey_typed.where(F.col("sex") == BOTH_SEXES)
    return reconcile.estimator_bias(typed)


def period_label_counts(spark: SparkSession, base: str) -> DataFrame:
    return profile.label_counts(Landed(spark, base).current(T.SURVEY))


def coverage_by_year(spark: SparkSession, base: str) -> DataFrame:
    return profile.coverage_by_year(Landed(spark, base).current(T.SURVEY))


def describe_indicators(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe(Landed(spark, base).survey_both, T.SURVEY_RATES)


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    return profile.null_counts(Landed(spark, base).survey_quarters, T.SURVEY_RATES)


def indicator_coverage(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    areas = L.survey_both.select("area")
    dense = derive.densify(L.survey_both, ["area"], L.lo, L.hi, areas=areas,
                           value_cols=T.SURVEY_RATES)
    return profile.indicator_coverage(dense, T.SURVEY_RATES)


def seasonal_share(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return forecast.seasonal_share(L.survey_both, "underemployment_rate", L.lo, L.hi)


def naive_baseline_score(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    lo, hi = (parse_quarter_id(q) for q in TEST_SPAN)
    return forecast.naive_baseline_score(L.underemployment_change, "change_qoq", lo, hi)


# -- output ------------------------------------------------------------------

def gdp_growth_series(spark: SparkSession, base: str) -> DataFrame:
    g = Landed(spark, base).gdp_growth.withColumnRenamed("label2", "industry")
    return _q(g, "area", "industry", "quarter_id", "growth")


def gdp_level_series(spark: SparkSession, base: str) -> DataFrame:
    y = Landed(spark, base).gdp_level.withColumnRenamed("label2", "industry")
    return _q(y, "area", "industry", "quarter_id", "level")


def clip_window(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    g = derive.clip(L.gdp_growth, L.lo, L.hi).withColumnRenamed("label2", "industry")
    return _q(g, "area", "industry", "quarter_id", "growth")


def gdp_growth_qoq(spark: SparkSession, base: str) -> DataFrame:
    return _q(Landed(spark, base).gdp_growth_qoq, "area", "quarter_id", "growth_qoq")


def growth_acceleration(spark: SparkSession, base: str) -> DataFrame:
    return _q(_accelerations(Landed(spark, base)), "area", "quarter_id", "gdp_growth_yoy_accel",
              "inflation_yoy_accel")


def _accelerations(L: Landed) -> DataFrame:
    g = L.gdp_total_growth.select("area", "period", "g")
    i = L.headline_inflation.select("area", "period", "i")
    both = g.join(i, ["area", "period"], "full")
    return both.select("area", "period", "g", "i",
                       derive.period_diff("g", 1, ["area"]).alias("gdp_growth_yoy_accel"),
                       derive.period_diff("i", 1, ["area"]).alias("inflation_yoy_accel"))


def _growth_gap(L: Landed) -> DataFrame:
    return questions.growth_employment_gap(L.gdp_total_growth, L.underemployment_change, L.lo, L.hi)


def growth_employment_gap(spark: SparkSession, base: str) -> DataFrame:
    return _growth_gap(Landed(spark, base)).select(
        "area", "quarter_id", "gdp_growth_yoy", "underemployment_change_yoy", "gap")


LAGS = ("gdp_growth_yoy_lag1", "gdp_growth_yoy_accel_lag1", "inflation_yoy_lag1", "inflation_yoy_accel_lag1")


def _lag_features(L: Landed, ahead: int = 0) -> DataFrame:
    """Window rows of every area with g or i, with the inputs' previous-quarter values.

    ``ahead`` adds quarters after the window, whose lags are known before they begin.

    The accelerations are derived on the full span; the grid starts one
    quarter before the window so the window's first quarter has its lags.
    """
    acc = _accelerations(L)
    keys = ["area"]
    inputs = ["g", "gdp_growth_yoy_accel", "i", "inflation_yoy_accel"]
    dense = derive.densify(acc, keys, L.lo - 1, L.hi + ahead, value_cols=inputs)
    lags = dense.select(
        "area", "period",
        derive.lag_exact("g", 1, keys).alias("gdp_growth_yoy_lag1"),
        derive.lag_exact("gdp_growth_yoy_accel", 1, keys).alias("gdp_growth_yoy_accel_lag1"),
        derive.lag_exact("i", 1, keys).alias("inflation_yoy_lag1"),
        derive.lag_exact("inflation_yoy_accel", 1, keys).alias("inflation_yoy_accel_lag1"))
    return derive.clip(lags, L.lo, L.hi + ahead)


def _lags_and_change(L: Landed, ahead: int = 0) -> DataFrame:
    """Lagged inputs with the underemployment change of the same quarter, within the window."""
    change = derive.clip(L.underemployment_change, L.lo, L.hi).select("area", "period", "change_qoq")
    return _lag_features(L, ahead).join(change, ["area", "period"], "left")


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    return _q(_lag_features(Landed(spark, base)), "area", "quarter_id", "gdp_growth_yoy_lag1",
              "gdp_growth_yoy_accel_lag1", "inflation_yoy_lag1", "inflation_yoy_accel_lag1")


def forecast_underemployment_change(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    feats = _lag_features(L)
    data = feats.join(L.underemployment_change.select("area", "period", "change_qoq"),
                      ["area", "period"], "left")
    train = tuple(parse_quarter_id(q) for q in TRAIN_SPAN)
    test = tuple(parse_quarter_id(q) for q in TEST_SPAN)
    return forecast.linear_forecast(
        data, "change_qoq", ["gdp_growth_yoy_lag1", "gdp_growth_yoy_accel_lag1",
                             "inflation_yoy_lag1", "inflation_yoy_accel_lag1"],
        train, test).select("area", "quarter_id", "predicted", "actual")


def input_association(spark: SparkSession, base: str) -> DataFrame:
    """Whether and how growth and inflation go with the next quarter's underemployment change."""
    L = Landed(spark, base)
    surveyed = L.underemployment_change.select("area").distinct()
    return forecast.association(_lags_and_change(L).join(surveyed, "area", "left_semi"), "change_qoq", LAGS)


def forecast_verdict(spark: SparkSession, base: str) -> DataFrame:
    """Whether growth and inflation anticipate underemployment better than assuming no change."""
    train, test = (tuple(parse_quarter_id(q) for q in span) for span in (TRAIN_SPAN, TEST_SPAN))
    return forecast.forecast_scores(_lags_and_change(Landed(spark, base)), "change_qoq", LAGS, train, test)


def underemployment_outlook(spark: SparkSession, base: str) -> DataFrame:
    """Direction of underemployment in the quarter after the window, and whether growth is jobless now.

    The model is fitted per area on the whole window. Survey values after the window are not used.
    """
    L = Landed(spark, base)
    ahead = forecast.linear_forecast(_lags_and_change(L, 1), "change_qoq", LAGS, (L.lo, L.hi), (L.hi + 1, L.hi + 1))
    rate = L.survey_both.where(F.col("period") == L.hi).select("area", F.col("underemployment_rate").alias("last_rate"))
    growing, rising = F.col("gdp_growth_yoy") > 0, F.col("underemployment_change_yoy") > 0
    known = F.col("gdp_growth_yoy").isNotNull() & F.col("underemployment_change_yoy").isNotNull()
    now = _growth_gap(L).where(F.col("period") == L.hi).select("area", F.when(known, growing & rising).alias("jobless_growth"))
    change = F.col("predicted")
    return (ahead.join(rate, "area", "left").join(now, "area", "left")
            .select("area", "last_rate", change.alias("predicted_change"), (F.col("last_rate") + change).alias("predicted_rate"),
                    F.when(change > 0, "rising").otherwise("falling").alias("direction"), "jobless_growth"))


# -- prices ------------------------------------------------------------------

def cpi_monthly_stitched(spark: SparkSession, base: str) -> DataFrame:
    m = Landed(spark, base).cpi_monthly
    return m.select("area", F.col("label2").alias("commodity"),
                    month_start("month_p").alias("month_start"), F.col("value").alias("cpi"), "leg")


def cpi_stitch_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Check: months of a price series holding more than one value across legs."""
    o = Landed(spark, base).cpi_overlaps
    return o.select("area", F.col("label2").alias("commodity"),
                    month_start("month_p").alias("month_start"), "values", "legs")


def cpi_quarter_mean(spark: SparkSession, base: str) -> DataFrame:
    c = Landed(spark, base).cpi_quarter.withColumnRenamed("label2", "commodity")
    return _q(c, "area", "commodity", "quarter_id", "months_present", "cpi")


def inflation_yoy_from_index(spark: SparkSession, base: str) -> DataFrame:
    i = Landed(spark, base).inflation_index.withColumnRenamed("label2", "commodity")
    return _q(i, "area", "commodity", "quarter_id", "inflation")


def published_inflation_monthly(spark: SparkSession, base: str) -> DataFrame:
    p = Landed(spark, base).published_inflation_monthly
    return p.select("area", F.col("label2").alias("commodity"),
                    month_start("month_p").alias("month_start"), "inflation")


def _inflation_pair(L: Landed):
    computed = L.headline_inflation.select("area", "period", F.col("i").alias("computed"))
    return computed, L.published_headline_quarterly


def reconcile_inflation(spark: SparkSession, base: str) -> DataFrame:
    computed, published = _inflation_pair(Landed(spark, base))
    return reconcile.reconcile(computed, published)


def inflation_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per area and quarter where both exist: computed and published headline inflation and their gap.

    The series behind the reconciliation, for inspecting where and when the
    computed index drifts from the publication.
    """
    computed, published = _inflation_pair(Landed(spark, base))
    g = reconcile.gaps(computed, published)
    return _q(g, "area", "quarter_id", "computed", "published", "gap")


def worst_gap_period(spark: SparkSession, base: str) -> DataFrame:
    computed, published = _inflation_pair(Landed(spark, base))
    return reconcile.worst_gap_period(computed, published)


def top_inflation_areas(spark: SparkSession, base: str) -> DataFrame:
    i = Landed(spark, base).headline_inflation.select("area", "period", F.col("i").alias("inflation"))
    return questions.top_areas(i, "inflation", 10)


def inflation_quantiles_across_areas(spark: SparkSession, base: str) -> DataFrame:
    i = Landed(spark, base).headline_inflation
    return questions.quantiles_across_areas(i, "i")


def series_coverage(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    cur = L.current(T.CPI_CURRENT)
    cols = reshape.period_columns(cur.columns, "year_month")
    keyed = cur.select(area_label("geolocation").alias("area"),
                       area_label("commodity_description").alias("label2"),
                       *[F.col(f"`{c.name}`") for c in cols])
    single = series.drop_repeated_series(keyed, ("area", "label2"))
    return profile.series_coverage(single, cols)


def column_fill_rate(spark: SparkSession, base: str) -> DataFrame:
    cur = Landed(spark, base).current(T.CPI_CURRENT)
    cols = reshape.period_columns(cur.columns, "year_month", "year_average")
    return profile.column_fill_rate(cur, cols)


def melt_periods(spark: SparkSession, base: str) -> DataFrame:
    cur = Landed(spark, base).current(T.CPI_CURRENT)
    cols = reshape.period_columns(cur.columns, "year_month", "year_average")
    long = reshape.melt(cur, ["source_file", "geolocation",
                              F.col("commodity_description").alias("commodity")], cols)
    return long.select("source_file", "geolocation", "commodity", "label", "year",
                       F.col("sub").alias("mon"), "cell", "value")


def slice_cube(spark: SparkSession, base: str, labels=DEFAULT_SLICE) -> DataFrame:
    cur = Landed(spark, base).current(T.CPI_CURRENT)
    wanted = spark.createDataFrame([(x,) for x in labels], "label string") \
        .select(area_label("label").alias("_key"))
    kept = cur.withColumn("_key", area_label("commodity_description")) \
        .join(F.broadcast(wanted), "_key", "left_semi")
    return kept.select("source_file", "geolocation", F.col("commodity_description").alias("commodity"))


# -- labels ------------------------------------------------------------------

def cube_label_table(spark: SparkSession, base: str) -> DataFrame:
    return cube.label_table(Landed(spark, base).table(T.CUBE_LABELS))


def cube_selection(spark: SparkSession, base: str, wanted=None) -> DataFrame:
    table = cube.label_table(Landed(spark, base).table(T.CUBE_LABELS))
    return cube.selection(spark, table, DEFAULT_SELECTION if wanted is None else wanted)


def resolve_labels(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    table = cube.label_table(L.table(T.CUBE_LABELS))
    survey_cube = table.where(F.col("variable_code") == "Sex").select("table_id").distinct()
    cand = (table.where(F.col("variable_code") == "Geolocation")
            .join(survey_cube, "table_id", "left_semi"))
    labels = L.table(T.SURVEY).select(F.col("geolocation").alias("label"))
    return cube.resolve(labels, cand)


def normalise_labels(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    cpi = L.table(T.CPI_CURRENT)
    raw = (cpi.select(F.col("geolocation").alias("label"))
           .unionByName(cpi.select(F.col("commodity_description").alias("label")))
           .unionByName(L.table(T.SURVEY).select(F.col("geolocation").alias("label")))
           .distinct())
    forms = raw.select("label", norm_label("label").alias("norm"), loose_label("label").alias("loose"))
    variants = forms.groupBy("loose").agg(F.count(F.lit(1)).alias("variants"))
    return forms.join(variants, "loose").select("label", "norm", "loose", "variants")


# -- checks ------------------------------------------------------------------

def check_required_columns(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return checks.required_columns(spark, {t: L.table(t).columns for t in T.DATA_TABLES})


def check_year_pairs(spark: SparkSession, base: str) -> DataFrame:
    return checks.year_pairs(spark, Landed(spark, base).table(T.GDP_GROWTH).columns)


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    return checks.accepted_values(Landed(spark, base).table(T.SURVEY))


def check_annual_present(spark: SparkSession, base: str) -> DataFrame:
    return checks.annual_present(Landed(spark, base).current(T.SURVEY))


def check_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    return checks.unique_survey_keys(Landed(spark, base).survey_typed)


def check_single_series_row(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    parts = [checks.single_series_row(t, L.table(t), T.SERIES_LABEL[t]) for t in T.SERIES_LABEL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_canary(spark: SparkSession, base: str, canaries=checks.DEFAULT_CANARIES) -> DataFrame:
    g = Landed(spark, base).gdp_total_growth
    s = g.select("area", quarter_id("period").alias("quarter_id"), F.col("g").alias("value"))
    return checks.canary(spark, s, canaries)


def check_contiguous(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return checks.contiguous(L.survey_both.select("area", "period"), ["area"], L.lo, L.hi) \
        .select("area", "quarter_id")


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return checks.foreign_keys({t: L.table(t) for t in T.DATA_TABLES}, L.pull_log)


def check_null_pattern(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    s = L.survey_both.select("area", "period", "underemployment_rate")
    dense = derive.densify(s, ["area"], L.lo, L.hi)
    changes = L.underemployment_change.select(
        "area", "period", F.col("change_qoq").alias("underemployment_change_qoq"),
        F.col("change_yoy").alias("underemployment_change_yoy"))
    dense = dense.join(changes, ["area", "period"], "left")
    return checks.null_pattern(dense, {"underemployment_rate": 0, "underemployment_change_qoq": 1,
                                       "underemployment_change_yoy": 4}, L.lo)


def check_numeric_cells(spark: SparkSession, base: str) -> DataFrame:
    return checks.numeric_cells(Landed(spark, base).current(T.SURVEY))


def check_finite_ratios(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return checks.finite_ratios(L.gdp_total_level, L.cpi_quarter)


def check_ranges(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return checks.ranges(spark, checks.ranged_values(L.survey_both, L.headline_inflation))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return checks.not_null(Landed(spark, base).survey_typed, ["area", "sex", "year", "month"])


def check_growth_dating(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return checks.growth_dating(L.gdp_growth, L.gdp_level)


def check_index_seam(spark: SparkSession, base: str) -> DataFrame:
    return checks.index_seam(Landed(spark, base).cpi_monthly)


def check_pull_complete(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return checks.pull_complete(L.latest_files, {t: L.table(t) for t in T.DATA_TABLES})


def extract_shapes(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return profile.extract_shapes({t: L.current(t) for t in T.DATA_TABLES})


def area_coverage_mismatch(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    sets = {
        "survey": L.current(T.SURVEY).select(area_label("geolocation").alias("area")),
        "output": L.current(T.GDP_GROWTH).where(area_label("industry") == GDP_TOTAL)
                   .select(area_label("geolocation").alias("area")),
        "prices": L.current(T.CPI_CURRENT).where(area_label("commodity_description") == CPI_HEADLINE)
                   .select(area_label("geolocation").alias("area")),
    }
    return profile.set_mismatch(sets)


# -- star schema and questions ---------------------------------------------------

def indicator_frame(spark: SparkSession, base: str) -> DataFrame:
    return Star(Landed(spark, base)).frame_output


def build_fact_indicator_quarter(spark: SparkSession, base: str) -> DataFrame:
    return Star(Landed(spark, base)).fact_output


def build_analysis_quarterly(spark: SparkSession, base: str) -> DataFrame:
    return Star(Landed(spark, base)).analysis_output


def attach_lineage(spark: SparkSession, base: str) -> DataFrame:
    return Star(Landed(spark, base)).lineage_by_indicator


def annual_growth_verdict(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return questions.annual_growth_verdict(L.gdp_total_growth, L.underemployment_change, L.lo, L.hi)


def widest_gap_quarters(spark: SparkSession, base: str) -> DataFrame:
    return questions.widest_gap_quarters(_growth_gap(Landed(spark, base)))


def jobless_growth_spells(spark: SparkSession, base: str) -> DataFrame:
    return questions.jobless_growth_spells(_growth_gap(Landed(spark, base)))


def inflation_band_profile(spark: SparkSession, base: str) -> DataFrame:
    L = Landed(spark, base)
    return questions.inflation_band_profile(L.headline_inflation, L.underemployment_change,
                                            L.lo, L.hi)


def incomplete_indicators(spark: SparkSession, base: str) -> DataFrame:
    return Star(Landed(spark, base)).incomplete_indicators


def pivot_fact(spark: SparkSession, base: str) -> DataFrame:
    return Star(Landed(spark, base)).pivoted_fact
