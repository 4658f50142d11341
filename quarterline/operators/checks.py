"""Data-quality checks. Each returns a DataFrame of violations; empty means pass.

Checks never raise on their own: the publish step gathers the row counts of
all checks in one job and refuses to write if any is non-zero. Every check
is a filter, an anti join or a grouped count, so it scales with the data
and runs with partial aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterline.functions.cells import is_bad_cell
from quarterline.functions.labels import area_label
from quarterline.functions.periods import ANNUAL_LABEL, MONTH_NAMES, grid, month_start, quarter_id
from quarterline.operators.derive import lag_exact, pct_change
from quarterline.operators.reshape import LAYOUT_PATTERNS
from quarterline.sources import tables as T

# Expected columns of each landed table.
REQUIRED_COLUMNS = {
    T.SURVEY: ("source_file", "geolocation", "sex", "year", "month", *T.SURVEY_RATES),
    T.GDP_GROWTH: ("source_file", "geolocation", "industry"),
    T.GDP_LEVEL: ("source_file", "geolocation", "industry"),
    T.CPI_CURRENT: ("source_file", "geolocation", "commodity_description"),
    T.CPI_HISTORY: ("source_file", "geolocation", "commodity_description"),
    T.INFLATION: ("source_file", "geolocation", "commodity_description"),
}
# Period layout each wide table must have at least one column of.
REQUIRED_LAYOUT = {T.GDP_GROWTH: "year_pair", T.GDP_LEVEL: "year_quarter",
                   T.CPI_CURRENT: "year_month", T.CPI_HISTORY: "year_month",
                   T.INFLATION: "year_month"}
# Accepted survey label values.
SEX_LABELS = ("Both sexes", "Male", "Female")
YEAR_RANGE = (1990, 2030)
# Known published points, checked before clipping: (area, quarter, expected growth, tolerance).
DEFAULT_CANARIES = (("entire country", "2026Q1", 2.8, 0.05),)
# Plausibility bounds (inclusive) of the survey rates and headline inflation.
DEFAULT_BOUNDS = (("underemployment_rate", 5.0, 40.0), ("unemployment_rate", 0.0, 25.0),
                  ("employment_rate", 60.0, 100.0), ("lfpr", 50.0, 80.0),
                  ("inflation_yoy", -5.0, 25.0))


def required_columns(spark: SparkSession, schemas: dict[str, list[str]]) -> DataFrame:
    """``table_name, column_name`` for each absent expected column.

    A wide table with no period column of its layout gives ``<period>``.
    Works on the schemas only (no data is read).
    """
    rows = []
    for table, expected in REQUIRED_COLUMNS.items():
        cols = schemas.get(table, [])
        rows += [(table, c) for c in expected if c not in cols]
        layout = REQUIRED_LAYOUT.get(table)
        if layout and not any(LAYOUT_PATTERNS[layout].match(c) for c in cols):
            rows.append((table, "<period>"))
    return spark.createDataFrame(rows, "table_name string, column_name string")


def year_pairs(spark: SparkSession, columns) -> DataFrame:
    """Year-pair headers ``pY1_Y2_qN`` whose second year is not the first plus one."""
    pat = re.compile(r"^p([0-9]{4})_([0-9]{4})_q([0-9])$")
    rows = []
    for c in columns:
        m = pat.match(c)
        if m and int(m.group(2)) != int(m.group(1)) + 1:
            rows.append((c, int(m.group(1)), int(m.group(2))))
    return spark.createDataFrame(rows, "column_name string, first_year int, second_year int")


def accepted_values(survey: DataFrame) -> DataFrame:
    """Survey sex, month and year labels outside their domains, with row counts."""
    year_ok = F.col("year").rlike(r"^[0-9]{4}$") & F.col("year").cast("int").between(*YEAR_RANGE)
    checks = [("sex", F.col("sex").isin(*SEX_LABELS)),
              ("month", F.col("month").isin(*MONTH_NAMES, ANNUAL_LABEL)),
              ("year", year_ok)]
    cells = survey.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"),
                 F.coalesce(ok, F.lit(False)).alias("ok"))
        for name, ok in checks])))
    return (cells.where(~F.col("ok")).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


def annual_present(current_survey: DataFrame) -> DataFrame:
    """(area, sex) series with current rows but no exact 'Annual' row."""
    return (current_survey.groupBy(area_label("geolocation").alias("area"), "sex")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("month") == ANNUAL_LABEL).alias("annual"))
            .where(F.col("annual") == 0).drop("annual"))


def unique_survey_keys(typed: DataFrame) -> DataFrame:
    """Repeated (area, sex, year, month) among typed current survey rows."""
    return (typed.groupBy("area", "sex", "year", "month")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("files"))
            .where(F.col("copies") > 1))


def unique_key(df: DataFrame, keys) -> DataFrame:
    """Generic primary-key check: key values occurring more than once."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def single_series_row(table_name: str, df: DataFrame, label_col: str) -> DataFrame:
    """Wide files holding more than one row of a series (all rows, current or not)."""
    return (df.groupBy(F.lit(table_name).alias("table_name"), "source_file",
                       area_label("geolocation").alias("area"),
                       area_label(label_col).alias("label2"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def canary(spark: SparkSession, series: DataFrame, canaries) -> DataFrame:
    """Known points: observed value at (area, quarter) against expected within tolerance.

    ``series`` has ``area, quarter_id, value``; ``canaries`` is a list of
    ``(area, quarter_id, expected, tolerance)`` (a small parameter table).
    """
    exp = spark.createDataFrame(list(canaries),
                                "area string, quarter_id string, expected double, tolerance double")
    joined = F.broadcast(exp).join(series, ["area", "quarter_id"], "left")
    passed = F.coalesce(F.col("value").isNotNull()
                        & (F.abs(F.col("value") - F.col("expected")) <= F.col("tolerance")),
                        F.lit(False))
    return joined.select("area", "quarter_id", "expected", F.col("value").alias("observed"),
                         passed.alias("passed"))


def contiguous(series: DataFrame, keys, lo: int, hi: int) -> DataFrame:
    """Window quarters absent from each series (a NULL value counts as present)."""
    keys = list(keys)
    frame = series.select(*keys).distinct().select(*keys, F.explode(grid(lo, hi)).alias("period"))
    return (frame.join(series.select(*keys, "period"), keys + ["period"], "left_anti")
            .select(*keys, quarter_id("period").alias("quarter_id"), "period"))


def foreign_keys(data: dict[str, DataFrame], pull_log: DataFrame) -> DataFrame:
    """Data files that no landed (status 200) pull record lists."""
    listed = pull_log.where(F.col("http_status") == 200).select(
        F.col("output_file").alias("source_file")).distinct()
    parts = [df.groupBy(F.lit(name).alias("table_name"), "source_file")
             .agg(F.count(F.lit(1)).alias("rows")) for name, df in data.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.join(listed, "source_file", "left_anti").select("table_name", "source_file", "rows")


def null_pattern(dense: DataFrame, codes_leading: dict[str, int], lo: int) -> DataFrame:
    """Violations of the leading-NULL pattern on a dense window grid.

    ``dense`` has ``area, period`` and one column per code. A quarter
    violates when its value is NULL but it is not among the first ``n``
    window quarters, or non-NULL but it is.
    """
    cells = dense.select("area", "period", F.inline(F.array(*[
        F.struct(F.lit(c).alias("indicator_code"), F.col(c).isNull().alias("is_null"),
                 F.lit(n).alias("n"))
        for c, n in codes_leading.items()])))
    leading = F.col("period") < lo + F.col("n")
    return (cells.where(F.col("is_null") != leading)
            .select("area", "indicator_code", quarter_id("period").alias("quarter_id"), "is_null"))


def leading_nulls(dense: DataFrame, codes_leading: dict[str, int], lo: int) -> DataFrame:
    """Violations of the leading-NULL pattern by the series that have any value on the grid."""
    # Values are counted before the quarters are unpivoted; an area has one row per quarter of the grid.
    area = Window.partitionBy("area")
    counted = dense.select("area", "period", *codes_leading, *[F.count(c).over(area).alias(f"_{c}") for c in codes_leading])
    cells = counted.select("area", "period", F.inline(F.array(*[
        F.struct(F.lit(c).alias("indicator_code"), F.col(c).isNull().alias("is_null"), F.lit(n).alias("n"), (F.col(f"_{c}") > 0).alias("_known"))
        for c, n in codes_leading.items()])))
    return (cells.where(F.col("_known") & (F.col("is_null") != (F.col("period") < lo + F.col("n"))))
            .select("area", "indicator_code", quarter_id("period").alias("quarter_id"), "is_null"))


def numeric_cells(current_survey: DataFrame) -> DataFrame:
    """Raw survey measure cells holding text that is neither a marker nor a number."""
    cells = current_survey.select("source_file", "row_no", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in T.SURVEY_RATES])))
    return cells.where(is_bad_cell("cell"))


def finite_ratios(level: DataFrame, index: DataFrame) -> DataFrame:
    """Quarters where a ratio's earlier value is zero.

    ``level``: ``area, period, y`` (output level, one-quarter ratio);
    ``index``: ``area, label2, period, cpi`` (price index, four-quarter ratio).
    """
    out = (level.select("area", "period", "y", lag_exact("y", 1, ["area"]).alias("prev"))
           .where(F.col("y").isNotNull() & (F.col("prev") == 0))
           .select(F.lit("gdp_growth_qoq").alias("indicator_code"), "area",
                   F.lit(None).cast("string").alias("commodity"), "period"))
    cpi = (index.select("area", "label2", "period", "cpi",
                        lag_exact("cpi", 4, ["area", "label2"]).alias("prev"))
           .where(F.col("cpi").isNotNull() & (F.col("prev") == 0))
           .select(F.lit("inflation_yoy").alias("indicator_code"), "area",
                   F.col("label2").alias("commodity"), "period"))
    return (out.unionByName(cpi)
            .select("indicator_code", "area", "commodity", quarter_id("period").alias("quarter_id")))


def ranged_values(survey_both: DataFrame, headline_inflation: DataFrame) -> DataFrame:
    """The four survey rates and headline inflation as ``indicator_code, value``."""
    rates = survey_both.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("indicator_code"), F.col(c).alias("value")) for c in T.SURVEY_RATES])))
    return rates.unionByName(headline_inflation.select(F.lit("inflation_yoy").alias("indicator_code"), F.col("i").alias("value")))


def ranges(spark: SparkSession, values: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Observed range and out-of-bounds count per indicator, NULLs ignored.

    ``values`` is long: ``indicator_code, value``. Bounds are a fixed small
    table, broadcast.
    """
    b = spark.createDataFrame(list(bounds), "indicator_code string, lo double, hi double")
    v = F.col("value")
    stats = (values.where(v.isNotNull()).join(F.broadcast(b), "indicator_code")
             .groupBy("indicator_code")
             .agg(F.min(v).alias("observed_min"), F.max(v).alias("observed_max"),
                  F.count_if(~v.between(F.col("lo"), F.col("hi"))).alias("outside")))
    return (F.broadcast(b).join(stats, "indicator_code", "left")
            .select("indicator_code", "lo", "hi", "observed_min", "observed_max",
                    F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside"),
                    (F.coalesce("outside", F.lit(0)) == 0).alias("passed")))


def not_null(df: DataFrame, columns) -> DataFrame:
    """NULL count per column, one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls"))
        for c in columns])))


def pull_complete(latest: DataFrame, data: dict[str, DataFrame]) -> DataFrame:
    """Pull specs whose latest pull lacks chunks, or whose current files hold no rows."""
    chunks = (latest.where(~F.col("complete")).select("name").distinct()
              .select("name", F.lit(None).cast("string").alias("output_file"),
                      F.lit("chunks").alias("reason")))
    present = None
    for table, df in data.items():
        prefix = T.DATASET_PREFIX[table]
        files = df.select(F.col("source_file").alias("output_file")).distinct() \
                  .withColumn("prefix", F.lit(prefix))
        present = files if present is None else present.unionByName(files)
    named = latest.select("name", "output_file").distinct()
    prefix_of = F.lit(None).cast("string")
    for table in reversed(list(data)):
        prefix = T.DATASET_PREFIX[table]
        prefix_of = F.when(F.col("name").startswith(prefix), F.lit(prefix)).otherwise(prefix_of)
    named = named.withColumn("prefix", prefix_of)
    empty = (named.join(present, ["prefix", "output_file"], "left_anti")
             .select("name", "output_file", F.lit("file").alias("reason")))
    return chunks.unionByName(empty)


def growth_dating(growth: DataFrame, level: DataFrame) -> DataFrame:
    """Per series, how well published yearly growth fits the levels at its own date and a year off.

    ``growth`` and ``level`` have ``area, label2, period`` and their value. A series fits best a
    year earlier or later when its year pairs were misread.
    """
    keys = ["area", "label2"]
    both = (growth.withColumn("_g", F.lit(1)).join(level.withColumn("_y", F.lit(1)), [*keys, "period"], "full")
            .withColumn("computed", pct_change("level", 4, keys)))
    gaps = both.select(*keys, "_g", "_y", *[
        F.abs(F.col("growth") - other).alias(name)
        for name, other in (("own", F.col("computed")), ("earlier", lag_exact("computed", 4, keys)),
                            ("later", lag_exact("computed", -4, keys)))])
    means = (gaps.groupBy(*keys)
             .agg(F.count("own").alias("n"), F.avg("own").alias("mean_gap"), F.avg("earlier").alias("earlier_gap"),
                  F.avg("later").alias("later_gap"), F.count("_g").alias("_g"), F.count("_y").alias("_y"))
             .where("_g > 0 and _y > 0"))
    well = [F.coalesce(F.col("mean_gap") < F.col(c), F.lit(True)) for c in ("earlier_gap", "later_gap")]
    return means.select("area", F.col("label2").alias("industry"), "n", "mean_gap", "earlier_gap", "later_gap",
                        ((F.col("n") > 0) & well[0] & well[1]).alias("well_dated"))


def index_seam(monthly: DataFrame) -> DataFrame:
    """Per price series of two legs, the change where they meet and the largest one within a leg.

    ``monthly`` is the stitched index: ``area, label2, month_p, value, leg``.
    """
    keys = ["area", "label2"]
    changes = monthly.select(
        *keys, "month_p", "leg", pct_change("value", 1, keys, "month_p").alias("change"),
        (F.col("leg") != lag_exact("leg", 1, keys, "month_p")).alias("seam"))
    size = F.abs("change")
    at = F.min(F.when(F.col("seam") & F.col("change").isNotNull(), F.struct((-size).alias("s"), "month_p", "change")))
    series = (changes.groupBy(*keys)
              .agg(at.alias("at"), F.max(F.when(~F.col("seam"), size)).alias("usual_max"),
                   (F.min("leg") != F.max("leg")).alias("both"))
              .where("both"))
    return series.select("area", F.col("label2").alias("commodity"), month_start("at.month_p").alias("seam_month"),
                         F.col("at.change").alias("seam_change"), "usual_max",
                         (F.abs("at.change") > F.col("usual_max")).alias("jumps"))
