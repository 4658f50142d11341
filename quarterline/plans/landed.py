"""All derived series of one folder of landed tables, built lazily.

``Landed`` reads the landed tables of a folder and exposes every typed and
derived series as a DataFrame property. Nothing is computed until an action
runs; properties are memoised DataFrame objects (not cached data), so one
job that needs several of them plans them together and Spark reuses shared
exchanges.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions.labels import area_label
from quarterline.functions.periods import parse_quarter_id
from quarterline.operators import derive, pulls, series
from quarterline.operators.reshape import period_columns
from quarterline.operators.star import CODES
from quarterline.session import ensure_checkpoint_dir
from quarterline.sources import tables as T

# Publication window (quarter ids, inclusive).
WINDOW = ("2005Q2", "2025Q4")
# Normalised labels of the headline series.
GDP_TOTAL = "gross domestic product"
CPI_HEADLINE = "0 - all items"
BOTH_SEXES = "Both sexes"


class Landed:
    """Typed and derived series of the landed tables under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, window=WINDOW,
                 areas: DataFrame | None = None, pull_filter=None):
        """``areas`` (one ``area`` column) restricts every current table to
        those normalised areas; ``pull_filter`` (a Column predicate on pull
        records) reproduces the state as of an earlier set of pulls."""
        self.spark = spark
        self.base_dir = base_dir
        ensure_checkpoint_dir(spark)
        self.areas = areas
        self.pull_filter = pull_filter
        self.lo, self.hi = (parse_quarter_id(q) for q in window)
        self._tables: dict[str, DataFrame] = {}
        self._sizes: dict[str, int] = {}

    def restricted(self, areas: DataFrame) -> Landed:
        """The same folder and pull records, for ``areas`` only."""
        other = Landed(self.spark, self.base_dir, areas=areas, pull_filter=self.pull_filter)
        other.lo, other.hi, other._tables, other._sizes = self.lo, self.hi, self._tables, self._sizes
        return other

    @cached_property
    def span(self) -> tuple[int, int]:
        """First and last quarter that any extract can hold a value for.

        Wide extracts name their periods in the header; the survey's come
        from its years, in one small aggregation.
        """
        quarters = [c.period for t in (T.GDP_GROWTH, T.GDP_LEVEL)
                    for c in period_columns(self.table(t).columns, "year_pair", "year_quarter")]
        quarters += [c.period // 3 for t in (T.CPI_HISTORY, T.CPI_CURRENT)
                     for c in period_columns(self.table(t).columns, "year_month")]
        year = F.when(F.trim("year").rlike("^[0-9]{4}$"), F.trim("year")).try_cast("int")
        for value in self.table(T.SURVEY).agg(F.min(year) * 4, F.max(year) * 4 + 3).first():
            quarters += [] if value is None else [value]
        return min(quarters), max(quarters)

    @cached_property
    def grid_cells(self) -> int:
        """About how many indicator values the areas hold over the whole span, which sizes tasks."""
        areas = reduce(DataFrame.union, [self.table(t).select("geolocation") for t in (T.SURVEY, T.GDP_GROWTH, T.GDP_LEVEL, T.CPI_HISTORY, T.CPI_CURRENT)])
        lo, hi = self.span
        return areas.agg(F.approx_count_distinct("geolocation")).first()[0] * (hi - lo + 1) * len(CODES)

    # -- raw and current rows ------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = T.read_table(self.spark, self.base_dir, name)
        return self._tables[name]

    def period_cells(self, name: str, layout: str) -> int:
        """Cells of a wide table's period columns, current or not; only file footers are read."""
        if name not in self._sizes:
            self._sizes[name] = self.table(name).count()
        return self._sizes[name] * len(period_columns(self.table(name).columns, layout))

    @cached_property
    def pull_log(self) -> DataFrame:
        log = self.table(T.PULL_LOG)
        return log if self.pull_filter is None else log.where(self.pull_filter)

    @cached_property
    def latest_files(self) -> DataFrame:
        return pulls.latest_pull_files(self.pull_log)

    @cached_property
    def current_files(self) -> DataFrame:
        """Distinct current files, written once to the shared work folder.

        Every current table joins against this list; checkpointing it keeps
        the pull-record derivation out of each table's plan (it is one row
        per landed file, so the write is small) and cuts its lineage.
        """
        return self.latest_files.select("output_file").distinct().checkpoint(eager=True)

    def current(self, name: str) -> DataFrame:
        rows = pulls.current_rows(self.table(name), self.current_files)
        if self.areas is None:
            return rows
        return (rows.withColumn("_area", area_label("geolocation"))
                .join(self.areas.select(F.col("area").alias("_area")), "_area", "left_semi")
                .drop("_area"))

    # -- survey --------------------------------------------------------------
    @cached_property
    def survey_typed(self) -> DataFrame:
        return series.survey_typed_rows(self.current(T.SURVEY))

    @cached_property
    def survey_quarters(self) -> DataFrame:
        """``area, sex, period, <rates>``: round-month quarterly rates."""
        return series.round_month_quarters(self.survey_typed)

    @cached_property
    def survey_both(self) -> DataFrame:
        """Round-month quarterly rates of the 'Both sexes' series."""
        return self.survey_quarters.where(F.col("sex") == BOTH_SEXES).drop("sex")

    @cached_property
    def underemployment_change(self) -> DataFrame:
        """``area, period, u, change_qoq, change_yoy`` on the full span."""
        keys = ["area"]
        return self.survey_both.select(
            "area", "period", F.col("underemployment_rate").alias("u"),
            derive.period_diff("underemployment_rate", 1, keys).alias("change_qoq"),
            derive.period_diff("underemployment_rate", 4, keys).alias("change_yoy"))

    # -- output --------------------------------------------------------------
    @cached_property
    def gdp_growth(self) -> DataFrame:
        """``area, label2 (industry), period, growth``, NULL cells kept."""
        return series.wide_series(self.current(T.GDP_GROWTH), "industry", "year_pair", "growth")

    @cached_property
    def gdp_level(self) -> DataFrame:
        return series.wide_series(self.current(T.GDP_LEVEL), "industry", "year_quarter", "level")

    @cached_property
    def gdp_total_growth(self) -> DataFrame:
        """``area, period, g``: published growth of the output total."""
        return (self.gdp_growth.where(F.col("label2") == GDP_TOTAL)
                .select("area", "period", F.col("growth").alias("g")))

    @cached_property
    def gdp_total_level(self) -> DataFrame:
        return (self.gdp_level.where(F.col("label2") == GDP_TOTAL)
                .select("area", "period", F.col("level").alias("y")))

    @cached_property
    def gdp_growth_qoq(self) -> DataFrame:
        return self.gdp_total_level.select(
            "area", "period", derive.pct_change("y", 1, ["area"]).alias("growth_qoq"))

    # -- prices --------------------------------------------------------------
    @cached_property
    def _cpi_stitch(self):
        legs = {"history": self.current(T.CPI_HISTORY), "current": self.current(T.CPI_CURRENT)}
        cells = sum(self.period_cells(t, "year_month") for t in (T.CPI_HISTORY, T.CPI_CURRENT))
        return series.stitch_legs(series.month_cells_of_legs(legs, "commodity_description", cells), cells=None)

    @cached_property
    def cpi_monthly(self) -> DataFrame:
        """``area, label2, month_p, value, leg``: stitched monthly index."""
        return self._cpi_stitch[0]

    @cached_property
    def cpi_overlaps(self) -> DataFrame:
        return self._cpi_stitch[1]

    @cached_property
    def cpi_quarter(self) -> DataFrame:
        """``area, label2, period, months_present, cpi``."""
        return series.complete_quarter_mean(self.cpi_monthly, ["area", "label2"], out_col="cpi")

    @cached_property
    def inflation_index(self) -> DataFrame:
        """``area, label2, period, cpi, inflation``: YoY from the quarterly index."""
        return self.cpi_quarter.select(
            "area", "label2", "period", "cpi",
            derive.pct_change("cpi", 4, ["area", "label2"]).alias("inflation"))

    @cached_property
    def headline_inflation(self) -> DataFrame:
        """``area, period, c, i``: headline index and its YoY inflation."""
        return (self.inflation_index.where(F.col("label2") == CPI_HEADLINE)
                .select("area", "period", F.col("cpi").alias("c"), F.col("inflation").alias("i")))

    @cached_property
    def published_inflation_monthly(self) -> DataFrame:
        """``area, label2, month_p, inflation``: published monthly YoY rates."""
        cur = self.current(T.INFLATION)
        single = series.drop_repeated_series(
            cur.withColumn("_a", area_label("geolocation"))
               .withColumn("_l", area_label("commodity_description")), ("_a", "_l"))
        return (series.month_cells(single.drop("_a", "_l"), "commodity_description")
                .select("area", "label2", "month_p", F.col("value").alias("inflation")))

    @cached_property
    def published_headline_quarterly(self) -> DataFrame:
        """``area, period, published``: quarterly mean of published headline rates."""
        monthly = self.published_inflation_monthly.where(F.col("label2") == CPI_HEADLINE)
        return (series.complete_quarter_mean(monthly, ["area"], value_col="inflation",
                                             out_col="published")
                .select("area", "period", "published"))
