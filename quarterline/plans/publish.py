"""The quarterly star schema: build, validate, publish as a versioned run.

``Star`` assembles the published tables from a ``Landed`` folder. ``publish`` is the only way to
make them visible: it writes them into a fresh run folder, runs the publication gate over the
inputs and the written tables (so the data checked is the data published), writes the run report
and only then commits the run by writing its commit record. Readers resolve the latest committed
run, so an interrupted or blocked run is never visible and a rerun simply produces a new run.

Layout under a publication root::

    runs/<run_id>/<table>/       parquet tables of one run; those keyed by area in buckets
    runs/<run_id>/_report/       run report (section, name, value)
    commits/<run_id>/            one-row commit record, written last

A commit record names, for each bucket of areas, the run that holds it. A run that rebuilds some
areas writes their buckets only and points to earlier runs for the others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarterline import session
from quarterline.functions.periods import format_quarter_id, quarter_id
from quarterline.operators import checks, derive, pulls, questions, reconcile, star
from quarterline.plans.landed import BOTH_SEXES, Landed
from quarterline.sources import tables as T

STAR_TABLES = ("dim_quarter", "dim_indicator", "fact_indicator_quarter", "analysis_quarterly")
# Tables keyed by area, written in buckets of areas.
AREA_TABLES = ("fact_indicator_quarter", "analysis_quarterly")
BUCKETS = 64
# Checks of the inputs and derived series, see ``gate_checks``.
INPUT_CHECKS = ("check_required_columns", "check_annual_present", "check_unique_keys", "check_single_series_row",
                "check_year_pairs", "check_contiguous", "check_accepted_values", "check_numeric_cells",
                "check_finite_ratios", "check_pull_complete", "check_canary", "check_ranges",
                "reconcile_inflation", "check_not_null", "cpi_overlap", "leading_nulls")
COMMIT = ("run_id string, committed_at timestamp, window_lo string, window_hi string, waived array<string>, "
          "bucket_runs array<string>")


class PublishBlocked(RuntimeError):
    """Raised when a gating check has violations; nothing was committed."""


class Star:
    """The star-schema tables and their checks for one landed folder."""

    def __init__(self, landed: Landed, tolerance: float = reconcile.DEFAULT_TOLERANCE,
                 materialize: bool = False):
        """``materialize`` writes the full-span indicator frame once to the
        shared work folder (a checkpoint), so the four published tables, the
        checks and the report read it instead of deriving it again."""
        self.L = landed
        self.spark = landed.spark
        self.tolerance = tolerance
        self.materialize = materialize

    @cached_property
    def frame(self) -> DataFrame:
        L = self.L
        frame = star.indicator_frame(L.survey_both, L.gdp_total_growth, L.gdp_total_level,
                                     L.headline_inflation.select("area", "period", "c"),
                                     *L.span, cells=L.grid_cells)
        return frame.checkpoint(eager=True) if self.materialize else frame

    @cached_property
    def frame_output(self) -> DataFrame:
        return self.frame.select("area", quarter_id("period").alias("quarter_id"), *star.CODES)

    @cached_property
    def lineage(self) -> DataFrame:
        current = {t: self.L.current(t) for t in star.DATASET_TABLE.values()}
        return star.lineage(current, self.L.latest_files)

    @cached_property
    def lineage_by_indicator(self) -> DataFrame:
        return star.attach_lineage(self.spark, self.lineage)

    @cached_property
    def fact(self) -> DataFrame:
        return star.build_fact(self.frame, self.lineage_by_indicator, self.L.lo, self.L.hi, self.L.grid_cells)

    @cached_property
    def fact_output(self) -> DataFrame:
        return self.fact.drop("period")

    @cached_property
    def analysis(self) -> DataFrame:
        return star.build_analysis(star.with_lags(self.frame), self.L.lo, self.L.hi)

    @cached_property
    def analysis_output(self) -> DataFrame:
        return self.analysis.drop("period")

    @cached_property
    def dim_quarter(self) -> DataFrame:
        return star.dim_quarter(self.spark, self.L.lo, self.L.hi)

    @cached_property
    def dim_indicator(self) -> DataFrame:
        return star.dim_indicator(self.spark, self.L.pull_log)

    @cached_property
    def pivoted_fact(self) -> DataFrame:
        return pivot_fact_checked(self.fact_output)

    @cached_property
    def incomplete_indicators(self) -> DataFrame:
        return questions.incomplete_indicators(self.dim_indicator, self.fact, self.fact, star.CODES)

    @cached_property
    def reconciliation(self) -> DataFrame:
        """Computed headline inflation (from the frame) against published rates."""
        computed = self.frame.select("area", "period", F.col("inflation_yoy").alias("computed"))
        return reconcile.reconcile(computed, self.L.published_headline_quarterly,
                                   tolerance=self.tolerance)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_quarter": self.dim_quarter, "dim_indicator": self.dim_indicator,
                "fact_indicator_quarter": self.fact_output,
                "analysis_quarterly": self.analysis_output}


def gate_checks(star_: Star, canaries=checks.DEFAULT_CANARIES) -> dict[str, DataFrame]:
    """Everything in the inputs and derived series that stands in the way of publishing, by check.

    A DataFrame holds one row per violation, or their number in its column ``nulls``. Only current
    files count.
    """
    L, spark = star_.L, star_.spark
    current = {t: L.current(t) for t in T.DATA_TABLES}
    survey = current[T.SURVEY]
    growth = L.gdp_total_growth.select("area", quarter_id("period").alias("quarter_id"), F.col("g").alias("value"))
    repeated = [checks.single_series_row(t, current[t], label) for t, label in T.SERIES_LABEL.items()]
    nulls = checks.not_null(L.survey_typed, ["area", "sex", "year", "month"])
    return {
        "check_required_columns": checks.required_columns(spark, {t: df.columns for t, df in current.items()}),
        "check_annual_present": checks.annual_present(survey),
        "check_unique_keys": checks.unique_survey_keys(L.survey_typed),
        "check_single_series_row": reduce(DataFrame.unionByName, repeated),
        "check_year_pairs": checks.year_pairs(spark, current[T.GDP_GROWTH].columns),
        "check_contiguous": checks.contiguous(L.survey_both.select("area", "period"), ["area"], L.lo, L.hi),
        "check_accepted_values": checks.accepted_values(survey),
        "check_numeric_cells": checks.numeric_cells(survey),
        "check_finite_ratios": checks.finite_ratios(L.gdp_total_level, L.cpi_quarter),
        "check_pull_complete": checks.pull_complete(L.latest_files, current),
        "check_canary": checks.canary(spark, growth, canaries).where("not passed"),
        "check_ranges": checks.ranges(spark, checks.ranged_values(L.survey_both, L.headline_inflation)).where("not passed"),
        "reconcile_inflation": star_.reconciliation.where("not passed"),
        "check_not_null": nulls,
        "cpi_overlap": L.cpi_overlaps.select("area", "label2").distinct(),
        "leading_nulls": checks.leading_nulls(derive.clip(star_.frame, L.lo, L.hi), {c: star.EXPECTED_LEADING_NULLS.get(c, 0) for c in star.CODES}, L.lo),
    }


def gate(checks_by_name: dict[str, DataFrame]) -> DataFrame:
    """``check, violations, passed``, one row per check; a failing one never hides the others."""
    def number(df: DataFrame):
        return F.coalesce(F.sum("nulls"), F.lit(0)) if "nulls" in df.columns else F.count(F.lit(1))

    counts = [df.agg(number(df).alias("violations")).select(F.lit(name).alias("check"), "violations")
              for name, df in checks_by_name.items()]
    return reduce(DataFrame.unionByName, counts).withColumn("passed", F.col("violations") == 0)


def pivot_fact_checked(fact: DataFrame) -> DataFrame:
    """Pivot the long fact to one column per catalogue code; a repeated key fails the job."""
    value = F.when(F.count(F.lit(1)) > 1,
                   F.raise_error(F.lit("repeated (area, quarter_id, indicator_code) in fact"))
                   ).otherwise(F.first("value")).cast("double")
    return (fact.groupBy("area", "quarter_id").pivot("indicator_code", list(star.CODES))
            .agg(value))


def star_checks(spark: SparkSession, tables: dict[str, DataFrame], lo: int, hi: int) -> dict[str, DataFrame]:
    """Violations of the published tables' keys, domains and foreign keys, and between the tables."""
    fact, analysis = tables["fact_indicator_quarter"], tables["analysis_quarterly"]
    cat = star.catalogue(spark).select("indicator_code")
    quarters = star.dim_quarter(spark, lo, hi).select("quarter_id")
    return {
        "fact_unique_key": repeated_fact_keys(fact),
        "fact_foreign_key_indicator": fact.join(F.broadcast(cat), "indicator_code", "left_anti"),
        "fact_foreign_key_quarter": fact.join(F.broadcast(quarters), "quarter_id", "left_anti"),
        "fact_accepted_status": fact.where(~F.coalesce(
            F.col("value_status").isin("observed", "derived", "missing"), F.lit(False))),
        "fact_not_null": fact.where(F.col("area").isNull() | F.col("quarter_id").isNull()
                                    | F.col("indicator_code").isNull()),
        "analysis_unique_key": checks.unique_key(analysis, ["area", "quarter_id"]),
        "analysis_matches_fact": fact_differences(fact, analysis),
    }


def repeated_fact_keys(fact: DataFrame) -> DataFrame:
    """Keys that a written fact holds more than once.

    Nearly all keys differ, so counting them in the tasks of the scan would only fill its memory.
    """
    keys = ["area", "quarter_id", "indicator_code"]
    return checks.unique_key(session.deal(fact.select(*keys), fact.count(), "area"), keys)


def fact_differences(fact: DataFrame, analysis: DataFrame) -> DataFrame:
    """Areas and quarters whose indicators differ between the long fact and the analysis table."""
    wide = fact.groupBy("area", "quarter_id").agg(*[
        F.max(F.when(F.col("indicator_code") == c, F.col("value"))).alias(c) for c in star.CODES])
    a = wide.select("area", "quarter_id", F.struct(*star.CODES).alias("a"))
    b = analysis.select("area", "quarter_id", F.struct(*star.CODES).alias("b"))
    return a.join(b, ["area", "quarter_id"], "full").where(~F.col("a").eqNullSafe(F.col("b")))


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Commit records under a publication root (empty when none)."""
    try:
        return spark.read.schema(COMMIT).json(f"{root}/commits/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT)


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The most recently committed run id, or None."""
    row = committed_runs(spark, root).orderBy(F.desc("committed_at"), F.desc("run_id")).first()
    return row["run_id"] if row else None


def bucket_runs(spark: SparkSession, root: str, run_id: str) -> list[str]:
    """The run that holds each bucket of areas, as a committed run sees them."""
    return committed_runs(spark, root).where(F.col("run_id") == run_id).first()["bucket_runs"]


def read_published(spark: SparkSession, root: str, table: str, run_id: str | None = None,
                   buckets: list[int] | None = None) -> DataFrame:
    """A table as a committed run (default: the latest) shows it; ``buckets`` restricts the areas read."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    if table not in AREA_TABLES:
        return spark.read.parquet(f"{root}/runs/{run_id}/{table}")
    held: dict[str, list[int]] = {}
    for bucket, holder in enumerate(bucket_runs(spark, root, run_id)):
        if buckets is None or bucket in buckets:
            held.setdefault(holder, []).append(bucket)
    held = held or {run_id: []}
    parts = [_read_written(spark, root, holder, table, own) for holder, own in held.items()]
    return reduce(DataFrame.unionByName, parts)


def _read_written(spark: SparkSession, root: str, run_id: str, table: str, buckets: list[int] | None = None) -> DataFrame:
    rows = spark.read.parquet(f"{root}/runs/{run_id}/{table}")
    if table not in AREA_TABLES:
        return rows
    # The bucket is a folder, so others are not read.
    return (rows if buckets is None else rows.where(F.col("bucket").isin(buckets))).drop("bucket")


def area_bucket() -> Column:
    return F.pmod(F.xxhash64("area"), F.lit(BUCKETS)).cast("int")


def in_buckets(df: DataFrame, rows: int) -> DataFrame:
    """Add the ``bucket`` of each area; a task holds one bucket, or a part of it the more ``rows`` there are.

    Writing by bucket sorts a task's rows, so tasks that hold several whole buckets would need
    memory in proportion to the table.
    """
    parts = max(1, -(-rows // (BUCKETS * session.ROWS_PER_TASK)))
    task = area_bucket() * parts + F.pmod(F.hash("area"), F.lit(parts))
    return df.withColumn("bucket", area_bucket()).repartitionById(BUCKETS * parts, task)


def write_run(star_: Star, root: str, run_id: str | None = None, only=None,
              tables: dict[str, DataFrame] | None = None) -> str:
    """Write the star tables of one run (no commit). Returns the run id.

    ``tables`` replaces the tables built by ``star_`` (used to merge a
    partial rebuild with a previous run); ``only`` writes a subset.
    """
    run_id = run_id or uuid.uuid4().hex
    for name, df in (tables or star_.tables()).items():
        if only is not None and name not in only:
            continue
        if name in AREA_TABLES:
            writer = in_buckets(df, star_.L.grid_cells).write.partitionBy("bucket")
        else:
            writer = df.write
        writer.mode("errorifexists").parquet(f"{root}/runs/{run_id}/{name}")
    return run_id


def publish(star_: Star, root: str, waived=(), run_id: str | None = None, raise_blocked: bool = True,
            tables: dict[str, DataFrame] | None = None, unchanged: dict[int, str] | None = None) -> DataFrame:
    """Write, validate and commit one run; returns its report as a DataFrame.

    The gate covers the inputs (``gate_checks``) and the tables as written (``star_checks``). When
    any check has violations the report is written without a commit, and ``PublishBlocked`` is
    raised unless ``raise_blocked`` is false. ``waived`` names input checks whose violations are
    known and accepted for this run; the commit record keeps their names. Checks of the written
    tables cannot be waived. ``tables`` replaces the tables built by ``star_``; ``unchanged`` maps
    buckets of areas that they leave out to the earlier runs that hold them.
    """
    spark = star_.spark
    if unknown := set(waived) - set(INPUT_CHECKS):
        raise ValueError(f"only input checks can be waived, not {', '.join(sorted(unknown))}")
    run_id = write_run(star_, root, run_id, tables=tables)
    written = {t: _read_written(spark, root, run_id, t) for t in STAR_TABLES}
    found = star_checks(spark, written, star_.L.lo, star_.L.hi)
    if set(waived) != set(INPUT_CHECKS):
        found |= {name: df for name, df in gate_checks(star_).items() if name not in waived}
    counts = {r["check"]: r["violations"] for r in gate(found).collect()}
    blocked = [name for name, violations in counts.items() if violations]
    report = run_report(star_, written, counts, run_id, blocked, waived)
    report.write.json(f"{root}/runs/{run_id}/_report")
    if blocked and raise_blocked:
        raise PublishBlocked(f"run {run_id} not committed; failing checks: {', '.join(blocked)}")
    if not blocked:
        holders = [(unchanged or {}).get(bucket, run_id) for bucket in range(BUCKETS)]
        commit = (run_id, dt.datetime.now(dt.timezone.utc), format_quarter_id(star_.L.lo), format_quarter_id(star_.L.hi), list(waived), holders)
        spark.createDataFrame([commit], COMMIT).coalesce(1).write.json(f"{root}/commits/{run_id}")
    return read_report(spark, root, run_id)


def read_report(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The report of a run, committed or blocked, as ``section, name, value``."""
    return spark.read.schema("section string, name string, value string").json(f"{root}/runs/{run_id}/_report")


def run_report(star_: Star, written: dict[str, DataFrame], counts: dict[str, int], run_id: str,
               blocked, waived=()) -> DataFrame:
    """The run report as ``section, name, value`` rows (value as text).

    Window, input files with their sizes and digests, row counts, NULL
    counts per indicator, diagnostics of the reconciliation and of the survey
    estimator (round month against three-month mean), and check results; all
    aggregates are computed from the written tables in one union.
    """
    spark = star_.spark
    L = star_.L
    head = spark.createDataFrame(
        [("run", "run_id", run_id), ("window", "first_quarter", format_quarter_id(L.lo)),
         ("window", "last_quarter", format_quarter_id(L.hi)),
         ("run", "status", "blocked" if blocked else "committed")],
        "section string, name string, value string")
    inputs = (pulls.landed_records(L.pull_log).join(L.current_files, "output_file", "left_semi")
              .groupBy("output_file").agg(F.max_by(F.struct("bytes", "sha256"), "retrieved_at_utc")
                                          .alias("r"))
              .select(F.lit("input").alias("section"), F.col("output_file").alias("name"),
                      F.concat_ws(" ", F.col("r.bytes").cast("string"), F.col("r.sha256")).alias("value")))
    rows = None
    for t, df in written.items():
        part = df.agg(F.count(F.lit(1)).cast("string").alias("value")) \
            .select(F.lit("rows").alias("section"), F.lit(t).alias("name"), "value")
        rows = part if rows is None else rows.unionByName(part)
    nulls = (written["fact_indicator_quarter"].groupBy("indicator_code")
             .agg(F.count_if(F.col("value").isNull()).cast("string").alias("value"))
             .select(F.lit("nulls").alias("section"), F.col("indicator_code").alias("name"), "value"))
    rec = star_.reconciliation.agg(
        F.count(F.lit(1)).alias("areas"), F.count_if("passed").alias("passed"),
        F.max("max_abs_gap").alias("max_abs_gap"))
    diag = rec.select(F.inline(F.array(*[
        F.struct(F.lit("reconciliation").alias("section"), F.lit(name).alias("name"),
                 F.col(src).cast("string").alias("value"))
        for name, src in (("areas", "areas"), ("areas_passed", "passed"),
                          ("max_abs_gap", "max_abs_gap"))])))
    bias = reconcile.estimator_bias(L.survey_typed.where(F.col("sex") == BOTH_SEXES)).agg(
        F.count(F.lit(1)).alias("areas"), F.sum("n").alias("quarters"), F.sum("higher").alias("quarters_higher"),
        (F.sum(F.col("n") * F.col("mean_gap")) / F.sum("n")).alias("mean_gap"), F.max("max_abs_gap").alias("max_abs_gap"))
    diag = diag.unionByName(bias.select(F.inline(F.array(*[
        F.struct(F.lit("estimator").alias("section"), F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
        for c in bias.columns]))))
    check_rows = spark.createDataFrame(
        [("check", name, "passed" if n == 0 else f"failed:{n}") for name, n in counts.items()]
        + [("check", name, "waived") for name in waived],
        "section string, name string, value string")
    return head.unionByName(inputs).unionByName(rows).unionByName(nulls).unionByName(diag) \
        .unionByName(check_rows)


def _digests(table: DataFrame, bucket: Column) -> DataFrame:
    """Order-free digests of a table's rows per bucket."""
    row = F.xxhash64(*table.columns)
    return table.groupBy(bucket.alias("bucket")).agg(
        F.struct(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).alias("digest"))


def check_reproducible(star_: Star, root: str, run_id: str | None = None) -> DataFrame:
    """Rows that differ between a committed run and a rebuild from the same inputs.

    ``table_name, side, row`` where side is ``published_only`` or
    ``rebuilt_only`` and ``row`` the row as JSON; the report is excluded.
    Empty when the rebuild reproduces the run. Both builds are compared by
    digests of buckets of keys first; only rows of buckets that differ are
    shuffled.
    """
    spark = star_.spark
    run_id = run_id or latest_run(spark, root)
    out = spark.createDataFrame([], "table_name string, side string, row string")
    for name, rebuilt in star_.tables().items():
        published = read_published(spark, root, name, run_id).select(*rebuilt.columns)
        bucket = F.pmod(F.xxhash64(rebuilt.columns[0]), F.lit(BUCKETS))
        a, b = _digests(published, bucket), _digests(rebuilt, bucket)
        both = a.withColumnRenamed("digest", "a").join(b.withColumnRenamed("digest", "b"), "bucket", "full")
        differing = [r["bucket"] for r in both.where(~F.col("a").eqNullSafe(F.col("b"))).select("bucket").collect()]
        if not differing:
            continue
        sides = {"published_only": published.where(bucket.isin(differing)), "rebuilt_only": rebuilt.where(bucket.isin(differing))}
        for (side, rows), other in zip(sides.items(), reversed(sides.values()), strict=True):
            out = out.unionByName(rows.exceptAll(other).select(
                F.lit(name).alias("table_name"), F.lit(side).alias("side"), F.to_json(F.struct("*")).alias("row")))
    return out


def export_csv(tables: dict[str, DataFrame], folder: str, digits: int = 4) -> dict[str, str]:
    """Write tables as CSV with fixed row and column order and rounded measures.

    Doubles are rounded to ``digits`` decimals, dates are ISO, NULL is an
    empty cell. Rows are range-partitioned by the table key, so part files
    concatenated in name order give the sorted table.
    """
    keys = {"dim_quarter": ["quarter_id"], "dim_indicator": ["indicator_code"],
            "fact_indicator_quarter": ["area", "quarter_id", "ordinal"],
            "analysis_quarterly": ["area", "quarter_id"]}
    paths = {}
    for name, df in tables.items():
        cols = []
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            if f.dataType.typeName() == "double":
                # A decimal is written plainly, never with an exponent.
                c = F.round(c, digits).cast(f"decimal(38,{digits})")
            cols.append(c.alias(f.name))
        out = df
        order = keys.get(name, df.columns[:1])
        if name == "fact_indicator_quarter":
            cat = star.catalogue(df.sparkSession).select("indicator_code", "ordinal")
            out = out.join(F.broadcast(cat), "indicator_code", "left")
        out = out.repartitionByRange(*order).sortWithinPartitions(*order).select(*cols)
        path = f"{folder}/{name}"
        out.write.mode("overwrite").option("header", True).option("emptyValue", "") \
            .option("nullValue", "").option("dateFormat", "yyyy-MM-dd").csv(path)
        paths[name] = path
    return paths
