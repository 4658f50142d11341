"""Publishing jobs: the star schema as versioned runs, and what follows from it.

Each job reads the landed tables under ``base_dir`` and writes into a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``),
so concurrent or repeated runs never see each other's files:

- ``publication_gate``: what stands in the way of publishing, check by check.
- ``publish_indicator_star``: build, validate and commit one run; returns
  the run report.
- ``publish_run_report``: the report of a run, as ``section, name, value``.
- ``load_star_schema``: load a committed run (dimensions first), check keys,
  domains and foreign keys, and register the tables as views.
- ``export_analysis_csv``: CSV export with fixed order and rounding; returns
  the analysis table as written.
- ``check_reproducible``: rebuild from the same inputs and list differing
  rows.
- ``restart_publish_after_stop``: a publish stopped after some tables were
  written is rerun; only committed runs are visible and the result equals an
  uninterrupted run.
- ``incremental_republish``: rebuild only the areas touched by newer pulls
  and replace their rows in a new committed run.

Raw extracts carry flaws of their source, which the gate counts. The jobs that
show how publishing behaves waive the checks of the inputs unless told
otherwise (``waived=()``), and the commit record says so;
``publish_indicator_star`` waives none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.functions.labels import area_label
from quarterline.functions.periods import utc_day
from quarterline.operators import checks, pulls, star
from quarterline.plans.landed import Landed
from quarterline.plans.publish import (AREA_TABLES, INPUT_CHECKS, STAR_TABLES, Star, area_bucket, bucket_runs,
                                       check_reproducible as diff_runs, export_csv, gate, gate_checks,
                                       latest_run, publish, read_published, read_report, repeated_fact_keys, write_run)
from quarterline.session import fresh_dir
from quarterline.sources import tables as T

# Load order: dimensions before the tables that refer to them.
LOAD_ORDER = ("dim_quarter", "dim_indicator", "fact_indicator_quarter", "analysis_quarterly")


def publication_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check that publishing depends on, with the number of violations in the way."""
    return gate(gate_checks(Star(Landed(spark, base_dir), materialize=True)))


def publish_indicator_star(spark: SparkSession, base_dir: str, waived=()) -> DataFrame:
    """Publish one validated run of the star schema, only if every check passes; the run report."""
    return publish(Star(Landed(spark, base_dir), materialize=True), fresh_dir(spark, "star"), waived, raise_blocked=False)


def publish_run_report(spark: SparkSession, base_dir: str, waived=INPUT_CHECKS) -> DataFrame:
    """Publish a run and read the report that the publication keeps of it."""
    root = fresh_dir(spark, "star")
    publish(Star(Landed(spark, base_dir), materialize=True), root, waived)
    return read_report(spark, root, latest_run(spark, root))


def export_analysis_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the star tables as CSV; the analysis table read back as text."""
    star_ = Star(Landed(spark, base_dir), materialize=True)
    folder = fresh_dir(spark, "export")
    paths = export_csv(star_.tables(), folder)
    return spark.read.option("header", True).csv(paths["analysis_quarterly"])


def star_constraints(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Key, NOT NULL, domain and foreign-key violations of loaded star tables."""
    dq, di = tables["dim_quarter"], tables["dim_indicator"]
    fact, analysis = tables["fact_indicator_quarter"], tables["analysis_quarterly"]
    return {
        "dim_quarter.primary_key": checks.unique_key(dq, ["quarter_id"]),
        "dim_quarter.not_null": dq.where(F.col("quarter_id").isNull() | F.col("year").isNull()
                                         | F.col("quarter_num").isNull()),
        "dim_quarter.quarter_num_domain": dq.where(~F.col("quarter_num").between(1, 4)),
        "dim_indicator.primary_key": checks.unique_key(di, ["indicator_code"]),
        "dim_indicator.not_null": di.where(F.col("indicator_code").isNull()
                                           | F.col("is_model_input").isNull()),
        "fact_indicator_quarter.primary_key": repeated_fact_keys(fact),
        "fact_indicator_quarter.not_null":
            fact.where(F.col("area").isNull() | F.col("quarter_id").isNull()
                       | F.col("indicator_code").isNull() | F.col("value_status").isNull()),
        "fact_indicator_quarter.status_domain":
            fact.where(~F.col("value_status").isin("observed", "derived", "missing")),
        "fact_indicator_quarter.foreign_key_quarter":
            fact.join(F.broadcast(dq.select("quarter_id")), "quarter_id", "left_anti"),
        "fact_indicator_quarter.foreign_key_indicator":
            fact.join(F.broadcast(di.select("indicator_code")), "indicator_code", "left_anti"),
        "analysis_quarterly.primary_key": checks.unique_key(analysis, ["area", "quarter_id"]),
        "analysis_quarterly.foreign_key_quarter":
            analysis.join(F.broadcast(dq.select("quarter_id")), "quarter_id", "left_anti"),
    }


def load_star_schema(spark: SparkSession, base_dir: str, waived=INPUT_CHECKS) -> DataFrame:
    """Publish a run and load its tables, dimensions first, as temporary views.

    Returns ``table_name, constraint_name, rows, violations`` per constraint. The views are made
    only if every constraint holds. The dimensions are bounded by the calendar and the catalogue,
    so the joins against them broadcast.
    """
    root = fresh_dir(spark, "star")
    publish(Star(Landed(spark, base_dir), materialize=True), root, waived)
    tables = {name: read_published(spark, root, name) for name in LOAD_ORDER}
    return load_tables(tables)


def load_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Check the constraints of star tables and, if all hold, register the tables as views."""
    counts = [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("name"), "violations")
              for name, df in star_constraints(tables).items()]
    sizes = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    result = (reduce(DataFrame.unionByName, counts)
              .select(F.split("name", r"\.")[0].alias("table_name"), F.split("name", r"\.")[1].alias("constraint_name"), "violations")
              .join(reduce(DataFrame.unionByName, sizes), "table_name")
              .select("table_name", "constraint_name", "rows", "violations").checkpoint(eager=True))
    if result.where("violations > 0").isEmpty():
        for name in LOAD_ORDER:
            tables[name].createOrReplaceTempView(name)
    return result


def check_reproducible(spark: SparkSession, base_dir: str, waived=INPUT_CHECKS) -> DataFrame:
    """Publish a run, rebuild from the same inputs, and list rows that differ."""
    root = fresh_dir(spark, "star")
    publish(Star(Landed(spark, base_dir), materialize=True), root, waived)
    return diff_runs(Star(Landed(spark, base_dir), materialize=True), root)


def restart_publish_after_stop(spark: SparkSession, base_dir: str, waived=INPUT_CHECKS) -> DataFrame:
    """Stop a publish after its dimensions are written, then publish again.

    The stopped run never gets a commit record, so readers keep seeing
    nothing (or the previous run); the rerun writes a complete new run and
    commits it. Returns per table the visible run, its rows, and whether it
    equals a fresh uninterrupted build (``matches``).
    """
    star_ = Star(Landed(spark, base_dir), materialize=True)
    root = fresh_dir(spark, "star")
    stopped = write_run(star_, root, only=("dim_quarter", "dim_indicator"))
    if latest_run(spark, root) is not None:
        raise RuntimeError("an uncommitted run became visible")
    publish(star_, root, waived)
    visible = latest_run(spark, root)
    diff = diff_runs(Star(Landed(spark, base_dir), materialize=True), root, visible)
    differing = diff.groupBy("table_name").agg(F.count(F.lit(1)).alias("differing"))
    sizes = [read_published(spark, root, name, visible).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in STAR_TABLES]
    return (reduce(DataFrame.unionByName, sizes).join(differing, "table_name", "left")
            .select("table_name", F.lit(visible).alias("visible_run"),
                    F.lit(stopped).alias("stopped_run"), "rows",
                    (F.coalesce("differing", F.lit(0)) == 0).alias("matches")))


# -- incremental republish ---------------------------------------------------

def changed_files(before: DataFrame, after: DataFrame) -> DataFrame:
    """Files current in exactly one of two sets of current files."""
    b = before.select("output_file").distinct()
    a = after.select("output_file").distinct()
    return b.join(a, "output_file", "left_anti").unionByName(a.join(b, "output_file", "left_anti"))


def affected_areas(landed: Landed, files: DataFrame) -> DataFrame:
    """Areas holding rows in any of ``files`` across the data tables."""
    parts = [landed.table(t).join(files.withColumnRenamed("output_file", "source_file"),
                                  "source_file", "left_semi")
             .select(area_label("geolocation").alias("area"))
             for t in T.DATA_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def republish_areas(landed: Landed, root: str, areas: DataFrame, waived=()) -> str:
    """A new committed run in which ``areas`` are rebuilt from ``landed``, and all others stay.

    Only the buckets that hold an affected area are written. Their other areas are copied from the
    previous run; untouched buckets stay where earlier runs wrote them. Dimensions are rebuilt
    whole (they are bounded by the calendar and the catalogue).
    """
    spark = landed.spark
    previous = latest_run(spark, root)
    touched = [r[0] for r in areas.select(area_bucket()).distinct().collect()]
    star_ = Star(landed.restricted(areas), materialize=True)
    tables = star_.tables()
    for name in AREA_TABLES:
        kept = read_published(spark, root, name, previous, touched).join(areas, "area", "left_anti")
        tables[name] = tables[name].unionByName(kept)
    holders = {b: run for b, run in enumerate(bucket_runs(spark, root, previous)) if b not in touched}
    publish(star_, root, waived, tables=tables, unchanged=holders)
    return latest_run(spark, root)


def incremental_republish(spark: SparkSession, base_dir: str, waived=INPUT_CHECKS) -> DataFrame:
    """Publish as of the day before the latest pull, then apply the newer pulls.

    The first run sees the pull records retrieved before the last UTC day
    on which anything landed; the second step finds the areas whose files
    changed with the remaining records, rebuilds only those and commits a
    run that replaces their rows. Returns the resulting analysis table,
    which equals a full rebuild from all records.
    """
    full = Landed(spark, base_dir)
    last_day = pulls.landed_records(full.pull_log).agg(F.max("day").alias("d")).first()["d"]
    before = Landed(spark, base_dir, pull_filter=utc_day("retrieved_at_utc") < F.lit(last_day))
    root = fresh_dir(spark, "star")
    publish(Star(before, materialize=True), root, waived)
    areas = affected_areas(full, changed_files(before.current_files, full.current_files)).checkpoint(eager=True)
    return read_published(spark, root, "analysis_quarterly", republish_areas(full, root, areas, waived))
