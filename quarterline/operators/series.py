"""Typed series from current landed rows.

Duplicates are errors and are never dropped silently: a series with a
repeated period is left out of the typed series and reported by the checks.
Duplicate detection is a grouped count with map-side partial aggregation,
so any group of copies, however large, collapses before the shuffle; the
set of repeated series is then anti-joined back (broadcast at run time when
small, skew-split when not).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.cells import parse_number
from quarterline.functions.labels import area_label
from quarterline.functions.periods import month_number, quarter_of_month, quarter_period
from quarterline.operators.reshape import melt, period_columns
from quarterline.session import deal, deal_coarsely
from quarterline.sources.tables import SURVEY_RATES


def repeated_keys(df: DataFrame, series_keys, period_keys) -> DataFrame:
    """Series keys having some period key more than once."""
    return (df.groupBy(*series_keys, *period_keys).count()
            .where(F.col("count") > 1)
            .select(*series_keys).distinct())


def drop_repeated_series(df: DataFrame, series_keys, period_keys=()) -> DataFrame:
    """Leave out every series (by ``series_keys``) with a repeated period."""
    return df.join(repeated_keys(df, series_keys, period_keys), list(series_keys), "left_anti")


def survey_typed_rows(current: DataFrame) -> DataFrame:
    """Current survey rows whose month label is a month name, typed.

    ``Annual`` and any other label give no row. ``area`` is the normalised
    geolocation; ``year`` is the integer year label (NULL when not one);
    rates are parsed cells. Repeated rows stay.
    """
    month = month_number("month")
    year_text = F.trim(F.col("year"))
    year = F.when(year_text.rlike(r"^[0-9]{1,9}$"), year_text.cast("int"))
    return current.where(month.isNotNull()).select(
        "source_file", "row_no", area_label("geolocation").alias("area"), "sex",
        year.alias("year"), month.alias("month"),
        *[parse_number(r).alias(r) for r in SURVEY_RATES])


def round_month_quarters(typed: DataFrame, keys=("area", "sex"), measures=SURVEY_RATES) -> DataFrame:
    """Quarterly values taking each quarter's first month (Jan, Apr, Jul, Oct).

    Other months are ignored and a missing round-month value is never
    replaced. Series with a repeated (year, month) are left out. Output:
    ``*keys, period, *measures``.
    """
    clean = drop_repeated_series(typed, keys, ("year", "month"))
    return (clean.where(F.col("month").isin(1, 4, 7, 10) & F.col("year").isNotNull())
            .select(*keys, quarter_period("year", quarter_of_month("month")).alias("period"),
                    *measures))


def wide_series(current: DataFrame, label_col: str, layout: str, value_name: str,
                keep_null: bool = True) -> DataFrame:
    """Long series ``area, <label>, period, value`` from current wide rows.

    ``area`` and the series label are normalised. A series present in more
    than one current row repeats every period and is left out.
    """
    cols = period_columns(current.columns, layout)
    keyed = current.select(area_label("geolocation").alias("area"),
                           area_label(label_col).alias("label2"),
                           *[F.col(f"`{c.name}`") for c in cols])
    single = drop_repeated_series(keyed, ("area", "label2"))
    long = melt(single, ["area", "label2"], cols).select("area", "label2", "period",
                                                         F.col("value").alias(value_name))
    return long if keep_null else long.where(F.col(value_name).isNotNull())


def month_cells(current: DataFrame, label_col: str) -> DataFrame:
    """Non-missing monthly cells ``area, label2, month_p, value``."""
    cols = period_columns(current.columns, "year_month")
    keyed = current.select(area_label("geolocation").alias("area"),
                           area_label(label_col).alias("label2"),
                           *[F.col(f"`{c.name}`") for c in cols])
    return (melt(keyed, ["area", "label2"], cols)
            .where(F.col("value").isNotNull())
            .select("area", "label2", F.col("period").alias("month_p"), "value"))


def month_cells_of_legs(legs: dict[str, DataFrame], label_col: str, cells: int) -> DataFrame:
    """Non-missing monthly cells of several extracts: ``area, label2, month_p, value, leg``.

    Rows are partitioned by series while still wide: a row with all its months is far smaller than
    a row per month, and the unpivot then runs in tasks sized by ``cells``, not in those of the
    scan, which may hold a whole large file.
    """
    months = {leg: period_columns(current.columns, "year_month") for leg, current in legs.items()}
    if not all(months.values()):
        raise ValueError("no period column of the requested layout")
    wide = reduce(DataFrame.unionByName, [
        deal_coarsely(current.select(area_label("geolocation").alias("area"), area_label(label_col).alias("label2"), F.lit(leg).alias("leg"),
                                     F.array(*[F.col(f"`{c.name}`").cast("string") for c in months[leg]]).alias("cells")),
                      cells, "area", "label2")
        for leg, current in legs.items()])
    long = deal(wide, cells, "area", "label2").select("area", "label2", "leg", F.posexplode("cells").alias("ordinal", "cell"))
    month = F.coalesce(*[F.when(F.col("leg") == leg, F.element_at(F.array(*[F.lit(c.period) for c in cols]), F.col("ordinal") + 1))
                         for leg, cols in months.items()])
    return (long.select("area", "label2", month.alias("month_p"), parse_number("cell").alias("value"), "leg")
            .where(F.col("value").isNotNull()))


def stitch_legs(*legs: DataFrame, cells: int | None = 0) -> tuple[DataFrame, DataFrame]:
    """Join monthly legs without rebasing; overlapping values fail a series.

    Returns ``(stitched, overlaps)``. ``overlaps`` lists each month of a
    series holding more than one value (within a leg or across legs); such
    series are left out of ``stitched`` entirely. The legs are shuffled
    once: after the grouping a series holds one row per month, so the
    series-wide flag is a window over a calendar-bounded group. ``cells``
    bounds the number of cells in all legs, which sizes the tasks; None
    leaves legs that are partitioned by series already as they are.
    """
    union = legs[0]
    for leg in legs[1:]:
        union = union.unionByName(leg)
    # Dealt by series once: the groups by month and quarter and the windows over a series stay put.
    if cells is not None:
        union = deal(union, cells, "area", "label2")
    per_month = (union.groupBy("area", "label2", "month_p")
                 .agg(F.count("value").alias("values"), F.max("value").alias("value"),
                      F.max("leg").alias("leg"), F.collect_set("leg").alias("legs")))
    series = Window.partitionBy("area", "label2")
    flagged = per_month.withColumn("_bad", F.max(F.col("values") > 1).over(series))
    overlaps = per_month.where(F.col("values") > 1)
    stitched = flagged.where(~F.col("_bad")).select("area", "label2", "month_p", "value", "leg")
    return stitched, overlaps.select("area", "label2", "month_p", "values",
                                     F.array_sort("legs").alias("legs"))


def complete_quarter_mean(monthly: DataFrame, keys, month_col="month_p", value_col="value",
                          out_col="value") -> DataFrame:
    """Quarterly mean of monthly values, only where all three months exist.

    Output ``*keys, period, months_present, <out_col>``; a partial quarter
    keeps its row with months_present 1 or 2 and a NULL mean. The three
    months are added in calendar order, so the result does not depend on
    row order.
    """
    m = F.col(month_col)
    pos = F.pmod(m, F.lit(3))
    return (monthly.groupBy(*keys, F.floor(m / 3).cast("int").alias("period"))
            .agg(F.count(value_col).cast("int").alias("months_present"),
                 F.max(F.when(pos == 0, F.col(value_col))).alias("_m1"),
                 F.max(F.when(pos == 1, F.col(value_col))).alias("_m2"),
                 F.max(F.when(pos == 2, F.col(value_col))).alias("_m3"))
            .select(*keys, "period", "months_present",
                    F.when(F.col("months_present") == 3,
                           (F.col("_m1") + F.col("_m2") + F.col("_m3")) / 3).alias(out_col)))
