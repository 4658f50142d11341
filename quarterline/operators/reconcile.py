"""Cross-checks of series against independent estimates.

- ``reconcile``: computed inflation against the quarterly mean of published
  monthly inflation, per series: overlap count, largest gap, its quarter
  and a pass flag against a tolerance. A failing series blocks publishing.
- ``estimator_bias``: the survey's round-month value against the mean of
  the quarter's three months.

The worst quarter is ``min_by(period, (-|gap|, period))``, so the earliest
quarter wins a tie; every statistic is one grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions.periods import quarter_id
from quarterline.operators.series import drop_repeated_series

DEFAULT_TOLERANCE = 0.10


def worst(period="period", gap="gap"):
    """The period of the largest |gap|, earliest on a tie (NULL gaps ignored)."""
    key = F.when(F.col(gap).isNotNull(), F.struct((-F.abs(F.col(gap))).alias("a"), F.col(period).alias("p")))
    return F.min(key).getField("p")


def gaps(computed: DataFrame, published: DataFrame, keys=("area",)) -> DataFrame:
    """``*keys, period, computed, published, gap`` on quarters where both exist."""
    keys = list(keys)
    return (computed.where(F.col("computed").isNotNull())
            .join(published.where(F.col("published").isNotNull()), keys + ["period"], "inner")
            .select(*keys, "period", "computed", "published",
                    (F.col("computed") - F.col("published")).alias("gap")))


def reconcile(computed: DataFrame, published: DataFrame, keys=("area",),
              tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Overlap, largest absolute gap, its quarter and pass flag per series.

    Series with a computed or a published value but no overlap get ``n = 0``,
    NULL gap and quarter, and fail.
    """
    keys = list(keys)
    series = (computed.where(F.col("computed").isNotNull()).select(*keys)
              .unionByName(published.where(F.col("published").isNotNull()).select(*keys))
              .distinct())
    g = gaps(computed, published, keys)
    stats = g.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 F.max(F.abs("gap")).alias("max_abs_gap"),
                                 worst().alias("worst_period"))
    return (series.join(stats, keys, "left")
            .select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "max_abs_gap",
                    quarter_id("worst_period").alias("worst_quarter"),
                    F.coalesce((F.col("n") > 0) & (F.col("max_abs_gap") <= tolerance),
                               F.lit(False)).alias("passed")))


def worst_gap_period(computed: DataFrame, published: DataFrame, keys=("area",)) -> DataFrame:
    """Per series with an overlap: the quarter of the largest |gap| and its signed gap."""
    keys = list(keys)
    g = gaps(computed, published, keys)
    key = F.struct((-F.abs(F.col("gap"))).alias("a"), F.col("period").alias("p"), F.col("gap"))
    best = g.groupBy(*keys).agg(F.min(key).alias("w"))
    return best.select(*keys, quarter_id(F.col("w.p")).alias("quarter_id"),
                       F.col("w.gap").alias("gap"))


def estimator_bias(typed: DataFrame, keys=("area",), measure="underemployment_rate") -> DataFrame:
    """Round-month value minus the three-month mean, per series.

    ``typed`` holds typed monthly rows (one sex). A quarter counts when its
    first month and all three months have a value. Series with a repeated
    (year, month) are left out (no row); series with no counted quarter give
    ``n = 0, higher = 0`` and NULL statistics.
    """
    keys = list(keys)
    clean = drop_repeated_series(typed, keys, ("year", "month"))
    m = F.col("month")
    per_q = (clean.where(F.col("year").isNotNull())
             .groupBy(*keys, (F.col("year") * 4 + F.floor((m - 1) / 3)).cast("int").alias("period"))
             .agg(F.count(measure).alias("k"),
                  F.max(F.when(F.pmod(m - 1, F.lit(3)) == 0, F.col(measure))).alias("m1"),
                  F.max(F.when(F.pmod(m - 1, F.lit(3)) == 1, F.col(measure))).alias("m2"),
                  F.max(F.when(F.pmod(m - 1, F.lit(3)) == 2, F.col(measure))).alias("m3")))
    counted = per_q.where((F.col("k") == 3) & F.col("m1").isNotNull()).select(
        *keys, "period", (F.col("m1") - (F.col("m1") + F.col("m2") + F.col("m3")) / 3).alias("gap"))
    stats = counted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("gap").alias("mean_gap"),
        F.count_if(F.col("gap") > 0).alias("higher"), F.max(F.abs("gap")).alias("max_abs_gap"),
        worst().alias("worst_period"))
    areas = clean.select(*keys).distinct()
    return (areas.join(stats, keys, "left")
            .select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_gap",
                    F.coalesce("higher", F.lit(0)).cast("bigint").alias("higher"), "max_abs_gap",
                    quarter_id("worst_period").alias("worst_quarter")))
