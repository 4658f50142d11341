"""Calendar-aware derivations: lags, differences, growth rates, grids, clipping.

Lags count calendar quarters, not rows: ``x(t - k)`` is read through a range
frame exactly ``k`` periods back, so a hole gives NULL instead of the
nearest earlier row. All derivations of one series share one window
specification, so they share one exchange and one sort. Inputs are unique on
``(*keys, period)``, so a window group holds at most one row per calendar
quarter, whatever the table size.

Derive on the full span and clip last: ``clip`` is applied to the output of
the derivations, so values in the window's first quarters keep their
dependence on earlier quarters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterline.functions.periods import grid, quarter_id


def series_window(keys, order="period"):
    return Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)


def lag_exact(col: str | Column, k: int, keys, order="period") -> Column:
    """Value exactly ``k`` periods earlier in the same series, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.max(c).over(series_window(keys, order).rangeBetween(-k, -k))


def period_diff(col: str, k: int, keys, order="period") -> Column:
    """``x(t) - x(t-k)``; NULL when either side is NULL or absent."""
    return F.col(col) - lag_exact(col, k, keys, order)


def pct_change(col: str, k: int, keys, order="period") -> Column:
    """``(x(t) / x(t-k) - 1) * 100``; NULL when either is NULL or x(t-k) = 0."""
    prev = lag_exact(col, k, keys, order)
    return (F.try_divide(F.col(col), F.when(prev != 0, prev)) - 1) * 100


def densify(series: DataFrame, keys, lo: int, hi: int, areas: DataFrame | None = None,
            value_cols=None) -> DataFrame:
    """Put each series on the complete grid ``lo .. hi``; holes become NULL.

    Every key present in ``areas`` (default: keys of ``series``) gets one row
    per grid period; periods outside the grid are dropped. Nothing is filled.
    The grid is generated per key (no cross join).
    """
    keys = list(keys)
    base = (areas if areas is not None else series).select(*keys).distinct()
    frame = base.select(*keys, F.explode(grid(lo, hi)).alias("period"))
    data = series.where(F.col("period").between(lo, hi))
    if value_cols is not None:
        data = data.select(*keys, "period", *value_cols)
    return frame.join(data, keys + ["period"], "left")


def clip(df: DataFrame, lo: int, hi: int, col: str = "period") -> DataFrame:
    """Keep rows with ``lo <= period <= hi``; values are left unchanged."""
    return df.where(F.col(col).between(lo, hi))


def with_quarter_id(df: DataFrame, col: str = "period", name: str = "quarter_id") -> DataFrame:
    return df.withColumn(name, quarter_id(col))
