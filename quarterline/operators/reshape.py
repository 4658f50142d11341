"""Wide period tables to long cells.

A wide extract holds one row per series and one text column per period. Its
period columns are recognised by name, per layout:

- ``year_pair``: ``pY1_Y2_qN``, year-on-year growth; the period is quarter N
  of the second year Y2.
- ``year_quarter``: ``pYYYY_qN``, quarter N of YYYY.
- ``year_month``: ``pYYYY_mon`` with ``mon`` in ``jan`` .. ``dec``.
- ``year_average``: ``pYYYY_ave``, the annual mean, an aggregate that is
  never a period.

Column names are parsed once on the driver from the schema; the unpivot is a
narrow generator (no shuffle) that attaches each cell's period by position.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions.cells import parse_number
from quarterline.functions.periods import MONTH_ABBREVIATIONS

LAYOUT_PATTERNS = {
    "year_pair": re.compile(r"^p([0-9]{4})_([0-9]{4})_q([1-4])$"),
    "year_quarter": re.compile(r"^p([0-9]{4})_q([1-4])$"),
    "year_month": re.compile(r"^p([0-9]{4})_(" + "|".join(MONTH_ABBREVIATIONS) + r")$"),
    "year_average": re.compile(r"^p([0-9]{4})_(ave)$"),
}


@dataclass(frozen=True)
class PeriodColumn:
    name: str
    ordinal: int          # position among the table's period columns
    year: int
    sub: str              # quarter number, month token or "ave"
    period: int | None    # quarter or month period; None for aggregates
    first_year: int | None = None


def period_columns(columns, *layouts: str) -> list[PeriodColumn]:
    """Period columns of the given layouts, in table column order."""
    found = []
    for name in columns:
        for layout in layouts:
            m = LAYOUT_PATTERNS[layout].match(name)
            if not m:
                continue
            if layout == "year_pair":
                y1, y2, q = int(m.group(1)), int(m.group(2)), int(m.group(3))
                found.append(PeriodColumn(name, len(found), y2, str(q), y2 * 4 + q - 1, y1))
            elif layout == "year_quarter":
                y, q = int(m.group(1)), int(m.group(2))
                found.append(PeriodColumn(name, len(found), y, str(q), y * 4 + q - 1))
            elif layout == "year_month":
                y, mon = int(m.group(1)), m.group(2)
                month = MONTH_ABBREVIATIONS.index(mon) + 1
                found.append(PeriodColumn(name, len(found), y, mon, y * 12 + month - 1))
            else:
                found.append(PeriodColumn(name, len(found), int(m.group(1)), "ave", None))
            break
    return found


def melt(df: DataFrame, id_cols, cols: list[PeriodColumn], parse: bool = True) -> DataFrame:
    """One row per input row and period column: ids, label, period, cell, value.

    NULL cells are kept. ``value`` is the parsed number (NULL when missing or
    not a plain number). Repeated input rows give repeated output rows.

    The cells of a row become one array that is exploded with its position;
    the column's label, year, month or quarter token and period are then
    looked up by that position in constant arrays, so each output row
    carries one cell and no per-cell literals.
    """
    if not cols:
        raise ValueError("no period column of the requested layout")
    cells = F.array(*[F.col(f"`{c.name}`").cast("string") for c in cols])
    base = df.select(*id_cols, F.posexplode(cells).alias("ordinal", "cell"))
    ids = [c for c in base.columns if c not in ("ordinal", "cell")]
    position = F.col("ordinal") + 1

    def pick(values, type_name):
        return F.element_at(F.array(*[F.lit(v).cast(type_name) for v in values]), position)

    out = base.select(*ids,
                      pick([c.name for c in cols], "string").alias("label"),
                      F.col("ordinal").cast("int").alias("ordinal"),
                      pick([c.year for c in cols], "int").alias("year"),
                      pick([c.sub for c in cols], "string").alias("sub"),
                      pick([c.period for c in cols], "int").alias("period"),
                      "cell")
    if parse:
        out = out.withColumn("value", parse_number("cell"))
    return out
