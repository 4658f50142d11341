"""Calendar keys: integer quarter and month periods and their labels.

Arithmetic on quarters uses ``period = year * 4 + quarter - 1`` so that
"k quarters earlier" is ``period - k`` and a missing quarter is a hole
rather than a shifted row. Monthly arithmetic uses ``year * 12 + month - 1``.
Output columns use the ``YYYYQn`` quarter id and ISO dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterline.functions.cells import as_col

# English month names in calendar order; the survey's month labels.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
# Three-letter month tokens of wide period column names, in calendar order.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug",
                       "sep", "oct", "nov", "dec")
# Label of the survey's annual aggregate row; it is not a period.
ANNUAL_LABEL = "Annual"


def month_number(c: Column | str, names=MONTH_NAMES) -> Column:
    """1..12 for an exact month name, NULL for any other label."""
    mapping = F.create_map(*[x for i, n in enumerate(names, 1) for x in (F.lit(n), F.lit(i))])
    return F.try_element_at(mapping, as_col(c))


def quarter_of_month(month: Column | str) -> Column:
    return (F.floor((as_col(month) - 1) / 3) + 1).cast("int")


def quarter_period(year: Column | str, quarter: Column | str) -> Column:
    return (as_col(year) * 4 + as_col(quarter) - 1).cast("int")


def month_period(year: Column | str, month: Column | str) -> Column:
    return (as_col(year) * 12 + as_col(month) - 1).cast("int")


def period_year(period: Column | str) -> Column:
    return F.floor(as_col(period) / 4).cast("int")


def period_quarter(period: Column | str) -> Column:
    return (F.pmod(as_col(period), F.lit(4)) + 1).cast("int")


def quarter_id(period: Column | str) -> Column:
    """``YYYYQn`` text of an integer quarter period; NULL for a NULL period."""
    p = as_col(period)
    return F.when(p.isNotNull(), F.format_string("%dQ%d", period_year(p), period_quarter(p)))


def quarter_id_to_period(qid: Column | str) -> Column:
    """Integer period of a ``YYYYQn`` id; NULL when it is not one."""
    c = as_col(qid)
    year = F.regexp_extract(c, r"^([0-9]{4})Q([1-4])$", 1)
    quarter = F.regexp_extract(c, r"^([0-9]{4})Q([1-4])$", 2)
    return F.when(year != "", quarter_period(year.cast("int"), quarter.cast("int")))


def parse_quarter_id(qid: str) -> int:
    """Driver-side parameter parsing: ``'2005Q2'`` to its integer period."""
    year, quarter = qid.upper().split("Q")
    return int(year) * 4 + int(quarter) - 1


def format_quarter_id(period: int) -> str:
    return f"{period // 4}Q{period % 4 + 1}"


def quarter_start(period: Column | str) -> Column:
    return F.make_date(period_year(period), (period_quarter(period) - 1) * 3 + 1, F.lit(1))


def quarter_end(period: Column | str) -> Column:
    return F.last_day(F.add_months(quarter_start(period), 2))


def round_month_name(period: Column | str) -> Column:
    """English name of the quarter's first month (the survey round)."""
    return F.date_format(quarter_start(period), "MMMM")


def month_start(month_p: Column | str) -> Column:
    """First day of an integer month period."""
    c = as_col(month_p)
    return F.make_date(F.floor(c / 12).cast("int"), (F.pmod(c, F.lit(12)) + 1).cast("int"), F.lit(1))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / 86400).cast("int"))


def grid(lo: int, hi: int) -> Column:
    """Array of every quarter period from ``lo`` to ``hi`` inclusive."""
    return F.sequence(F.lit(lo), F.lit(hi))
