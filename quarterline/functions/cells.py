"""Raw measure cells: missing markers and plain decimal numbers.

Every measure arrives as text. A cell is trimmed of Unicode white space;
after that it is missing when NULL, empty or one of the statistical
office's missing markers, and it is a value only when it is a plain decimal
number (optional sign, digits, optional point and digits). Anything else
(``n/a``, ``12,4``, ``x``, ``NaN``, ``1e5``) is not a number: it reads as
missing and is reported by the numeric-cell check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers of the statistical cube service, besides the empty cell.
MISSING_MARKERS = (".", "..", "...", "-")

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Unicode white space (the White_Space property): tab to carriage return, space,
# next line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def trim_cell(c: Column | str) -> Column:
    """Trim Unicode white space (no-break space included) at both ends.

    Every white-space character is first mapped to a plain space (a
    character translation, much cheaper than a Unicode regular expression),
    then the ends are trimmed. Inner white space stays white space, so no
    cell that held it becomes a number or a missing marker.
    """
    return F.trim(F.translate(as_col(c), WHITE_SPACE, " " * len(WHITE_SPACE)))


def is_missing_marker(c: Column | str) -> Column:
    """True when the trimmed cell is NULL, empty or a missing marker."""
    t = trim_cell(c)
    return t.isNull() | (t == "") | t.isin(*MISSING_MARKERS)


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed cell is a plain decimal number (NULL for NULL)."""
    return trim_cell(c).rlike(PLAIN_NUMBER)


def is_bad_cell(c: Column | str) -> Column:
    """True for a cell that is neither missing nor a plain number."""
    return ~is_missing_marker(c) & ~F.coalesce(is_plain_number(c), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """The cell's value as a double; missing and non-numeric text give NULL."""
    t = trim_cell(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
