"""Label normalisation for matching labels that differ only cosmetically.

Cube labels carry presentation decoration: indent dots that encode the
hierarchy (``....Manufacturing``), numeric classification prefixes
(``01.1 - Food``), stray or doubled spaces, no-break spaces and upper case.
Releases move this decoration around, so matching is done on normalised
forms:

- ``norm``: Unicode white space runs become one space, trimmed, case-folded.
- ``area``: leading dots (and white space around them) removed, then ``norm``.
  Used for area (geolocation) and series labels.
- ``loose``: the ``area`` form without a leading numeric code and its dash.

Case folding is ``lower(upper(x))``, which folds ``ß`` to ``ss`` like
Python's ``str.casefold``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterline.functions.cells import as_col

# Leading white space and indent dots.
_LEADING_DOTS = r"(?U)^[\s.]*"


def norm_label(c: Column | str) -> Column:
    """Collapse Unicode white space runs to one space, trim, case-fold."""
    collapsed = F.regexp_replace(as_col(c), r"(?U)\s+", " ")
    return F.lower(F.upper(F.trim(collapsed)))


def area_label(c: Column | str) -> Column:
    """Remove leading dots, then normalise; the key of an area or series label."""
    return norm_label(F.regexp_replace(as_col(c), _LEADING_DOTS, ""))


def loose_label(c: Column | str) -> Column:
    """The area form without its numeric code.

    What stands before the first dash is a code if it starts with a digit and has nothing but
    digits and dots.
    """
    label = area_label(c)
    head = F.rtrim(F.substring_index(label, "-", 1))
    is_code = label.contains("-") & head.substr(1, 1).between("0", "9") & (F.translate(head, "0123456789.", "") == "")
    return F.when(is_code, F.ltrim(F.substr(label, F.instr(label, "-") + 1))).otherwise(label)
