"""Column expressions shared by all operators; all run inside the JVM."""

from quarterline.functions.cells import (MISSING_MARKERS, is_bad_cell, is_missing_marker,
                                         is_plain_number, parse_number, trim_cell)
from quarterline.functions.labels import area_label, loose_label, norm_label
from quarterline.functions.periods import (MONTH_NAMES, month_number, month_period, quarter_id,
                                           quarter_id_to_period, quarter_period, utc_day)

__all__ = [
    "MISSING_MARKERS", "is_bad_cell", "is_missing_marker", "is_plain_number", "parse_number",
    "trim_cell", "area_label", "loose_label", "norm_label", "MONTH_NAMES", "month_number",
    "month_period", "quarter_id", "quarter_id_to_period", "quarter_period", "utc_day",
]
