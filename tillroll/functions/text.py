"""Text cleaning expressions.

Cleaning trims only the ASCII space U+0020: tabs and no-break spaces are
data, kept so that reports can still find them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
TAB = "\t"
NO_BREAK_SPACE = " "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 spaces only."""
    return F.trim(_col(c), F.lit(SPACE))


def trim_white(c) -> Column:
    """Strip leading and trailing spaces, tabs and no-break spaces, to recognise a padded code."""
    return F.trim(_col(c), F.lit(SPACE + TAB + NO_BREAK_SPACE))


def lower_trim(c) -> Column:
    """Space-trimmed and lower-cased text, the form used to compare statuses and types."""
    return F.lower(trim_spaces(c))


def active_flag(c) -> Column:
    """The cleaned is_active flag: true exactly when the text, trimmed and lower-cased, is 'y'.

    Anything else, including 'yes', '1' and NULL, is false; the flag is never NULL.
    """
    return F.coalesce(lower_trim(c) == F.lit("y"), F.lit(False))


def blank_text(c) -> Column:
    """True for non-NULL text made only of spaces, tabs and no-break spaces, or empty."""
    return _col(c).rlike(f"^[ {TAB}{NO_BREAK_SPACE}]*\\z")
