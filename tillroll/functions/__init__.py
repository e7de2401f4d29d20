"""Column expressions shared by the operators: text cleaning, flags, dates and survivors."""

from tillroll.functions.dates import utc_date, utc_hour
from tillroll.functions.text import active_flag, blank_text, lower_trim, trim_spaces
from tillroll.functions.ordering import first_row_per_key

__all__ = [
    "utc_date",
    "utc_hour",
    "active_flag",
    "blank_text",
    "lower_trim",
    "trim_spaces",
    "first_row_per_key",
]
