"""Column expressions shared by the operators: weights, times and text clean-up."""

from pagewise.functions.columns import (
    click_day,
    great_circle_km,
    page_weight,
    strict_page_weight,
    strip_line,
    utc_time,
)

__all__ = [
    "click_day",
    "great_circle_km",
    "page_weight",
    "strict_page_weight",
    "strip_line",
    "utc_time",
]
