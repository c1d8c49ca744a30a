"""Column expressions: typing of raw text, calendar attributes and rate arithmetic."""

from ratelake.functions.dates import (
    day_first_date,
    date_status,
    weekday_label,
    weekday_count,
    year_month_label,
    quarter_label,
)
from ratelake.functions.rates import compound_rate, compound_from_product, growth_factor
from ratelake.functions.values import parse_rate

__all__ = [
    "compound_from_product",
    "compound_rate",
    "date_status",
    "day_first_date",
    "growth_factor",
    "parse_rate",
    "quarter_label",
    "weekday_count",
    "weekday_label",
    "year_month_label",
]
