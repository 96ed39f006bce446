"""Column expressions: conforming casts and calendar attributes."""

from starsync.functions.conform import bounded_string, fixed_string, money, whole_int
from starsync.functions.dates import (
    date_key,
    date_series,
    month_key,
    month_name,
    quarter_key,
    quarter_name,
    us_date_name,
    year_key,
    year_name,
)

__all__ = [
    "bounded_string",
    "date_key",
    "date_series",
    "fixed_string",
    "money",
    "month_key",
    "month_name",
    "quarter_key",
    "quarter_name",
    "us_date_name",
    "whole_int",
    "year_key",
    "year_name",
]
