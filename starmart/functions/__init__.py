"""Column expressions built only from Spark's built-in functions."""

from starmart.functions.csvline import csv_fields
from starmart.functions.dates import date_key, date_spine, month_key
from starmart.functions.numbers import parse_decimal, parse_integer
from starmart.functions.text import digits, digits_or_null, fill_text, title_case

__all__ = [
    "csv_fields",
    "date_key",
    "date_spine",
    "month_key",
    "parse_decimal",
    "parse_integer",
    "digits",
    "digits_or_null",
    "fill_text",
    "title_case",
]
