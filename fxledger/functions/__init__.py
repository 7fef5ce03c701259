"""Column-level building blocks.  Every function returns a Spark ``Column`` built
from built-in expressions, so it stays inside whole-stage code generation."""

from fxledger.functions.amounts import amount_as_double, amount_as_float, is_plain_decimal
from fxledger.functions.dates import (
    iso_day_or_null,
    is_iso_day,
    month_part,
    resolve_run_date,
    statement_day,
    utc_day,
    utc_stamp,
    year_part,
)
from fxledger.functions.text import blank_to_null, is_blank, trim_spaces

__all__ = [
    "amount_as_double",
    "amount_as_float",
    "is_plain_decimal",
    "iso_day_or_null",
    "is_iso_day",
    "month_part",
    "resolve_run_date",
    "statement_day",
    "utc_day",
    "utc_stamp",
    "year_part",
    "blank_to_null",
    "is_blank",
    "trim_spaces",
]
