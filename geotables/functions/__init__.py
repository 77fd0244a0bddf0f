"""Column expressions used throughout the jobs."""

from geotables.functions.numbers import (
    NUMBER_PATTERN,
    finite_or_null,
    is_bad_cell,
    is_number,
    parse_number,
    parse_slash_date,
)

__all__ = [
    "NUMBER_PATTERN",
    "finite_or_null",
    "is_bad_cell",
    "is_number",
    "parse_number",
    "parse_slash_date",
]
