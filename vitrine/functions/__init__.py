"""Scalar column expressions used by the builders, the checks and the profiles."""

from vitrine.functions.scalars import (
    MISSING_VALUE_TOKENS,
    fallback,
    is_decimal_text,
    is_int_text,
    is_iso_timestamp_text,
    iso_timestamp,
    missing_to_null,
    month_name,
    number,
    strict_decimal,
    strict_int,
    weekday_name,
)

__all__ = [
    "MISSING_VALUE_TOKENS",
    "fallback",
    "is_decimal_text",
    "is_int_text",
    "is_iso_timestamp_text",
    "iso_timestamp",
    "missing_to_null",
    "month_name",
    "number",
    "strict_decimal",
    "strict_int",
    "weekday_name",
]
