"""Built-in Spark expressions for the casts and names the warehouse needs.

All of them stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a raw export uses for a missing value. Read as text, each of these becomes NULL
# (the usual defaults of CSV readers in data tools); the empty field is handled by the reader.
MISSING_VALUE_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Zone-less ISO date-time: a date, a space or "T", then hours, minutes and seconds.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
# A whole number: optional sign and digits only ("1.0" is not one).
INT_PATTERN = r"^[+-]?\d+\z"
# A decimal number, with or without an exponent; words such as "NaN" and suffixes such as "1d" are not one.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """NULL for the missing-value tokens, the text unchanged otherwise (a token with a space stays)."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def is_iso_timestamp_text(c: Column | str) -> Column:
    """True when the text is ISO date-time naming a real instant; NULL for NULL input."""
    c = _col(c)
    return c.rlike(ISO_TIMESTAMP_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def iso_timestamp(c: Column | str) -> Column:
    """Lenient parse to ``timestamp_ntz``: any text that is not ISO date-time gives NULL.

    No time zone is applied, so the value is the wall-clock time as written.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def is_int_text(c: Column | str) -> Column:
    """True when the text is a whole number (no decimals) within the int range."""
    c = _col(c)
    return c.rlike(INT_PATTERN) & c.try_cast("int").isNotNull()


def is_decimal_text(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """True when the text casts to ``decimal(precision, scale)`` after half-up rounding."""
    return _col(c).try_cast(f"decimal({precision},{scale})").isNotNull()


def number(c: Column | str) -> Column:
    """Lenient parse to ``double``: text that is not a finite number gives NULL."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(value) != float("inf")), value)


def strict_int(c: Column | str, label: str) -> Column:
    """Text to ``int``; NULL stays NULL and any other non-integer text stops the job."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(is_int_text(c), c.try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{label}: not an integer: "), c)).cast("int"))
    )


def strict_decimal(c: Column | str, label: str, precision: int = 10, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)`` rounded half up; bad or too large text stops the job.

    ``try_cast`` plus ``raise_error`` makes the behaviour independent of the session's ANSI setting.
    """
    c = _col(c)
    typed = c.try_cast(f"decimal({precision},{scale})")
    return F.when(c.isNotNull() & typed.isNull(), F.raise_error(F.concat(F.lit(f"{label}: not a decimal: "), c)).cast(
        f"decimal({precision},{scale})"
    )).otherwise(typed)


def month_name(d: Column | str) -> Column:
    """Full English month name (January)."""
    return F.date_format(_col(d), "MMMM")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name (Friday)."""
    return F.date_format(_col(d), "EEEE")


def fallback(*cols: Column | str, default: str) -> Column:
    """First non-NULL of the columns, else the default text."""
    return F.coalesce(*[_col(c) for c in cols], F.lit(default))
