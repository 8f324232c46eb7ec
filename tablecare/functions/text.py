"""Small scalar helpers used by the masks and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the loaders accept it: optional sign, digits with an
# optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def concat_skip_nulls(*parts) -> Column:
    """Concatenate, treating NULL parts as empty (so 'a', NULL, 'b' joined by
    spaces gives 'a  b', two spaces, as the billing copy stores names)."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws("", *cols)


def try_number(text: Column) -> Column:
    """The trimmed text as a double, or NULL when it is not a decimal number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def is_decimal_text(text: Column) -> Column:
    """True when the trimmed text is a decimal number."""
    return F.coalesce(F.trim(text).rlike(DECIMAL_PATTERN), F.lit(False))


def round_away(x: Column) -> Column:
    """Spreadsheet ROUNDUP to a whole number: away from zero."""
    return F.signum(x) * F.ceil(F.abs(x))


def format_large_number(x: Column, digits: int = 1) -> Column:
    """Short display of a large amount: 1.2k, 3.4m, 5.6b."""
    a = F.abs(x)
    return (F.when(a >= 1e9, F.concat(F.format_number(x / 1e9, digits), F.lit("b")))
             .when(a >= 1e6, F.concat(F.format_number(x / 1e6, digits), F.lit("m")))
             .when(a >= 1e3, F.concat(F.format_number(x / 1e3, digits), F.lit("k")))
             .otherwise(F.format_number(x, digits)))
