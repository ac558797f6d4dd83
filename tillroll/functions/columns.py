"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID as the source stores it: 8-4-4-4-12 hexadecimal digits, either case, and nothing after them.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Payment methods the shop offers, as they read after trimming and lower-casing.
PAYMENT_METHODS = ("cash", "debit card", "bank transfer", "e-wallet")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Price times quantity, exact: ``decimal(18,2) * bigint`` is ``decimal(38,2)``; NULL if either is."""
    return _col(price) * _col(quantity)


def sum_double(x: Column | str) -> Column:
    """Exact decimal sum, turned into a double once at the end; NULL when no value is non-NULL."""
    return F.sum(x).cast("double")


def sum_double_or_zero(x: Column | str) -> Column:
    return F.coalesce(sum_double(x), F.lit(0.0))


def exact_mean(x: Column | str) -> Column:
    """Mean of the non-NULL values: the exact sum divided by their count, as a double."""
    return F.sum(x).cast("double") / F.count(x)


def trim_space(c: Column | str) -> Column:
    """Leading and trailing white space removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def squeeze_space(c: Column | str) -> Column:
    """Edge white space removed and inner runs of white space reduced to one space."""
    return F.regexp_replace(trim_space(c), r"\s+", " ")


def fold_text(c: Column | str) -> Column:
    """Trimmed and lower-cased: the spelling-insensitive form of a label or address."""
    return F.lower(trim_space(c))


def empty_as_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None)).otherwise(c)


def is_uuid(c: Column | str) -> Column:
    return _col(c).rlike(UUID_PATTERN)


def too_long(c: Column | str, limit: int) -> Column:
    """More than ``limit`` Unicode characters, spaces included."""
    return F.char_length(_col(c)) > limit
