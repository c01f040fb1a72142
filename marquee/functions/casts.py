"""Type conversions with explicit strict and lenient behaviour.

Strict conversions fail the query on the first bad value, independent of
``spark.sql.ansi.enabled``; lenient ones turn bad text into null.  Both are
plain expressions, so they run inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text for strict conversions: an optionally signed whole number,
# a decimal number with optional exponent, and an ISO calendar date.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def flag_to_boolean(text: Column, true_text: str = "True") -> Column:
    """True only for the exact text; anything else, null included, is false."""
    return text.eqNullSafe(F.lit(true_text))


def whole_number_ok(text: Column) -> Column:
    return text.rlike(WHOLE_NUMBER) & text.try_cast("bigint").isNotNull()


def decimal_number_ok(text: Column) -> Column:
    return text.rlike(DECIMAL_NUMBER) & text.try_cast("double").isNotNull()


def iso_date_ok(text: Column) -> Column:
    return text.rlike(ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def strict(text: Column, ok: Column, converted: Column, message: str, allow_null: bool = True) -> Column:
    """``converted`` where ``ok`` holds, else fail the query with ``message``.

    A null input gives null when ``allow_null``; otherwise it fails as well.
    """
    failure = F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(text, F.lit("null"))))
    on_null = F.lit(None) if allow_null else failure
    return F.when(text.isNull(), on_null).when(ok, converted).otherwise(failure)


def lenient_double(text: Column) -> Column:
    return text.try_cast("double")


def lenient_bigint(text: Column) -> Column:
    """Whole-number text, or a decimal text with no fraction, as BIGINT; else null."""
    as_double = text.try_cast("double")
    return F.coalesce(
        text.try_cast("bigint"),
        F.when(as_double == F.floor(as_double), as_double.try_cast("bigint")),
    )


def epoch_to_timestamp(seconds: Column) -> Column:
    """Unix seconds as a zone-less timestamp, with no time-zone shift."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
