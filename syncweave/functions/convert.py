"""Exact text-to-type conversion.

Values arrive from the APIs as text. A value converts only when it is exactly
in the column's form; anything else (empty strings, blanks, fractions in an
integer, extra decimals in money, a zone suffix on a time) becomes NULL
instead of being rounded, shifted or raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"
_MONEY = r"^[+-]?([0-9]+([.][0-9]{0,2})?|[.][0-9]{1,2})\z"
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST = r"^([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def to_bigint(text: Column) -> Column:
    """Integer text to bigint; NULL unless it is a plain in-range integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def to_money(text: Column, target: str = "decimal(18,2)") -> Column:
    """Money text with at most two decimals to ``decimal(18,2)``."""
    return F.when(text.rlike(_MONEY), text.try_cast(target))


def to_decimal(text: Column, target: str = "decimal(20,6)") -> Column:
    """Plain decimal text to ``target``; NULL for text such as ``n/a``."""
    return F.when(text.rlike(_NUMBER), text.try_cast(target))


def to_timestamp_iso(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` to ``timestamp_ntz``; invalid dates give NULL."""
    return F.when(text.rlike(_ISO_SECONDS), text.try_cast("timestamp_ntz"))


def to_date_iso(text: Column) -> Column:
    return F.when(text.rlike(_ISO_DAY), text.try_cast("date"))


def to_timestamp_day_first(text: Column) -> Column:
    """Read CRM task-history times.

    Accepts ``d.M.yyyy H:m:s`` with one- or two-digit parts, and also
    ``yyyy-MM-ddTHH:mm:ss`` or a bare ``yyyy-MM-dd`` (midnight). The parts
    are rebuilt into ISO text and cast, so no time zone is involved; a zone
    suffix or an impossible date gives NULL.
    """

    def part(i: int, width: int) -> Column:
        return F.lpad(F.regexp_extract(text, _DAY_FIRST, i), width, "0")

    day_first_iso = F.concat(
        part(3, 4), F.lit("-"), part(2, 2), F.lit("-"), part(1, 2), F.lit("T"),
        part(4, 2), F.lit(":"), part(5, 2), F.lit(":"), part(6, 2),
    )
    return (
        F.when(text.rlike(_DAY_FIRST), day_first_iso.try_cast("timestamp_ntz"))
        .when(text.rlike(_ISO_SECONDS), text.try_cast("timestamp_ntz"))
        .when(text.rlike(_ISO_DAY), text.try_cast("timestamp_ntz"))
    )


def convert(text: Column, dtype: str) -> Column:
    """Convert text to a declared column type exactly, else NULL."""
    if dtype == "string":
        return text
    if dtype == "bigint":
        return to_bigint(text)
    if dtype == "decimal(18,2)":
        return to_money(text)
    if dtype.startswith("decimal"):
        return to_decimal(text, dtype)
    if dtype == "timestamp_ntz":
        return to_timestamp_iso(text)
    if dtype == "date":
        return to_date_iso(text)
    raise ValueError(f"no converter for {dtype}")


def micros_to_currency(micros: Column) -> Column:
    """Cost in micros to currency units, exactly (six decimals, no rounding)."""
    return (micros.cast("decimal(20,0)") / F.lit(1000000).cast("decimal(7,0)")).cast("decimal(20,6)")


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime, built from its text
    so that the session time zone cannot shift it."""
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%f")).cast("timestamp_ntz")
