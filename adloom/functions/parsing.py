"""Strict parsing of strings into typed values. Invalid input returns null.

Spark's casts trim whitespace and accept exponents, plus signs and partial dates. That is too
lenient for a load, so each value is validated against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, LongType, VarcharType

from adloom.schemas import COUNT_TYPE, DATE_TYPE, MONEY_TYPE

# Use `\z` rather than `$`, which would accept a trailing line break.
_PATTERNS = {
    DateType: r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    LongType: r"^-?[0-9]{1,18}\z",
    DecimalType: r"^-?[0-9]+(?:\.[0-9]+)?\z",
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a date, long, decimal (rounded half away from zero) or length-limited varchar."""
    if isinstance(data_type, VarcharType):
        return F.when(F.length(text) <= data_type.length, text)
    if type(data_type) not in _PATTERNS:
        raise ValueError(f"no text form is defined for {data_type.simpleString()}")
    return F.when(
        text.rlike(_PATTERNS[type(data_type)]), text.try_cast(data_type.simpleString())
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return parse_as(text, DATE_TYPE)


def parse_compact_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` format."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(F.length(text) == 8, parse_date(iso_date))


def parse_count(text: Column) -> Column:
    """Parse an integer of 1 to 18 digits with an optional minus sign."""
    return parse_as(text, COUNT_TYPE)


def parse_money(text: Column) -> Column:
    """Parse a plain decimal number and round it to cents."""
    return parse_as(text, MONEY_TYPE)


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)
