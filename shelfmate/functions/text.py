"""Strict parsing of text fields. Values are not trimmed, and invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter patterns for the three text formats: preference lines, space-separated baskets and delimited baskets.
PREFERENCE_SPLITTER = "[\t,]"
SPACE_SPLITTER = "[ ]"
DELIMITED_SPLITTER = "[ ,\t]*[,|\t][ ,\t]*"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_id(field: Column) -> Column:
    """Parse a signed 64-bit integer written in ASCII digits."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse a finite ASCII decimal number with an optional sign, decimal point and exponent."""
    number = field.try_cast("double")
    return F.when(field.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_day(field: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(field.rlike(_DATE_PATTERN), field.try_cast("date"))


def split_items(line: Column | str, splitter: str) -> Column:
    """Split a basket line into tokens, dropping those that are empty or contain only spaces."""
    return F.filter(F.split(line, splitter), lambda token: F.trim(token) != "")


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")
