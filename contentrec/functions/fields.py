"""Split text lines into fields and parse numbers. Malformed input yields null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\r\f\v"

# Spark's casts also accept padding, "NaN", "1d" and hexadecimal, so validate the format first.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def split_tsv_line(line: Column | str) -> Column:
    """Trim a line and split it on tabs. Quotes are treated as ordinary characters."""
    return F.split(strip(line), "\t")


def parse_name_value_pairs(
    text: Column, separator: str, prefix: str = "", suffix: str = ""
) -> tuple[Column, Column]:
    """Extract the names and raw numeric strings of the well-formed ``name:number`` items in a delimited string.

    Names may contain colons. ``prefix`` and ``suffix`` are regexes for any text around the pair within an item.
    """
    item_char = f"[^{separator}]"
    pattern = F.lit(
        f"(?<!{item_char}){prefix}({item_char}+):({_DECIMAL_PATTERN}){suffix}(?!{item_char})"
    )
    return F.regexp_extract_all(text, pattern, 1), F.regexp_extract_all(
        text, pattern, 2
    )


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def to_integer(text: Column) -> Column:
    """Parse a string as a bigint, or return null if it is invalid."""
    return F.when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    """Parse a string with optional sign and exponent as a finite double, or return null if it is invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z") & is_finite(number), number)
