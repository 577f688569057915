"""Parse IDs, numbers and lists from raw strings. Malformed input returns null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalogue's marker for a missing value: a backslash and a capital N.
NULL_MARKER = "\\N"

# Spark's casts also accept "NaN", "Infinity", "1f" and hexadecimal, none of which is a valid rating.
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def digits(text: Column | str) -> Column:
    """Extract an ID's ASCII digits as a string, preserving leading zeros: ``tt0012345`` becomes ``0012345``."""
    # Fast path: stripping the prefix from a well-formed ID takes half the time of regexp_replace.
    is_well_formed = column(text).rlike(r"\A[a-z]{2}[0-9]*\z")
    return F.when(is_well_formed, F.substr(text, F.lit(3))).otherwise(
        F.regexp_replace(text, "[^0-9]+", "")
    )


def number(text: Column | str, kind: str = "double") -> Column:
    """Parse a decimal string with optional sign, fraction, exponent and surrounding spaces."""
    return _cast_if_matches(text, DECIMAL_PATTERN, kind)


def parse_int(text: Column | str) -> Column:
    """Parse a signed 32-bit integer. Values such as ``1,204`` and ``12.7`` return null."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def parse_unsigned(
    text: Column | str, shortest: int = 1, longest: int = 9, kind: str = "int"
) -> Column:
    """Parse a string consisting only of ``shortest`` to ``longest`` ASCII digits."""
    return _cast_if_matches(text, rf"\A[0-9]{{{shortest},{longest}}}\z", kind)


def parse_boolean(text: Column | str) -> Column:
    """Parse ``1`` as true and ``0`` as false."""
    return F.when(column(text) == "1", True).when(column(text) == "0", False)


def null_if_missing(text: Column | str) -> Column:
    """Replace the missing-value marker with null."""
    return F.when(column(text) != NULL_MARKER, column(text))


def split_list(text: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, preserving empty items, duplicates and whitespace."""
    return F.split(text, re.escape(delimiter))


def split_set(text: Column | str, delimiter: str, *placeholders: str) -> Column:
    """Split a delimited string into distinct items, dropping empty strings and the given placeholders."""
    return F.array_except(split_list(text, delimiter), F.lit(["", *placeholders]))


def projection_barrier(**expressions: Column) -> Column:
    """Project named expressions through a generator so downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into every pushed filter, so a parsed and range-checked
    value is parsed three times. Spark does not push down predicates on a generator's output.
    """
    return F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in expressions.items()]))
    )


def _cast_if_matches(text: Column | str, pattern: str, kind: str) -> Column:
    return F.when(column(text).rlike(pattern), column(text).try_cast(kind))
