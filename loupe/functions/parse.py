"""Parsing of numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def strip_space(c: Column) -> Column:
    """Removes leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """Double value of decimal text; markers, junk and NULL give NULL."""
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    return F.when(~F.isnan(c), c)


def marker_to_null(c: Column, marker: str = "?") -> Column:
    """A value exactly equal to ``marker`` becomes NULL."""
    return F.nullif(c, F.lit(marker))
