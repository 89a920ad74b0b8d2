"""Null-safe sums and ratios that default to zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Placeholder for a dimension that is rolled up in a total row.
ALL = "__all__"


def ratio(numerator: str, denominator: str) -> Column:
    """Divide one SQL expression by another, returning 0.0 when the denominator is zero."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def totals(*columns: str) -> list[Column]:
    """Return the sum of each column, aliased to the column's name."""
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]
