"""Unions and joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit


def values_to_df(
    spark: SparkSession, column: str, values: Sequence[object]
) -> DataFrame:
    """Create a single-column DataFrame from a few values, used to fill in groups that have no rows."""
    return spark.sql("SELECT 1").select(explode(lit(list(values))).alias(column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    result, *remaining = dfs
    for df in remaining:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact DataFrame to a dimension with few rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime and otherwise splits hot keys
    across tasks. Skew join handling requires both sides to come directly from a shuffle, but a dimension just
    aggregated on the join key would reuse its partitioning. Wrapping the key in a no-op expression forces a shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return fact_df.join(
        dim_df.withColumns(
            {name: expr(f"greatest({name}, {name})") for name in join_keys}
        ),
        join_keys,
        how,
    )


def null_safe_anti_join(
    incoming_df: DataFrame, existing_df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return the incoming rows that match no existing row on ``columns``, using null-safe equality."""
    join_condition = " AND ".join(
        f"offered.{name} <=> stored.{name}" for name in columns
    )
    return incoming_df.alias("offered").join(
        existing_df.alias("stored"), expr(join_condition), "left_anti"
    )


def semi_join_batch(
    existing_df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of a large existing table whose key appears in a batch.

    A batch that is small at runtime is broadcast, so the table is only scanned. Otherwise the join uses the unmodified
    key columns, so a table bucketed by them still avoids a shuffle.
    """
    return existing_df.join(
        batch_df.select(*key_cols).distinct(), list(key_cols), "left_semi"
    )
