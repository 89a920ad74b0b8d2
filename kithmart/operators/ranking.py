"""First-row, top-N, running sum and percentile operators that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from kithmart.operators.combine import join_dimension
from kithmart.operators.lineage import materialize

Ordering = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Ordering,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit both before and after the shuffle, so a hot key shuffles at most
    ``n`` rows from each input partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def first_per_key(df: DataFrame, key_cols: Sequence[str], order: Ordering) -> DataFrame:
    return top_n_per_key(df, key_cols, order, 1, "_place").drop("_place")


def add_running_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    band: Column,
    order: Ordering,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running totals per key, including the current row. ``sums`` maps each output column to its source column.

    ``band`` splits the sort order into contiguous ranges and must be non-decreasing along it. Each band is summed
    independently, and only one subtotal per band enters the per-key window.
    """
    partition_cols = [*key_cols, "_band"]
    df = df.withColumn("_band", band)
    preceding_bands_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    subtotals = df.groupBy(*partition_cols).agg(
        *[F.sum(source).alias(name) for name, source in sums.items()]
    )
    band_offsets = subtotals.select(
        *partition_cols,
        *[
            zeroifnull(F.sum(name).over(preceding_bands_window)).alias(name)
            for name in sums
        ],
    )
    running_sums = {
        name: col(name) + zeroifnull(F.sum(source).over(band_window))
        for name, source in sums.items()
    }
    return (
        join_dimension(df, band_offsets, partition_cols)
        .withColumns(running_sums)
        .drop("_band")
    )


def add_global_row_number(df: DataFrame, order: Ordering, output_col: str) -> DataFrame:
    """Add a 1-based global row number in the given order, sorting range partitions in parallel."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    numbered = add_running_sums(
        partitioned.withColumn("_one", lit(1)),
        [],
        col("_range"),
        order,
        {output_col: "_one"},
    )
    return numbered.drop("_range", "_one")


def explode_range(df: DataFrame, limit_expr: str, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` running from 1 to the positive SQL expression ``limit_expr``.

    The range is exploded in chunks to avoid building one large array.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(1L, {limit_expr}, 10000L)) AS _first"
    )
    return chunks.selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + 9999, {limit_expr}))) AS {output_col}",
    ).drop("_first")


def exact_percentiles(
    histogram: DataFrame,
    key_cols: Sequence[str],
    value_col: str,
    frequency_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column per key.

    ``histogram`` has one row per key and value, and ``percentiles`` maps each output column to a percentage. Null
    values are ignored.
    """
    non_null = histogram.filter(f"{value_col} IS NOT NULL")
    totals = non_null.groupBy(*key_cols).agg(F.sum(frequency_col).alias("_size"))
    cumulative = add_running_sums(
        non_null,
        key_cols,
        expr(f"{value_col} DIV 65536"),
        [value_col],
        {"_at_most": frequency_col},
    )
    percentile_aggs = [
        expr(
            f"min({value_col}) FILTER (WHERE _at_most * 100 >= _size * {percent}) AS {name}"
        )
        for name, percent in percentiles.items()
    ]
    return (
        join_dimension(cumulative, totals, key_cols)
        .groupBy(*key_cols)
        .agg(*percentile_aggs)
    )
