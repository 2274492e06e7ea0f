"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, when

from parkpulse.functions.values import coalesce_zero
from parkpulse.operators.frames import estimate_task_count
from parkpulse.sources.scratch import materialize

BLOCK_BITS = 16


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    counted_in: str | None = None,
    expected_rows: int | None = None,
) -> DataFrame:
    """Add a running total (``*_so_far``) and a group total (``*_in_all``) for each value column.

    ``order_col`` must be an integer column and ``keys`` must be non-null. Running totals include
    ties. Windows run within blocks of consecutive order values and then over the block totals, so
    no task sorts a whole large group when order values are dense. Larger inputs increase the number
    of tasks rather than their size.

    If ``counted_in`` names a column with each group's count of distinct order values, groups that
    fit in one block are not split, and only the others are read again for block totals. If
    ``expected_rows`` is set, it determines the task count and ``df`` is not counted.
    """

    def sum_over(name: str, window: WindowSpec) -> Column:
        return coalesce_zero(F.sum(name).over(window))

    block_keys = [*keys, "_block"]
    is_large = col(counted_in) > 2 ** BLOCK_BITS if counted_in else lit(True)
    block_number = when(is_large, shiftright(order_col, BLOCK_BITS)).otherwise(0)
    materialized_df = materialize(df.withColumn("_block", block_number))
    num_partitions = estimate_task_count(materialized_df, rows=expected_rows)
    partitioned_df = materialized_df.repartition(num_partitions, *block_keys)
    group_window = Window.partitionBy(*keys)
    block_window = Window.partitionBy(*block_keys)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = (
        materialized_df.where(is_large)
        .repartition(num_partitions, *block_keys)
        .groupBy(*block_keys)
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in value_cols))
        .repartition(num_partitions, *keys)
        .select(
            *block_keys,
            count("*").over(group_window).alias("_blocks"),
            *(
                sum_over(name, preceding_window).alias(f"{name}_so_far")
                for name in value_cols
            ),
            *(
                (sum_over(name, group_window) - col(name)).alias(f"{name}_in_all")
                for name in value_cols
            ),
        )
        .where(col("_blocks") > 1)
    )
    local_sums = {
        name + suffix: sum_over(name, window)
        for suffix, window in (
            ("_so_far", block_window.orderBy(order_col)),
            ("_in_all", block_window),
        )
        for name in value_cols
    }
    # Apply the windows first so that the sort-merge join can reuse their sort order.
    windowed_df = partitioned_df.withColumns(
        {f"_own_{name}": total for name, total in local_sums.items()}
    )
    totals = (
        (coalesce_zero(name) + col(f"_own_{name}")).alias(name) for name in local_sums
    )
    return windowed_df.join(block_offsets.hint("merge"), block_keys, "left").select(
        *df.columns, *totals
    )
