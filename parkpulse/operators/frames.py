"""Helpers to union, explode and repartition DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, stack

ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(variants: Sequence[Mapping[str, object]]) -> Column:
    """Return a ``select`` expression that emits one row per variant.

    Each variant maps output column names to columns or literals.
    """
    names = list(variants[0])
    values = [lit(variant[name]) for variant in variants for name in names]
    return stack(lit(len(variants)), *values).alias(*names)


def constant_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows, e.g. placeholders for report lines with no data."""
    return spark.range(1, numPartitions=1).select(explode_variants(rows))


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into all shuffle partitions before a costly step on small data.

    Spark sizes partitions by bytes and would otherwise run such a step in a single task. The core
    count is not used because, with dynamic allocation, few cores are available at planning time.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_task_count(*dfs: DataFrame, rows: int | None = None) -> int:
    """Return a task count averaging at most ``ROWS_PER_TASK`` rows, and at least one per core.

    Spark sizes tasks by compressed bytes, which for narrow rows greatly underestimates the memory
    a sort or aggregation needs. Unless the row count is passed as ``rows``, this calls ``count()``
    on each of ``dfs``, so they should be plain scans.
    """
    if rows is None:
        rows = sum(df.count() for df in dfs)
    return max(
        ceil(rows / ROWS_PER_TASK), dfs[0].sparkSession.sparkContext.defaultParallelism
    )
