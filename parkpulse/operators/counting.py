"""Exact distinct counts for multiple conditions at once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when


def count_distinct_where(
    df: DataFrame,
    keys: Sequence[str],
    entity_col: str,
    conditions: Mapping[str, Column],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the distinct non-null entities matching each condition, grouped by ``keys``.

    Spark evaluates multiple ``count(distinct ...)`` by expanding every row once per count.
    Pre-aggregating to one row of flags per entity shuffles each row only once, and distributes a
    hot key across its entities. ``sums`` are additional per-row expressions to sum for each group.
    """
    sums = sums or {}
    per_entity = df.groupBy(*keys, entity_col).agg(
        *(bool_or(condition).alias(name) for name, condition in conditions.items()),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    return per_entity.groupBy(*keys).agg(
        *(count(when(col(name), col(entity_col))).alias(name) for name in conditions),
        *(F.sum(name).alias(name) for name in sums),
    )
