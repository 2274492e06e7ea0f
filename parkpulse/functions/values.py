"""Null handling and safe division for report metrics."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, when

MONEY_TOTAL_TYPE = "decimal(28,2)"


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, (isnotnull(column) for column in columns))


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def null_unless(condition: Column, metrics: Mapping[str, Column]) -> dict[str, Column]:
    """Set each metric to null unless ``condition`` holds, so missing data isn't reported as 0."""
    return {name: when(condition, metric) for name, metric in metrics.items()}


def to_money_total(total: Column) -> Column:
    """Cast a summed amount to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return coalesce_zero(total).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator isn't positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
