"""Merge strategies for rows that share a key.

Each strategy is associative and commutative, so it can be used as the ``combine`` function of an
:class:`~parkpulse.sources.tables.UpsertTable`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, struct


def keep_winner(
    rows: DataFrame, key: str, precedence: Sequence[str], tally: str
) -> DataFrame:
    """Deduplicate by key, keeping the highest row by ``precedence`` and summing ``tally``.

    Nulls sort lowest, and the remaining columns break ties. Using an aggregate instead of a ranking
    window reduces hot keys within each task before the shuffle.
    """
    other_cols = [
        name for name in rows.columns if name not in (key, tally, *precedence)
    ]
    return (
        rows.groupBy(key)
        .agg(
            F.max(struct(*precedence, *other_cols)).alias("winner"),
            F.sum(tally).alias(tally),
        )
        .select(key, "winner.*", tally)
    )


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    totals = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*totals)


def keep_newest(rows: DataFrame, keys: Sequence[str], revision: str) -> DataFrame:
    """Keep all rows with the latest ``revision`` per key. Expects few input rows per key."""
    revision_rank = rank().over(Window.partitionBy(*keys).orderBy(desc(revision)))
    return rows.withColumn("_age", revision_rank).where(col("_age") == 1).drop("_age")
