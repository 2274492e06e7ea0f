"""Join helpers that broadcast tables known to be small and salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from parkpulse.sources.scratch import materialize

BROADCAST_BYTES = 4 * 1024 * 1024
ROWS_PER_SLICE = 100_000
MAX_SALT_BUCKETS = 4096
MAX_HOT_KEYS = 10_000
MAX_PUSHDOWN_KEYS = 100


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the source files of ``lookup`` total at most ``BROADCAST_BYTES``.

    The estimate ignores filters and aggregations, so it is an upper bound for any DataFrame that
    only reduces its input. Sources of unknown size count as large. The session's broadcast
    threshold applies if it is lower.
    """
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    sources = lookup._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(index).computeStats().sizeInBytes()
        for index in range(sources.size())
    )
    return sum(int(str(size)) for size in sizes) <= min(BROADCAST_BYTES, threshold)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if :func:`is_broadcastable`; otherwise return it as is."""
    return broadcast(lookup) if is_broadcastable(lookup) else lookup


def join_with_key_pushdown(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join, pushing a key filter down to the scan of ``rows`` if ``lookup`` has few keys."""
    if not is_broadcastable(lookup):
        return rows.join(lookup, key)
    keys = [value for (value,) in lookup.select(key).take(MAX_PUSHDOWN_KEYS + 1)]
    if len(keys) <= MAX_PUSHDOWN_KEYS and keys:
        rows = rows.where(col(key).isin(keys))
    return rows.join(broadcast(lookup), key)


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int | None = None,
    counted_in: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join possibly skewed ``rows``, broadcasting ``lookup`` if small and salting otherwise.

    Rows with a hot key, including null, are split into salt buckets, and the key's lookup rows are
    replicated to each bucket. Other keys are not salted. The result always matches a plain join.

    Detecting hot keys requires an extra pass over ``rows``, unless ``counted_in`` names a row count
    column in a ``lookup`` with one row per key. In that case the lookup is materialized to avoid
    recomputation.

    If ``tasks`` is set, a salted join runs as a sort-merge join with at least that many tasks,
    regardless of Spark's size estimates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched lookup rows of hot keys"
        )
    if any(rows.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise ValueError(
            f"the keys {list(keys)} must have the same types on both sides"
        )
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), list(keys), how)

    key = xxhash64(*keys).alias("_hot_key")
    if counted_in:
        is_materialized = lookup._jdf.queryExecution().analyzed().children().isEmpty()
        lookup = lookup if is_materialized else materialize(lookup)
        key_counts = lookup.select(key, col(counted_in).alias("count"))
    else:
        key_counts = rows.groupBy(key).count()
    hot_keys = broadcast(_find_hot_keys(key_counts, rows_per_slice or ROWS_PER_SLICE))
    is_hot = xxhash64(*keys) == col("_hot_key")
    num_buckets = coalesce("_slices", lit(1))
    # The partition ID spreads exact duplicates and, unlike a random salt, is stable on task retry.
    hashable_cols = (
        col(f"`{name}`") for name, dtype in rows.dtypes if "map<" not in dtype
    )
    salt = when(
        num_buckets > 1, xxhash64(spark_partition_id(), *hashable_cols)
    ).otherwise(0)
    salt_bucket = pmod(salt, num_buckets).alias("_slice")
    all_buckets = explode(sequence(lit(0), num_buckets - 1)).alias("_slice")
    salted_df = rows.join(hot_keys, is_hot, "left").select(*rows.columns, salt_bucket)
    replicated_df = lookup.join(hot_keys, is_hot, "left").select(
        *lookup.columns, all_buckets
    )
    join_keys = [*keys, "_slice"]
    if tasks:
        salted_df = salted_df.repartition(tasks, *join_keys)
        replicated_df = replicated_df.repartition(tasks, *join_keys).hint("merge")
    return salted_df.join(replicated_df, join_keys, how).drop("_slice")


def _find_hot_keys(key_counts: DataFrame, rows_per_slice: int) -> DataFrame:
    """Return the hash and salt bucket count of the hottest keys, up to ``MAX_HOT_KEYS``."""
    num_buckets = least(ceil(col("count") / rows_per_slice), lit(MAX_SALT_BUCKETS))
    return (
        key_counts.where(col("count") > rows_per_slice)
        .orderBy(desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select("_hot_key", num_buckets.alias("_slices"))
    )
