"""Packed tables of small records with 64-bit keys, storing thousands of records per Spark row.

A corpus has about as many bigrams as words. One row per bigram would cost several times the disk
space and processing time of the text, so records are shuffled as compressed numpy arrays. The key
space is range-partitioned into equal buckets, and Spark groups and joins the rows by bucket.

Both senders and buckets grow in number with the corpus. With one row per sender and bucket, the
row count would grow quadratically and rows would shrink to single records. The shuffle therefore
has two stages: senders partition only by district (a range of consecutive buckets), then relays
(intermediate reducers) merge a district's records from many senders and split them by bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parkpulse.llm.batches import (
    rows_to_batches,
    iter_rows,
    find_run_starts,
    rows_to_table,
    values_of,
)

FAN_OUT = 4096
# Buckets are hash-partitioned, so one partition per bucket would leave a third of partitions empty.
BUCKETS_PER_PARTITION = 2
# Spark's default limit on the number of buckets in a bucketed table.
MAX_PARTITIONS = 100_000
BUCKET_SCHEMA = "bucket long, records binary"
REQUEST_SCHEMA = "block long, bucket long, keys binary"


@dataclass(frozen=True)
class Buckets:
    """Key space partitioning. A district has one relay per bucket, or none if it has one bucket."""

    districts: int
    per_district: int

    @classmethod
    def at_least(cls, min_buckets: int, fan_out: int = FAN_OUT) -> "Buckets":
        """Create a layout of at least ``min_buckets`` buckets in at most ``fan_out`` districts."""
        per_district = ceil(min_buckets / fan_out)
        return cls(ceil(min_buckets / per_district), per_district)

    @property
    def count(self) -> int:
        """The total number of buckets."""
        return self.districts * self.per_district

    @property
    def partitions(self) -> int:
        """The number of partitions to use when persisting a table with this layout."""
        return min(ceil(self.count / BUCKETS_PER_PARTITION), MAX_PARTITIONS)

    def relay(self, sender_id: Column) -> Column:
        """Return the sender's relay id for the district in ``bucket``. Ids sort by district."""
        return col("bucket") * self.per_district + pmod(
            sender_id, lit(self.per_district)
        )


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, zero-filling the others."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def pack(values: np.ndarray, unit: type = np.uint8) -> bytes:
    """Compress an array, transposed to put each record's first ``unit`` first, and so on.

    Byte units suit small numbers and sorted keys. Word-sized units suit repeated hashes.
    """
    width = values.itemsize // np.dtype(unit).itemsize
    planes = np.ascontiguousarray(values).view(unit).reshape(-1, width).T
    return zstandard.compress(
        np.ascontiguousarray(planes).data, 1 if unit is np.uint8 else 3
    )


def unpack(dtype: np.dtype, *blobs: bytes, unit: type = np.uint8) -> np.ndarray:
    """Decompress blobs produced by :func:`pack` and concatenate them into one array."""
    width = np.dtype(dtype).itemsize // np.dtype(unit).itemsize
    chunks = (np.frombuffer(zstandard.decompress(blob), unit) for blob in blobs)
    rows = [
        np.ascontiguousarray(chunk.reshape(width, len(chunk) // width).T)
        for chunk in chunks
    ]
    return np.concatenate(rows).reshape(-1).view(dtype)


def split_by_bucket(
    keys: np.ndarray, values: np.ndarray, num_buckets: int
) -> Iterator[tuple]:
    """Return ``(bucket, values)`` for each non-empty bucket. ``keys`` must be sorted ascending."""
    bucket_ids = (keys >> 32) * np.uint64(num_buckets) >> 32
    starts = find_run_starts(bucket_ids)
    return zip(bucket_ids[starts].tolist(), np.split(values, starts)[1:])


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's column values, holding one row in memory at a time."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            batch
            for row in iter_rows(batches, 1)
            for batch in rows_to_batches(func(*row), arrow_schema)
        ),
        schema,
    )


def repartition_by_bucket(df: DataFrame, buckets: Buckets) -> DataFrame:
    """Give each ``bucket`` its own partition, avoiding the collisions of hash partitioning."""
    int_bucket_df = df.withColumn("bucket", col("bucket").cast("int"))
    return int_bucket_df.repartitionById(buckets.count, "bucket")


def reduce_buckets(
    df: DataFrame, func: Callable[[int, list[bytes]], tuple], schema: str
) -> DataFrame:
    """Reduce all ``records`` of each ``bucket`` to a single row with ``func``."""
    return _apply_per_bucket(df, lambda bucket, blobs: [func(bucket, blobs)], schema)


def relay_to_buckets(
    df: DataFrame,
    buckets: Buckets,
    rebucket: Callable[[int, list[bytes]], Iterable[tuple]],
) -> DataFrame:
    """Regroup ``df`` (``bucket, records``) from districts into buckets.

    ``rebucket`` merges one relay's records and splits them for a given total number of buckets.
    """
    if buckets.per_district == 1:
        return df
    # A retried task may produce different blocks, but keeps its partition id and thus its relays.
    routed_df = df.withColumn("bucket", buckets.relay(spark_partition_id()))
    return _apply_per_bucket(
        routed_df, lambda _, blobs: rebucket(buckets.count, blobs), BUCKET_SCHEMA
    )


def look_up(
    requests_df: DataFrame,
    lookup_df: DataFrame,
    buckets: Buckets,
    record_dtype: np.dtype,
    result_dtype: np.dtype,
    num_partitions: int | None = None,
) -> DataFrame:
    """Look up the keys each ``block`` requests, split by district, and return one row per block.

    The ``found`` column lists packed arrays with the ``result_dtype`` fields of each key, in key
    order, with zeros for missing keys. ``lookup_df`` has one row of sorted ``records`` per
    ``bucket``. A block or relay requests each key only once, so hot keys don't cause skew.

    If the results go to a table bucketed by block, pass its partition count as ``num_partitions``.
    """

    def forward_requests(relay_id: int, blobs: list[bytes]) -> Iterator[tuple]:
        keys = np.unique(unpack(np.uint64, *blobs))
        return (
            (relay_id, bucket, pack(chunk))
            for bucket, chunk in split_by_bucket(keys, keys, buckets.count)
        )

    if buckets.per_district > 1:
        requests_df = requests_df.withColumn("bucket", buckets.relay(xxhash64("block")))
        forwarded_df = _apply_per_bucket(
            requests_df.selectExpr("bucket", "keys AS records"),
            forward_requests,
            REQUEST_SCHEMA,
        )
        fetched_df = _answer_requests(
            forwarded_df, lookup_df, record_dtype, record_dtype, only_known=True
        )
        lookup_df = fetched_df.selectExpr("block AS bucket", "found AS records")
    sorted_results = sort_array(collect_list(struct("bucket", "found")))["found"]
    responses_df = _answer_requests(requests_df, lookup_df, record_dtype, result_dtype)
    if num_partitions:
        responses_df = responses_df.repartition(num_partitions, "block")
    return responses_df.groupBy("block").agg(sorted_results.alias("found"))


def _apply_per_bucket(
    df: DataFrame, func: Callable[[int, list[bytes]], Iterable[tuple]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy("bucket").applyInArrow(
        lambda key, group: rows_to_table(
            func(key[0].as_py(), values_of(group["records"])), arrow_schema
        ),
        schema,
    )


def _answer_requests(
    requests_df: DataFrame,
    lookup_df: DataFrame,
    record_dtype: np.dtype,
    result_dtype: np.dtype,
    only_known: bool = False,
) -> DataFrame:
    schema = "block long, bucket long, found binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def look_up_bucket(request_table: pa.Table, lookup_table: pa.Table) -> pa.Table:
        entries = unpack(
            record_dtype,
            *values_of(lookup_table["records"]),
            pack(np.zeros(1, record_dtype)),
        )
        if len(lookup_table) > 1:
            entries[:-1] = entries[np.argsort(entries["key"][:-1])]
        entry_keys = np.ascontiguousarray(entries["key"])
        values = records(
            result_dtype, **{name: entries[name] for name in result_dtype.names}
        )

        def look_up_keys(keys: np.ndarray) -> bytes:
            indices = np.searchsorted(entry_keys[:-1], keys)
            is_match = (entry_keys[indices] == keys) & (indices < len(entries) - 1)
            result_indices = (
                indices[is_match] if only_known else np.where(is_match, indices, -1)
            )
            return pack(values.take(result_indices))

        responses = (
            (block, bucket, look_up_keys(unpack(np.uint64, keys)))
            for block, bucket, keys in iter_rows(request_table.to_batches())
        )
        return rows_to_table(responses, arrow_schema)

    return (
        requests_df.select("block", "bucket", "keys")
        .groupBy("bucket")
        .cogroup(lookup_df.select("bucket", "records").groupBy("bucket"))
        .applyInArrow(look_up_bucket, schema)
    )
