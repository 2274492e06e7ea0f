"""Shared streaming helpers: file sources, exactly-once micro-batches and incremental counts.

Rows can arrive months late and must all be counted, so no job sets a watermark. State is therefore
kept in RocksDB rather than on the heap, and holds aggregates rather than raw rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from parkpulse.functions.values import all_not_null
from parkpulse.operators.frames import union_all
from parkpulse.operators.merging import add_up, keep_newest
from parkpulse.sources.files import is_file
from parkpulse.sources.schemas import conform_to_schema
from parkpulse.sources.scratch import cached
from parkpulse.sources.tables import UpsertTable
from parkpulse.sources.warehouse import Warehouse, table_path

FEED = "feed"
# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# State store defaults, applied unless already set on the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


@dataclass(frozen=True)
class FeedOptions:
    """Options that control how a job consumes its feed."""

    files_per_batch: int = 10_000
    interval: str | None = None
    """Trigger interval, e.g. '5 minutes'. If unset, the job stops once it has caught up."""
    consume: bool = True
    """If false, the job only returns its stored table, which another process may be updating."""


CATCH_UP = FeedOptions()
READ_STORED = FeedOptions(consume=False)


def open_feeds(
    spark: SparkSession, data_dir: str, options: FeedOptions, *facts: str
) -> Warehouse:
    """Return a warehouse that reads ``facts`` as file streams with their declared schemas.

    Each feed needs at least one existing file, even an empty one, for schema validation.
    """
    warehouse = Warehouse.from_folder(spark, data_dir)

    def read_stream(fact: str) -> DataFrame:
        path = table_path(data_dir, fact)
        if is_file(spark, path):
            # The file source requires a folder or a glob, so match a single file with a glob.
            path = table_path(data_dir, f"{{{fact}}}")
        reader = spark.readStream.options(
            maxFilesPerTrigger=options.files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return conform_to_schema(
            fact, reader.schema(warehouse[fact].schema).parquet(path)
        )

    return warehouse.replacing(**{fact: read_stream(fact) for fact in facts})


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Set state store defaults temporarily, since a query copies the session config at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in STATE_SETTINGS if not spark.conf.get(key, None)]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_feed(
    updates: DataFrame,
    folder: str,
    options: FeedOptions,
    apply_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run ``apply_batch`` on each micro-batch, resuming from the checkpoint in ``folder``.

    After a restart, Spark may replay the last batch with the same rows and batch ID, which an
    :class:`UpsertTable` handles idempotently.
    """
    if not options.consume:
        return
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    with _override_state_settings(updates.sparkSession):
        query = writer.option("checkpointLocation", f"{folder}/_checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _upsert_batches(
    updates: DataFrame,
    table: UpsertTable,
    options: FeedOptions,
    transform: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits streaming state for a fully consumed batch, so consume replays too.
        if table.has_applied(FEED, batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(batch_df, batch_id), FEED, batch_id)

    run_feed(updates, table.path, options, apply_batch)
    return table.read()


def upsert_totals(
    increments: DataFrame, keys: Sequence[str], folder: str, options: FeedOptions
) -> DataFrame:
    """Add each micro-batch to the running totals per key in ``folder`` and return the table."""
    table = UpsertTable(increments.sparkSession, folder, partial(add_up, keys=keys))
    return _upsert_batches(increments, table, options, lambda df, _: df)


def upsert_latest(
    updates: DataFrame, keys: Sequence[str], folder: str, options: FeedOptions
) -> DataFrame:
    """Upsert each micro-batch, replacing all stored rows for its keys, and return the table."""
    keep_latest = partial(keep_newest, keys=keys, revision="revision")
    table = UpsertTable(updates.sparkSession, folder, keep_latest)
    stored = _upsert_batches(
        updates,
        table,
        options,
        lambda df, batch_id: df.withColumn("revision", lit(batch_id)),
    )
    return stored.drop("revision")


class RestatedCounts:
    """Retractable counts, stored under ``folder`` with the current rows they are derived from.

    ``deduplicate`` reduces each ``entity_key`` to its current rows. ``count_changes`` returns those
    rows' count deltas by ``keys``, or their retractions when called with a sign of -1.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entity_key: str,
        deduplicate: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        count_changes: Callable[[DataFrame, int], DataFrame],
    ):
        self.counts = UpsertTable(spark, f"{folder}/counts", partial(add_up, keys=keys))
        self.standing = UpsertTable(
            spark, f"{folder}/standing", deduplicate, range_key=entity_key
        )
        self._entity = entity_key
        self._settle = deduplicate
        self._count_changes = count_changes

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Retract the previous counts for the batch's entities and add their updated counts.

        Both sides are cached, so the affected key ranges of the table are scanned once and a small
        batch's keys can be broadcast to avoid shuffling the table.
        """
        if not self.standing.exists():
            self._store(
                self._count_changes(self._settle(batch_df), 1), batch_df, batch_id
            )
            return
        with (
            cached(batch_df) as incoming,
            cached(self.standing.read_keys(incoming.select(self._entity))) as before,
        ):
            after = self._settle(union_all([incoming, before]))
            deltas = union_all(
                [self._count_changes(before, -1), self._count_changes(after, 1)]
            )
            self._store(deltas, incoming, batch_id)

    def _store(self, deltas: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert counts before rows, so a replayed batch can still derive any unwritten deltas."""
        self.counts.upsert(deltas, FEED, batch_id)
        self.standing.upsert(batch_df, FEED, batch_id)


def distinct_count_increments(
    stream: DataFrame,
    keys: Sequence[str],
    entity_key: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Emit 1 per key and entity for each condition first met in this micro-batch, otherwise 0.

    Summed over all batches, the increments equal ``count_distinct_where``. An aggregation is used
    because, unlike ``dropDuplicates``, it combines duplicates before the shuffle. The state holds
    the timestamps of the first and last batch in which each condition was met.
    """
    batch_ts = col("_batch")

    def flag_first_match(condition: Column) -> Column:
        matched_at = when(condition & all_not_null(entity_key), batch_ts)
        now = current_timestamp()
        return (
            F.min(matched_at).eqNullSafe(now) & F.max(matched_at).eqNullSafe(now)
        ).cast("long")

    return (
        stream.withColumn("_batch", current_timestamp())
        .groupBy(*keys, entity_key)
        .agg(
            *(
                flag_first_match(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
