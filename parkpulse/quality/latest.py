"""Incrementally maintain the latest row for each membership ticket.

The tables record each load's date range, row count and checksum, so a run can detect whether rows
have been added, deleted or updated since the load was merged.
"""

import json
from bisect import bisect_right
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from parkpulse.defaults import LOAD_BOUNDARIES
from parkpulse.functions.dates import utc_day, utc_midnight
from parkpulse.functions.values import all_not_null
from parkpulse.operators.merging import keep_winner
from parkpulse.sources.scratch import job_folder
from parkpulse.sources.tables import UpsertTable, keep_all
from parkpulse.sources.warehouse import Warehouse

PRECEDENCE = [
    "loaded_at",
    "sk_date_termination",
    "sk_date_join",
    "sk_location",
    "conv_type",
    "cancel_reason",
    "cancel_days",
]


class Load(NamedTuple):
    """Metadata for the rows loaded in the half-open UTC date range ``[first, beyond)``."""

    first: date
    beyond: date
    rows: int
    checksum: int

    @classmethod
    def named(cls, name: str) -> "Load":
        """Deserialize a load from its :attr:`name`."""
        start, end, row_count, checksum = json.loads(name)
        return cls(
            date.fromisoformat(start), date.fromisoformat(end), row_count, checksum
        )

    @property
    def name(self) -> str:
        """The JSON identifier that a table records for this load."""
        return json.dumps(self, default=str)

    def holds_row(self) -> Column:
        """Return a predicate matching rows whose ``loaded_at`` is in this load's date range."""
        loaded_at = col("loaded_at")
        return (loaded_at >= utc_midnight(self.first)) & (
            loaded_at < utc_midnight(self.beyond)
        )


def daily_loads(df: DataFrame) -> list[Load]:
    """Return one load per UTC day, sorted by date, using a single scan."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(28,0)")
    stats = df.groupBy(utc_day("loaded_at")).agg(count("*"), F.sum(row_hash)).collect()
    return sorted(
        Load(day, day + timedelta(days=1), n, int(total)) for day, n, total in stats
    )


def merge_daily_loads(loads: Sequence[Load], boundaries: Sequence[date]) -> list[Load]:
    """Merge the daily loads between consecutive boundaries. Each boundary starts a new load."""
    cutoffs = sorted(boundaries)
    groups = (
        zip(*g)
        for _, g in groupby(loads, lambda load: bisect_right(cutoffs, load.first))
    )
    return [
        Load(starts[0], ends[-1], sum(row_counts), sum(checksums))
        for starts, ends, row_counts, checksums in groups
    ]


def _upsert_pending_loads(
    table: UpsertTable, df: DataFrame, daily: Sequence[Load], boundaries: Sequence[date]
) -> None:
    """Upsert the loads that have not been applied to the table yet.

    An upsert cannot be rolled back, so if an applied load has changed, the table is rebuilt from
    all loads in a single step instead.
    """
    applied = set(map(Load.named, table.applied()))
    loads = merge_daily_loads(
        daily, [*boundaries, *(day for load in applied for day in load[:2])]
    )
    if loads and applied <= set(loads):
        for load in sorted(set(loads) - applied):
            table.upsert(df.where(load.holds_row()), load.name)
    else:
        table.restate(df, [load.name for load in loads])


class CurrentMemberships:
    """Tables under ``folder`` for the latest row per ticket and rejected rows with no ticket."""

    def __init__(self, spark: SparkSession, folder: str):
        dedupe = partial(
            keep_winner, key="sk_ticket", precedence=PRECEDENCE, tally="rows_seen"
        )
        self.current = UpsertTable(spark, f"{folder}/current", dedupe)
        self.rejected = UpsertTable(spark, f"{folder}/rejected", keep_all)

    def catch_up(self, df: DataFrame, boundaries: Sequence[date]) -> None:
        """Sync both tables with ``df``, which must contain every row delivered so far."""
        loads = daily_loads(df)
        has_ticket = all_not_null("sk_ticket")
        valid_df = df.where(has_ticket).withColumn("rows_seen", lit(1))
        _upsert_pending_loads(self.rejected, df.where(~has_ticket), loads, boundaries)
        _upsert_pending_loads(self.current, valid_df, loads, boundaries)


def membership_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boundaries: Sequence[date] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Incrementally upsert the membership fact into a table with one current row per ticket.

    The highest-ranked row by ``PRECEDENCE`` is kept in full. ``rows_seen`` counts all source rows
    for the ticket.

    A rerun resumes any unfinished load and picks up new or changed rows, regardless of arrival
    order or ``loaded_at``. The result matches a full refresh.
    """
    tables = CurrentMemberships(
        spark, job_folder(spark, output_dir, "latest_memberships")
    )
    tables.catch_up(Warehouse.at(spark, data_dir)["fact_membership"], boundaries)
    tables.current.compact()
    return tables.current.read().select("sk_ticket", *PRECEDENCE, "rows_seen")
