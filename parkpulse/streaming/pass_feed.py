"""Streaming jobs for the pass event feed.

A late event can change any part of a ticket's history, so the state holds each ticket's set of
event dates (bounded by the calendar). Each micro-batch recomputes only the affected tickets.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    datediff,
    exists,
    explode_outer,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from parkpulse.defaults import AS_OF
from parkpulse.functions.rules import BILLING_CYCLE_DAYS, PassEvent
from parkpulse.measures.events import ticket_events
from parkpulse.measures.intake import reactivations
from parkpulse.measures.parks import PARK_MONTH
from parkpulse.sources.scratch import job_folder
from parkpulse.sources.warehouse import Warehouse
from parkpulse.streaming.feeds import (
    CATCH_UP,
    FeedOptions,
    upsert_latest,
    upsert_totals,
    distinct_count_increments,
    open_feeds,
)

STREAK_GAP_DAYS = 30


def _event_days(warehouse: Warehouse, **events: str) -> DataFrame:
    """Collect the sorted distinct dates of each event type per ticket."""
    event_type = col("eventtype")
    date_aggs = [
        sort_array(collect_set(when(event_type == event, col("sk_date")))).alias(name)
        for name, event in events.items()
    ]
    return (
        ticket_events(warehouse, *events.values()).groupBy("sk_ticket").agg(*date_aggs)
    )


def find_visit_streaks(warehouse: Warehouse) -> DataFrame:
    """Sessionize each ticket's check-in dates into streaks. Supports batch and streaming input."""
    days = col("days")

    def is_streak_boundary(index: Column) -> Column:
        gap = datediff(get(days, index), get(days, index - 1))
        return gap.isNull() | (gap > STREAK_GAP_DAYS)

    start_idx = col("first")
    stop_idx = get("breaks", col("streak") + 1)
    return (
        _event_days(warehouse, days=PassEvent.CHECKED_IN)
        .withColumn(
            "breaks", F.filter(sequence(lit(0), size(days)), is_streak_boundary)
        )
        .select("*", posexplode("breaks").alias("streak", "first"))
        .where(stop_idx.isNotNull())
        .select(
            "sk_ticket",
            get(days, start_idx).alias("first_visit"),
            get(days, stop_idx - 1).alias("last_visit"),
            (stop_idx - start_idx).cast("long").alias("visit_days"),
        )
    )


def find_unsettled_failures(warehouse: Warehouse) -> DataFrame:
    """Find failed payments not settled by their deadline. Supports batch and streaming input.

    A ticket whose failures are all settled gets one row with a null ``failed_on``. Upserted as the
    ticket's latest revision, that row acts as a tombstone and retracts its last alert.
    """

    def deadline(failed_on: Column) -> Column:
        return date_add(failed_on, BILLING_CYCLE_DAYS)

    def next_payment(failed_on: Column) -> Column:
        return get(F.filter("payments", lambda paid_on: paid_on >= failed_on), 0)

    def is_unsettled(failed_on: Column) -> Column:
        return ~exists(
            "payments", lambda paid: paid.between(failed_on, deadline(failed_on))
        )

    failure_date = col("failed_on")
    return (
        _event_days(
            warehouse, failures=PassEvent.PAYMENT_FAILED, payments=PassEvent.PAID
        )
        .where(size("failures") > 0)
        .withColumn("failed_on", explode_outer(F.filter("failures", is_unsettled)))
        .select(
            "sk_ticket",
            failure_date,
            deadline(failure_date).alias("deadline"),
            next_payment(failure_date).alias("paid_late_on"),
        )
    )


def stream_reactivated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: FeedOptions = CATCH_UP,
) -> DataFrame:
    """Maintain exact monthly counts of reactivated members, despite duplicate and late events.

    The state tracks the tickets counted per park and month, so a micro-batch adds only new ones.
    """
    events = reactivations(open_feeds(spark, data_dir, pace, "fact_pass_event"))
    updates = distinct_count_increments(
        events, PARK_MONTH, "sk_ticket", {"members_reactivated": lit(True)}
    )
    job_dir = job_folder(spark, output_dir, "reactivated_by_month")
    return upsert_totals(updates.drop("sk_ticket"), PARK_MONTH, job_dir, pace)


def stream_visit_streaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: FeedOptions = CATCH_UP,
) -> DataFrame:
    """Maintain members' visit streaks; a late check-in can merge two streaks.

    Returns one row per streak, with its first and last visit. A gap of over 30 days ends a streak.
    """
    streaks = find_visit_streaks(open_feeds(spark, data_dir, pace, "fact_pass_event"))
    job_dir = job_folder(spark, output_dir, "visit_streaks")
    return upsert_latest(streaks, ["sk_ticket"], job_dir, pace)


def stream_dunning_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    pace: FeedOptions = CATCH_UP,
) -> DataFrame:
    """Alert on payment failures unsettled after the dunning window; timely payments retract alerts.

    An alert is stored when the failure arrives and becomes active after its deadline, so raising
    it does not depend on another event arriving for the ticket.
    """
    alerts = find_unsettled_failures(
        open_feeds(spark, data_dir, pace, "fact_pass_event")
    )
    job_dir = job_folder(spark, output_dir, "dunning_alerts")
    return upsert_latest(alerts, ["sk_ticket"], job_dir, pace).where(
        col("deadline") < as_of
    )
