"""Pauses, reactivations and failed payments from the pass event log, which snapshots miss.

Events have no time of day. Each job first aggregates to one row per ticket and day, so duplicates
and load order do not affect results and each ticket's window partition has at most one row per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    last,
    last_day,
    lead,
    when,
)

from parkpulse.functions.rules import BILLING_CYCLE_DAYS, PassEvent
from parkpulse.functions.values import all_not_null
from parkpulse.measures.events import ticket_events
from parkpulse.sources.warehouse import Warehouse

# In precedence order: if a ticket has several statuses on one day, the first listed applies.
STATUS_EVENTS = {
    "ended": (PassEvent.CANCELLED, PassEvent.LAPSED, PassEvent.UPGRADED),
    "active": (PassEvent.JOINED, PassEvent.REACTIVATED),
    "paused": (PassEvent.PAUSED,),
}
STOP_EVENTS = (PassEvent.CANCELLED, PassEvent.LAPSED, PassEvent.PAUSED)


def _has_any_event(*events: str) -> Column:
    return bool_or(col("eventtype").isin(*events))


def _ticket_history_window(order_by: Column | str = "sk_date") -> WindowSpec:
    return Window.partitionBy("sk_ticket").orderBy(order_by)


def build_status_spells(warehouse: Warehouse) -> DataFrame:
    """Build one row per ticket status change, valid until the next change."""
    status = coalesce(
        *(when(_has_any_event(*events), name) for name, events in STATUS_EVENTS.items())
    )
    return (
        ticket_events(
            warehouse, *(event for events in STATUS_EVENTS.values() for event in events)
        )
        .groupBy("sk_ticket", "sk_date")
        .agg(status.alias("status"))
        .withColumn("status_before", lag("status").over(_ticket_history_window()))
        .where(~col("status").eqNullSafe(col("status_before")))
        .select(
            "sk_ticket",
            col("sk_date").alias("valid_from"),
            lead("sk_date").over(_ticket_history_window()).alias("valid_to"),
            "status",
        )
    )


def trace_reactivations(warehouse: Warehouse) -> DataFrame:
    """Match each reactivation to the latest stop event on or before its date, if any."""
    stop_event = coalesce(
        *(when(_has_any_event(event), event) for event in STOP_EVENTS)
    )
    stopped_on = when(all_not_null("stop_event"), col("sk_date"))
    latest_stop = {
        "stopped_on": F.max(stopped_on).over(_ticket_history_window()),
        "stop_event": last("stop_event", ignorenulls=True).over(
            _ticket_history_window()
        ),
    }
    return (
        ticket_events(warehouse, PassEvent.REACTIVATED, *STOP_EVENTS)
        .groupBy("sk_ticket", "sk_date")
        .agg(
            _has_any_event(PassEvent.REACTIVATED).alias("reactivated"),
            stop_event.alias("stop_event"),
        )
        .withColumns(latest_stop)
        .where("reactivated")
        .select("sk_ticket", col("sk_date").alias("reactivated_on"), *latest_stop)
        .withColumn("gap_days", datediff("reactivated_on", "stopped_on"))
    )


def summarize_dunning_cases(warehouse: Warehouse) -> DataFrame:
    """Aggregate dunning cases by the month they opened. Failed retries belong to the same case."""
    next_payment_date = F.min(when(col("paid"), col("sk_date"))).over(
        _ticket_history_window(desc("sk_date"))
    )
    days_to_payment = col("days_to_payment")
    on_time_recovery_days = when(days_to_payment <= BILLING_CYCLE_DAYS, days_to_payment)
    return (
        ticket_events(warehouse, PassEvent.PAYMENT_FAILED, PassEvent.PAID)
        .groupBy("sk_ticket", "sk_date")
        .agg(
            _has_any_event(PassEvent.PAYMENT_FAILED).alias("failed"),
            _has_any_event(PassEvent.PAID).alias("paid"),
        )
        .withColumn(
            "was_settled", lag("paid", default=True).over(_ticket_history_window())
        )
        .withColumn("days_to_payment", datediff(next_payment_date, "sk_date"))
        .where(col("failed") & col("was_settled"))
        .groupBy(last_day("sk_date").alias("month_end"))
        .agg(
            count("*").alias("cases"),
            count(on_time_recovery_days).alias("recovered"),
            count_if(days_to_payment > BILLING_CYCLE_DAYS).alias("recovered_late"),
            count_if(days_to_payment.isNull()).alias("unpaid"),
            avg(on_time_recovery_days).alias("avg_recovery_days"),
        )
    )


def pass_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status history (active, paused or ended) of every membership.

    One row per spell, from ``valid_from`` until ``valid_to``, which is null for the current one.
    """
    return build_status_spells(Warehouse.at(spark, data_dir))


def reactivation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reactivation with its preceding stop event and the gap in days.

    A stop event is a cancellation, lapse or pause; its columns are null if none was logged.
    """
    return trace_reactivations(Warehouse.at(spark, data_dir))


def dunning_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly recovery counts and average recovery time for failed dues payments.

    A case runs from the first failure to the next payment. Cases are grouped by opening month and
    classified as recovered within the dunning window, recovered late or unpaid.
    """
    return summarize_dunning_cases(Warehouse.at(spark, data_dir))
