"""Reconcile each membership's stored counters and status against its events and dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if

from parkpulse.defaults import AS_OF
from parkpulse.functions.rules import PassEvent, is_active_on
from parkpulse.functions.values import coalesce_zero, all_not_null
from parkpulse.measures.events import pass_events
from parkpulse.measures.parks import PARK, map_to_park
from parkpulse.operators.frames import explode_variants, union_all
from parkpulse.sources.warehouse import Warehouse

COUNTED_EVENTS = {
    "checkin_count": PassEvent.CHECKED_IN,
    "recurr_pay_count": PassEvent.PAID,
    "refund_count": PassEvent.REFUNDED,
}


def reconcile_counters(warehouse: Warehouse) -> DataFrame:
    """Find ticket counters that differ from the event log, using a union and one aggregation."""
    stored_counters = warehouse["fact_membership"].select("sk_ticket", *COUNTED_EVENTS)
    events = pass_events(warehouse, *COUNTED_EVENTS.values()).select(
        "sk_ticket", "eventtype"
    )
    ticket_counts = (
        union_all([stored_counters, events])
        .where(all_not_null("sk_ticket"))
        .groupBy("sk_ticket")
        .agg(
            *(F.max(counter).alias(counter) for counter in COUNTED_EVENTS),
            *(
                count_if(col("eventtype") == event).alias(f"logged_{counter}")
                for counter, event in COUNTED_EVENTS.items()
            ),
        )
    )
    counters = [
        {
            "counter": name,
            "stored": col(name).cast("long"),
            "logged": col(f"logged_{name}"),
        }
        for name in COUNTED_EVENTS
    ]
    comparison_df = ticket_counts.select("sk_ticket", explode_variants(counters))
    return comparison_df.where(coalesce_zero("stored") != col("logged"))


def reconcile_status(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Count tickets per park that are active by dates, by status flag, or by only one of them."""
    active_by_dates = col("by_dates")
    active_by_flag = col("by_flag")
    return (
        map_to_park(
            warehouse, warehouse["fact_membership"].where(all_not_null("sk_ticket"))
        )
        .groupBy(*PARK, "sk_ticket")
        .agg(
            bool_or(is_active_on(as_of).eqNullSafe(True)).alias("by_dates"),
            bool_or(col("status_active").eqNullSafe(1)).alias("by_flag"),
        )
        .groupBy(*PARK)
        .agg(
            count_if(active_by_dates).alias("active_by_dates"),
            count_if(active_by_flag).alias("active_by_flag"),
            count_if(active_by_dates & ~active_by_flag).alias("dates_only"),
            count_if(active_by_flag & ~active_by_dates).alias("flag_only"),
        )
    )


def event_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report memberships whose check-in, payment or refund counter differs from the event log.

    Returns one row per ticket and ``counter``. ``stored`` is the maximum value across the ticket's
    rows, or null if there is none. ``logged`` is its event count, including duplicates.
    """
    return reconcile_counters(Warehouse.at(spark, data_dir))


def active_flag_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile the stored active flag with the report's date-based active count.

    Returns one row per park, with both ticket counts and the number of tickets unique to each.
    """
    return reconcile_status(Warehouse.at(spark, data_dir), as_of)
