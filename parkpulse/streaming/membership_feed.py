"""Streaming jobs that consume the membership feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct

from parkpulse.defaults import AS_OF
from parkpulse.functions.rules import SOCKS_GROUP
from parkpulse.functions.values import coalesce_zero, all_not_null
from parkpulse.measures.parks import PARK, reported_locations
from parkpulse.measures.socks import booked_goods, booked_joiners
from parkpulse.operators.frames import union_all
from parkpulse.operators.intervals import Span, trim_overlap, level_changes, open_end
from parkpulse.operators.joins import broadcast_if_small
from parkpulse.operators.merging import add_up, keep_newest
from parkpulse.sources.scratch import job_folder
from parkpulse.sources.warehouse import Warehouse
from parkpulse.streaming.feeds import (
    CATCH_UP,
    FeedOptions,
    RestatedCounts,
    upsert_totals,
    distinct_count_increments,
    open_feeds,
    run_feed,
)

PARK_DAY = [*PARK, "day"]
# Tickets count toward their park regardless of dates, so this sentinel precedes all report dates.
MIN_DATE = date(1900, 1, 1)


def ticket_active_intervals(warehouse: Warehouse) -> DataFrame:
    """Return each ticket row's park and active interval. Parks outside the report are null."""
    return (
        warehouse["fact_membership"]
        .where(all_not_null("sk_ticket"))
        .join(broadcast_if_small(reported_locations(warehouse)), "sk_location", "left")
        .select(
            "sk_ticket",
            col("sk_location_active").alias("sk_location"),
            coalesce("sk_date_join", open_end()).alias("start"),
            coalesce("sk_date_termination", open_end()).alias("stop"),
            "loaded_at",
        )
    )


def standing_claims(claims: DataFrame) -> DataFrame:
    """Return each ticket's latest-loaded intervals, keeping the longest per park and start date."""
    keys = ["sk_ticket", *PARK, "start"]
    deduped = claims.groupBy(*keys).agg(
        F.max(struct("loaded_at", "stop")).alias("newest")
    )
    return keep_newest(deduped.select(*keys, "newest.*"), ["sk_ticket"], "loaded_at")


def _count_changes(standing: DataFrame, sign: int) -> DataFrame:
    """Return the count deltas of ``standing`` by park and day. A ``sign`` of -1 retracts them."""
    window = Window.partitionBy("sk_ticket", *PARK).orderBy("start")
    spans = {
        "tickets": trim_overlap(Span(lit(MIN_DATE), open_end(), lit(sign)), window),
        "members_active": trim_overlap(
            Span(col("start"), col("stop"), lit(sign)), window
        ),
    }
    return level_changes(standing.where(all_not_null(*PARK)), PARK, "day", spans)


def stream_active_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    pace: FeedOptions = CATCH_UP,
) -> DataFrame:
    """Maintain ticket and active member counts per park, and return them for the ``as_of`` date.

    A ticket's state comes from its rows with the latest ``loaded_at``, which can terminate,
    transfer or reactivate it. Counts are stored as daily deltas, so they stay correct over time
    even when no new rows arrive.
    """
    folder = job_folder(spark, output_dir, "live_members")
    state = RestatedCounts(
        spark, folder, "sk_ticket", standing_claims, PARK_DAY, _count_changes
    )
    intervals = ticket_active_intervals(
        open_feeds(spark, data_dir, pace, "fact_membership")
    )
    run_feed(intervals, folder, pace, state.apply_batch)
    deltas_to_date = state.counts.read().where(col("day") <= as_of).drop("day")
    return add_up(deltas_to_date.fillna(0), PARK).where(col("tickets") > 0)


def stream_sock_attach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: FeedOptions = CATCH_UP,
) -> DataFrame:
    """Match memberships to sock sales by booking, regardless of arrival order.

    Both feeds upsert into one row per booking, which avoids buffering rows in a stream-stream join.
    A booking with only sock sales is stored with null tickets until a membership arrives.
    """
    warehouse = open_feeds(spark, data_dir, pace, "fact_membership", "fact_revenue")
    keys = ["sk_booking"]
    new_members = booked_joiners(warehouse)
    tickets = distinct_count_increments(
        new_members, keys, "sk_ticket", {"tickets": lit(True)}
    )
    sock_sales = booked_goods(warehouse, SOCKS_GROUP).select(
        *keys, col("ticketquantity").alias("sock_qty_raw")
    )
    folder = job_folder(spark, output_dir, "sock_bookings")
    updates = union_all([tickets.drop("sk_ticket"), sock_sales])
    return (
        upsert_totals(updates, keys, folder, pace)
        .where(all_not_null("tickets"))
        .withColumn("sock_qty_raw", coalesce_zero("sock_qty_raw"))
        .withColumn("sock_qty_capped", least("tickets", "sock_qty_raw"))
    )
