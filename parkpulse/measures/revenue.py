"""Measures derived from revenue lines: trading months, potential members and dues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from parkpulse.functions.rules import is_inpark, is_online
from parkpulse.measures.parks import PARK_MONTH, map_to_park_month
from parkpulse.operators.joins import broadcast_if_small
from parkpulse.sources.warehouse import Warehouse


def revenue_lines(warehouse: Warehouse) -> DataFrame:
    """Return the dated revenue lines of reported parks, keyed by park and month."""
    return map_to_park_month(warehouse, warehouse["fact_revenue"], "sk_date_record")


def trading_months(warehouse: Warehouse) -> DataFrame:
    """Return the report spine: the distinct park-months that have a revenue line."""
    return revenue_lines(warehouse).select(*PARK_MONTH).distinct()


def labelled_lines(warehouse: Warehouse) -> DataFrame:
    """Return revenue lines with a known transaction location, adding an ``is_recurring`` flag."""
    location = col("transactionlocation")
    labels = (
        warehouse["dim_payment_label"]
        .where(location.isNotNull())
        .select(
            "sk_transactionpaymentlabel",
            location.ilike("%recurring%").alias("is_recurring"),
        )
    )
    return revenue_lines(warehouse).join(
        broadcast_if_small(labels), "sk_transactionpaymentlabel"
    )


def dues_totals() -> list[Column]:
    """Return the aggregates for recurring and new dues over :func:`labelled_lines`."""
    is_recurring = col("is_recurring")
    amount = col("membership_revenue")
    return [
        F.sum(when(is_recurring, amount)).alias("recurring_dues_collected"),
        F.sum(when(~is_recurring, amount)).alias("new_dues_collected_with_refunds"),
    ]


def sum_dues(warehouse: Warehouse, keys: Sequence[str] = PARK_MONTH) -> DataFrame:
    """Sum dues per park-month. Refunds are netted against the month in which they were paid."""
    return labelled_lines(warehouse).groupBy(*keys).agg(*dues_totals())


def sum_potentials(warehouse: Warehouse, keys: Sequence[str] = PARK_MONTH) -> DataFrame:
    """Sum potential members per trading park-month, in total and by booking channel.

    A line counts once per matching booking dimension row, or once with no channel if unmatched.
    Both sides are aggregated before the join, so the catch-all booking for counter sales has one
    row per park-month, and duplicate bookings become a multiplier.
    """
    potentials = col("potentials")
    # Most lines have zero potentials and add 0 to any channel, so a null join key skips the lookup.
    booking_key = when(~potentials.eqNullSafe(0), col("sk_booking"))
    per_booking = (
        revenue_lines(warehouse)
        .groupBy(*keys, booking_key.alias("sk_booking"))
        .agg(F.sum(potentials).alias("potentials"))
    )
    booking_counts = (
        warehouse["dim_booking"]
        .groupBy("sk_booking")
        .agg(
            count("*").alias("entries"),
            count_if(is_inpark("bookinglocationstandardized")).alias("inpark"),
            count_if(is_online("bookinglocationstandardized")).alias("online"),
        )
    )

    def sum_channel(channel: str) -> Column:
        # A null value stays null in its own channel and counts as 0 in any other.
        weighted = potentials * col(channel)
        has_other_channel = ~col(channel).eqNullSafe(coalesce("entries", lit(1)))
        return F.sum(coalesce(weighted, when(has_other_channel, 0))).alias(
            f"potentials_{channel}"
        )

    total = F.sum(potentials * coalesce("entries", lit(1))).alias("potentials_total")
    return (
        per_booking.join(booking_counts, "sk_booking", "left")
        .groupBy(*keys)
        .agg(total, sum_channel("inpark"), sum_channel("online"))
    )


def sum_revenue(warehouse: Warehouse, keys: Sequence[str] = PARK_MONTH) -> DataFrame:
    """Sum potentials and dues per trading park-month, or by finer ``keys`` that roll up to it."""
    return sum_potentials(warehouse, keys).join(
        sum_dues(warehouse, keys), list(keys), "left"
    )


def spine_potentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potential members (day guests who could join) for each park-month with revenue.

    Lines whose booking has no channel count toward the total only. The current month is included.
    """
    return sum_potentials(Warehouse.at(spark, data_dir))


def recurring_and_new_dues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dues per park and month, split into recurring billing and new sales net of refunds.

    Dues are recurring if their transaction location contains "recurring". Lines without a
    transaction location are excluded from both sums.
    """
    return sum_dues(Warehouse.at(spark, data_dir))
