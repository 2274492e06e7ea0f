"""Dues analysis: daily anomalies, refund restatement, missed billing and cohort lifetime value."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    last_day,
    lead,
    least,
    lit,
    shiftright,
    sort_array,
    transform,
    unix_date,
    when,
)

from parkpulse.defaults import AS_OF
from parkpulse.functions.dates import month_number, shifted_month_end
from parkpulse.functions.values import to_money_total, all_not_null, safe_divide
from parkpulse.measures.active import dated_memberships
from parkpulse.measures.parks import PARK, PARK_MONTH
from parkpulse.measures.revenue import labelled_lines, revenue_lines, trading_months
from parkpulse.operators.frames import explode_variants, spread
from parkpulse.operators.intervals import (
    Span,
    explode_months,
    level_changes,
    levels_at,
    merge_intervals,
)
from parkpulse.operators.joins import skew_aware_join, broadcast_if_small
from parkpulse.plans.snapshot import join_to_spine
from parkpulse.sources.published import publish
from parkpulse.sources.scratch import job_folder, materialize
from parkpulse.sources.warehouse import Warehouse

BASELINE_DAYS = 56
MIN_BASELINE_DAYS = 14
ANOMALY_MAD_THRESHOLD = 5


def _median(values: Column) -> Column:
    """Return the exact median of an array of decimals.

    The result is wrapped in a single-row generator. A plain expression would be inlined into
    downstream filters and lambdas, re-sorting the array once per element.
    """

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower, upper = (get(sorted_values, shiftright(n, 1)) for n in (size - 1, size))
        return (lower + upper) * lit(Decimal("0.5"))

    return explode(transform(array(sort_array(values)), median_of_sorted))


def find_dues_anomalies(warehouse: Warehouse) -> DataFrame:
    """Find park-days with outlier dues, using a rolling median and median absolute deviation."""
    park_window = Window.partitionBy(*PARK).orderBy(unix_date("trading_day"))
    baseline_window = park_window.rangeBetween(-BASELINE_DAYS, -1)
    median = col("baseline_median")
    mad = col("baseline_deviation")

    def abs_deviation(dues: Column) -> Column:
        return F.abs(dues - median)

    return (
        revenue_lines(warehouse)
        .groupBy(col("sk_date_record").alias("trading_day"), *PARK)
        .agg(to_money_total(F.sum("membership_revenue")).alias("dues"))
        .transform(spread, *PARK)
        .withColumn("baseline", collect_list("dues").over(baseline_window))
        .where(F.size("baseline") >= MIN_BASELINE_DAYS)
        .withColumn("baseline_median", _median(col("baseline")))
        .withColumn("baseline_deviation", _median(transform("baseline", abs_deviation)))
        .where((mad > 0) & (abs_deviation(col("dues")) > mad * ANOMALY_MAD_THRESHOLD))
        .select("trading_day", *PARK, "dues", median.cast("double"), mad.cast("double"))
    )


def restate_refunds(warehouse: Warehouse) -> DataFrame:
    """Restate new-member dues per park-month, attributing each refund to its latest prior sale.

    Lines are pre-aggregated by item and day, which keeps window partitions small even for the
    catch-all booking.
    """
    item_keys = [*PARK, "sk_booking", "sk_product"]
    amount = col("membership_revenue")
    month = col("month_end")
    sale_month = col("sale_month")
    is_sale = (amount > 0) & all_not_null("sk_booking", "sk_product")
    daily_totals = (
        labelled_lines(warehouse)
        .where(~col("is_recurring") & (amount != 0))
        .groupBy(*item_keys, "sk_date_record", "month_end")
        .agg(
            F.sum(amount).alias("booked"),
            F.sum(when(amount < 0, amount)).alias("refunded"),
            F.max(when(is_sale, month)).alias("sale_month"),
        )
    )
    latest_sale = F.max(sale_month).over(
        Window.partitionBy(*item_keys).orderBy("sk_date_record")
    )
    adjustment = when(sale_month < month, col("refunded"))
    postings = [
        {
            "month_end": month,
            "booked": col("booked"),
            "moved_out": adjustment,
            "moved_in": None,
        },
        {
            "month_end": sale_month,
            "booked": None,
            "moved_out": None,
            "moved_in": adjustment,
        },
    ]
    booked = to_money_total(F.sum("booked"))
    moved_out = to_money_total(F.sum("moved_out"))
    moved_in = to_money_total(F.sum("moved_in"))
    return (
        daily_totals.withColumn("sale_month", coalesce(latest_sale, month))
        .select(*PARK, explode_variants(postings))
        .groupBy(*PARK_MONTH)
        .agg(
            booked.alias("dues_as_booked"),
            moved_out.alias("refunds_moved_out"),
            moved_in.alias("refunds_moved_in"),
            to_money_total(booked - moved_out + moved_in).alias("dues_restated"),
        )
    )


def build_billing_periods(warehouse: Warehouse) -> DataFrame:
    """Return contiguous month-end ranges covering full membership months, per park and booking."""
    return merge_intervals(
        dated_memberships(warehouse).where(all_not_null("sk_booking")),
        [*PARK, "sk_booking"],
        shifted_month_end("sk_date_join", 1),
        last_day("sk_date_termination"),
    )


def find_unbilled_bookings(
    warehouse: Warehouse, billing_periods: DataFrame, park_months: DataFrame
) -> DataFrame:
    """Return the booking-months within ``park_months`` where dues were owed but none collected."""
    booking_month_keys = [*PARK_MONTH, "sk_booking"]
    park_month_bounds = park_months.groupBy(*PARK).agg(
        F.min("month_end").alias("opened"), F.max("month_end").alias("closed")
    )
    billable = explode_months(
        billing_periods.join(broadcast_if_small(park_month_bounds), PARK),
        greatest("start", "opened"),
        least(shifted_month_end("stop", -1), "closed"),
        "month_end",
    ).join(broadcast_if_small(park_months), PARK_MONTH, "left_semi")
    is_payment = col("is_recurring") & (col("membership_revenue") > 0)
    billed = (
        labelled_lines(warehouse)
        .where(is_payment)
        .select(*booking_month_keys)
        .distinct()
    )
    return billable.select(*booking_month_keys).join(
        billed, booking_month_keys, "left_anti"
    )


def count_unbilled_bookings(
    billing_periods: DataFrame, unbilled: DataFrame, park_months: DataFrame
) -> DataFrame:
    """Count due and unbilled bookings for each row of ``park_months``."""
    due_spans = {"bookings_due": Span(col("start"), col("stop"), lit(1))}
    unbilled_counts = unbilled.groupBy(*PARK_MONTH).agg(
        count("*").alias("bookings_unbilled")
    )
    return (
        levels_at(
            park_months,
            level_changes(billing_periods, PARK, "month_end", due_spans),
            PARK,
            "month_end",
        )
        .join(unbilled_counts, PARK_MONTH, "left")
        .fillna(0, "bookings_unbilled")
    )


def compute_cumulative_cohort_dues(warehouse: Warehouse) -> DataFrame:
    """Compute monthly and cumulative dues by sign-up cohort and cohort age in months.

    A booking's cohort is the month of its earliest join date.
    """
    sign_up_cols = ["sk_booking", "sk_ticket", "sk_date_join"]
    sign_ups = (
        warehouse["fact_membership"]
        .where(all_not_null(*sign_up_cols))
        .select(*sign_up_cols)
    )
    cohorts = sign_ups.groupBy("sk_booking").agg(
        last_day(F.min("sk_date_join")).alias("cohort_month"),
        count("*").alias("sign_ups"),
    )
    cohort_sizes = (
        skew_aware_join(
            sign_ups.drop("sk_date_join"),
            cohorts,
            ["sk_booking"],
            counted_in="sign_ups",
        )
        .groupBy("cohort_month")
        .agg(count_distinct("sk_ticket").alias("cohort_members"))
    )
    payments = (
        warehouse["fact_revenue"]
        .where(all_not_null("sk_booking", "sk_date_record", "membership_revenue"))
        .groupBy("sk_booking", month_number("sk_date_record").alias("paid_in"))
        .agg(F.sum("membership_revenue").alias("dues"))
    )
    age_months = greatest(col("paid_in") - month_number("cohort_month"), lit(0))
    running_total = F.sum("dues").over(
        Window.partitionBy("cohort_month").orderBy("age_months")
    )
    dues_per_member = safe_divide(col("cumulative_dues"), col("cohort_members"))
    return (
        payments.join(cohorts, "sk_booking")
        .groupBy("cohort_month", age_months.alias("age_months"))
        .agg(to_money_total(F.sum("dues")).alias("dues"))
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "age_months", "cohort_members", "dues")
        .withColumn("cumulative_dues", to_money_total(running_total))
        .withColumn("cumulative_per_member", dues_per_member)
    )


def build_recurring_dues_bridge(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Build the monthly dues bridge: opening + started + raised + lowered + stopped = closing.

    A booking counts as started if it was not billed at the park in the previous month, and as
    stopped if it is not billed in the current month. Lines with a null booking key are treated as
    a single booking.
    """
    month, dues = col("month_end"), col("dues")
    booking_window = Window.partitionBy(*PARK, "sk_booking").orderBy(month)

    def get_dues_at_offset(offset: int) -> Column:
        is_target_month = lead(month, offset).over(booking_window) == shifted_month_end(
            month, offset
        )
        return when(is_target_month, lead(dues, offset).over(booking_window))

    change = dues - col("before")
    current_amounts = {
        "started": when(col("before").isNull(), dues),
        "raised": when(change > 0, change),
        "lowered": when(change < 0, change),
        "closing_dues": dues,
    }
    next_amounts = {"opening_dues": dues, "stopped": when(col("after").isNull(), -dues)}
    bridge_cols = [
        "opening_dues",
        "started",
        "raised",
        "lowered",
        "stopped",
        "closing_dues",
    ]
    postings = [
        {"month_end": posting_month} | {name: amounts.get(name) for name in bridge_cols}
        for posting_month, amounts in (
            (month, current_amounts),
            (shifted_month_end(month, 1), next_amounts),
        )
    ]
    bridge = (
        labelled_lines(warehouse)
        .where("is_recurring")
        .groupBy(*PARK_MONTH, "sk_booking")
        .agg(to_money_total(F.sum("membership_revenue")).alias("dues"))
        .withColumns({"before": get_dues_at_offset(-1), "after": get_dues_at_offset(1)})
        .select(*PARK, explode_variants(postings))
        .groupBy(*PARK_MONTH)
        .agg(*(to_money_total(F.sum(name)).alias(name) for name in bridge_cols))
    )
    return join_to_spine(bridge, as_of)


def daily_dues_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return park-days with anomalous dues, which can indicate billing errors or duplicate loads.

    The baseline is the median over the park's trading days in the preceding eight weeks. A day is
    flagged if it is more than five median absolute deviations from the baseline.
    """
    return find_dues_anomalies(Warehouse.at(spark, data_dir))


def refunds_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new-member dues as booked and as restated with refunds in the original sale month.

    Each refund is attributed to the latest sale on or before its date with the same park, booking
    and product. Unmatched refunds remain in their booked month. Park totals are unchanged.
    """
    return restate_refunds(Warehouse.at(spark, data_dir))


def unbilled_memberships(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count bookings with a membership active for the full month but no recurring payment.

    Also publishes the individual bookings to the ``unbilled_bookings`` table for follow-up.
    """
    warehouse = Warehouse.at(spark, data_dir)
    park_months = materialize(join_to_spine(trading_months(warehouse), as_of))
    billing_periods = build_billing_periods(warehouse)
    output_path = job_folder(spark, output_dir, "unbilled_bookings")
    unbilled = publish(
        find_unbilled_bookings(warehouse, billing_periods, park_months), output_path
    )
    return count_unbilled_bookings(billing_periods, unbilled, park_months)


def cohort_lifetime_dues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative dues per member by sign-up cohort, as a basis for lifetime value.

    One row per cohort and age in months, across all locations. Dues are attributed to members by
    booking and are net of refunds.
    """
    return compute_cumulative_cohort_dues(Warehouse.at(spark, data_dir))


def recurring_dues_bridge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down recurring dues changes by bookings that started, paid more, paid less or stopped.

    One row per park and complete month, reconciling the previous month's dues to that month's.
    """
    return build_recurring_dues_bridge(Warehouse.at(spark, data_dir), as_of)
