"""Revenue recognition for dues and payback analysis for discounted sign-ups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, day, last_day, when

from parkpulse.defaults import AS_OF
from parkpulse.functions.dates import shifted_month_end
from parkpulse.functions.rules import (
    is_upgraded,
    left_in_first_cycle,
    cohort_maturity_date,
)
from parkpulse.functions.values import to_money_total, all_not_null, safe_divide
from parkpulse.measures.active import dated_memberships
from parkpulse.measures.parks import PARK, PARK_MONTH
from parkpulse.measures.revenue import labelled_lines
from parkpulse.operators.frames import explode_variants
from parkpulse.plans.snapshot import join_to_spine
from parkpulse.sources.warehouse import Warehouse


def compute_deferred_dues(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute the deferred revenue roll-forward per park and complete month.

    Earned dues = opening balance + collected - closing balance.
    """
    month = col("month_end")
    amount = col("membership_revenue")
    prepaid = to_money_total(F.sum(amount * (day("sk_date_record") - 1))) / day(month)
    deferred = col("deferred")
    postings = [
        {"month_end": month, "opening": None, "paid": col("paid"), "closing": deferred},
        {
            "month_end": shifted_month_end(month, 1),
            "opening": deferred,
            "paid": None,
            "closing": None,
        },
    ]
    opening, paid, closing = (
        to_money_total(F.sum(name)) for name in ("opening", "paid", "closing")
    )
    ledger = (
        labelled_lines(warehouse)
        .groupBy(*PARK_MONTH)
        .agg(
            F.sum(amount).alias("paid"),
            to_money_total(F.round(prepaid, 2)).alias("deferred"),
        )
        .select(*PARK, explode_variants(postings))
        .groupBy(*PARK_MONTH)
        .agg(
            opening.alias("deferred_opening"),
            paid.alias("dues_collected"),
            closing.alias("deferred_closing"),
            to_money_total(opening + paid - closing).alias("dues_earned"),
        )
    )
    return join_to_spine(ledger, as_of)


def compare_offers(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Aggregate member counts, first-month churn and dues by join month and offer.

    Tickets are pre-aggregated by plan, month and price before the join to plan-level dues, so the
    best-selling plan does not skew the join.
    """
    memberships = dated_memberships(warehouse).where(all_not_null("sk_ticket"))
    plan_totals = (
        memberships.where(col("recurr_avg_dues") > 0)
        .groupBy("sk_product")
        .agg(F.sum("recurr_avg_dues").alias("plan_dues"), count("*").alias("plan_rows"))
    )
    is_discounted = col("price") * (2 * col("plan_rows")) < col("plan_dues")
    offer = (
        when(is_discounted, "promotion")
        .when(~is_discounted, "full_price")
        .otherwise("unknown")
    )
    initial_dues = to_money_total(F.sum("initial"))
    recurring_dues = to_money_total(F.sum("recurring"))
    is_mature = cohort_maturity_date("cohort_month", 1) <= as_of
    return (
        memberships.where(~is_upgraded())
        .groupBy("sk_ticket")
        .agg(
            last_day(F.min("sk_date_join")).alias("cohort_month"),
            F.min("sk_product").alias("sk_product"),
            F.min("pay_initial").alias("price"),
            F.max(col("recurr_avg_dues") * col("recurr_pay_count")).alias("recurring"),
            bool_or(left_in_first_cycle()).alias("left_early"),
        )
        .groupBy("cohort_month", "sk_product", "price")
        .agg(
            count("*").alias("members"),
            count_if("left_early").alias("left_early"),
            F.sum("price").alias("initial"),
            F.sum("recurring").alias("recurring"),
        )
        .join(plan_totals, "sk_product", "left")
        .groupBy("cohort_month", offer.alias("offer"))
        .agg(
            F.sum("members").alias("members"),
            when(is_mature, F.sum("left_early")).alias("churn_first_month"),
            initial_dues.alias("initial_dues"),
            recurring_dues.alias("recurring_dues"),
            safe_divide(initial_dues + recurring_dues, F.sum("members")).alias(
                "dues_per_member"
            ),
        )
    )


def deferred_dues(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return dues on an accrual basis, with the deferred balance at each month end.

    A payment covers one month from its date, so a payment on the 11th of a 30-day month defers a
    third to the next month. Refunds are prorated the same way. One row per park and complete month
    where that month or the previous one has a revenue line with a known place of payment.
    """
    return compute_deferred_dues(Warehouse.at(spark, data_dir), as_of)


def promotion_payback(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the dues paid by promotional and full-price sign-ups.

    One row per join month and ``offer``, so both groups have the same observation period. A sign-up
    is a 'promotion' if it cost less than half its plan's mean recurring dues, 'full_price'
    otherwise, or 'unknown' if either value is missing. Dues are those recorded on the ticket as of
    the extract.

    As in the snapshot's cohorts, upgraded tickets are excluded, and ``churn_first_month`` is null
    until the month's last sign-up has had a full billing cycle.
    """
    return compare_offers(Warehouse.at(spark, data_dir), as_of)
