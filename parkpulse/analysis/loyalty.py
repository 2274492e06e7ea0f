"""Member survival, retention, tenure and win-back analysis."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    last_day,
    least,
    lit,
    percentile_approx,
    product,
    unix_date,
    when,
    year,
)

from parkpulse.defaults import AS_OF
from parkpulse.functions.rules import (
    RETENTION_MILESTONES,
    channel_name,
    is_churned,
    is_involuntary,
    is_online,
    is_upgraded,
    cohort_maturity_date,
    survived_cycles,
)
from parkpulse.functions.values import all_not_null, safe_divide
from parkpulse.measures.churn import churned_memberships
from parkpulse.measures.intake import new_memberships
from parkpulse.operators.counting import count_distinct_where
from parkpulse.operators.frames import explode_variants
from parkpulse.sources.warehouse import Warehouse

WINBACK_DAYS = (90, 365)
TENURE_PERCENTILES = (25, 50, 75, 90)
# The rank error of percentile_approx is at most group size / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_observed_lifetimes(
    memberships: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Return ``start``, ``observed_days``, ``churned`` and any ``extra_aggs`` per ticket.

    Active and upgraded tickets are right-censored rather than churned: the observed duration is
    only a lower bound on their lifetime.
    """
    tickets = (
        memberships.where(all_not_null("sk_ticket"))
        .groupBy("sk_ticket")
        .agg(
            F.min("sk_date_join").alias("start"),
            F.max("sk_date_termination").alias("end"),
            bool_or(is_upgraded()).alias("upgraded"),
            *extra_aggs,
        )
    )
    lifetime_cols = {
        "observed_days": datediff(least("end", lit(as_of)), "start"),
        "churned": (col("end") <= as_of).eqNullSafe(True) & ~col("upgraded"),
    }
    return (
        tickets.withColumns(lifetime_cols)
        .where(col("observed_days") >= 0)
        .drop("end", "upgraded")
    )


def estimate_survival(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve per channel from a histogram of observed days."""
    channel = channel_name(bool_or(is_online())).alias("channel")
    channel_window = Window.partitionBy("channel")
    at_risk = F.sum("tickets").over(channel_window.orderBy(desc("tenure_days")))
    survival_factor = 1 - col("churned") / col("at_risk")
    return (
        compute_observed_lifetimes(warehouse["fact_membership"], as_of, channel)
        .groupBy("channel", col("observed_days").alias("tenure_days"))
        .agg(count("*").alias("tickets"), count_if("churned").alias("churned"))
        .select("channel", "tenure_days", at_risk.alias("at_risk"), "churned")
        .where(col("churned") > 0)
        .withColumn(
            "survival",
            product(survival_factor).over(channel_window.orderBy("tenure_days")),
        )
    )


def compare_plan_retention(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute retention per plan, channel and milestone, using cohorts mature for that milestone."""
    conditions, milestones = {}, []
    for cycles in RETENTION_MILESTONES:
        eligible_col = f"eligible_{cycles}"
        retained_col = f"retained_{cycles}"
        is_mature = cohort_maturity_date("month_end", cycles) <= as_of
        conditions |= {
            eligible_col: is_mature,
            retained_col: is_mature & survived_cycles(cycles),
        }
        milestones.append(
            {
                "milestone": cycles,
                "eligible": col(eligible_col),
                "retained": col(retained_col),
            }
        )
    cohorts = (
        new_memberships(warehouse)
        .where(~is_upgraded() & all_not_null("sk_product"))
        .withColumn("channel", channel_name(is_online()))
    )
    return (
        count_distinct_where(
            cohorts, ["sk_product", "channel"], "sk_ticket", conditions
        )
        .select("sk_product", "channel", explode_variants(milestones))
        .where(col("eligible") > 0)
        .withColumn("retention_rate", safe_divide(col("retained"), col("eligible")))
    )


def estimate_tenure_quantiles(warehouse: Warehouse) -> DataFrame:
    """Estimate tenure-at-churn quantiles per park and year with bounded-size mergeable sketches."""
    probabilities = [percent / 100 for percent in TENURE_PERCENTILES]
    quantiles = percentile_approx("cancel_days", probabilities, QUANTILE_ACCURACY)
    return (
        churned_memberships(warehouse)
        .where(all_not_null("cancel_days"))
        .groupBy("sk_location", year("sk_date_termination").alias("churn_year"))
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[i].alias(f"days_p{p}")
                for i, p in enumerate(TENURE_PERCENTILES)
            ),
        )
    )


def count_winbacks(warehouse: Warehouse) -> DataFrame:
    """Count churned customers by month and churn type, and how many rejoined on another ticket.

    Avoids a self-join between churn and sign-up events. Each customer's timeline is aggregated to a
    few rows per day with the min and max ticket key, which is enough to detect a different ticket.
    """
    churn_kind = when(is_involuntary(), "involuntary").otherwise("voluntary")
    events = [
        {"day": col("sk_date_join"), "churn_kind": None},
        {
            "day": when(is_churned(), col("sk_date_termination")),
            "churn_kind": churn_kind,
        },
    ]
    timeline = (
        warehouse["fact_membership"]
        .select("sk_jumpercustomer", "sk_ticket", explode_variants(events))
        .where(all_not_null("sk_jumpercustomer", "sk_ticket", "day"))
        .groupBy("sk_jumpercustomer", "day", "churn_kind")
        .agg(F.min("sk_ticket").alias("least"), F.max("sk_ticket").alias("greatest"))
        .withColumns({"month_end": last_day("day"), "day": unix_date("day")})
    )
    is_sign_up = col("churn_kind").isNull()

    def rejoined_within(days: int) -> Column:
        lookahead_window = (
            Window.partitionBy("sk_jumpercustomer").orderBy("day").rangeBetween(1, days)
        )
        min_rejoin_ticket = F.min(when(is_sign_up, col("least"))).over(lookahead_window)
        max_rejoin_ticket = F.max(when(is_sign_up, col("greatest"))).over(
            lookahead_window
        )
        return (min_rejoin_ticket < col("greatest")) | (
            max_rejoin_ticket > col("least")
        )

    winback_flags = {f"back_{days}d": rejoined_within(days) for days in WINBACK_DAYS}
    return count_distinct_where(
        timeline.withColumns(winback_flags).where(~is_sign_up),
        ["month_end", "churn_kind"],
        "sk_jumpercustomer",
        {"leavers": lit(True)} | {name: col(name) for name in winback_flags},
    )


def survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the fraction of memberships surviving past each day of tenure, by sales channel.

    One row per channel and tenure day with a churn event, across all locations. Active and upgraded
    memberships count as ``at_risk`` for as long as they were observed.
    """
    return estimate_survival(Warehouse.at(spark, data_dir), as_of)


def retention_by_plan_and_channel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare retention across plans and sales channels at each milestone.

    ``eligible`` counts only tickets whose cohort is old enough for the milestone, so retention is
    not overstated for recently launched plans.
    """
    return compare_plan_retention(Warehouse.at(spark, data_dir), as_of)


def approx_tenure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tenure at churn per park and year, to complement the average.

    Reports the quartiles and 90th percentile in days. Each is an observed value with a rank error
    of at most 0.1 percent.
    """
    return estimate_tenure_quantiles(Warehouse.at(spark, data_dir))


def member_winback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's churned customers who start a new membership within 90 and 365 days.

    Counts distinct customers rather than tickets, split by voluntary and involuntary churn. Recent
    months have an incomplete observation window.
    """
    return count_winbacks(Warehouse.at(spark, data_dir))
