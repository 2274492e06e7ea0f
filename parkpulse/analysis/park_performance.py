"""Park and period comparisons over measures already aggregated to park-month grain."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    last_day,
    least,
    lit,
    rank,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from parkpulse.defaults import AS_OF
from parkpulse.functions.dates import (
    last_complete_month,
    month_number,
    shifted_month_end,
)
from parkpulse.functions.rules import is_churned
from parkpulse.functions.values import (
    to_money_total,
    coalesce_zero,
    all_not_null,
    safe_divide,
)
from parkpulse.measures.active import count_active, dated_memberships
from parkpulse.measures.churn import POOLED_MONTHS, summarize_churn
from parkpulse.measures.intake import count_new_members
from parkpulse.measures.parks import PARK, PARK_MONTH, with_areas
from parkpulse.measures.revenue import sum_dues, sum_potentials
from parkpulse.measures.satisfaction import count_satisfaction
from parkpulse.operators.frames import constant_rows, explode_variants, union_all
from parkpulse.operators.intervals import explode_months, open_end
from parkpulse.plans.snapshot import join_to_spine
from parkpulse.sources.warehouse import Warehouse

MAX_LAG_MONTHS = 6
# The churn rate is assumed to be constant from this tenure onward.
SETTLED_AGE_MONTHS = 12
DUES_KINDS = {
    "recurring": "recurring_dues_collected",
    "new": "new_dues_collected_with_refunds",
}


def _trailing_months_window(months: int, *keys: str) -> WindowSpec:
    """Return a per-park window of trailing calendar months, including the current one.

    The frame is range-based, so missing months do not extend it.
    """
    month_window = Window.partitionBy(*PARK, *keys).orderBy(month_number("month_end"))
    return month_window.rangeBetween(1 - months, 0)


def compute_conversion_rate(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute the ratio of new members to potential members per park-month and channel."""
    channels = [
        {
            "channel": channel,
            "joined": coalesce_zero(f"new_members_{channel}"),
            "potentials": coalesce_zero(f"potentials_{channel}"),
        }
        for channel in ("total", "inpark", "online")
    ]
    window_3m = _trailing_months_window(3, "channel")
    rates = {
        "conversion_rate": safe_divide(col("joined"), col("potentials")),
        "conversion_rate_3m": safe_divide(
            F.sum("joined").over(window_3m), F.sum("potentials").over(window_3m)
        ),
    }
    monthly = join_to_spine(
        sum_potentials(warehouse), as_of, [count_new_members(warehouse)]
    )
    return monthly.select(*PARK_MONTH, explode_variants(channels)).withColumns(rates)


def compute_churn_exposure(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return ``opening`` and ``leavers`` counts per complete park-month with opening members."""
    opening_counts = (
        count_active(warehouse)
        .where(col("members_active") > 0)
        .withColumn("month_end", shifted_month_end("month_end", 1))
    )
    return join_to_spine(opening_counts, as_of, [summarize_churn(warehouse)]).select(
        *PARK_MONTH,
        col("members_active").alias("opening"),
        coalesce_zero("churn_total").alias("leavers"),
    )


def rank_churn(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Rank parks by trailing 12-month churn per member-month, lowest first."""

    def rank_within(*keys: str) -> Column:
        return rank().over(Window.partitionBy("month_end", *keys).orderBy("churn_rate"))

    window_12m = _trailing_months_window(12)
    return (
        with_areas(warehouse, compute_churn_exposure(warehouse, as_of))
        .select(
            *PARK_MONTH,
            "region",
            F.sum("leavers").over(window_12m).alias("churned"),
            F.sum("opening").over(window_12m).alias("member_months"),
        )
        .withColumn("churn_rate", safe_divide(col("churned"), col("member_months")))
        .withColumns(
            {"company_rank": rank_within(), "region_rank": rank_within("region")}
        )
    )


def compute_exposure_by_age(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute ``member_months`` and ``leavers`` by park and tenure month for the last 12 months.

    Tickets are pre-aggregated by join and end month before being exploded into monthly rows.
    """
    cohorts = (
        dated_memberships(warehouse)
        .where(all_not_null("sk_ticket"))
        .groupBy(*PARK, "sk_ticket")
        .agg(
            last_day(F.min("sk_date_join")).alias("joined"),
            shifted_month_end(
                F.max(coalesce("sk_date_termination", open_end())), -1
            ).alias("final"),
            bool_or(is_churned()).alias("churned"),
        )
        .groupBy(*PARK, "joined", "final", "churned")
        .count()
    )
    latest_month = lit(last_complete_month(as_of))
    first_opening = shifted_month_end(latest_month, -POOLED_MONTHS)
    last_opening = shifted_month_end(latest_month, -1)
    tenure = least(
        month_number("opening") - month_number("joined"), lit(SETTLED_AGE_MONTHS)
    )
    churn_count = when(col("churned") & (col("opening") == col("final")), col("count"))
    return (
        explode_months(
            cohorts,
            greatest("joined", first_opening),
            least("final", last_opening),
            "opening",
        )
        .groupBy(*PARK, tenure.alias("age"))
        .agg(
            F.sum("count").alias("member_months"),
            coalesce_zero(F.sum(churn_count)).alias("leavers"),
        )
    )


def standardize_churn(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compare each park's observed churn with that expected at company-wide rates by tenure."""
    tenure_window = Window.partitionBy("age")
    baseline_rate = F.sum("leavers").over(tenure_window) / F.sum("member_months").over(
        tenure_window
    )
    expected_by_tenure = col("member_months") * col("usual_rate")
    observed = F.sum("leavers")
    expected = F.sum(expected_by_tenure)
    stddev = sqrt(F.sum(expected_by_tenure * (1 - col("usual_rate"))))
    return (
        compute_exposure_by_age(warehouse, as_of)
        .withColumn("usual_rate", baseline_rate)
        .groupBy(*PARK)
        .agg(
            F.sum("member_months").alias("member_months"),
            observed.alias("leavers"),
            expected.alias("expected_leavers"),
            safe_divide(observed, expected).alias("churn_ratio"),
            safe_divide(observed - expected, stddev).alias("z_score"),
        )
    )


def compare_dues_year_over_year(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compare monthly dues year over year for parks that collected dues in all 13 months."""
    month_window = Window.partitionBy(*PARK).orderBy(month_number("month_end"))
    prior_year_cols = {
        f"{kind}_prior": F.lag(dues_col, 12).over(month_window)
        for kind, dues_col in DUES_KINDS.items()
    }

    def build_growth_columns(kind: str) -> list[Column]:
        current = to_money_total(F.sum(DUES_KINDS[kind]))
        prior = to_money_total(F.sum(f"{kind}_prior"))
        return [
            current.alias(f"{kind}_dues"),
            prior.alias(f"{kind}_dues_prior"),
            safe_divide(current - prior, prior).alias(f"{kind}_growth"),
        ]

    return (
        join_to_spine(sum_dues(warehouse), as_of)
        .withColumns(
            prior_year_cols
            | {"comparable": count("*").over(_trailing_months_window(13)) == 13}
        )
        .where("comparable")
        .groupBy("month_end")
        .agg(
            count("*").alias("comparable_parks"),
            *build_growth_columns("recurring"),
            *build_growth_columns("new"),
        )
    )


def correlate_satisfaction(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute Pearson's r between satisfied-member share and park churn rate per monthly lag."""
    lags = [{"lag_months": lag} for lag in range(MAX_LAG_MONTHS + 1)]
    satisfied_share = safe_divide(
        col("osat_5") + col("osat_4"), col("osat_member_count")
    )
    satisfaction = (
        count_satisfaction(warehouse)
        .select(*PARK_MONTH, satisfied_share.alias("x"), explode_variants(lags))
        .withColumn("month_end", shifted_month_end("month_end", col("lag_months")))
    )
    churn = compute_churn_exposure(warehouse, as_of).withColumn(
        "y", col("leavers") / col("opening")
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        union_all(
            [satisfaction.join(churn, PARK_MONTH), constant_rows(warehouse.spark, lags)]
        )
        .groupBy("lag_months")
        .agg(
            count("x").alias("park_months"),
            when(both_vary, pearson).alias("correlation"),
        )
    )


def conversion_rates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly and trailing 3-month conversion rates from day guest to member.

    One row per park, complete month and channel. A rate is null when there are no potential
    members, and can exceed 1.
    """
    return compute_conversion_rate(Warehouse.at(spark, data_dir), as_of)


def churn_rate_rankings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank parks each month by trailing 12-month churn rate, company-wide and within region.

    The rate is churned members divided by ``member_months``, the sum of monthly opening counts.
    Rank 1 is the lowest rate, and ties share a rank.
    """
    return rank_churn(Warehouse.at(spark, data_dir), as_of)


def tenure_adjusted_churn(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each park's churn adjusted for the tenure mix of its members.

    New members churn the most, so the raw rate penalizes growing parks. One row per park over the
    last 12 complete months; a ticket spans its first join to its last termination at that park.
    A ``churn_ratio`` of 1 is the company baseline, and a ``z_score`` within +/-2 may be noise.
    """
    return standardize_churn(Warehouse.at(spark, data_dir), as_of)


def comparable_park_growth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return year-over-year dues growth, excluding parks that opened, closed or were refitted.

    One row per complete month, covering recurring and new dues for the same parks in both years.
    """
    return compare_dues_year_over_year(Warehouse.at(spark, data_dir), as_of)


def osat_churn_correlation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Correlate member satisfaction with churn in the same month and each of the next six.

    One row per lag. Satisfaction is the share of scores 4 and 5; the correlation is null if either
    variable has zero variance.
    """
    return correlate_satisfaction(Warehouse.at(spark, data_dir), as_of)
