"""Per-park forecasts of active members and recurring dues."""

import logging
from collections.abc import Mapping
from datetime import date
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    day,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from parkpulse.defaults import AS_OF
from parkpulse.functions.dates import end_of_month, last_complete_month, month_number
from parkpulse.functions.values import to_money_total, all_not_null, safe_divide
from parkpulse.measures.parks import PARK, PARK_MONTH, map_to_park
from parkpulse.measures.revenue import sum_dues
from parkpulse.operators.frames import explode_variants
from parkpulse.sources.published import publish
from parkpulse.sources.scratch import job_folder, materialize
from parkpulse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_AGE_MONTHS = 12
TRAINING_MONTHS = 12
PROJECTED_MONTHS = 12
FORECAST_MONTHS = 6
BACKTEST_MONTHS = 3
RUN_RATE_MONTHS = 3
# Prior weight: above this many member-days, a park's dues rate outweighs the company-wide rate.
PRIOR_MEMBER_DAYS = 300


def age_profile(memberships: DataFrame, base_month: date) -> DataFrame:
    """Count ``active`` and retained tickets per park, ``months_back`` and age in months.

    ``kept`` counts those still active a month later. Tickets are pre-aggregated by join and end
    month before being exploded over the training period. Every park with a ticket gets rows, even
    if all counts are zero.
    """
    base_month_number = month_number(lit(base_month))
    cohorts = (
        memberships.where(all_not_null("sk_ticket"))
        .groupBy(*PARK, "sk_ticket")
        .agg(
            month_number(F.min("sk_date_join")).alias("joined"),
            month_number(F.max("sk_date_termination")).alias("ends"),
        )
        .groupBy(*PARK, "joined", "ends")
        .count()
    )
    month = base_month_number - col("months_back")

    def count_active_through(end: Column) -> Column:
        is_active = (col("joined") <= month) & (
            col("ends").isNull() | (col("ends") > end)
        )
        return F.sum(when(is_active, col("count")).otherwise(0))

    age = least(greatest(month - col("joined"), lit(0)), lit(MAX_AGE_MONTHS))
    return (
        cohorts.withColumn(
            "months_back", explode(sequence(lit(0), lit(TRAINING_MONTHS)))
        )
        .groupBy(*PARK, "months_back", age.alias("age"))
        .agg(
            count_active_through(month).alias("active"),
            count_active_through(month + 1).alias("kept"),
        )
    )


def _retention_rates(profile: DataFrame) -> dict[int, float]:
    """Return the one-month retention rate for each membership age, across all parks."""
    history = profile.where((col("months_back") > 0) & (col("active") > 0))
    return dict(history.groupBy("age").agg(F.sum("kept") / F.sum("active")).collect())


def _survival_probability(
    retention: Mapping[int, float], age: int, months: int
) -> float:
    return prod(
        (
            retention.get(min(age + month, MAX_AGE_MONTHS), 1.0)
            for month in range(months)
        ),
        start=1.0,
    )


def project_members(profile: DataFrame, months: int) -> DataFrame:
    """Project retained current members plus retained new sign-ups, at last year's sign-up rate."""
    retention = _retention_rates(profile)
    active = col("active")
    age = col("age")
    months_back = col("months_back")
    current_members = when(months_back == 0, active).otherwise(0)
    new_members = when((age == 0) & (months_back < TRAINING_MONTHS), active).otherwise(
        0
    )

    def project(horizon: int) -> Column:
        survival = lit(
            [
                _survival_probability(retention, start_age, horizon)
                for start_age in range(MAX_AGE_MONTHS + 1)
            ]
        )[age]
        retained_cohorts = sum(
            _survival_probability(retention, 0, elapsed) for elapsed in range(horizon)
        )
        return current_members * survival + new_members * (
            retained_cohorts / TRAINING_MONTHS
        )

    horizons = [
        {"months_ahead": h, "members": project(h)} for h in range(1, months + 1)
    ]
    return (
        profile.select(*PARK, explode_variants(horizons))
        .groupBy(*PARK, "months_ahead")
        .agg(F.sum("members").alias("projected_active"))
    )


def _memberships_as_of(memberships: DataFrame, cutoff: date) -> DataFrame:
    end_date = col("sk_date_termination")
    started = memberships.where(col("sk_date_join") <= cutoff)
    return started.withColumn("sk_date_termination", when(end_date <= cutoff, end_date))


def _run_rates(dues: DataFrame, profile: DataFrame, cutoff: date) -> DataFrame:
    """Return each park's two baseline forecasts, recent dues and recent member-days."""
    amount = col("amount").cast("double")
    month = col("month_end")
    park_dues = (
        dues.where(month <= cutoff)
        .groupBy(*PARK)
        .agg(
            avg(amount).alias("park_mean"),
            F.sum(when(month == cutoff, amount).otherwise(0)).alias("last_month"),
            F.sum(when(month > end_of_month(cutoff, -RUN_RATE_MONTHS), amount)).alias(
                "recent"
            ),
        )
    )
    days_in_month = lit(
        [end_of_month(cutoff, -offset).day for offset in range(RUN_RATE_MONTHS)]
    )
    member_days = F.sum(col("active") * get(days_in_month, "months_back")).alias(
        "member_days"
    )
    return park_dues.join(profile.groupBy(*PARK).agg(member_days), PARK, "left").fillna(
        0
    )


def forecast_dues(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Forecast dues per park as projected members * days in month * recent dues per member-day.

    The forecast uses no data after ``cutoff``. Parks with no members to project fall back to their
    recent mean. The output also includes actuals and two baselines.
    """
    amount = to_money_total(col("recurring_dues_collected")).alias("amount")
    dues = materialize(sum_dues(warehouse).select(*PARK_MONTH, amount))
    memberships = map_to_park(
        warehouse, _memberships_as_of(warehouse["fact_membership"], cutoff)
    )
    profile = materialize(age_profile(memberships, cutoff))
    run_rates = _run_rates(dues, profile, cutoff)

    recent_dues = col("recent")
    member_days = col("member_days")
    global_rate = (
        run_rates.where(member_days > 0)
        .select(safe_divide(F.sum(recent_dues), F.sum(member_days)))
        .scalar()
    )
    smoothed_rate = (recent_dues + global_rate * PRIOR_MEMBER_DAYS) / (
        member_days + PRIOR_MEMBER_DAYS
    )
    projected_member_days = col("projected_active") * day("month_end")
    projected_dues = when(member_days > 0, projected_member_days * smoothed_rate)
    forecast = greatest(
        coalesce(projected_dues, recent_dues / RUN_RATE_MONTHS), lit(0.0)
    )
    actual = when(col("months_ahead") <= BACKTEST_MONTHS, to_money_total(col("amount")))
    horizons = [
        {"months_ahead": horizon, "month_end": end_of_month(cutoff, horizon)}
        for horizon in range(1, FORECAST_MONTHS + 1)
    ]
    return (
        run_rates.select("*", explode_variants(horizons))
        .join(
            project_members(profile, FORECAST_MONTHS), [*PARK, "months_ahead"], "left"
        )
        .join(dues, PARK_MONTH, "left")
        .withColumns({"forecast": forecast, "actual": actual})
        .select(*PARK, "month_end", "forecast", "actual", "park_mean", "last_month")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum the absolute error of the forecast and of each baseline over rows with actuals."""
    method_errors = [
        {"method": method, "error": F.abs(col(method) - col("actual").cast("double"))}
        for method in ("forecast", "park_mean", "last_month")
    ]
    return (
        forecasts.select(explode_variants(method_errors))
        .groupBy("method")
        .agg(
            count("error").alias("park_months"), F.sum("error").alias("absolute_error")
        )
    )


def member_base_projection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Project each park's active members for the next twelve months.

    Uses last year's company-wide retention by tenure and each park's mean monthly sign-ups.
    """
    warehouse = Warehouse.at(spark, data_dir)
    memberships = map_to_park(warehouse, warehouse["fact_membership"])
    profile = materialize(age_profile(memberships, last_complete_month(as_of)))
    return project_members(profile, PROJECTED_MONTHS)


def recurring_dues_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Forecast six months of recurring dues per park; the first three are a backtest.

    Errors for the forecast and both baselines are written to the ``dues_forecast_errors`` table.
    """
    cutoff = end_of_month(last_complete_month(as_of), -BACKTEST_MONTHS)
    forecasts = publish(
        forecast_dues(Warehouse.at(spark, data_dir), cutoff),
        job_folder(spark, output_dir, "dues_forecast"),
    )
    errors_dir = job_folder(spark, output_dir, "dues_forecast_errors")
    log.info(
        "%s: %s", errors_dir, publish(forecast_errors(forecasts), errors_dir).collect()
    )
    return forecasts.drop("park_mean", "last_month")
