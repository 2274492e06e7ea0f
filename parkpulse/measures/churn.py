"""Churn measures: counts, reasons and tenure at termination.

Tenure is averaged over churned members only. The tenure of active members is still growing, so
including them would make the average reflect sales seasonality rather than loyalty.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from parkpulse.functions.dates import shifted_month_end
from parkpulse.functions.rules import DAYS_PER_MONTH, is_churned, is_involuntary
from parkpulse.functions.values import null_unless, all_not_null
from parkpulse.measures.parks import PARK, PARK_MONTH, map_to_park_month
from parkpulse.measures.revenue import trading_months
from parkpulse.operators.intervals import Gauge, Span, level_changes, evaluate_gauges
from parkpulse.sources.warehouse import Warehouse

POOLED_MONTHS = 12

REASON_MEASURES = ["churn_voluntary", "churn_involuntary", "churn_total"]
DURATION_MEASURES = [
    "dur_churn_avg_months",
    "dur_churn_wtavg_days_sum",
    "dur_churn_wtavg_member_count",
]
POOLED_DURATION_MEASURES = [
    "dur_churn_l12m_avg_months",
    "dur_churn_l12m_wtavg_days_sum",
    "dur_churn_l12m_wtavg_member_count",
]


def churned_memberships(warehouse: Warehouse) -> DataFrame:
    """Return churned membership rows keyed by park and termination month."""
    churned = warehouse["fact_membership"].where(is_churned())
    return map_to_park_month(warehouse, churned, "sk_date_termination")


def _row_level_aggregates() -> dict[str, Column]:
    """Return aggregates over churned rows rather than tickets, so duplicate tickets all count."""
    return {
        "churn_voluntary": count_if(~is_involuntary()),
        "churn_involuntary": count_if(is_involuntary()),
        "days": F.sum("cancel_days"),
        "rows_with_days": count("cancel_days"),
    }


def _churn_by_ticket(warehouse: Warehouse) -> DataFrame:
    aggregates = (expr.alias(name) for name, expr in _row_level_aggregates().items())
    return (
        churned_memberships(warehouse)
        .groupBy(*PARK_MONTH, "sk_ticket")
        .agg(*aggregates)
    )


def _aggregate_churn(churn: DataFrame, keys: list[str]) -> DataFrame:
    totals = (
        F.sum(name).alias(name)
        for name in churn.columns
        if name not in (*keys, "sk_ticket")
    )
    return churn.groupBy(*keys).agg(count("sk_ticket").alias("churn_total"), *totals)


def _duration_measures(names: list[str], prefix: str = "") -> dict[str, Column]:
    """Derive mean months, total days and ticket count from the totals prefixed with ``prefix``."""
    row_count = col(f"{prefix}rows_with_days")
    days = when(row_count > 0, col(f"{prefix}days"))
    # Use decimal arithmetic so that exact ties round correctly to two decimal places.
    divisor = row_count.cast("decimal(14,0)") * lit(DAYS_PER_MONTH)
    mean_months = F.round(try_divide(days.cast("decimal(19,0)"), divisor), 2).cast(
        "double"
    )
    return dict(zip(names, (mean_months, days, col(f"{prefix}churn_total"))))


def summarize_churn(warehouse: Warehouse) -> DataFrame:
    """Aggregate churn reasons and completed tenure for each park-month with churn."""
    monthly = _aggregate_churn(_churn_by_ticket(warehouse), PARK_MONTH)
    return monthly.withColumns(_duration_measures(DURATION_MEASURES)).drop(
        "days", "rows_with_days"
    )


def churn_gauge(warehouse: Warehouse) -> Gauge:
    """Build a single-pass gauge of monthly churn and trailing 12-month tenure; null without churn.

    A churned ticket enters the trailing window in its termination month and expires a year later.
    If it churns again within that year, the later event replaces the earlier in the ticket count.
    """
    month = col("month_end")
    next_month = shifted_month_end(month, 1)
    expiry = shifted_month_end(month, POOLED_MONTHS)
    next_churn_month = lead(month).over(
        Window.partitionBy(*PARK, "sk_ticket").orderBy(month)
    )
    ticket_churn = _churn_by_ticket(warehouse).withColumn("next_exit", next_churn_month)
    monthly_columns = [*REASON_MEASURES, "days", "rows_with_days"]
    spans = {name: Span(month, next_month, col(name)) for name in monthly_columns} | {
        "pooled_days": Span(month, expiry, col("days")),
        "pooled_rows_with_days": Span(month, expiry, col("rows_with_days")),
        "pooled_churn_total": Span(
            month, least(expiry, "next_exit"), col("churn_total")
        ),
        "pooled_entries": Span(month, expiry, lit(1)),
    }
    totals = _aggregate_churn(ticket_churn, [*PARK_MONTH, "next_exit"])
    monthly_measures = null_unless(
        col("churn_voluntary") + col("churn_involuntary") > 0,
        {name: col(name) for name in REASON_MEASURES}
        | _duration_measures(DURATION_MEASURES),
    )
    trailing_measures = null_unless(
        col("pooled_entries") > 0,
        _duration_measures(POOLED_DURATION_MEASURES, "pooled_"),
    )
    return Gauge(
        level_changes(totals, PARK, "month_end", spans),
        monthly_measures | trailing_measures,
    )


def churn_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voluntary and involuntary (payment-related) churn per park and month.

    Upgrades and memberships without a termination reason are excluded. Future months are included.
    """
    churn = summarize_churn(Warehouse.at(spark, data_dir))
    return churn.select(*PARK_MONTH, *REASON_MEASURES)


def churn_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tenure of churned members per park and month, with totals for rollups.

    The day sum and member count are only meant for computing a weighted average across parks.
    """
    churn = summarize_churn(Warehouse.at(spark, data_dir))
    return churn.select(*PARK_MONTH, *DURATION_MEASURES)


def churn_duration_l12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 12-month mean tenure at churn, smoothing low-volume and seasonal months."""
    warehouse = Warehouse.at(spark, data_dir)
    churn = evaluate_gauges(
        trading_months(warehouse), [churn_gauge(warehouse)], PARK, "month_end"
    )
    trailing_tenure = churn.select(*PARK_MONTH, *POOLED_DURATION_MEASURES)
    return trailing_tenure.where(all_not_null("dur_churn_l12m_wtavg_member_count"))
