"""Snapshot measures rolled up to district, region and company level.

Each rollup computes only the measure groups it reports, rather than the whole snapshot.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, trunc, when

from parkpulse.defaults import AS_OF
from parkpulse.functions.rules import DAYS_PER_MONTH
from parkpulse.functions.values import to_money_total, coalesce_zero, safe_divide
from parkpulse.measures.active import ANY_TENURE, with_active_counts
from parkpulse.measures.churn import churn_gauge, summarize_churn
from parkpulse.measures.intake import count_new_members
from parkpulse.measures.parks import PARK, with_areas
from parkpulse.measures.revenue import sum_dues, trading_months
from parkpulse.measures.socks import count_attached_socks
from parkpulse.operators.frames import explode_variants
from parkpulse.operators.intervals import evaluate_gauges
from parkpulse.plans.snapshot import join_to_spine
from parkpulse.sources.warehouse import Warehouse


def _explode_area_levels(
    warehouse: Warehouse, park_months: DataFrame, *levels: str
) -> DataFrame:
    """Explode each row into one row per area level in ``levels``, plus a company-level row."""
    areas = [{"area_level": level, "area": col(level)} for level in levels]
    company = {"area_level": "company", "area": "all"}
    return with_areas(warehouse, park_months).select(
        "*", explode_variants([*areas, company])
    )


def _weighted_tenure(input_prefix: str, output_prefix: str) -> list[Column]:
    days = F.sum(f"{input_prefix}_wtavg_days_sum")
    members = F.sum(f"{input_prefix}_wtavg_member_count")
    return [
        days.alias(f"{output_prefix}days_sum"),
        members.alias(f"{output_prefix}member_count"),
        (safe_divide(days, members) / float(DAYS_PER_MONTH)).alias(
            f"{output_prefix}avg_months"
        ),
    ]


def roll_up_tenure(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Aggregate churned members' tenure per area, for each month and its trailing twelve months."""
    spine = join_to_spine(trading_months(warehouse), as_of)
    churn = evaluate_gauges(spine, [churn_gauge(warehouse)], PARK, "month_end")
    return (
        _explode_area_levels(warehouse, churn, "district", "region")
        .groupBy("area_level", "area", "month_end")
        .agg(
            *_weighted_tenure("dur_churn", ""),
            *_weighted_tenure("dur_churn_l12m", "l12m_"),
        )
    )


def roll_up_periods(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Aggregate KPIs per area and calendar quarter or year, including partial periods."""
    measure_fns = [count_new_members, summarize_churn, sum_dues, count_attached_socks]
    flow_measures = join_to_spine(
        trading_months(warehouse), as_of, (fn(warehouse) for fn in measure_fns)
    )
    measures = _explode_area_levels(
        warehouse, with_active_counts(warehouse, flow_measures, ANY_TENURE), "region"
    )
    periods = [
        {"period_type": period, "period_start": trunc("month_end", period)}
        for period in ("quarter", "year")
    ]
    keys = ["area_level", "area", "period_type", "period_start"]
    is_closing_month = col("month_end") == F.max("month_end").over(
        Window.partitionBy(*keys)
    )
    attach_rate = safe_divide(
        coalesce_zero(F.sum("socks_w_mbr_capped_inpark")), F.sum("new_members_inpark")
    )
    return (
        measures.select("*", explode_variants(periods))
        .withColumn("closing_active", when(is_closing_month, col("members_active")))
        .groupBy(*keys)
        .agg(
            count_distinct("sk_location").alias("parks"),
            coalesce_zero(F.sum("new_members_total")).alias("new_members_total"),
            coalesce_zero(F.sum("churn_total")).alias("churn_total"),
            to_money_total(F.sum("recurring_dues_collected")).alias(
                "recurring_dues_collected"
            ),
            coalesce_zero(F.sum("closing_active")).alias("closing_active"),
            attach_rate.alias("sock_attach_rate_inpark"),
        )
    )


def tenure_rollup(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report churned members' tenure by district, region and company, weighted by member count.

    Returns one row per area and complete month, with total tenure days, churned member count and
    average tenure in months, for both the month and the trailing twelve months. Averaging the park
    averages would give small parks too much weight.
    """
    return roll_up_tenure(Warehouse.at(spark, data_dir), as_of)


def kpi_period_rollup(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report quarterly and yearly KPIs by region and company.

    Additive measures are summed, ``closing_active`` is taken from the period's last reported month,
    and the sock attach rate is recomputed from its summed numerator and denominator.
    """
    return roll_up_periods(Warehouse.at(spark, data_dir), as_of)
