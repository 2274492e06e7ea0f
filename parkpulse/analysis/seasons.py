"""Seasonal decomposition of joins and churn using the ratio to a centred moving average."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, month, when

from parkpulse.defaults import AS_OF
from parkpulse.functions.dates import month_number
from parkpulse.functions.values import coalesce_zero, safe_divide
from parkpulse.measures.churn import summarize_churn
from parkpulse.measures.intake import count_new_members
from parkpulse.measures.parks import PARK, PARK_MONTH
from parkpulse.measures.revenue import trading_months
from parkpulse.operators.frames import explode_variants
from parkpulse.plans.snapshot import filter_complete_months, join_to_spine
from parkpulse.sources.scratch import materialize
from parkpulse.sources.warehouse import Warehouse

MONTHS_PER_YEAR = 12
SEASONAL_MEASURES = ["new_members_total", "churn_total"]


def _compute_trends(warehouse: Warehouse, as_of: date) -> DataFrame:
    intake_warehouse, churn_warehouse = (
        filter_complete_months(warehouse, as_of, date_col)
        for date_col in ("sk_date_join", "sk_date_termination")
    )
    series = [
        {"measure": name, "observed": coalesce_zero(name)} for name in SEASONAL_MEASURES
    ]
    month_window = Window.partitionBy(*PARK, "measure").orderBy(
        month_number("month_end")
    )
    half_year = MONTHS_PER_YEAR // 2
    window_13m = month_window.rangeBetween(-half_year, half_year)
    window_11m = month_window.rangeBetween(1 - half_year, half_year - 1)
    trend = (
        F.sum("observed").over(window_13m) + F.sum("observed").over(window_11m)
    ) / (2 * MONTHS_PER_YEAR)
    return (
        join_to_spine(
            trading_months(intake_warehouse),
            as_of,
            [count_new_members(intake_warehouse), summarize_churn(churn_warehouse)],
        )
        .select(*PARK_MONTH, explode_variants(series))
        .withColumn(
            "trend", when(count("*").over(window_13m) == MONTHS_PER_YEAR + 1, trend)
        )
    )


def decompose_seasonality(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Decompose joins and churn per reported park-month into trend and company-wide seasonality."""
    trends = materialize(_compute_trends(warehouse, as_of)).withColumn(
        "month", month("month_end")
    )
    measure_window = Window.partitionBy("measure")
    has_every_month = count("*").over(measure_window) == MONTHS_PER_YEAR
    seasonal_index = when(
        has_every_month, safe_divide(col("ratio"), avg("ratio").over(measure_window))
    )
    seasonal_indices = (
        trends.where(col("trend") > 0)
        .groupBy("measure", "month")
        .agg(safe_divide(F.sum("observed"), F.sum("trend")).alias("ratio"))
        .select("measure", "month", seasonal_index.alias("seasonal_index"))
    )
    return trends.join(
        broadcast(seasonal_indices), ["measure", "month"], "left"
    ).select(
        *trends.drop("month").columns,
        "seasonal_index",
        safe_divide(col("observed"), col("seasonal_index")).alias("adjusted"),
    )


def join_churn_seasonality(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose joins and churn to distinguish seasonal spikes from changes in trend.

    One row per park, complete month and ``measure``. The ``trend`` is the park's centred 12-month
    moving average and requires all 13 months in its window. The ``seasonal_index`` is shared by all
    parks and averages 1 over the year; ``adjusted`` is ``observed`` divided by that index.
    """
    return decompose_seasonality(Warehouse.at(spark, data_dir), as_of)
