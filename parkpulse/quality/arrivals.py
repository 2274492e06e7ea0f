"""Measure how long fact rows take to arrive in the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, last_day, lit, when

from parkpulse.functions.dates import utc_day
from parkpulse.functions.values import all_not_null
from parkpulse.operators.frames import union_all
from parkpulse.sources.warehouse import Warehouse

BUSINESS_DATES = {
    "fact_membership": "sk_date_join",
    "fact_revenue": "sk_date_record",
    "fact_pass_event": "sk_date",
    "fact_survey_response": "sk_date_survey",
}

# Grace period: the last day of a month is loaded overnight, which still counts as on time.
CLOSING_DAYS = 1


def profile_arrival_lag(warehouse: Warehouse) -> DataFrame:
    """Compute exact lag percentiles per fact table and month from a histogram of lag in days."""
    group_keys = ["fact_table", "month_end"]
    arrivals = union_all(
        warehouse[table].select(
            lit(table).alias("fact_table"), col(date_col).alias("day"), "loaded_at"
        )
        for table, date_col in BUSINESS_DATES.items()
    )
    load_date = utc_day("loaded_at")
    is_after_close = datediff(load_date, "month_end") > CLOSING_DAYS
    month_window = Window.partitionBy(*group_keys)
    histogram = (
        arrivals.where(all_not_null("day"))
        .withColumns({"month_end": last_day("day"), "lag": datediff(load_date, "day")})
        .groupBy(*group_keys, "lag")
        .agg(count("*").alias("arrived"), count_if(is_after_close).alias("after_close"))
        .withColumn("so_far", F.sum("arrived").over(month_window.orderBy("lag")))
        .withColumn("in_all", F.sum("arrived").over(month_window))
    )

    def lag_percentile(percent: int) -> Column:
        meets_threshold = col("so_far") * 100 >= col("in_all") * percent
        return F.min(when(meets_threshold, col("lag"))).alias(f"lag_p{percent}")

    return histogram.groupBy(*group_keys).agg(
        F.sum("arrived").alias("row_count"),
        F.sum("after_close").alias("rows_after_close"),
        lag_percentile(50),
        lag_percentile(99),
        F.max("lag").alias("lag_max"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving fact rows to help decide when a month is safe to report.

    Returns one row per fact table and month, with the number of rows loaded after month close and
    the median, 99th percentile and maximum lag in days from business date to load date.
    """
    return profile_arrival_lag(Warehouse.at(spark, data_dir))
