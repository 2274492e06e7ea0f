"""Audit revenue lines that are loaded more than once, as duplicates or corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from parkpulse.functions.values import to_money_total, all_not_null
from parkpulse.measures.parks import PARK_MONTH
from parkpulse.measures.revenue import labelled_lines
from parkpulse.operators.frames import union_all
from parkpulse.operators.merging import keep_winner
from parkpulse.sources.warehouse import Warehouse

LINE_PRECEDENCE = ["loaded_at", "membership_revenue", "sk_date_record", "sk_location"]


def is_valid_line() -> Column:
    """Return a predicate for lines with a date and a location, which every report requires."""
    return all_not_null("sk_date_record", "sk_location")


def settle_lines(rows: DataFrame) -> DataFrame:
    """Deduplicate transaction lines, keeping the latest version and summing ``deliveries``."""
    return keep_winner(rows, "transactionlineid", LINE_PRECEDENCE, "deliveries")


def measure_overstatement(warehouse: Warehouse) -> DataFrame:
    """Compare reported dues, which include every delivery, to deduplicated dues per park-month."""
    raw_lines = (
        warehouse["fact_revenue"]
        .where(is_valid_line())
        .select("transactionlineid", *LINE_PRECEDENCE, "sk_transactionpaymentlabel")
    )
    deduped = settle_lines(raw_lines.withColumn("deliveries", lit(1)))
    is_deduped = all_not_null("deliveries")
    amount = col("membership_revenue")
    return (
        labelled_lines(
            warehouse.replacing(fact_revenue=union_all([raw_lines, deduped]))
        )
        .groupBy(*PARK_MONTH)
        .agg(
            (count_if(~is_deduped) - count_if(is_deduped)).alias("surplus_rows"),
            to_money_total(F.sum(when(~is_deduped, amount))).alias("dues_reported"),
            to_money_total(F.sum(when(is_deduped, amount))).alias("dues_settled"),
        )
        .withColumn(
            "overstated_by", to_money_total(col("dues_reported") - col("dues_settled"))
        )
    )


def resent_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resent revenue lines overstate the reported dues.

    Returns one row per park and month, comparing dues across all deliveries with dues from the
    latest version of each transaction line.
    """
    return measure_overstatement(Warehouse.at(spark, data_dir))
