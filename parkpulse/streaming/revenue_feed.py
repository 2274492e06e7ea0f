"""Streaming jobs for the revenue feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from parkpulse.measures.parks import PARK_MONTH
from parkpulse.measures.revenue import dues_totals, labelled_lines
from parkpulse.quality.resent import LINE_PRECEDENCE, is_valid_line, settle_lines
from parkpulse.sources.scratch import cached, job_folder
from parkpulse.sources.tables import UpsertTable, keep_all
from parkpulse.streaming.feeds import (
    CATCH_UP,
    FEED,
    FeedOptions,
    upsert_latest,
    open_feeds,
    run_feed,
)


class RevenueLanding:
    """The transaction line table and its quarantine table for invalid rows, under ``job_dir``."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.lines = UpsertTable(
            spark, f"{job_dir}/lines", settle_lines, "transactionlineid"
        )
        self.quarantine = UpsertTable(spark, f"{job_dir}/quarantine", keep_all)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert full rows by transaction line ID, quarantining any without a date or location."""
        is_valid = is_valid_line()
        with cached(batch_df, eager=False) as df:
            self.quarantine.upsert(df.where(~is_valid), FEED, batch_id)
            self.lines.upsert(
                df.where(is_valid).withColumn("deliveries", lit(1)), FEED, batch_id
            )


def stream_revenue_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: FeedOptions = CATCH_UP,
) -> DataFrame:
    """Ingest the revenue feed, deduplicating transaction lines and applying later corrections.

    Deduplication relies only on the target table, so the largest fact needs no streaming state.
    """
    job_dir = job_folder(spark, output_dir, "revenue_landing")
    landing = RevenueLanding(spark, job_dir)
    revenue_stream = open_feeds(spark, data_dir, pace, "fact_revenue")["fact_revenue"]
    run_feed(revenue_stream, job_dir, pace, landing.apply_batch)
    return landing.lines.read().select(
        "transactionlineid", *LINE_PRECEDENCE, "deliveries"
    )


def stream_dues_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: FeedOptions = CATCH_UP,
) -> DataFrame:
    """Maintain month-to-date totals of recurring and new dues per park.

    ``through_day`` is the latest record date among the lines received so far.
    """
    totals = (
        labelled_lines(open_feeds(spark, data_dir, pace, "fact_revenue"))
        .groupBy(*PARK_MONTH)
        .agg(*dues_totals(), F.max("sk_date_record").alias("through_day"))
    )
    return upsert_latest(
        totals, PARK_MONTH, job_folder(spark, output_dir, "dues_by_month"), pace
    )
