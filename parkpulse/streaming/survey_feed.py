"""Streaming jobs for the survey and survey response feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, date_sub, lit, weekday

from parkpulse.functions.values import all_not_null
from parkpulse.measures.parks import PARK
from parkpulse.measures.satisfaction import is_member_survey, overall_answers
from parkpulse.operators.frames import explode_variants, union_all
from parkpulse.sources.scratch import job_folder
from parkpulse.sources.warehouse import Warehouse
from parkpulse.streaming.feeds import (
    CATCH_UP,
    FeedOptions,
    RestatedCounts,
    open_feeds,
    run_feed,
)

PERIOD_WEEKS = 4
PARK_PERIOD = ["period_start", *PARK]
VERDICTS = ["satisfied", "dissatisfied"]


def survey_flags(warehouse: Warehouse) -> DataFrame:
    """Union the responses' satisfaction flags (with park and week) and the member survey flags."""
    survey_date = col("sk_date_survey")
    score = col("responsenumeric")
    responses = overall_answers(warehouse).select(
        "sk_survey",
        date_sub(survey_date, weekday(survey_date)).alias("monday"),
        *PARK,
        score.isin("4", "5").alias("satisfied"),
        score.isin("1", "2").alias("dissatisfied"),
    )
    member_surveys = warehouse["dim_survey"].where(is_member_survey())
    flags = union_all(
        [responses, member_surveys.select("sk_survey", lit(True).alias("by_member"))]
    )
    return flags.where(all_not_null("sk_survey"))


def _settle(flags: DataFrame) -> DataFrame:
    flag_aggs = (bool_or(name).alias(name) for name in (*VERDICTS, "by_member"))
    return flags.groupBy("sk_survey", "monday", *PARK).agg(*flag_aggs)


def _count_changes(standing: DataFrame, sign: int) -> DataFrame:
    """Compute member survey count deltas per park and period; ``sign=-1`` gives retractions."""
    periods = [
        {"period_start": date_sub("monday", 7 * weeks)} for weeks in range(PERIOD_WEEKS)
    ]
    counts = {"surveys": F.count("*")} | {name: count_if(name) for name in VERDICTS}
    by_member = bool_or("by_member").over(Window.partitionBy("sk_survey"))
    return (
        standing.withColumn("by_member", by_member)
        .where(col("by_member") & all_not_null("monday"))
        .select("*", explode_variants(periods))
        .groupBy("sk_survey", *PARK_PERIOD)
        .agg(*(bool_or(name).alias(name) for name in VERDICTS))
        .groupBy(*PARK_PERIOD)
        .agg(*((count * sign).alias(name) for name, count in counts.items()))
    )


def stream_osat_rolling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: FeedOptions = CATCH_UP,
) -> DataFrame:
    """Follow members' overall satisfaction per park, over four weeks from each Monday.

    A survey is satisfied with a score of 4 or 5, and dissatisfied with 1 or 2. It counts once in a
    period. The survey dimension is read as a feed too: answers wait until it names their survey as
    a member's, however late, and then count in their own periods.
    """
    job_dir = job_folder(spark, output_dir, "rolling_satisfaction")
    sink = RestatedCounts(
        spark, job_dir, "sk_survey", _settle, PARK_PERIOD, _count_changes
    )
    feeds = open_feeds(spark, data_dir, pace, "fact_survey_response", "dim_survey")
    run_feed(survey_flags(feeds), job_dir, pace, sink.apply_batch)
    return sink.counts.read()
