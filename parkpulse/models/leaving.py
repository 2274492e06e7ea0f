"""Churn and lifetime models. Each trains on older members and is tested on newer ones."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    floor,
    last_day,
    least,
    lit,
    log1p,
    log2,
    when,
    xxhash64,
    year,
)

from parkpulse.analysis.loyalty import compute_observed_lifetimes
from parkpulse.analysis.visits import explode_member_months
from parkpulse.defaults import AS_OF
from parkpulse.functions.dates import end_of_month, last_complete_month, month_number
from parkpulse.functions.rules import (
    BILLING_CYCLE_DAYS,
    PassEvent,
    is_upgraded,
    left_in_first_cycle,
)
from parkpulse.functions.values import coalesce_zero, all_not_null
from parkpulse.measures.addons import birth_years
from parkpulse.measures.events import ticket_events
from parkpulse.models.risk import RiskModel, classify, concordance_index
from parkpulse.operators.frames import union_all
from parkpulse.operators.joins import skew_aware_join, broadcast_if_small
from parkpulse.sources.scratch import job_folder, materialize
from parkpulse.sources.warehouse import Warehouse

SALE_FEATURES = ["park", "sk_product", "channel_code", "price_band"]
SIGN_UP_FEATURES = [*SALE_FEATURES, "age_band"]
AGE_BAND_YEARS = 7
MAX_AGE_BAND = 3

# Hold out sign-ups from this many recent calendar months, including the current one.
RECENT_SIGN_UP_MONTHS = 12
# The monthly model trains on twelve month ends, tests on the next four and scores the latest.
TRAINING_MONTH_ENDS = 12
TEST_MONTH_ENDS = 4
BEHAVIOUR_MONTHS = 3


def sales(warehouse: Warehouse) -> DataFrame:
    """Return membership rows for all locations with ``SALE_FEATURES``. Price bands are log2.

    All features are numeric because aggregating a string column forces a sort-based aggregation.
    """
    parks = warehouse["dim_location"].selectExpr(
        "sk_location", "sk_location_active AS park"
    )
    price = when(col("pay_initial") >= 0, col("pay_initial").cast("double"))
    return (
        warehouse["fact_membership"]
        .where(all_not_null("sk_ticket"))
        .join(broadcast_if_small(parks), "sk_location", "left")
        .withColumn("channel_code", xxhash64("conv_type"))
        .withColumn("price_band", floor(log2(price + 1)))
    )


def sign_ups(warehouse: Warehouse) -> DataFrame:
    """Return the rows of :func:`sales` with ``SIGN_UP_FEATURES`` and the outcome columns."""
    outcome_cols = [
        "sk_date_join",
        "sk_date_termination",
        "cancel_reason",
        "cancel_days",
    ]
    df = sales(warehouse).select(
        "sk_ticket", "sk_jumpercustomer", *SALE_FEATURES, *outcome_cols
    )
    age = year("sk_date_join") - col("birth_year")
    age_band = when(age > 0, least(floor(age / AGE_BAND_YEARS), lit(MAX_AGE_BAND)))
    join_keys = ["sk_jumpercustomer"]
    births = (
        birth_years(warehouse)
        .groupBy(*join_keys)
        .agg(F.max("birth_year").alias("birth_year"))
    )
    return skew_aware_join(df, births, join_keys, "left").withColumn(
        "age_band", age_band
    )


def _min_per_feature(feature_cols: list[str]) -> list[Column]:
    """Take each feature's minimum; resolving conflicting rows by outcome would leak the label."""
    return [F.min(name).alias(name) for name in feature_cols]


def _assign_split(date_col: Column, train_end: date, test_end: date) -> Column:
    return (
        when(date_col <= train_end, "train")
        .when(date_col <= test_end, "test")
        .otherwise("score")
    )


def _label(outcome_col: str) -> Column:
    return when(col("split") != "score", col(outcome_col).eqNullSafe(True).cast("int"))


def build_first_month_samples(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Build one sample per never-upgraded ticket, labelled once its whole cohort has matured."""
    test_end = last_complete_month(as_of - timedelta(days=BILLING_CYCLE_DAYS - 1))
    split = _assign_split(
        col("start"), end_of_month(as_of, -RECENT_SIGN_UP_MONTHS), test_end
    )
    return (
        sign_ups(warehouse)
        .groupBy("sk_ticket")
        .agg(
            F.min("sk_date_join").alias("start"),
            bool_or(is_upgraded()).alias("upgraded"),
            bool_or(left_in_first_cycle()).alias("left_early"),
            *_min_per_feature(SIGN_UP_FEATURES),
        )
        .where(all_not_null("start") & ~col("upgraded"))
        .withColumn("split", split)
        .select(
            "sk_ticket", "split", _label("left_early").alias("label"), *SIGN_UP_FEATURES
        )
    )


def _behaviour_features() -> dict[str, Column]:
    """Return features of a ticket's events over a rolling ``BEHAVIOUR_MONTHS`` window."""
    ticket_window = Window.partitionBy("sk_ticket").orderBy(month_number("month_end"))
    lookback = ticket_window.rangeBetween(1 - BEHAVIOUR_MONTHS, 0)
    last_paid = F.max("paid_on").over(lookback)
    last_failed = F.max("failed_on").over(lookback)
    prior_visits = F.sum("visits").over(
        ticket_window.rangeBetween(1 - BEHAVIOUR_MONTHS, -1)
    )

    def weeks_since(date_col: Column) -> Column:
        return coalesce(floor(datediff("month_end", date_col) / 7), lit(-1))

    return {
        "visits_now": least("visits", lit(4)),
        "visits_before": least(coalesce_zero(prior_visits), lit(4)),
        "weeks_in_arrears": weeks_since(
            when(last_paid.isNull() | (last_failed > last_paid), last_failed)
        ),
        "paused_lately": F.max("paused_on").over(lookback).isNotNull(),
        "tenure_band": floor(
            log2(datediff("month_end", "start") / BILLING_CYCLE_DAYS + 1)
        ),
    }


def build_monthly_samples(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Build one sample per active ticket and month end, with point-in-time features."""
    last_month = last_complete_month(as_of)
    train_end = end_of_month(last_month, -1 - TEST_MONTH_ENDS)
    first_month = end_of_month(train_end, 1 - TRAINING_MONTH_ENDS)
    tracked_events = {
        "paid_on": PassEvent.PAID,
        "failed_on": PassEvent.PAYMENT_FAILED,
        "paused_on": PassEvent.PAUSED,
    }
    event_date = col("sk_date")
    event_type = col("eventtype")
    events = (
        ticket_events(warehouse, PassEvent.CHECKED_IN, *tracked_events.values())
        .where(
            (event_date > end_of_month(first_month, -BEHAVIOUR_MONTHS))
            & (event_date <= last_month)
        )
        .select(
            "sk_ticket", last_day(event_date).alias("month_end"), event_date, event_type
        )
    )
    behaviour_features = _behaviour_features()
    return (
        union_all(
            [explode_member_months(sales(warehouse), first_month, last_month), events]
        )
        .groupBy("month_end", "sk_ticket")
        .agg(
            F.min("sk_date_join").alias("start"),
            bool_or("leaves").alias("leaves"),
            count_if(event_type == PassEvent.CHECKED_IN).alias("visits"),
            *(
                F.max(when(event_type == event, event_date)).alias(name)
                for name, event in tracked_events.items()
            ),
            *_min_per_feature(SALE_FEATURES),
        )
        .withColumns(behaviour_features)
        .where(all_not_null("start"))
        .withColumn(
            "split",
            _assign_split(col("month_end"), train_end, end_of_month(last_month, -1)),
        )
        .withColumn("label", _label("leaves"))
        .select(
            "month_end",
            "sk_ticket",
            "split",
            "label",
            *SALE_FEATURES,
            *behaviour_features,
        )
    )


def _predict(samples: DataFrame, keys: list[str], model_dir: str) -> DataFrame:
    return classify(samples, samples.drop(*keys, "split", "label").columns, model_dir)


def predict_lifetimes(warehouse: Warehouse, as_of: date, model_dir: str) -> DataFrame:
    """Predict median lifetimes, assuming a constant daily hazard per feature combination.

    Each observed day is a trial. Active and upgraded memberships are right-censored: they
    contribute their days but no event.
    """
    is_train = col("start") <= end_of_month(as_of, -RECENT_SIGN_UP_MONTHS)
    days = col("observed_days")
    churned = col("churned")
    lifetimes = compute_observed_lifetimes(
        sign_ups(warehouse), as_of, *_min_per_feature(SIGN_UP_FEATURES)
    )
    samples = materialize(lifetimes.where(days > 0))
    model = RiskModel.fit(
        samples.where(is_train), SIGN_UP_FEATURES, churned.cast("int"), days, model_dir
    )
    test_df = model.score(samples.where(~is_train))
    c_index = concordance_index(test_df, time=days, event=churned)
    model.publish({"test_rows": test_df.count(), "concordance": c_index})
    return model.score(samples).select(
        "sk_ticket",
        when(is_train, "train").otherwise("test").alias("split"),
        days,
        churned,
        (math.log(0.5) / log1p(-col("probability"))).alias("median_days"),
    )


def first_month_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict at sign-up which new members will churn within their first billing cycle.

    Returns one row per ticket with its churn ``probability``. ``split`` is 'train', 'test', or
    'score' for tickets too recent to have a ``label``. The model and its metrics are written to
    ``first_month_churn``.
    """
    samples = build_first_month_samples(Warehouse.at(spark, data_dir), as_of)
    return _predict(
        samples, ["sk_ticket"], job_folder(spark, output_dir, "first_month_churn")
    )


def active_churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score each active member's next-month churn risk from their visits and payments.

    Returns one row per month end and ticket. The latest month is the 'score' split and has no
    ``label``. The model and its metrics are written to ``active_churn_risk``.
    """
    samples = build_monthly_samples(Warehouse.at(spark, data_dir), as_of)
    model_dir = job_folder(spark, output_dir, "active_churn_risk")
    return _predict(samples, ["month_end", "sk_ticket"], model_dir)


def member_lifetime_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Predict each membership's median lifetime from its sign-up features.

    Returns one row per ticket with the days observed so far and the predicted ``median_days``.
    The model and its metrics are written to ``member_lifetime``.
    """
    model_dir = job_folder(spark, output_dir, "member_lifetime")
    return predict_lifetimes(Warehouse.at(spark, data_dir), as_of, model_dir)
