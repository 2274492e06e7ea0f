"""Model tests: samples against their SQL definitions, holdout accuracy, and data leakage."""

import random
from itertools import product
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when

from parkpulse.defaults import AS_OF
from parkpulse.definitions import load_definition
from parkpulse.models.aspects import INTERCEPT, osat_driver_weights
from parkpulse.models.leaving import (
    active_churn_risk_model,
    build_first_month_samples,
    first_month_churn_model,
    member_lifetime_model,
    build_monthly_samples,
)
from parkpulse.models.projection import forecast_dues, recurring_dues_forecast
from parkpulse.models.risk import RiskModel, classify, concordance_index
from parkpulse.models.segments import FEATURES, NUM_SEGMENTS, member_segments
from parkpulse.models.themes import survey_comment_themes, track_themes
from parkpulse.sources.warehouse import Warehouse
from tests.support import (
    CLEANLINESS,
    COMMENT,
    OVERALL,
    PRICE,
    answer_row,
    assert_matches_definition,
    membership_row,
    collect_sorted,
    run_sql,
)

# (job, SQL definition of its samples, prediction column, bounds every prediction must satisfy)
FITTED_JOBS = [
    (first_month_churn_model, "first_month_labels", "probability", "BETWEEN 0 AND 1"),
    (active_churn_risk_model, "monthly_labels", "probability", "BETWEEN 0 AND 1"),
    (member_lifetime_model, "lifetime_labels", "median_days", "BETWEEN 0.01 AND 1e9"),
    (recurring_dues_forecast, "forecast_actuals", "forecast", "BETWEEN 0 AND 1e9"),
    (member_segments, "segment_features", "segment", "BETWEEN 0 AND 4"),
]


def pairwise_concordance(risk, time, event):
    risk, time, event = (np.asarray(values) for values in (risk, time, event))
    signs = [
        np.sign(risk[i] - risk[time > time[i]]).astype("int8")
        for i in np.flatnonzero(event)
    ]
    return (np.concatenate(signs).mean() + 1) / 2


@pytest.mark.parametrize("data", ["messy_dir", "empty_dir"])
@pytest.mark.parametrize(("job", "cases", "fitted", "bounds"), FITTED_JOBS)
def test_every_sample_has_a_prediction_within_bounds(
    spark, request, data, job, cases, fitted, bounds
):
    data_dir = request.getfixturevalue(data)
    result_df = job(spark, data_dir)
    row_count = assert_matches_definition(result_df.drop(fitted), cases, data_dir)
    assert result_df.where(f"{fitted} {bounds}").count() == row_count


@pytest.mark.parametrize(
    "risks", [[0.1, 0.2, 0.5], [1e-300, *(0.9**n for n in range(40))]]
)
def test_concordance_index_matches_brute_force(spark, risks):
    rng = random.Random(3)
    rows = [
        (rng.choice(risks), rng.randrange(6), rng.random() < 0.5) for _ in range(80)
    ]
    scored_df = spark.createDataFrame(
        rows, "probability double, time int, event boolean"
    )
    expected = pairwise_concordance(*zip(*rows))
    assert concordance_index(scored_df, col("time"), col("event")) == pytest.approx(
        expected
    )


def test_classifier_fits_only_on_train_split_and_scores_match_after_reload(
    spark, tmp_path
):
    samples_df = spark.range(3000).selectExpr(
        "if(id < 1000, 'train', 'test') AS split",
        "id % 2 AS plan",
        "id % 2 AS plan_key",
        "int(if(id < 1000, id % 2, 1 - id % 2)) AS label",
    )
    scored_df = (
        classify(samples_df, ["plan"], str(tmp_path))
        .select("plan_key", "probability")
        .distinct()
    )
    (_, low_risk), (_, high_risk) = collect_sorted(scored_df)
    assert low_risk < 0.2 and high_risk > 0.8
    rescored_df = RiskModel.load(spark, str(tmp_path)).score(
        spark.range(2).toDF("plan")
    )
    assert collect_sorted(rescored_df) == collect_sorted(scored_df)


def test_signup_features_do_not_leak_future_data(spark, messy_dir):
    warehouse = Warehouse.from_folder(spark, messy_dir)
    post_signup_columns = {
        "sk_date_termination": lit(AS_OF),
        "sk_date_cancel": lit(AS_OF),
        "loaded_at": current_timestamp(),
    }
    for column in ("cancel_days", "checkin_count", "recurr_avg_dues", "status_active"):
        post_signup_columns[column] = lit(1)
    altered = warehouse.replacing(
        fact_membership=warehouse["fact_membership"].withColumns(post_signup_columns)
    )
    before_df = build_first_month_samples(warehouse, AS_OF).drop("label")
    after_df = build_first_month_samples(altered, AS_OF).drop("label")
    assert collect_sorted(before_df) == collect_sorted(after_df)


def _warehouse_as_of(warehouse, cutoff):
    end_date = col("sk_date_termination")
    memberships_df = warehouse["fact_membership"].where(col("sk_date_join") <= cutoff)
    return warehouse.replacing(
        fact_membership=memberships_df.withColumn(
            "sk_date_termination", when(end_date <= cutoff, end_date)
        ),
        fact_revenue=warehouse["fact_revenue"].where(col("sk_date_record") <= cutoff),
        fact_pass_event=warehouse["fact_pass_event"].where(col("sk_date") <= cutoff),
    )


def test_monthly_features_and_forecasts_do_not_leak_future_data(spark, messy_dir):
    warehouse = Warehouse.from_folder(spark, messy_dir)
    cutoff = date(2026, 2, 28)
    snapshots = (warehouse, _warehouse_as_of(warehouse, cutoff))
    sample_dfs = [
        build_monthly_samples(snapshot, AS_OF).where(col("month_end") <= cutoff)
        for snapshot in snapshots
    ]
    assert collect_sorted(sample_dfs[0].drop("label")) == collect_sorted(
        sample_dfs[1].drop("label")
    )
    forecasts = [
        collect_sorted(forecast_dues(snapshot, cutoff), "forecast")
        for snapshot in snapshots
    ]
    assert np.allclose(*forecasts, rtol=1e-12)


def test_dues_forecast_beats_both_baselines(spark, sample_dir, tmp_path):
    backtest_pdf = (
        recurring_dues_forecast(spark, sample_dir, str(tmp_path)).dropna().toPandas()
    )
    report_df = spark.read.parquet(f"{tmp_path}/dues_forecast_errors")
    errors = dict(collect_sorted(report_df, "method", "absolute_error"))
    total_abs_error = (
        (backtest_pdf.forecast - backtest_pdf.actual.astype(float)).abs().sum()
    )
    assert errors["forecast"] == pytest.approx(total_abs_error)
    assert total_abs_error < min(errors["park_mean"], errors["last_month"])


def test_segments_are_compact_and_profiled(spark, sample_dir, tmp_path):
    members_pdf = member_segments(spark, sample_dir, str(tmp_path)).toPandas()
    scaled_pdf = (members_pdf[FEATURES] - members_pdf[FEATURES].mean()) / members_pdf[
        FEATURES
    ].std(ddof=0)
    centroids = scaled_pdf.groupby(members_pdf.segment).mean().to_numpy()
    squared_distances = ((scaled_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == NUM_SEGMENTS
    assert members_pdf.groupby("segment").tenure_days.mean().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == members_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[members_pdf.index, members_pdf.segment].sum()
        <= scaled_pdf.size / 2
    )
    profiles_df = spark.read.parquet(f"{tmp_path}/segment_profiles")
    assert (
        dict(collect_sorted(profiles_df, "segment", "members"))
        == members_pdf.segment.value_counts().to_dict()
    )


def test_five_distinct_feature_vectors_yield_five_segments_despite_skew(
    spark, warehouse_of
):
    visit_counts = [0] * 200 + [1, 2, 3, 1_000_000]
    rows = [
        membership_row(n, "2026-01-01", checkin_count=count)
        for n, count in enumerate(visit_counts)
    ]
    segments_df = member_segments(spark, warehouse_of(fact_membership=rows)).select(
        "segment"
    )
    assert segments_df.distinct().count() == NUM_SEGMENTS


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_aspect_weights_match_ordinary_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores_pdf = run_sql(data_dir, load_definition("aspect_scores")).to_pandas()
    wide_pdf = scores_pdf.pivot(index="sk_survey", columns="question", values="score")
    aspects = [
        name
        for name in wide_pdf
        if name != "overall" and wide_pdf[name].notna().mean() >= 0.5
    ]
    complete_pdf = wide_pdf[[*aspects, "overall"]].dropna().assign(constant=1.0)
    weights = np.linalg.lstsq(
        complete_pdf[[*aspects, "constant"]], complete_pdf.overall
    )[0]
    actual_df = osat_driver_weights(spark, data_dir)
    expected = dict(zip([*aspects, INTERCEPT], weights))
    assert dict(collect_sorted(actual_df, "term", "weight")) == pytest.approx(expected)
    assert set(collect_sorted(actual_df, "surveys")) == {(len(complete_pdf),)}


def test_aspect_weights_are_null_when_the_fit_is_not_unique(
    spark, warehouse_of, empty_dir
):
    data_dir = warehouse_of(
        dim_survey=[(survey, "Yes") for survey in range(1, 6)],
        fact_survey_response=[
            answer_row(survey, str(score), question)
            for survey in range(1, 6)
            for question, score in {
                OVERALL: 3,
                CLEANLINESS: survey,
                PRICE: 6 - survey,
            }.items()
        ],
    )
    assert (
        collect_sorted(osat_driver_weights(spark, data_dir), "weight", "surveys")
        == [(None, 5)] * 3
    )
    assert collect_sorted(osat_driver_weights(spark, empty_dir)) == [
        (INTERCEPT, None, 0)
    ]


def test_known_themes_are_recovered_across_languages_without_truncating_text(
    spark, warehouse_of
):
    # Synthetic comments: each has three words from one topic, and its survey has that topic's score.
    topics = {
        "1": ["queue", "slow", "attente", "排隊"],
        "3": ["price", "dues", "refund", "cher"],
        "5": ["clean", "tidy", "propre", "乾淨"],
    }
    rng, rows = random.Random(5), []
    for survey, (score, words) in enumerate([*topics.items()] * 20):
        text = (
            "and the " * 2000 * (survey == 0) + ",\n".join(rng.sample(words, 3)).title()
        )
        rows += [
            answer_row(survey, score),
            *[answer_row(survey, None, COMMENT, responsetext=text)] * 2,
        ]
    data_dir = warehouse_of(
        fact_survey_response=rows, dim_survey=[(n, "Yes") for n in range(60)]
    )
    themes = track_themes(
        Warehouse.from_folder(spark, data_dir), theme_count=3
    ).collect()
    keywords_by_score = {
        row["theme_satisfaction"]: set(row["keywords"].split(", ")) for row in themes
    }
    assert keywords_by_score == {
        int(score): set(words) for score, words in topics.items()
    }
    assert {(row["comments"], row["park_satisfaction"]) for row in themes} == {(20, 3)}


def test_rare_word_theme_is_recovered_from_large_vocabulary(spark, warehouse_of):
    # Synthetic data: 5,200 common words appear in 12 comments each, the rare theme's words in 10.
    rng = random.Random(6)
    common_words = [
        "zq" + "".join(letters) for letters in product("abcdefghij", repeat=4)
    ][:5200]
    texts = ["broken trampoline injury"] * 10
    for topic in (common_words[:2600], common_words[2600:]) * 12:
        shuffled = rng.sample(topic, len(topic))
        texts += [" ".join(shuffled[start::26]) for start in range(26)]
    data_dir = warehouse_of(
        fact_survey_response=[
            answer_row(survey, None, COMMENT, responsetext=text)
            for survey, text in enumerate(texts)
        ],
        dim_survey=[(survey, "Yes") for survey in range(len(texts))],
    )
    themes = collect_sorted(
        survey_comment_themes(spark, data_dir), "keywords", "comments"
    )
    assert ("broken, injury, trampoline", 10) in themes
    assert sum(count for keywords, count in themes if keywords.startswith("zq")) == 624


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir", "empty_dir"])
def test_every_member_comment_is_counted_under_one_theme(spark, request, data):
    data_dir = request.getfixturevalue(data)
    by_park_month = survey_comment_themes(spark, data_dir).groupBy(
        "month_end", "sk_location"
    )
    totals_df = by_park_month.agg(F.sum("comments").alias("comments"))
    assert_matches_definition(totals_df, "member_comment_counts", data_dir)
