"""How much each rated aspect of a visit weighs in members' overall satisfaction."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    covar_pop,
    explode,
    lit,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from parkpulse.measures.satisfaction import (
    from_members,
    is_overall_question,
    rating_options,
    score,
)
from parkpulse.operators.frames import constant_rows
from parkpulse.operators.joins import broadcast_if_small
from parkpulse.sources.scratch import materialize
from parkpulse.sources.warehouse import Warehouse

# Canonical name for all variants of the overall question. It cannot collide with an aspect name.
OVERALL = "overall satisfaction"
INTERCEPT = "(intercept)"
# A linear combination of scores with variance below this threshold is treated as constant.
MIN_VARIANCE = 1e-11


def survey_scores(warehouse: Warehouse) -> DataFrame:
    """Return a ``scores`` map from rated question to mean score for each member survey.

    The map size is bounded by the questionnaire, regardless of how many answers a survey has.
    """
    question = when(is_overall_question(), OVERALL).otherwise(col("questionprompt"))
    options = (
        rating_options(warehouse)
        .select("sk_surveyqa", question.alias("question"))
        .dropna()
    )
    per_survey = (
        warehouse["fact_survey_response"]
        .where(score().isNotNull())
        .join(broadcast_if_small(options), "sk_surveyqa")
        .groupBy("sk_survey", "question")
        .agg(avg(score()).alias("score"))
        .groupBy("sk_survey")
        .agg(
            map_from_entries(collect_list(struct("question", "score"))).alias("scores")
        )
    )
    return from_members(warehouse, per_survey)


def common_aspects(surveys: DataFrame) -> list[str]:
    """Return the questions answered in at least half of ``surveys``, excluding the overall one."""
    answered = surveys.select(explode(map_keys("scores")).alias("question"))
    common = (
        answered.groupBy("question").count().where(col("count") * 2 >= surveys.count())
    )
    return sorted(
        row["question"] for row in common.collect() if row["question"] != OVERALL
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> tuple[int, list[float] | None]:
    """Fit ordinary least squares and return the row count and weights, with the intercept last.

    The weights are None if there is no unique solution. The fit needs only means and covariances,
    which Spark computes in a single pass.
    """
    columns = [*features, target]
    count, means, covariances = df.agg(
        F.count("*"),
        array(*(avg(name) for name in columns)),
        array(
            *(array(*(covar_pop(*sorted((a, b))) for b in columns)) for a in columns)
        ),
    ).first()
    if count == 0:
        return count, None
    cov_matrix = np.array(covariances)
    feature_cov = cov_matrix[:-1, :-1]
    if (np.linalg.eigvalsh(feature_cov) < MIN_VARIANCE).any():
        return count, None
    weights = np.linalg.solve(feature_cov, cov_matrix[:-1, -1])
    return count, [*weights.tolist(), float(means[-1] - weights @ means[:-1])]


def fit_aspect_weights(warehouse: Warehouse) -> DataFrame:
    """Regress overall satisfaction on the common aspects, over the surveys that rate them all."""
    surveys = materialize(survey_scores(warehouse))
    aspects = common_aspects(surveys)
    features = [f"aspect_{index}" for index in range(len(aspects))]
    scores = surveys.select(
        *(col("scores")[question] for question in [*aspects, OVERALL])
    )
    count, weights = fit_least_squares(
        scores.toDF(*features, "overall").dropna(), features, "overall"
    )
    terms = [*aspects, INTERCEPT]
    weight_rows = [
        {
            "term": term,
            "weight": lit(weight).cast("double"),
            "surveys": lit(count).cast("long"),
        }
        for term, weight in zip(terms, weights or [None] * len(terms))
    ]
    return constant_rows(warehouse.spark, weight_rows)


def osat_driver_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one more point on each aspect of a visit adds to members' overall satisfaction.

    One row per aspect and one for the constant, with the number of surveys behind the fit. The
    weights are null if the answers do not determine them.
    """
    return fit_aspect_weights(Warehouse.at(spark, data_dir))
