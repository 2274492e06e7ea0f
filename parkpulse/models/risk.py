"""Ridge logistic regression on categorical features, used by the churn and lifetime jobs."""

import logging
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    when,
)

from parkpulse.operators.frames import constant_rows, explode_variants, union_all
from parkpulse.operators.merging import add_up
from parkpulse.sources.scratch import materialize
from parkpulse.sources.tables import StoredTable

log = logging.getLogger(__name__)

HASHED_FEATURES = 1 << 15
# L2 penalty expressed as a prior: a category is expected to shift the log odds by about 0.25.
# It stabilises estimates for small parks and plans, and matters less as their data grows.
PRIOR_PRECISION = 16.0
# A tighter tolerance changes predictions by far less than their sampling error.
SOLVER_TOLERANCE = 1e-4
# Probabilities within about 0.5% of each other count as tied in ranking metrics.
RISK_STEPS_PER_LOG_UNIT = 200
# Enough bits to hold the risk bucket of the smallest positive double.
RISK_STEP_BITS = 18


class RiskModel:
    """A fitted model under ``model_dir``, with a ``quality`` table for its name and metrics."""

    def __init__(self, spark: SparkSession, model_dir: str, name: str):
        self._spark = spark
        self._folder = model_dir
        self._name = name
        self._pipeline = PipelineModel.load(f"{model_dir}/{name}")

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        events: Column,
        trials: Column,
        model_dir: str,
    ) -> "RiskModel":
        """Fit the per-trial event probability, then save and reload the model.

        Rows are pre-aggregated by feature values, so solver cost doesn't grow with the row count.
        """
        spark = df.sparkSession
        observed = df.select(*features, events.alias("events"), trials.alias("trials"))
        # A pseudo-count of 0.5 events in one trial keeps the fit defined on single-class data.
        prior = constant_rows(spark, [{"events": 0.5, "trials": 1.0}])
        outcomes = [
            {"outcome": 1.0, "weight": col("events")},
            {"outcome": 0.0, "weight": col("trials") - col("events")},
        ]
        train_df = materialize(
            add_up(union_all([observed, prior]), features)
            .sortWithinPartitions(*features)
            .select(*features, explode_variants(outcomes))
            .where(col("weight") > 0)
        )
        hasher = FeatureHasher(
            inputCols=list(features),
            categoricalCols=list(features),
            numFeatures=HASHED_FEATURES,
            outputCol="features",
        )
        regression = LogisticRegression(
            labelCol="outcome",
            weightCol="weight",
            probabilityCol="chances",
            regParam=PRIOR_PRECISION / train_df.agg(F.sum("weight")).first()[0],
            standardization=False,
            tol=SOLVER_TOLERANCE,
        )
        name = f"model-{uuid4().hex}"
        Pipeline(stages=[hasher, regression]).fit(train_df).save(f"{model_dir}/{name}")
        return cls(spark, model_dir, name)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RiskModel":
        """Load the latest published model from ``model_dir``."""
        report = StoredTable(spark, f"{model_dir}/quality").read().first()
        return cls(spark, model_dir, report["model"])

    def score(self, df: DataFrame) -> DataFrame:
        """Add the per-trial event ``probability`` to ``df``. Unseen categories have no effect."""
        probability = vector_to_array(col("chances"))[1].alias("probability")
        return self._pipeline.transform(df).select(*df.columns, probability)

    def publish(self, metrics: Mapping[str, float | None]) -> None:
        """Mark this as the current model in its directory and record its test metrics."""
        log.info("%s/%s: %s", self._folder, self._name, dict(metrics))
        metric_cols = {
            name: lit(value).cast("double") for name, value in metrics.items()
        }
        report = constant_rows(self._spark, [{"model": self._name} | metric_cols])
        StoredTable(self._spark, f"{self._folder}/quality").replace(report)


def concordance_index(
    predictions: DataFrame, time: Column, event: Column
) -> float | None:
    """Return the share of comparable pairs where the earlier event has the higher ``probability``.

    Ties count as half. Pairs are counted without a self-join: two different risk buckets fall into
    opposite halves of exactly one binary range, so running totals over each range's integer times
    are enough.
    """
    risk_bucket = F.round(-F.log("probability") * RISK_STEPS_PER_LOG_UNIT).cast("int")
    in_safer_half = getbit("step", "bit") == 1
    halves = {"safer": in_safer_half, "riskier": ~in_safer_half}
    counts = [
        F.sum(when(in_half, col(name)).otherwise(0))
        .cast("double")
        .alias(f"{half}_{name}")
        for half, in_half in halves.items()
        for name in ("rows", "events")
    ]
    range_window = Window.partitionBy("bit", "range").orderBy(desc("time"))
    later_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    # At the top bit, every row falls in the riskier half of a single range.
    all_events = when(col("bit") == RISK_STEP_BITS, col("riskier_events"))
    concordant, discordant, num_pairs = (
        predictions.groupBy(time.alias("time"), risk_bucket.alias("step"))
        .agg(count("*").alias("rows"), count_if(event).alias("events"))
        .withColumn("bit", explode(sequence(lit(0), lit(RISK_STEP_BITS))))
        .groupBy("bit", expr("shiftright(step, bit + 1)").alias("range"), "time")
        .agg(*counts)
        .withColumns(
            {
                f"{half}_later": F.sum(f"{half}_rows").over(later_window)
                for half in halves
            }
        )
        .agg(
            F.sum(col("riskier_events") * col("safer_later")),
            F.sum(col("safer_events") * col("riskier_later")),
            F.sum(all_events * col("riskier_later")),
        )
        .first()
    )
    return (1 + (concordant - discordant) / num_pairs) / 2 if num_pairs else None


def classify(samples: DataFrame, features: Sequence[str], model_dir: str) -> DataFrame:
    """Fit ``label`` on the 'train' split, publish the 'test' metrics, and score every sample.

    Returns the samples with ``probability`` in place of the feature columns.
    """
    samples = materialize(samples)
    label, split = col("label"), col("split")
    model = RiskModel.fit(
        samples.where(split == "train"), features, label, lit(1), model_dir
    )
    predictions = materialize(model.score(samples).drop(*features))
    test_df = predictions.where(split == "test")
    test_metrics = test_df.agg(
        count("*").alias("test_rows"),
        avg(label).alias("mean_label"),
        avg("probability").alias("mean_probability"),
    )
    area_under_roc = concordance_index(test_df, time=1 - label, event=label == 1)
    model.publish(test_metrics.first().asDict() | {"area_under_roc": area_under_roc})
    return predictions
