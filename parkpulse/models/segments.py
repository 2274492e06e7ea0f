"""K-means segmentation of active members by tenure, visit rate and dues."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, datediff, get, greatest, lit

from parkpulse.defaults import AS_OF
from parkpulse.functions.rules import DAYS_PER_MONTH, is_active_on
from parkpulse.functions.values import coalesce_zero, all_not_null
from parkpulse.sources.published import publish
from parkpulse.sources.scratch import job_folder, materialize
from parkpulse.sources.warehouse import Warehouse

NUM_SEGMENTS = 5
FEATURES = ["tenure_days", "visits_per_month", "dues"]
# Minimum tenure used for the visit rate; a few days are too short to estimate a monthly rate.
MIN_RATE_DAYS = 30
MAX_ITERATIONS = 100
# K-means converges once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005
RANDOM_STARTS = 10


def build_member_features(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute ``FEATURES`` for each ticket that is active on ``as_of``."""
    tenure = datediff(lit(as_of), F.min("sk_date_join"))
    tenure_months = greatest(tenure, lit(MIN_RATE_DAYS)) / float(DAYS_PER_MONTH)
    return (
        warehouse["fact_membership"]
        .where(all_not_null("sk_ticket") & is_active_on(as_of))
        .groupBy("sk_ticket")
        .agg(
            tenure.alias("tenure_days"),
            (coalesce_zero(F.max("checkin_count")) / tenure_months).alias(
                "visits_per_month"
            ),
            coalesce_zero(F.max("recurr_avg_dues")).cast("double").alias("dues"),
        )
    )


def _fit_kmeans(points: DataFrame) -> KMeansModel:
    """Fit k-means on distinct weighted points, retrying with a new seed if a cluster is empty."""
    expected_clusters = min(NUM_SEGMENTS, points.count())
    kmeans = KMeans(
        k=NUM_SEGMENTS,
        weightCol="count",
        predictionCol="cluster",
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    for seed, init_mode in enumerate(["k-means||", *["random"] * RANDOM_STARTS]):
        model = kmeans.setSeed(seed).setInitMode(init_mode).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"each of {RANDOM_STARTS + 1} starts of k-means left a segment empty"
    )


def assign_segments(members: DataFrame) -> DataFrame:
    """Add a ``segment`` column to ``members`` by clustering on standardised features."""
    members = materialize(members)
    if members.isEmpty():
        return members.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="unscaled").transform(
        members
    )
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    points = (
        scaled.groupBy(*FEATURES, "features").count().sortWithinPartitions(*FEATURES)
    )
    model = _fit_kmeans(materialize(points))
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    tenure_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = get(tenure_ranks, "cluster").alias("segment")
    return model.transform(scaled).select(*members.columns, segment)


def member_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cluster active members into five segments and write a summary to ``segment_profiles``.

    Returns one row per ticket with its segment and the three clustering features. Segments are
    numbered in ascending order of mean tenure.
    """
    segmented = assign_segments(
        build_member_features(Warehouse.at(spark, data_dir), as_of)
    )
    profiles = segmented.groupBy("segment").agg(
        count("*").alias("members"),
        *(avg(name).alias(f"mean_{name}") for name in FEATURES),
    )
    publish(profiles, job_folder(spark, output_dir, "segment_profiles"))
    return segmented
