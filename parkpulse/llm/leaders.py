"""Leader selection: pick the member of a near-duplicate group to compare the others with first."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from parkpulse.llm.workspace import Store
from parkpulse.operators.joins import skew_aware_join


def select_central_leaders(
    members: DataFrame, bucket_col: str, store: Store
) -> DataFrame:
    """Return each ``node`` with its ``leader``, the most central node in any of its buckets.

    ``members`` has one row per node and bucket, with the bucket size in ``count``. Centrality is
    the total size of a node's buckets, which favors the original document over an unrelated one
    that landed in one of the group's buckets by chance.
    """
    centrality = struct(
        F.sum("count").over(Window.partitionBy("node")).alias("reach"), "node"
    )
    bucket_leaders = store(
        members.withColumn("standing", centrality)
        .groupBy(bucket_col, "count")
        .agg(F.max("standing").alias("best"))
    )
    return (
        skew_aware_join(
            members.drop("count"), bucket_leaders, [bucket_col], counted_in="count"
        )
        .groupBy("node")
        .agg(F.max("best")["node"].alias("leader"))
    )
