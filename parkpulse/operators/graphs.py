"""Graph traversal to arbitrary depth in a logarithmic number of iterations.

Each iteration is materialized to a shared scratch table, which truncates lineage and limits the
cost of a lost executor to part of one iteration. Loops run to convergence, with no iteration limit.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from parkpulse.functions.values import coalesce_zero
from parkpulse.operators.joins import skew_aware_join
from parkpulse.sources.scratch import materialize


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its terminal node (``last``) and the path length (``steps``).

    The ``(node, next)`` edges must be acyclic, with at most one outgoing edge per node. Uses
    pointer jumping, so each iteration doubles the distance covered.
    """
    paths = materialize(
        edges.select(
            "node",
            col("next").alias("last"),
            lit(1).alias("steps"),
            lit(False).alias("done"),
        )
    )
    while not paths.where(~col("done")).isEmpty():
        next_hops = paths.toDF("last", "further", "further_steps", "further_done")
        paths = materialize(
            skew_aware_join(paths, next_hops, ["last"], "left").select(
                "node",
                coalesce("further", "last").alias("last"),
                (col("steps") + coalesce_zero("further_steps")).alias("steps"),
                coalesce("further_done", lit(True)).alias("done"),
            )
        )
    return paths.drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` in the undirected ``(a, b)`` edges.

    Each iteration contracts every node into the minimum of its neighbourhood and drops the
    resulting self-loops, so finished components are not processed again. Two iterations with the
    same node ordering collapse any star. The ordering is then re-randomised, which shrinks any
    graph, including long paths, by a constant fraction (randomised contraction; Bögeholz, Brand
    and Todor, 2020).

    Isolated nodes must be passed as self-loops.
    """
    label_maps = []
    edges = materialize(edges.select("a", "b").distinct())
    for iteration in count():
        label_maps.append(
            materialize(_min_neighbour_labels(edges, seed=iteration // 2))
        )
        contracted = _relabel(_relabel(edges, "a", label_maps[-1]), "b", label_maps[-1])
        edges = materialize(
            contracted.where(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = label_maps.pop()
    while label_maps:
        labels = _relabel(label_maps.pop(), "label", labels)
    return labels


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    # Callers often link nodes to their group's minimum node. Seed 0 uses the natural ordering,
    # which resolves those groups in one iteration.
    rank_a, rank_b = (
        xxhash64(lit(seed), name) if seed else col(name) for name in ("a", "b")
    )
    min_endpoint = when(rank_a <= rank_b, col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(min_endpoint, least(rank_a, rank_b)).alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        col("node").alias(column), col("label").alias("_merged_into")
    )
    joined = skew_aware_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_merged_into", column)).select(
        *df.columns
    )
