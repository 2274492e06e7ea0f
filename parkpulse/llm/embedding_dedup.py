"""Find near-duplicate embeddings with cross-polytope LSH and verify them by cosine similarity.

Identical vectors collapse into one node. In each hash table, the nodes that probe a bucket are
compared with the nodes indexed in it by matrix multiplication, with hot buckets split into tiles.
A pair is counted only in the first table where it collides, so a tile can return a link count and a
root per node instead of emitting pairs.

By the triangle inequality, nodes within half the threshold angle of a pivot are all linked. Links
within such a core are counted in aggregate, so a large cluster of near-duplicates costs no more
than other vectors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    forall,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from parkpulse.llm.cross_polytope import CrossPolytopeHash, normalize_rows
from parkpulse.llm.leaders import select_central_leaders
from parkpulse.llm.workspace import Store, persist_table, workspace
from parkpulse.operators.frames import spread, union_all
from parkpulse.operators.graphs import connected_components
from parkpulse.operators.joins import skew_aware_join

NODES_PER_BUCKET = 128
TILE_SIDE = 1024
NO_CORE = -1


def find_embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    probes: int = 3,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Link rows of ``vectors_df`` (``vec_id, embedding``) with cosine similarity >= ``threshold``.

    Returns for each row ``vec_id``, ``n_links`` to other rows, ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether the row has that id). Pairs below the threshold
    are never linked. The hash is calibrated to the input size, so it finds a ``recall`` fraction of
    pairs exactly at the threshold, more of the closer pairs, and all identical ones. ``tile_side``
    only controls how the work is partitioned.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors with different dimensions. Duplicate rows link to each other and share the same
    ``kept`` value. A row with a null id is kept only if all ids in its component are null. Empty
    input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    # Fingerprint each vector with two 64-bit hashes. xxhash64 skips nulls, so hash validity too.
    is_valid = _is_finite_nonzero(col("embedding"))
    digest = array(*(xxhash64(lit(salt), is_valid, "embedding") for salt in range(2)))
    digested_df = vectors_df.select(
        "vec_id", "embedding", digest.cast("string").alias("digest")
    )
    with workspace(vectors_df.sparkSession) as store:
        nodes_df = store(
            digested_df.where(is_valid)
            .groupBy("digest", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        n_nodes, dimensions = nodes_df.agg(
            count("*"), mode(size("embedding"), True)
        ).first()
        lsh = CrossPolytopeHash.calibrated(
            dimensions or 0, n_nodes / NODES_PER_BUCKET, probes, threshold, recall
        )
        matches_df = _search_hash_tables(nodes_df, lsh, threshold, tile_side, store)
        labels_df = connected_components(
            matches_df.selectExpr("node AS a", "root AS b")
        )
        linked_df = store(
            nodes_df.drop("embedding")
            .join(store(labels_df), "node", "left")
            .join(
                matches_df.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .withColumn("label", coalesce("label", "node"))
            .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        )
        components_df = store(
            linked_df.groupBy("label").agg(
                F.min("least_id").alias("component_id"), count("*").alias("nodes")
            )
        )
        results_df = persist_table(
            skew_aware_join(linked_df, components_df, ["label"], counted_in="nodes")
        )

    component_id = coalesce("component_id", "vec_id")
    keyed_df = digested_df.drop("embedding")
    return skew_aware_join(
        keyed_df, results_df, ["digest"], "left", counted_in="copies"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _search_hash_tables(
    nodes_df: DataFrame,
    lsh: CrossPolytopeHash,
    threshold: float,
    tile_side: int,
    store: Store,
) -> DataFrame:
    """Return ``node, root, links`` rows, searching tables sequentially, one shuffle at a time."""

    @arrow_udf("array<long>")
    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), TILE_SIDE):
                yield _compute_all_buckets(vectors.slice(start, TILE_SIDE), lsh)

    hash_columns = {
        "rank": xxhash64("embedding"),
        "buckets": compute_buckets("embedding"),
    }
    hashed_df = store(
        nodes_df.select("node", "copies", "embedding").withColumns(hash_columns)
    )
    core_links_df = store(_find_cores(hashed_df, threshold, tile_side, store))
    if core_links_df.isEmpty():
        hashed_df = hashed_df.withColumn("core", lit(NO_CORE))
    else:
        cores_df = core_links_df.select("node", col("root").alias("core"))
        hashed_df = store(
            hashed_df.join(cores_df, "node", "left").fillna(NO_CORE, ["core"])
        )
    slices_df = store(_plan_bucket_slices(hashed_df, tile_side))
    verify = partial(_verify_tile, probes=lsh.probes, threshold=threshold)
    tile_keys = ["bucket", "probing_slice", "home_slice"]
    matches_by_table = (
        spread(_assign_tiles(hashed_df, slices_df, table_idx, lsh.probes), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: verify(tile), "node long, root long, links long")
        for table_idx in range(lsh.tables)
    )
    return union_all([core_links_df, *map(store, matches_by_table)])


def _find_cores(
    hashed_df: DataFrame, threshold: float, tile_side: int, store: Store
) -> DataFrame:
    """Return nodes close to a pivot, with that pivot as ``root`` and their in-core ``links`` count.

    A node's pivot is the most central node in the hot buckets it probes.
    """

    @arrow_udf("boolean")
    def is_near_pivot(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        cosines = np.empty(len(vectors))
        for mask in (lengths == length for length in np.unique(lengths)):
            unit_vectors, unit_pivots = (
                _to_unit_vectors(arr.filter(mask)) for arr in (vectors, pivots)
            )
            cosines[mask] = (unit_vectors * unit_pivots).sum(axis=1)
        return pa.array(cosines > np.sqrt((1 + threshold) / 2) + 1e-9)

    # Identify nodes by rank here: unlike the generated node id, it is deterministic across runs.
    probes_df = hashed_df.select(
        col("rank").alias("node"), explode("buckets").alias("bucket")
    )
    hot_buckets_df = store(
        probes_df.groupBy("bucket").count().where(col("count") > tile_side)
    )
    if hot_buckets_df.isEmpty():
        return hashed_df.selectExpr("node", "node AS root", "copies AS links").limit(0)
    members_df = store(
        skew_aware_join(probes_df, hot_buckets_df, ["bucket"], counted_in="count")
    )
    assignments_df = store(
        select_central_leaders(members_df, "bucket", store).toDF("rank", "pivot")
    )
    pivots_df = store(
        hashed_df.selectExpr("rank AS pivot", "node AS root", "embedding AS centre")
        .join(assignments_df.groupBy("pivot").count(), "pivot")
        .dropDuplicates(["pivot"])
    )
    core_nodes_df = store(
        skew_aware_join(
            hashed_df.join(assignments_df, "rank"),
            pivots_df,
            ["pivot"],
            counted_in="count",
        )
        .where(is_near_pivot("embedding", "centre"))
        .select("node", "root", "copies")
    )
    core_sizes_df = store(
        core_nodes_df.groupBy("root").agg(F.sum("copies").alias("rows"))
    )
    return skew_aware_join(
        core_nodes_df, core_sizes_df, ["root"], counted_in="rows"
    ).select("node", "root", (col("rows") - col("copies")).alias("links"))


def _plan_bucket_slices(hashed_df: DataFrame, tile_side: int) -> DataFrame:
    """Return each hot bucket's largest core and the slice counts for it and the remaining nodes."""
    core_size = when(col("core") != NO_CORE, col("count"))
    main_core_size = coalesce(F.max(core_size), lit(0))
    return (
        hashed_df.select("core", explode("buckets").alias("bucket"))
        .groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("visitors"),
            max_by("core", core_size).alias("main_core"),
            ceil(main_core_size / tile_side).alias("main_slices"),
            ceil((F.sum("count") - main_core_size) / tile_side).alias("other_slices"),
        )
        .where(col("visitors") > tile_side)
    )


def _compute_all_buckets(vectors: pa.Array, lsh: CrossPolytopeHash) -> pa.Array:
    lengths = vectors.value_lengths().to_numpy()
    buckets = np.empty((len(vectors), lsh.tables * lsh.probes), np.int64)
    for length in np.unique(lengths):
        unit_vectors = _to_unit_vectors(vectors.filter(lengths == length))
        buckets_by_table = [
            lsh.buckets(unit_vectors, table_idx) for table_idx in range(lsh.tables)
        ]
        buckets[lengths == length] = np.hstack(buckets_by_table)
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * buckets.shape[1]
    return pa.ListArray.from_arrays(offsets, buckets.ravel())


def _assign_tiles(
    hashed_df: DataFrame, slices_df: DataFrame, table_idx: int, probes: int
) -> DataFrame:
    """Assign nodes to one table's tiles as queries (``probes``), indexed nodes (``lives``) or both.

    The main core's slices are numbered last and are paired only with slices outside that core.
    """
    probes_df = hashed_df.select(
        *hashed_df.drop("buckets").columns,
        F.slice("buckets", 1, table_idx * probes).alias("earlier"),
        posexplode(F.slice("buckets", table_idx * probes + 1, probes)).alias(
            "choice", "bucket"
        ),
    )
    n_other = coalesce("other_slices", lit(1))
    n_main = coalesce("main_slices", lit(0))
    is_main = col("core").eqNullSafe(col("main_core"))
    is_home = col("choice") == 0
    own_slice = when(is_main, n_other + pmod("rank", n_main)).otherwise(
        pmod("rank", n_other)
    )
    paired_slices = sequence(
        lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    query_tiles = transform(paired_slices, lambda other: array(own_slice, other))
    home_tiles = transform(
        array_remove(paired_slices, own_slice), lambda other: array(other, own_slice)
    )
    tiles = when(is_home, concat(query_tiles, home_tiles)).otherwise(query_tiles)
    probing_slice = col("tile")[0]
    home_slice = col("tile")[1]
    return (
        skew_aware_join(probes_df, slices_df, ["bucket"], "left", counted_in="visitors")
        .where(n_other > 0)
        .withColumn("tile", explode(tiles))
        .select(
            *probes_df.drop("choice").columns,
            probing_slice.alias("probing_slice"),
            home_slice.alias("home_slice"),
            (probing_slice == own_slice).alias("probes"),
            (is_home & (home_slice == own_slice)).alias("lives"),
        )
    )


def _verify_tile(tile: pa.Table, probes: int, threshold: float) -> pa.Table:
    """Return each newly linked node's count of matched rows and its smallest connected node id.

    Only the lower-``rank`` node of a pair acts as the query, so a table finds a pair at most once.
    """
    nodes, copies, ranks = (
        tile[name].to_numpy() for name in ("node", "copies", "rank")
    )
    cores = tile["core"].to_numpy()
    query_rows, home_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("probes", "lives")
    )
    unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks())
    order = np.lexsort((nodes, ranks)).argsort()
    is_match = unit_vectors[query_rows] @ unit_vectors[home_rows].T >= threshold
    is_match &= order[query_rows, None] < order[home_rows]
    is_match &= (cores[query_rows, None] != cores[home_rows]) | (
        cores[home_rows] == NO_CORE
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = nodes.copy()
    if is_match.any():
        prior_buckets = (
            tile["earlier"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        for probe in range(prior_buckets.shape[1]):
            is_match &= (
                prior_buckets[query_rows, probe, None]
                != prior_buckets[home_rows, probe - probe % probes]
            )
        link_counts[query_rows] += is_match @ copies[home_rows]
        link_counts[home_rows] += copies[query_rows] @ is_match
        for row in np.flatnonzero(is_match.any(axis=1)):
            roots_to_merge = np.unique(
                roots[np.append(home_rows[is_match[row]], query_rows[row])]
            )
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), -1))
