import numpy as np
import pytest

from parkpulse.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    normalize_rows,
)
from parkpulse.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpus import make_df, sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def run_embedding_dedup(spark, vectors, **options):
    df = make_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    return sorted(find_embedding_duplicates(df, **options).collect())


def brute_force_duplicates(vectors):
    """Return each vector's neighbor count and the minimum index in its connected component."""
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    labels = np.arange(len(vectors))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return adjacency.sum(axis=1) - 1, labels


def vectors_at_cosine(vectors, cosines, rng):
    ortho = rng.normal(size=vectors.shape)
    ortho = normalize_rows(
        ortho - vectors * (ortho * vectors).sum(axis=1, keepdims=True)
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * ortho


def test_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / 8**0.5
    )


def test_more_probes_need_fewer_tables():
    tables = [
        CrossPolytopeHash.calibrated(64, 4096, probes, 0.9, 0.95).tables
        for probes in (1, 4)
    ]
    assert tables[0] >= 2 * tables[1]


@pytest.mark.parametrize("buckets", [2**8, 2**20])
def test_recall_at_threshold_holds_across_bucket_counts(buckets):
    rng = np.random.default_rng(11)
    left = normalize_rows(rng.normal(size=(1000, 48)))
    right = vectors_at_cosine(left, 0.9, rng)
    lsh = CrossPolytopeHash.calibrated(48, buckets, 3, 0.9, 0.98)
    collisions = [
        lsh.buckets(left, n) == lsh.buckets(right, n)[:, :1] for n in range(lsh.tables)
    ]
    assert np.hstack(collisions).any(axis=1).mean() > 0.95


def test_high_recall_without_false_positives_against_brute_force(spark):
    rng = np.random.default_rng(1)
    anchors = normalize_rows(rng.normal(size=(2000, 64)))
    neighbors = vectors_at_cosine(anchors, rng.uniform(0.87, 0.93, (2000, 1)), rng)
    vectors = np.vstack([anchors, neighbors])
    expected_degrees, _ = brute_force_duplicates(vectors)
    degrees = np.array([row.n_links for row in run_embedding_dedup(spark, vectors)])
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() / expected_degrees.sum() > 0.95


def test_tiling_gives_exact_counts_for_skewed_bucket(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=32) + 0.03 * rng.normal(size=(150, 32))
    angles = np.linspace(0, 2, 8)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [rng.normal(size=(200, 32)), cluster, cluster[:1].repeat(50, 0), chain]
    )
    expected_degrees, labels = brute_force_duplicates(vectors)
    assert list(map(tuple, run_embedding_dedup(spark, vectors, tile_side=40))) == [
        (i, expected_degrees[i], labels[i], labels[i] == i) for i in range(len(vectors))
    ]


def test_links_are_counted_once_across_core_and_border_vectors(spark, large_data_plans):
    rng = np.random.default_rng(3)
    center = normalize_rows(rng.normal(size=(1, 32))).repeat(400, axis=0)
    cosines = np.where(np.arange(400) < 300, 0.997, rng.uniform(0.9, 0.98, 400))
    vectors = vectors_at_cosine(center, cosines[:, None], rng)
    expected_degrees, _ = brute_force_duplicates(vectors)
    degrees = np.array(
        [row.n_links for row in run_embedding_dedup(spark, vectors, tile_side=30)]
    )
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() / expected_degrees.sum() > 0.99


def test_large_near_duplicate_cluster_skips_tile_verification(spark, monkeypatch):
    monkeypatch.setattr(
        "parkpulse.llm.embedding_dedup._verify_tile", lambda *_, **__: 1 / 0
    )
    rng = np.random.default_rng(4)
    cluster = rng.normal(size=32) + 0.05 * rng.normal(size=(5000, 32))
    assert {row[1:3] for row in run_embedding_dedup(spark, cluster, tile_side=1)} == {
        (4999, 0)
    }


def test_edge_case_rows(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, -infinity],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)] + [
        (6, [1.0])
    ]
    rows += [
        (1, [3e300, 4e300]),
        (2, [3e-300, 4e-300]),
        (None, [3.0, 4.0]),
        (3, [3.0, 4.0, 0.0]),
    ]
    rows += [(4, [-1.0, 0.0]), (4, [-1.0, 0.0]), (None, [0.0, -1.0]), (5, [1.0] * 5000)]
    assert sorted_tuples(
        find_embedding_duplicates(make_df(spark, rows, VECTORS_SCHEMA)).collect()
    ) == sorted_tuples(
        [(100 + i, 0, 100 + i, True) for i in range(len(invalid_vectors))]
        + [(6, 0, 6, True)]
        + [(1, 2, 1, True), (2, 2, 1, False), (None, 2, 1, False), (3, 0, 3, True)]
        + [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True), (5, 0, 5, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
