"""Distributed spectral clustering of the words in short documents.

Co-occurring words are close in the leading eigenvectors of the document-word graph (Dhillon, 2001).
The eigenvectors are computed by subspace iteration: average the word vectors per document, average
the document vectors per word, then orthonormalise. A pivoted QR step then rotates the vectors so
that each axis is a cluster (Damle, Minden and Ying, 2019). Regardless of vocabulary size, only
matrices on the order of k by k, for k clusters, are collected to the driver.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    count,
    desc,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from parkpulse.operators.joins import skew_aware_join
from parkpulse.sources.scratch import materialize

ITERATIONS = 8
VECTORS_PER_CLUSTER = 3
EPSILON = 1e-10

# Added to each word's mass (weighted degree) so isolated documents don't form their own clusters.
MASS_REGULARIZATION = 1.0


def cluster_words(docs: DataFrame, k: int) -> DataFrame:
    """Return each ``word`` with its document frequency (``texts``) and its ``cluster``.

    ``docs`` must have a ``words`` array of distinct tokens. Fewer than ``k`` clusters are returned
    if the documents don't vary enough to separate that many.
    """
    # Split one unit of weight across each document's words so long documents cannot dominate.
    edges = materialize(
        docs.groupBy(sort_array("words").alias("words"))
        .agg(count("*").alias("texts"))
        .withColumn("text", monotonically_increasing_id())
        .select(
            "text",
            "texts",
            size("words").alias("length"),
            explode("words").alias("word"),
        )
        .withColumn("weight", F.col("texts") / F.col("length"))
    )
    vocabulary = edges.groupBy("word").agg(F.sum("texts").alias("texts"))
    if edges.isEmpty():
        return vocabulary.withColumn("cluster", lit(0))

    dim = k * VECTORS_PER_CLUSTER
    axis_indices = sequence(lit(1), lit(dim))
    random_vector = transform(
        axis_indices, lambda axis: xxhash64("word", axis) / 2.0**63
    )
    vectors = vocabulary.select("word", random_vector.alias("vector"))
    for _ in range(ITERATIONS):
        smoothed = materialize(_smooth_vectors(vectors, dim, edges))
        basis = _orthonormal_basis(smoothed, dim)
        vectors = smoothed.withColumn("vector", _multiply_by_matrix(basis))
        dim = basis.shape[1]
    embedding = materialize(
        smoothed.withColumn("vector", _multiply_by_matrix(basis[:, :k]))
    )
    return (
        embedding.withColumn(
            "vector", _multiply_by_matrix(_pivot_rotation(embedding, min(dim, k)))
        )
        .select("word", array_position("vector", array_max("vector")).alias("cluster"))
        .join(vocabulary, "word")
    )


def _weighted_vector_sum(dim: int, weight: str) -> Column:
    return expr(
        f"array({', '.join(f'sum(vector[{axis}] * {weight})' for axis in range(dim))})"
    )


def _smooth_vectors(vectors: DataFrame, dim: int, edges: DataFrame) -> DataFrame:
    doc_vectors = (
        skew_aware_join(edges, vectors.select("word", "vector"), ["word"])
        .groupBy("text")
        .agg(_weighted_vector_sum(dim, "(1 / length)").alias("vector"))
    )
    mass = (F.sum("weight") + MASS_REGULARIZATION).alias("mass")
    return (
        edges.join(doc_vectors, "text")
        .groupBy("word")
        .agg(mass, _weighted_vector_sum(dim, "weight").alias("vector"))
        .withColumn("vector", transform("vector", lambda x: x / F.col("mass")))
    )


def _orthonormal_basis(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the matrix that orthonormalises the vectors by mass, largest eigenvalues first."""
    gram = (
        vectors.select("*", posexplode("vector").alias("axis", "value"))
        .groupBy("axis")
        .agg(_weighted_vector_sum(dim, "value * mass"))
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        [row for _, row in sorted(gram.collect())]
    )
    nonzero_indices = np.flatnonzero(eigenvalues > EPSILON * eigenvalues.max())[::-1]
    return eigenvectors[:, nonzero_indices] / np.sqrt(eigenvalues[nonzero_indices])


def _pivot_rotation(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the rotation that best aligns the axes with the mass-weighted QR pivot words."""
    pivots = np.zeros((dim, 0))
    complement = np.eye(dim)
    for num_pivots in range(1, dim + 1):
        squared_residual = _array_sum(
            transform(_multiply_by_matrix(complement), lambda x: x * x)
        )
        weighted = vectors.withColumn("distance", F.col("mass") * squared_residual)
        pivot_row = weighted.orderBy(desc("distance"), "word").first()
        pivots = np.column_stack([pivots, pivot_row["vector"]])
        complement = np.linalg.qr(pivots, "complete")[0][:, num_pivots:]
    u, _, vt = np.linalg.svd(pivots / np.linalg.norm(pivots, axis=0))
    return u @ vt


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    columns = from_json(lit(json.dumps(matrix.T.tolist())), "array<array<double>>")
    return transform(
        columns, lambda col: _array_sum(zip_with("vector", col, lambda a, b: a * b))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
