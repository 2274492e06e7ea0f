"""Near-duplicate detection using weighted Jaccard similarity over bags of word shingles.

Each distinct text gets a BagMinHash signature, split into LSH bands. Texts that share a band are
candidates, and are linked if their exact multiset similarity meets the threshold.

Candidate pairs are never materialized. Each text is assigned a leader, its most central candidate,
and each leader's texts are split into blocks. Two blocks that share a band form a tile, which one
task verifies, returning only a spanning forest of the matches. In a large group, texts that match
their leader are linked to it first (marked ``settled``) and are not compared with each other, so
a large cluster of near duplicates costs no more than other texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parkpulse.llm.bag_minhash import compute_bag_signatures
from parkpulse.llm.batches import (
    hash_ngrams,
    hash_words,
    positions_within_runs,
    find_run_starts,
    splitmix64,
    rows_to_table,
    iter_text_slices,
)
from parkpulse.llm.columns import WORD_PATTERN, unpack_row_with, pack_row
from parkpulse.llm.leaders import select_central_leaders
from parkpulse.llm.workspace import Store, persist_table, workspace
from parkpulse.operators.frames import spread
from parkpulse.operators.graphs import connected_components
from parkpulse.operators.joins import skew_aware_join

BLOCK_BYTES = 2 << 20
LINK_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate for a pair at the threshold is 1 in 300,000.
    ``block_texts`` only controls how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 5
    block_texts: int = 512


def find_near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, kept`` for each row of ``docs`` (``doc_id, text``).

    A class is a connected component of near duplicates. Its id is its smallest ``doc_id``, and the
    row with that id is kept. Null ids sort last, and ties are broken by text digest. Words are not
    normalized and texts are not truncated. A text shorter than a shingle counts as one shingle.
    A null or blank text matches nothing and is kept as a singleton class. Duplicate rows all count
    toward the class size and get identical results. Empty input returns no rows.
    """
    doc_digests = docs.select("doc_id", _digest("text"))
    classes = _compute_classes(docs, config)
    return skew_aware_join(
        doc_digests, classes, ["digest"], "left", counted_in="copies"
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        _is_kept().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_classes` keeps, with all their columns.

    Exactly one row per class is returned, even if that row has exact duplicates.
    """
    packed_docs = docs.select(pack_row(), "doc_id", _digest("text"))
    representatives = (
        _compute_classes(docs, config)
        .where("is_first_text")
        .select("digest", "class_id")
    )
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    join_keys = ["digest", "id"]
    deduplicated = (
        packed_docs.withColumn("id", xxhash64("doc_id"))
        .join(
            representatives.withColumn("id", xxhash64("class_id")),
            join_keys,
            "left_semi",
        )
        .dropDuplicates(join_keys)
    )
    return unpack_row_with(deduplicated, {}).union(docs.where(~_has_words("text")))


def _has_words(text_col: str) -> Column:
    return coalesce(col(text_col).rlike(WORD_PATTERN), lit(False))


def _digest(text_col: str) -> Column:
    return unhex(substring(sha2(text_col, 256), 1, 32)).alias("digest")


def _is_kept() -> Column:
    is_representative = col("is_first_text") & col("doc_id").eqNullSafe(col("class_id"))
    return col("class_size").isNull() | is_representative


def _compute_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the class and ``is_first_text`` flag of each non-blank text, keyed by ``digest``."""

    @arrow_udf("array<long>")
    def compute_bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _compute_band_keys(texts[rows], config)
                for rows in iter_text_slices(texts, 1 << 19, 1024)
            )

    nonblank_docs = docs.where(_has_words("text")).select(
        "doc_id", _digest("text"), "text"
    )
    with workspace(docs.sparkSession) as store:
        texts = store(
            nonblank_docs.select(
                "doc_id", "digest", compute_bands("text").alias("bands")
            )
            .groupBy("digest", "bands")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        labels = store(
            connected_components(
                _find_verified_links(texts, nonblank_docs, config, store)
            )
        )
        labelled = store(
            texts.drop("bands")
            .join(labels, "node", "left")
            .withColumn("label", coalesce("label", "node"))
        )
        representative = F.min(
            struct(isnull("doc_id").alias("last"), "doc_id", "digest")
        ).alias("first")
        classes = store(
            labelled.groupBy("label").agg(
                representative, F.sum("copies").alias("class_size")
            )
        )
        return persist_table(
            skew_aware_join(
                labelled, classes, ["label"], counted_in="class_size"
            ).select(
                "digest",
                "copies",
                col("first.doc_id").alias("class_id"),
                "class_size",
                (col("first.digest") == col("digest")).alias("is_first_text"),
            )
        )


def _find_verified_links(
    texts: DataFrame, nonblank_docs: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return enough verified links to connect every candidate pair that meets the threshold."""
    node_bands = texts.select("node", explode("bands").alias("band"))
    shared_bands = store(node_bands.groupBy("band").count().where(col("count") > 1))
    members = store(
        skew_aware_join(node_bands, shared_bands, ["band"], counted_in="count")
    )
    node_metadata = texts.select(
        "node", "digest", "bands", xxhash64("doc_id").alias("id")
    )
    leaders = store(
        select_central_leaders(members, "band", store).join(node_metadata, "node")
    )
    candidates = store(
        nonblank_docs.select("digest", xxhash64("doc_id").alias("id"), "text")
        .join(leaders, ["digest", "id"])
        .dropDuplicates(["digest", "id"])
        .select("node", "leader", "bands", "text", octet_length("text").alias("bytes"))
    )
    blocks = store(_assign_blocks(candidates, config, store))
    links = (
        spread(
            store(_assign_tiles(members, blocks, store)).join(candidates, "node"),
            "tile",
        )
        .select("tile", "side", "node", "bands", "text")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _verify_tile(tile, config), from_arrow_schema(LINK_SCHEMA)
        )
    )
    return links.union(blocks.where("block.settled").select("node", "block.leader"))


def _assign_blocks(
    candidates: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Assign each node a ``block``: a struct of its leader, ``settled`` flag and block number."""

    @arrow_udf("boolean")
    def are_similar(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        pairs = (
            pair
            for rows in iter_text_slices(texts)
            for pair in zip(
                _build_shingle_bags(texts[rows], config),
                _build_shingle_bags(other_texts[rows], config),
            )
        )
        overlap_and_sizes = (
            (len(np.intersect1d(a, b, True)), len(a), len(b)) for a, b in pairs
        )
        return pa.array(
            [_meets_jaccard_threshold(*counts, config) for counts in overlap_and_sizes],
            pa.bool_(),
        )

    num_blocks = ceil(
        greatest(count("*") / config.block_texts, F.sum("bytes") / BLOCK_BYTES)
    )
    size_aggs = num_blocks.alias("blocks"), count("*").alias("texts")
    large_groups = store(
        candidates.groupBy("leader").agg(*size_aggs).where(col("blocks") > 1)
    )
    leader_lookup = candidates.selectExpr("node AS leader", "text AS other")
    leader_texts = store(leader_lookup.join(large_groups, "leader"))
    leader_matches = skew_aware_join(
        candidates, leader_texts, ["leader"], counted_in="texts"
    ).select("node", are_similar("text", "other").alias("settled"))
    nodes = store(
        candidates.select("node", "leader", "bytes")
        .join(leader_matches, "node", "left")
        .fillna(False)
    )
    group_sizes = store(nodes.groupBy("leader", "settled").agg(*size_aggs))
    block_number = pmod(xxhash64("node"), col("blocks")).alias("number")
    return skew_aware_join(
        nodes, group_sizes, ["leader", "settled"], counted_in="texts"
    ).select("node", struct("leader", "settled", block_number).alias("block"))


def _assign_tiles(members: DataFrame, blocks: DataFrame, store: Store) -> DataFrame:
    """Assign each node to the tiles where it has a candidate, with its ``side`` (0 means both)."""
    block_members = store(
        members.join(blocks, "node").select("node", "band", "block", "block.*")
    )
    block, other = col("block"), col("other")
    # Aggregate per band and group, so a settled text is never joined to its group's many blocks.
    group_keys = ["band", "leader", "settled"]
    band_blocks = flatten(collect_list("blocks").over(Window.partitionBy("band")))
    settled = col("settled")
    leader = col("leader")
    blocks_to_compare = F.filter(
        "blocks", lambda b: ~(settled & b.settled & (leader == b.leader))
    )
    candidate_blocks = store(
        block_members.groupBy(*group_keys)
        .agg(collect_set(block).alias("blocks"), count("*").alias("texts"))
        .withColumn("blocks", band_blocks)
        .select(*group_keys, "texts", blocks_to_compare.alias("others"))
    )
    return (
        skew_aware_join(block_members, candidate_blocks, group_keys, counted_in="texts")
        .groupBy("node", "block")
        .agg(array_distinct(flatten(collect_set("others"))).alias("others"))
        .select("node", "block", explode("others").alias("other"))
        .select(
            "node",
            array(least(block, other), greatest(block, other)).alias("tile"),
            when(block < other, -1).when(block > other, 1).otherwise(0).alias("side"),
        )
    )


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the similar pairs that share a band and are on opposite sides."""
    nodes = tile["node"].to_pylist()
    sides = tile["side"].to_numpy()
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    bags = _build_shingle_bags(tile["text"].combine_chunks(), config)
    unique_shingles, shingle_ids = np.unique(np.concatenate(bags), return_inverse=True)
    bags = np.split(
        shingle_ids, np.cumsum([len(bag) for bag in bags[:-1]], dtype=np.int64)
    )
    in_current_bag = np.zeros(len(unique_shingles), bool)
    components = np.arange(len(tile))
    for i, bag in enumerate(bags):
        is_candidate = (sides[:i] == -sides[i]) & (bands[:i] == bands[i]).any(axis=1)
        in_current_bag[bag] = True
        for j in np.flatnonzero(is_candidate).tolist():
            if components[j] == i:
                continue
            overlap = np.count_nonzero(in_current_bag[bags[j]])
            if _meets_jaccard_threshold(overlap, len(bag), len(bags[j]), config):
                components[components == components[j]] = i
        in_current_bag[bag] = False
    # Link each node directly to its component's smallest node to save passes over the full graph.
    roots = np.full(len(tile), np.iinfo(np.int64).max)
    np.minimum.at(roots, components, nodes)
    return rows_to_table(
        ((a, b) for a, b in zip(roots[components].tolist(), nodes) if a != b),
        LINK_SCHEMA,
    )


def _meets_jaccard_threshold(
    overlap: int, size: int, other_size: int, config: SimilarityConfig
) -> bool:
    return overlap / (size + other_size - overlap) >= config.threshold


def _count_shingles(
    texts: pa.Array, config: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and count of each text's distinct shingles, ordered by text."""
    hashes, lengths = hash_words(texts)
    sizes = np.maximum(lengths - config.shingle_words + 1, np.minimum(lengths, 1))
    starts = np.repeat(np.cumsum(lengths) - lengths, sizes) + positions_within_runs(
        sizes
    )
    shingles = hash_ngrams(hashes, lengths, config.shingle_words)[starts]
    for text_shingles in np.split(shingles, np.cumsum(sizes)[:-1]):
        text_shingles.sort()
    text_idx = np.repeat(np.arange(len(texts)), sizes)
    run_starts = find_run_starts(shingles + text_idx.view(np.uint64))
    return (
        text_idx[run_starts],
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
    )


def _build_shingle_bags(texts: pa.Array, config: SimilarityConfig) -> list[np.ndarray]:
    """Encode each text's shingle multiset as a set by giving every occurrence a distinct hash."""
    text_idx, shingles, counts = _count_shingles(texts, config)
    occurrences = np.repeat(shingles, counts) + positions_within_runs(counts).view(
        np.uint64
    )
    sizes = np.bincount(text_idx, counts, len(texts)).astype(np.int64)
    return np.split(occurrences, np.cumsum(sizes)[:-1])


def _compute_band_keys(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    num_slots = config.bands * config.slots_per_band
    signatures = compute_bag_signatures(
        *_count_shingles(texts, config), len(texts), num_slots
    )
    keys = (
        splitmix64(signatures)
        .reshape(-1, config.slots_per_band)
        .sum(axis=1)
        .view(np.int64)
    )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * config.bands, keys
    )
