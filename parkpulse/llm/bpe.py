"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Merges run as a Spark ``aggregate`` over each distinct word's bytes, using a literal rank map, while
Arrow handles deduplication. A bounded number of the corpus's most frequent segments are encoded
first and broadcast as a cache. Texts are then processed in blocks of a few megabytes, and only each
block's distinct uncached words are encoded. Neither documents nor token ids are shuffled.
"""

import json
from base64 import b64encode
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    element_at,
    flatten,
    from_json,
    get,
    inline_outer,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from parkpulse.llm.batches import rebatch_by_bytes
from parkpulse.llm.columns import bind
from parkpulse.llm.vocabulary import NO_ID, Vocabulary
from parkpulse.llm.word_blocks import (
    POSITION_MASK,
    RANK_SHIFT,
    split_into_segments,
    split_block,
)
from parkpulse.llm.workspace import Store, workspace

BLOCK_BYTES = 2 << 20
BLOCKS_PER_COUNT_GROUP = 4
MAX_COMMON_SEGMENTS = 600_000
MAX_COMMON_SEGMENT_LENGTH = 32
RANK_BUCKET_SHIFT = 7

ENCODED_SCHEMA = pa.schema([("doc_id", pa.string()), ("ids", pa.list_(pa.int32()))])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    max_segments: int = MAX_COMMON_SEGMENTS,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``), returning each ``doc_id`` with its token ``ids``.

    No special tokens are added, and rank ties go to the leftmost pair. Null or empty texts produce
    no ids, and texts are never truncated. There is exactly one output row per input row, including
    duplicates and null ``doc_id`` values. ``block_bytes`` and ``max_segments`` (the segment cache
    size) affect only performance.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    encoded_docs = inline_outer(_encode_documents(vocabulary))

    def encode_with_cache(df: DataFrame, cache: pa.Table) -> DataFrame:
        broadcast_cache = spark.sparkContext.broadcast(cache)
        return _split_blocks(df, vocabulary, broadcast_cache, block_bytes).select(
            encoded_docs
        )

    with workspace(spark) as store:
        segments = _find_common_segments(
            texts, vocabulary.pattern, block_bytes, max_segments, store
        )
        segment_docs = segments.select(col("text").alias("doc_id"), "text")
        cache = (
            encode_with_cache(segment_docs, ENCODED_SCHEMA.empty_table())
            .toArrow()
            .cast(ENCODED_SCHEMA)
        )
    return encode_with_cache(texts, cache)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ``ids`` to bytes. Unknown or null ids become U+FFFD; a null array returns null."""
    return concat_pieces(ids, vocabulary.pieces())


def concat_pieces(ids: Column | str, pieces: Sequence[bytes | None]) -> Column:
    """Concatenate ``pieces[id]`` for each id in ``ids`` into a single binary value.

    Spark only has linear-time concatenation for strings. Casting to and from them preserves bytes.
    """
    base64_pieces = [
        None if piece is None else b64encode(piece).decode() for piece in pieces
    ]
    lookup = from_json(_json_literal(base64_pieces), "array<binary>").cast(
        "array<string>"
    )
    token_pieces = transform(ids, lambda token_id: get(lookup, token_id))
    return array_join(token_pieces, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def _find_common_segments(
    texts: DataFrame, pattern: str, block_bytes: int, max_segments: int, store: Store
) -> DataFrame:
    """Return up to ``max_segments`` short segments (``text``) found in the most block groups."""

    def deduplicate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, block_bytes * BLOCKS_PER_COUNT_GROUP):
            yield pa.record_batch(
                {"text": split_into_segments(block["text"], pattern)[0].unique()}
            )

    segment_counts = store(
        texts.select("text")
        .mapInArrow(deduplicate_segments, "text string")
        .where(octet_length("text") <= MAX_COMMON_SEGMENT_LENGTH)
        .groupBy("text")
        .agg(count("*").alias("blocks"))
        .where(col("blocks") > 1)
    )
    cumulative_count = F.sum("count").over(Window.orderBy(desc("blocks")))
    histogram = (
        segment_counts.groupBy("blocks")
        .count()
        .withColumn("as_common", cumulative_count)
    )
    min_blocks = (
        histogram.where(col("as_common") <= max_segments)
        .agg(F.min("blocks"))
        .first()[0]
    )
    return segment_counts.where(col("blocks") >= lit(min_blocks)).sortWithinPartitions(
        "text"
    )


def _split_blocks(
    texts: DataFrame,
    vocabulary: Vocabulary,
    broadcast_cache: Broadcast,
    block_bytes: int,
) -> DataFrame:
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        lambda batches: (
            split_block(block, vocabulary, broadcast_cache.value)
            for block in rebatch_by_bytes(batches, block_bytes)
        ),
        f"words array<array<long>>, docs array<struct<doc_id: {id_type}, runs: array<array<int>>>>",
    )


def _encode_documents(vocabulary: Vocabulary) -> Column:
    """Encode a block's distinct words, then resolve each document's runs to token ids."""
    n_buckets = 1 << len(vocabulary.pieces()).bit_length()

    def encode_words(rank_map: Column) -> Column:
        return transform("words", lambda word: _encode_word(word, rank_map, n_buckets))

    def assemble_documents(word_ids: Column) -> Column:
        def resolve_run(run: Column) -> Column:
            return when(run[0] < 0, word_ids[bitwise_not(run[0])]).otherwise(run)

        def assemble_document(doc: Column) -> Column:
            ids = flatten(transform(doc["runs"], resolve_run))
            return struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

        return transform("docs", assemble_document)

    return bind(
        bind(_build_rank_map(vocabulary, n_buckets), encode_words), assemble_documents
    )


def _json_literal(value: object) -> Column:
    return lit(json.dumps(value, separators=(",", ":")))


def _build_rank_map(vocabulary: Vocabulary, n_buckets: int) -> Column:
    """Build a hash table of merge ranks as an array of ``n_buckets`` small maps.

    Spark map lookups are linear scans. A pair is uniquely identified by its bucket and left id.
    The table is a JSON literal parsed per block, as nested literals would bloat plans and tasks.
    """
    buckets = [None] * n_buckets
    for (left, right), rank in vocabulary.merges().items():
        bucket = (left << RANK_BUCKET_SHIFT ^ left ^ right) & (n_buckets - 1)
        buckets[bucket] = (buckets[bucket] or {}) | {left: rank}
    parsed = bind(
        _json_literal(buckets), lambda text: from_json(text, "array<map<string, long>>")
    )
    return parsed.cast("array<map<long, long>>")


def _encode_word(word: Column, rank_map: Column, n_buckets: int) -> Column:
    """Encode a word's bit-packed pieces by repeatedly merging the lowest-ranked pair."""

    def mask_bits(value: Column, mask: int) -> Column:
        return value.bitwiseAND(lit(mask).cast("long"))

    def get_rank(left: Column, right: Column) -> Column:
        pair_hash = (
            shiftleft(left, RANK_BUCKET_SHIFT).bitwiseXOR(left).bitwiseXOR(right)
        )
        rank = get(rank_map, mask_bits(pair_hash, n_buckets - 1))[left]
        return shiftleft(coalesce(rank, lit(NO_ID)), RANK_SHIFT)

    def merge_pair(pieces: Column, best: Column, n_following: Column) -> Column:
        new_id = shiftright(best, RANK_SHIFT)
        before = element_at(pieces, -2 - n_following)
        after = element_at(pieces, 1 - n_following)
        updated = array(
            mask_bits(before, POSITION_MASK | NO_ID).bitwiseOR(
                get_rank(mask_bits(before, NO_ID), new_id)
            ),
            mask_bits(best, POSITION_MASK)
            .bitwiseOR(new_id)
            .bitwiseOR(get_rank(new_id, mask_bits(after, NO_ID))),
        )
        head = F.slice(pieces, 1, size(pieces) - n_following - 2)
        return flatten(array(head, updated, F.slice(pieces, 1 - n_following, NO_ID)))

    def merge_step(pieces: Column, _: Column) -> Column:
        def try_merge(best: Column) -> Column:
            following = F.filter(
                pieces,
                lambda piece: mask_bits(piece, POSITION_MASK)
                > mask_bits(best, POSITION_MASK),
            )
            merged = bind(
                size(following),
                lambda n_following: merge_pair(pieces, best, n_following),
            )
            return when(best < NO_ID << RANK_SHIFT, merged).otherwise(pieces)

        return bind(array_min(pieces), try_merge)

    def extract_ids(pieces: Column) -> Column:
        unpadded = F.slice(pieces, 2, size(pieces) - 2)
        return transform(unpadded, lambda piece: mask_bits(piece, NO_ID).cast("int"))

    return aggregate(F.slice(word, 4, NO_ID), word, merge_step, extract_ids)
