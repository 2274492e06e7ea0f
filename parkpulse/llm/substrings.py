"""Exact substring deduplication: remove long repeated word sequences using suffix automata.

The corpus is matched against itself, after pruning text that cannot repeat. A word window's anchor
is its minimum n-gram hash (its minimizer), so equal windows have equal anchors. Consecutive windows
with the same anchor form a passage. The reference set consists of the distinct passages whose
anchor occurs more than once.

The reference set is sharded, with one automaton per shard. The shards of the most frequent
passages, which are bounded in size, are broadcast and matched against every document. Doing this
for all shards would be quadratic in corpus size, so every other shard stays in the task that builds
it and is matched only against passages with its anchors. Hashes only select the candidates to
compare; the automata decide what to remove by matching the actual words.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    inline_outer,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from parkpulse.llm.batches import (
    rows_to_batches,
    hash_ngrams,
    hash_words,
    positions_within_runs,
    iter_rows,
    iter_text_slices,
    values_of,
)
from parkpulse.llm.columns import (
    bind,
    call_udf_once,
    unpack_row_with,
    pack_row,
    split_words,
)
from parkpulse.llm.suffix_automaton import (
    Automaton,
    Span,
    build_automaton,
    may_match,
    find_repeated_spans,
)
from parkpulse.llm.workspace import Store, persist_table, workspace
from parkpulse.operators.joins import skew_aware_join

ANCHOR_WORDS = 10
# Task-local shards perform best when their automaton fits in the CPU cache.
SHARD_WORDS = 2000
BROADCAST_SHARD_WORDS = 100_000
MAX_BROADCAST_PASSAGES = 3000
MAX_BROADCAST_PASSAGE_BYTES = 4096
HOT_ANCHOR_THRESHOLD = 500

SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
MATCH_SCHEMA = pa.schema(
    [("passage", pa.binary()), ("copies", pa.int64()), ("spans", SPANS_TYPE)]
)
EDIT_SCHEMA = pa.schema(
    [
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed", SPANS_TYPE),
    ]
)
DOCUMENT_KEYS = ["id", "text_hash"]
WORD_WITH_WHITESPACE_RE = re.compile(rb"\S+\s*")


def remove_repeated_spans(
    docs_df: DataFrame,
    min_words: int = 35,
    shard_words: int = SHARD_WORDS,
    broadcast_passages: int = MAX_BROADCAST_PASSAGES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every repeated sequence of ``min_words`` words from ``docs_df`` (``doc_id, text``).

    All occurrences are removed, including repeats within a document, and all are detected on the
    original input. Every row is returned with its remaining ``text`` (whitespace preserved),
    ``n_words``, ``n_removed`` and the ``removed`` spans as zero-based, end-exclusive word offsets.
    The other parameters only tune how the work is distributed and don't affect the result.

    Null text stays null and has zero words. Texts shorter than ``min_words`` are unchanged, and
    long texts are searched in full. Duplicate rows count as repeats of each other. ``doc_id`` may
    be null or non-unique. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be 1 or more")
    spark = docs_df.sparkSession
    key_cols = [xxhash64("doc_id").alias("id"), xxhash64("text").alias("text_hash")]

    with workspace(spark) as store:
        passages_df = store(
            _find_candidate_passages(
                docs_df.select(*key_cols, "text"), min_words, crowded_anchor, store
            )
        )
        reference_df = store(passages_df.groupBy("route", "passage", "words").count())
        frequent_df = store(
            reference_df.where(col("count") > 1)
            .where(octet_length("words") <= MAX_BROADCAST_PASSAGE_BYTES)
            .orderBy(desc("count"), "passage")
            .limit(broadcast_passages)
        )
        shards = _shards(sorted(frequent_df.collect()), BROADCAST_SHARD_WORDS)
        automata = spark.sparkContext.broadcast([automaton for automaton, _ in shards])
        remaining_df = reference_df.join(
            broadcast(frequent_df.select("passage")), "passage", "left_anti"
        )
        matches_df = store(_find_matches(remaining_df, min_words, shard_words))
        spans_df = persist_table(_collect_spans_by_document(passages_df, matches_df))

    @arrow_udf(from_arrow_schema(EDIT_SCHEMA))
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, matched_spans in batches:
            for row_slice in iter_text_slices(texts):
                pairs = zip(
                    values_of(texts[row_slice]), values_of(matched_spans[row_slice])
                )
                edits = [
                    _remove_spans_from_text(text, spans, automata.value, min_words)
                    for text, spans in pairs
                ]
                yield pa.array(edits, pa.struct(EDIT_SCHEMA))

    edited_df = (
        docs_df.select(pack_row(), *key_cols)
        .join(spans_df, DOCUMENT_KEYS, "left")
        .select("row", call_udf_once(remove_spans, "row.text", "spans").alias("edit"))
    )
    return unpack_row_with(
        edited_df, {name: col("edit")[name] for name in EDIT_SCHEMA.names}
    )


def _find_candidate_passages(
    texts_df: DataFrame, min_words: int, crowded_anchor: int, store: Store
) -> DataFrame:
    """Return every occurrence of a passage with a repeated anchor, with its shard key ``route``.

    A boilerplate phrase can be a hot anchor for any number of distinct passages. Those are split
    into single windows and routed by content hash, so that no shard is too large for one task.
    """
    anchors_df = store(
        texts_df.mapInArrow(
            lambda batches: (
                _extract_anchors(batch[row_slice], min_words)
                for batch in batches
                for row_slice in iter_text_slices(batch["text"])
            ),
            "id long, text_hash long, anchor long, variant int, start int, windows int, seen int",
        )
    )
    repeated_anchors_df = (
        anchors_df.groupBy("anchor", "variant")
        .agg(F.sum("seen").alias("seen"))
        .groupBy("anchor")
        .agg(
            F.sum("seen").alias("seen"), (count("*") > crowded_anchor).alias("crowded")
        )
        .where(col("seen") > 1)
    )
    is_hot = col("crowded")
    start = col("start")
    num_windows = col("windows")
    location = struct(
        when(~is_hot, col("anchor")).alias("anchor"),
        "start",
        (when(is_hot, 1).otherwise(num_windows) + min_words - 1).alias("length"),
    )
    last_start = when(is_hot, start + num_windows - 1).otherwise(start)
    locations_df = store(
        skew_aware_join(
            anchors_df.drop("variant", "seen"),
            store(repeated_anchors_df),
            ["anchor"],
            counted_in="seen",
        )
        .withColumn("start", explode(sequence(start, last_start)))
        .groupBy(*DOCUMENT_KEYS)
        .agg(collect_set(location).alias("places"))
    )

    def extract_passages(words: Column) -> Column:
        return transform(
            "places",
            lambda loc: loc.withField(
                "words",
                array_join(F.slice(words, loc["start"] + 1, loc["length"]), " "),
            ),
        )

    return (
        texts_df.join(locations_df, DOCUMENT_KEYS)
        .select(
            *DOCUMENT_KEYS, inline_outer(bind(split_words("text"), extract_passages))
        )
        .select(
            *DOCUMENT_KEYS,
            "start",
            coalesce("anchor", xxhash64("words")).alias("route"),
            unhex(substring(sha2("words", 256), 1, 32)).alias("passage"),
            "words",
        )
    )


def _extract_anchors(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return each passage's anchor, anchor occurrence count, weak content hash and location."""
    ngram_size = min(ANCHOR_WORDS, (min_words + 1) // 2)
    ngrams_per_window = min_words - ngram_size + 1
    word_hashes, doc_lengths = hash_words(batch["text"])
    ngram_hashes = hash_ngrams(word_hashes, doc_lengths, ngram_size)
    rolling_min, width = ngram_hashes, 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    window_counts = np.maximum(doc_lengths - min_words + 1, 0)
    doc_indices = np.repeat(np.arange(len(batch)), window_counts)
    starts = positions_within_runs(window_counts)
    offsets = (np.cumsum(doc_lengths) - doc_lengths)[doc_indices] + starts
    anchors = rolling_min[offsets]
    run_starts = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
    # Text with a short period keeps one anchor indefinitely, so split long runs. The anchor then
    # recurs within a passage, which may contain duplicate windows even if no other passage has it.
    run_lengths = np.diff(run_starts, append=len(anchors))
    passage_starts = np.flatnonzero(
        positions_within_runs(run_lengths) % ngrams_per_window == 0
    )
    is_new_occurrence = ngram_hashes[offsets + ngrams_per_window - 1] == anchors
    is_new_occurrence[passage_starts] = True
    num_windows = np.diff(passage_starts, append=len(anchors))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ngram_hashes)])
    passage_hashes = (
        prefix_sums[offsets[passage_starts] + num_windows + ngrams_per_window - 1]
        - prefix_sums[offsets[passage_starts]]
    )
    return pa.record_batch(
        {name: batch[name].take(doc_indices[passage_starts]) for name in DOCUMENT_KEYS}
        | {
            "anchor": anchors[passage_starts].view(np.int64),
            "variant": passage_hashes.astype(np.int32),
            "start": starts[passage_starts].astype(np.int32),
            "windows": num_windows.astype(np.int32),
            "seen": np.add.reduceat(is_new_occurrence, passage_starts, dtype=np.int32),
        }
    )


def _shards(
    reference_rows: Iterable[tuple], shard_words: int
) -> Iterator[tuple[Automaton, dict]]:
    """Yield ``(automaton, passages)`` shards from rows sorted by route, never splitting a route."""
    passages, num_words = {}, 0
    for _, rows in groupby(reference_rows, itemgetter(0)):
        for _, passage_id, text, copies in rows:
            words = text.encode().split()
            passages[bytes(passage_id)] = (words, copies)
            num_words += len(words)
        if num_words >= shard_words:
            yield build_automaton(passages.values()), passages
            passages, num_words = {}, 0
    if passages:
        yield build_automaton(passages.values()), passages


def _match_in_shards(
    batches: Iterator[pa.RecordBatch], min_words: int, shard_words: int
) -> Iterator[pa.RecordBatch]:
    matches = (
        (passage_id, copies, spans)
        for automaton, passages in _shards(iter_rows(batches), shard_words)
        for passage_id, (words, copies) in passages.items()
        if (spans := find_repeated_spans(automaton, words, min_words))
    )
    return rows_to_batches(matches, MATCH_SCHEMA)


def _find_matches(
    reference_df: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    return (
        reference_df.select("route", "passage", "words", "count")
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_match_in_shards, min_words=min_words, shard_words=shard_words),
            from_arrow_schema(MATCH_SCHEMA),
        )
    )


def _collect_spans_by_document(
    passages_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    span = struct(
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    return (
        skew_aware_join(
            passages_df.drop("words"), matches_df, ["passage"], counted_in="copies"
        )
        .select(*DOCUMENT_KEYS, col("start").alias("offset"), inline("spans"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(collect_set(span).alias("spans"))
    )


def _remove_spans_from_text(
    text: str | None,
    matched_spans: list[dict] | None,
    automata: list[Automaton],
    min_words: int,
) -> tuple[str | None, int, int, list[Span]]:
    """Remove ``matched_spans`` and any spans matched by the broadcast automata from a text."""
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    spans = [(span["start"], span["end"]) for span in matched_spans or ()]
    for automaton in automata:
        if may_match(automaton, words, min_words):
            spans += find_repeated_spans(automaton, words, min_words)
    if not spans:
        return text, len(words), 0, []

    merged_spans = []
    for start, end in sorted(spans):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(merged_spans[-1][1], end))
        else:
            merged_spans.append((start, end))
    remaining_words = WORD_WITH_WHITESPACE_RE.findall(text_bytes)
    for start, end in reversed(merged_spans):
        del remaining_words[start:end]
    indent = text_bytes[: text_bytes.index(words[0])] if remaining_words else b""
    return (
        b"".join([indent, *remaining_words]).decode(),
        len(words),
        len(words) - len(remaining_words),
        merged_spans,
    )
