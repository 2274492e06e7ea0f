"""Extract the distinct words from a block of texts and encode them for the BPE fold."""

from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from parkpulse.llm.batches import positions_within_runs, values_of
from parkpulse.llm.vocabulary import (
    ID_BITS,
    NO_ID,
    SPLIT_PATTERN,
    Vocabulary,
    merge_with_heap,
)

# The fold is quadratic in word length, so longer words use a heap-based merge.
MAX_FOLD_WORD_LENGTH = 256

# Each token is packed into one integer. From high to low bits: the rank of its merge with the next
# token, its position in the word, and its ID. The minimum is thus the leftmost best-ranked merge.
POSITION_MASK = NO_ID << ID_BITS
RANK_SHIFT = 2 * ID_BITS

# Lookup table by byte value: true if no UTF-8 whitespace character starts with that byte.
IS_NON_SPACE_START_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))


def split_block(
    block: pa.RecordBatch, vocabulary: Vocabulary, cache: pa.Table
) -> pa.RecordBatch:
    """Return one row with the distinct words of uncached segments and each document's ``runs``.

    A run holds either cached token IDs or the bitwise complement of an index into the word list.
    """
    segments, text_offsets = split_into_segments(block["text"], vocabulary.pattern)
    segments = segments.dictionary_encode()
    matches = pc.index_in(cache["doc_id"], segments.dictionary)
    lookup = np.full(len(segments.dictionary), -1, np.int32)
    lookup[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    words, word_refs = _distinct_words(
        segments.dictionary.filter(lookup < 0), vocabulary
    )
    lookup[lookup < 0] = len(cache) + np.arange(len(word_refs))

    encoded = pa.concat_arrays([*cache["ids"].chunks, word_refs]).take(
        lookup[segments.indices]
    )
    is_word_ref = np.append(encoded.values.to_numpy() < 0, False)
    run_offsets, text_offsets = _split_offsets(
        is_word_ref | np.roll(is_word_ref, 1), encoded.offsets.take(text_offsets)
    )
    runs = pa.ListArray.from_arrays(
        text_offsets, pa.ListArray.from_arrays(run_offsets, encoded.values)
    )
    columns = [
        _initial_tokens(words, vocabulary.ranks),
        pa.StructArray.from_arrays([block["doc_id"], runs], ["doc_id", "runs"]),
    ]
    return pa.record_batch(
        [pa.ListArray.from_arrays([0, len(column)], column) for column in columns],
        ["words", "docs"],
    )


def split_into_segments(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries; return segments and each text's segment offset.

    With the standard pattern, a word starts at any space or line feed not followed by whitespace,
    and at any punctuation mark after a letter.
    """
    data, text_offsets = _bytes_and_offsets(texts.fill_null(""))
    is_boundary = np.zeros(len(data) + 1, bool)
    if pattern == SPLIT_PATTERN:
        is_separator = (data == ord(" ")) | (data == ord("\n"))
        is_boundary[:-2] = is_separator[:-1] & IS_NON_SPACE_START_BYTE[data[1:]]
        is_boundary[1:-1] |= IS_LETTER[data[:-1]] & IS_PUNCTUATION[data[1:]]
        # Don't split at a text's last character: the lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
    offsets, text_offsets = _split_offsets(is_boundary, text_offsets)
    return (
        pa.StringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        ),
        text_offsets,
    )


def _split_offsets(
    is_boundary: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of boundaries and text offsets, and each text offset's index within it."""
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return offsets, np.searchsorted(offsets, text_offsets)


def _distinct_words(
    segments: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, pa.Array]:
    """Return the distinct words and, per segment, the bitwise complements of its word indices."""
    find_words = regex.compile(vocabulary.pattern).findall
    word_to_index = defaultdict(count().__next__)
    word_indices = array("i")
    offsets = array("i", [0])
    new_letter_mask = np.asarray(
        pc.match_substring_regex(segments, vocabulary.read_as_symbols)
    )
    for segment, has_new_letters in zip(values_of(segments), new_letter_mask.tolist()):
        words = (
            vocabulary.words(segment)
            if has_new_letters
            else find_words(segment, concurrent=False)
        )
        if len(segment) > MAX_FOLD_WORD_LENGTH:
            words = _premerge_long_words(words, vocabulary.ranks)
        word_indices.extend(map(word_to_index.__getitem__, words))
        offsets.append(len(word_indices))
    word_refs = pa.ListArray.from_arrays(np.asarray(offsets), ~np.asarray(word_indices))
    return pa.array(list(word_to_index), pa.binary()), word_refs


def _initial_tokens(words: pa.Array, ranks: Mapping[bytes, int]) -> pa.Array:
    """Encode each word as packed tokens between two sentinels that never merge.

    A word in the vocabulary becomes a single token; any other word gets one token per byte.
    """
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
    pair_ranks = np.array(
        [ranks.get(pair.to_bytes(2), NO_ID) for pair in range(1 << 16)]
    )
    whole_word_ids = pa.array(ranks.values()).take(pc.index_in(words, pa.array(ranks)))
    data, offsets = _bytes_and_offsets(
        pc.if_else(whole_word_ids.is_null(), words, b".")
    )
    ids = byte_ids[data]
    merge_ranks = pair_ranks.reshape(256, 256)[data, np.roll(data, -1)]
    ids[offsets[:-1][np.asarray(whole_word_ids.is_valid())]] = (
        whole_word_ids.drop_null()
    )
    merge_ranks[offsets[1:] - 1] = NO_ID
    tokens = (
        merge_ranks << RANK_SHIFT
        | (positions_within_runs(np.diff(offsets)) + 1) << ID_BITS
        | ids
    )
    sentinels = np.tile([0, POSITION_MASK], len(words)) | NO_ID << RANK_SHIFT | NO_ID
    padded_tokens = np.insert(tokens, offsets.repeat(2)[1:-1], sentinels)
    return pa.ListArray.from_arrays(
        offsets + 2 * np.arange(len(offsets)), padded_tokens
    )


def _bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = pa.concat_arrays([values]).cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _premerge_long_words(
    words: list[str], ranks: Mapping[bytes, int]
) -> Iterator[str | bytes]:
    for word in words:
        if len(word) <= MAX_FOLD_WORD_LENGTH or word.encode() in ranks:
            yield word
        else:
            yield from merge_with_heap(word.encode(), ranks)
