"""Helpers for code that runs inside tasks, on Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 << 20


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, bytes_per_row: int = 256
) -> Iterator[slice]:
    """Runs of whole texts that fill about ``max_bytes``, to bound the memory of what follows."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + bytes_per_row
    )
    starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rows with a ``text`` in blocks of about ``block_bytes``, whatever the size of the batches."""
    waiting, size = [], 0
    for batch in batches:
        for rows in iter_text_slices(batch["text"], max(block_bytes // 8, 1)):
            waiting.append(batch[rows])
            size += waiting[-1].nbytes
            if size >= block_bytes:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def values_of(column: pa.Array | pa.ChunkedArray) -> list:
    """A column as Python values. Texts go by way of numpy, which is several times faster."""
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch], step: int = 256) -> Iterator[tuple]:
    """The rows of the batches, converted ``step`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), step):
            yield from zip(*map(values_of, batch.slice(start, step).columns))


def rows_to_batches(
    rows: Iterable[Sequence], schema: pa.Schema, step: int = 256
) -> Iterator[pa.RecordBatch]:
    """The rows in batches of ``step``."""
    rows = iter(rows)
    while some := list(islice(rows, step)):
        yield pa.record_batch([list(column) for column in zip(*some)], schema=schema)


def rows_to_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """The rows as one table."""
    return pa.Table.from_batches(rows_to_batches(rows, schema), schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on within each of consecutive runs of these lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 step: a one-to-one map of unsigned 64-bit values that looks random."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of the texts, in order, and the number of words in each text."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    pieces = split.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    coded = pieces.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(map(xxh3_64_intdigest, values_of(coded.dictionary)), np.uint64)
    owners = pc.list_parent_indices(split).to_numpy()
    return (
        hashes[coded.indices.to_numpy()[is_word]],
        np.bincount(owners[is_word], minlength=len(texts)),
    )


def hash_ngrams(hashes: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """For each hashed word, a hash of the ``size`` words from it on, or of the rest of its text."""
    words_left = np.repeat(lengths, lengths) - positions_within_runs(lengths)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    grams = np.zeros(len(hashes), np.uint64)
    for ahead in range(size):
        grams *= np.uint64(0xD6E8FEB86659FD93)
        grams += padded[ahead : ahead + len(hashes)] * (words_left > ahead)
    return splitmix64(grams)
