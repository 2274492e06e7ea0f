"""A byte-level BPE vocabulary, read from a rank file."""

import os
import sys
from base64 import b64decode
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import regex
import tiktoken

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BITS = 21
NO_ID = (1 << ID_BITS) - 1
COUNT_BATCH_SIZE = 20_000
SYMBOL = "\N{REPLACEMENT CHARACTER}"


def newest_letters() -> str:
    """Build a character class of ``SYMBOL`` and the letters and digits tiktoken treats as symbols.

    tiktoken's Unicode tables can be older than those of ``regex``. It encodes only what its pattern
    matches, so encoding with a symbols-only pattern isolates these characters.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    symbol_encoding = tiktoken.Encoding(
        "symbols",
        pat_str=r"[^\p{L}\p{N}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    code_points = np.array(
        [
            *map(
                ord,
                bytes(symbol_encoding.encode_ordinary(SYMBOL + alphanumerics)).decode(),
            )
        ]
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) != 1) + 1)
    return "[{}]".format("".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs))


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, which double as token ids, and the pre-tokenization pattern.

    When splitting, characters in the ``read_as_symbols`` class count as neither letters nor digits.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN
    read_as_symbols: str = field(default_factory=newest_letters)

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must rank every single byte")
        if max(self.ranks.values()) >= NO_ID:
            raise ValueError(f"ranks must lie below {NO_ID}")

    @classmethod
    def from_file(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.tiktoken`` rank file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls({b64decode(piece): int(rank) for piece, rank in entries})

    def pieces(self) -> list[bytes | None]:
        """Return each token's bytes, indexed by token id, with ``None`` for unused ids."""
        id_to_piece = {rank: piece for piece, rank in self.ranks.items()}
        return [id_to_piece.get(token_id) for token_id in range(max(id_to_piece) + 1)]

    def merges(self) -> dict[tuple[int, int], int]:
        """Return the rank of each mergeable pair of token ids.

        A piece's bytes merge in the same order in any context as they do in isolation, so only
        one of its possible two-piece splits ever occurs.
        """
        ranks = self.ranks
        splits = (
            (merge_with_heap(piece, ranks, down_to=2), ranks[piece]) for piece in ranks
        )
        return {
            tuple(map(ranks.get, pair)): rank for pair, rank in splits if len(pair) == 2
        }

    def words(self, text: str) -> list[str]:
        """Pre-tokenize a text into words, each of which is encoded independently."""
        masked_text = regex.sub(self.read_as_symbols, SYMBOL, text)
        return [
            text[match.start() : match.end()]
            for match in regex.finditer(self.pattern, masked_text)
        ]

    def token_counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens, for enforcing budgets within a task.

        Very long texts are counted in chunks, so the count can be off by one token per boundary.
        """
        encoding = tiktoken.Encoding(
            "counter",
            pat_str=self.pattern,
            mergeable_ranks=dict(self.ranks),
            special_tokens={},
        )
        return lambda text: sum(
            len(encoding.encode_ordinary(text[start : start + COUNT_BATCH_SIZE]))
            for start in range(0, len(text), COUNT_BATCH_SIZE)
        )


def merge_with_heap(
    word: bytes, ranks: Mapping[bytes, int], down_to: int = 1
) -> list[bytes]:
    """Apply BPE merges to a word until no pair is mergeable or ``down_to`` pieces remain."""
    start_to_end = {start: start + 1 for start in range(len(word))}
    end_to_start = {end: start for start, end in start_to_end.items()}
    merge_heap = []

    def push_candidate(boundary: int) -> None:
        if boundary in end_to_start and boundary in start_to_end:
            start = end_to_start[boundary]
            end = start_to_end[boundary]
            if word[start:end] in ranks:
                heappush(merge_heap, (ranks[word[start:end]], start, boundary, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while merge_heap and len(start_to_end) > down_to:
        _, start, boundary, end = heappop(merge_heap)
        if start_to_end.get(start) == boundary and start_to_end.get(boundary) == end:
            del start_to_end[boundary], end_to_start[boundary]
            start_to_end[start], end_to_start[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [word[start:end] for start, end in start_to_end.items()]
