import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parkpulse.llm.queries import read_table
from parkpulse.llm.winnowing import (
    format_fingerprints,
    fingerprint_documents,
    jaccard_similarity,
    matched_positions,
    winnow,
)
from tests.llm.corpus import (
    sorted_tuples,
    random_text,
    uses_python_workers,
    make_texts_df,
    words,
)


def reference_winnow(text, gram_size, window_size):
    """Hash each n-gram independently and select the rightmost minimum in each window."""
    token_hashes = [xxh64_intdigest(word.encode(), seed=42) for word in words(text)]
    gram_hashes = []
    for start in range(
        max(len(token_hashes) - gram_size + 1, 1) if token_hashes else 0
    ):
        rotations = enumerate(reversed(token_hashes[start : start + gram_size]))
        gram_hash = reduce(
            xor,
            (
                token_hash << bits | token_hash >> (64 - bits)
                for bits, token_hash in rotations
            ),
        )
        gram_hashes.append((gram_hash + 2**63) % 2**64 - 2**63)
    selected_positions = {
        min(
            reversed(range(len(gram_hashes))[start : start + window_size]),
            key=gram_hashes.__getitem__,
        )
        for start in range(
            max(len(gram_hashes) - window_size + 1, 1) if gram_hashes else 0
        )
    }
    return [
        (position, gram_hashes[position]) for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize("gram, window", [(5, 8), (1, 1), (2, 3)])
def test_fingerprints_match_reference_on_ties_and_edge_cases(spark, gram, window):
    rows = [
        (length, random_text(length, length, vocabulary=2)) for length in range(1, 60)
    ]
    rows += [(None, None), (0, ""), (0, " \n"), (7, "la " * 40), (7, "la " * 40)]
    rows += [(8, "naïve 🙂 text"), (9, random_text(1, 60_000))]
    actual = fingerprint_documents(make_texts_df(spark, rows), gram, window).collect()
    assert sorted_tuples(
        (row.doc_id, list(map(tuple, row.fingerprints))) for row in actual
    ) == sorted_tuples(
        (doc_id, reference_winnow(text, gram, window)) for doc_id, text in rows
    )


def test_shared_twelve_word_span_always_matches_at_correct_position(spark):
    rng, rows = random.Random(5), []
    for case in range(200):
        offset, shared_span = rng.randrange(40), random_text(-case - 1, 12)
        left = f"{random_text(case + 1000, offset)} {shared_span} {random_text(case + 2000, rng.randrange(40))}"
        rows.append(
            (
                offset,
                left,
                f"{random_text(case + 3000, rng.randrange(40))} {shared_span}",
            )
        )
    pairs_df = spark.createDataFrame(rows, "before int, one string, other string")
    actual = pairs_df.select(
        "before", matched_positions(winnow("one"), winnow("other"))
    ).collect()
    assert all(
        positions and all(0 <= pos - offset <= 7 for pos in positions)
        for offset, positions in actual
    )


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    text = random_text(1, 400)
    cjk_text = "".join(chr(0x4E00 + int(word[1:])) for word in text.split())
    rows = [
        (text, text),
        (None, ""),
        (text, random_text(2, 400)),
        (cjk_text, cjk_text[:200]),
    ]
    left, right = winnow("one"), winnow("other")
    result_df = spark.createDataFrame(rows, "one string, other string").select(
        jaccard_similarity(left, right),
        format_fingerprints(left) == format_fingerprints(right),
        F.length(format_fingerprints(left)),
    )
    identical, empty, disjoint, half_overlap = result_df.collect()
    assert (identical[:2], empty[:], disjoint[:2]) == (
        (1, True),
        (1, True, 0),
        (0, False),
    )
    assert 0.35 < half_overlap[0] < 0.65


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_texts_df(spark, [])).collect() == []


def test_does_not_use_python_workers(spark, sample_dir):
    assert not uses_python_workers(
        fingerprint_documents(read_table(spark, sample_dir, "documents"))
    )
