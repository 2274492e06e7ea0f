import random
import struct
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from parkpulse.llm.bpe import decode, encode
from parkpulse.llm.queries import read_table, token_report
from parkpulse.llm.vocabulary import SPLIT_PATTERN, Vocabulary
from parkpulse.llm.word_blocks import split_into_segments
from tests.llm.corpus import sorted_tuples, random_text, make_texts_df


def tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.mark.parametrize(
    "name, common",
    [("byte_bpe_50k.tiktoken", 10**6), ("byte_bpe_multi_50k.tiktoken", 1000)],
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, name, common):
    rng = random.Random(8)
    vocabulary = Vocabulary.from_file(name)
    fragments = [
        *"aaeeht  \n\t'.=0é語🙂\x00\x1c\x85\xa0\N{EM SPACE}\N{COMBINING TILDE}"
    ]
    fragments += ["'ll", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(300)]
    texts += [
        char * length for char in "a =\n0" for length in (2, 3, 7, 255, 257, 5000)
    ]
    texts += ["ends in a blank line\n\n", "then a letter"] * 3
    long_word = "".join(rng.choices("etaoin", k=30_000))
    texts += [None, "<|endoftext|>", random_text(1, 100_000), long_word]
    rows = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    result = encode(make_texts_df(spark, rows), vocabulary, 20_000, common)
    result = result.withColumn("bytes", decode("ids", vocabulary)).collect()
    reference_encode = tiktoken_encoder(vocabulary)
    assert sorted_tuples(
        (row.doc_id, row.ids, bytes(row.bytes)) for row in result
    ) == sorted_tuples(
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_newer_unicode_letters_are_split_like_tiktoken(spark, vocabulary):
    """An apostrophe is part of a contraction only after a letter or digit."""
    all_chars = (chr(cp) for cp in range(0x40000) if not 0xD800 <= cp < 0xE000)
    newer_chars = regex.findall(vocabulary.read_as_symbols, "".join(all_chars))
    chars = [*newer_chars[:300], *newer_chars[300::50], *map(chr, range(0x500, 0x900))]
    rows = [(i, f"a{char}'s 1{char}'ll {char}.") for i, char in enumerate(chars)]
    reference_encode = tiktoken_encoder(vocabulary)
    result = encode(make_texts_df(spark, rows), vocabulary).collect()
    assert dict(result) == {doc_id: reference_encode(text) for doc_id, text in rows}


@given(
    st.lists(
        st.none() | st.text(" \n\t'slé.1\x85\N{EM SPACE}\N{EM DASH}語"), min_size=1
    )
)
@settings(max_examples=1000, deadline=None)
def test_segmentation_preserves_pretokenization(texts):
    segments, offsets = split_into_segments(pa.array(texts, pa.string()), SPLIT_PATTERN)
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        parts = segments[start:stop].to_pylist()
        result = [word for part in parts for word in regex.findall(SPLIT_PATTERN, part)]
        assert result == regex.findall(SPLIT_PATTERN, text or "")


def test_decode_preserves_partial_characters_and_replaces_unknown_ids(
    spark, vocabulary
):
    rows = [([vocabulary.ranks[b"\xf0"]],), ([-1, 10**6, None],), (None,)]
    encoded = spark.createDataFrame(rows, "ids array<int>")
    result = encoded.select(decode("ids", vocabulary)).collect()
    assert [row[0] for row in result] == [b"\xf0", "�".encode() * 3, None]


def test_empty_input_returns_no_rows_and_plan_has_no_shuffle(spark, vocabulary):
    result = encode(make_texts_df(spark, []), vocabulary)
    assert result.collect() == []
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError):
        Vocabulary({b"a": 0})


def test_token_report_contains_id_and_text_digests(spark, small_corpus_dir, vocabulary):
    expected = []
    encoder = tiktoken_encoder(vocabulary)
    count_tokens = vocabulary.token_counter()
    for doc in read_table(spark, small_corpus_dir, "documents").collect():
        ids = encoder(doc.text)
        digests = (
            sha256(data)
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        )
        expected.append(
            (doc.doc_id, len(ids), *(digest.hexdigest() for digest in digests))
        )
        assert count_tokens(doc.text) == pytest.approx(len(ids), rel=0.001)
    assert sorted_tuples(
        token_report(spark, small_corpus_dir).collect()
    ) == sorted_tuples(expected)
