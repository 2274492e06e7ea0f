"""Tests for language identification, using synthetic languages that each have a small alphabet."""

import random

import numpy as np
import pytest

from parkpulse.llm.language_id import (
    LanguageIdModel,
    codewords,
    identify_languages,
    train_language_id_model,
)
from parkpulse.llm.queries import document_languages, read_table
from tests.llm.corpus import make_df, make_texts_df

ALPHABETS = {
    "aa": "abcde",
    "bb": "fghij",
    "cc": "αβγδε",
    "dd": "abcxyz",
    "ee": "日本語字",
}
ALPHABETS |= {"ff": "klmno", "gg": "pqrst", "hh": "klmst"}


def random_language_text(language, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_language_text(language, seed), language)
        for language in ALPHABETS
        for seed in range(90)
    ]
    rows += [
        (None, "aa"),
        ("12 34", "zz"),
        ("unlabelled", None),
        *[(random_language_text("aa", 0), "aa")] * 500,
    ]
    return train_language_id_model(make_labelled_df(spark, rows), rows_per_language=70)


@pytest.mark.parametrize(
    "classes, distance", [(2, 1), (4, 4), (6, 16), (7, 10), (40, 12)]
)
def test_codewords_meet_minimum_hamming_distance(classes, distance):
    codebook = codewords(classes)
    assert (
        min((a != b).sum() for i, a in enumerate(codebook) for b in codebook[:i])
        >= distance
    )


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook = codewords(4)
    uniform = LanguageIdModel(
        list("abcd"), codebook, None, np.full(codebook.shape, 1 / 7)
    )
    single_bit_errors = codebook[2] * (1 - 2 * np.eye(7))
    assert uniform.decode(single_bit_errors)[0].tolist() == [2] * 7
    assert [values.tolist() for values in uniform.decode(np.zeros((1, 7)))] == [
        [0],
        [0],
    ]

    flipped_bits = np.flatnonzero(codebook[2] != codebook[3])[:3]
    margins = codebook[2].astype(float)
    weights = np.ones(7)
    margins[flipped_bits], weights[flipped_bits] = codebook[3][flipped_bits], 0.01
    weighted = LanguageIdModel(
        list("abcd"), codebook, None, np.tile(weights / weights.sum(), (4, 1))
    )
    assert (uniform.decode(margins[None])[0], weighted.decode(margins[None])[0]) == (
        3,
        2,
    )


def test_identifies_language_of_unseen_texts(spark, model):
    labels = [language for language in ALPHABETS for _ in range(10)]
    rows = [
        (i, random_language_text(language, 1000 + i, 12).upper())
        for i, language in enumerate(labels)
    ]
    result = (
        identify_languages(make_texts_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == sorted(ALPHABETS)
    assert [row.lang_pred for row in result] == labels
    assert not any(row.ambiguous for row in result)


def test_edge_case_rows(spark, model):
    mixed_text = (
        f"{random_language_text('aa', 1, 2000)} {random_language_text('bb', 2, 60_000)}"
    )
    rows = [(1, None), (2, ""), (3, "12 + 34 🙂"), (4, "ошибка"), (5, mixed_text)]
    rows += [(None, random_language_text("cc", 3))] * 2
    result = (
        identify_languages(make_texts_df(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert result[0] == result[1] and (result[0].lang_pred, result[0]["row"]) == (
        "cc",
        "extra",
    )
    assert {(row.lang_pred, row.score, row.ambiguous) for row in result[2:5]} == {
        ("und", 0, True)
    }
    assert result[5].ambiguous and result[5].lang_pred in ALPHABETS
    assert result[6].lang_pred == "bb"


@pytest.mark.parametrize(
    "rows, language", [([], "und"), ([("some words", "only")], "only")]
)
def test_training_with_zero_or_one_language(spark, rows, language):
    model = train_language_id_model(make_labelled_df(spark, rows))
    (prediction,) = identify_languages(
        make_texts_df(spark, [(1, "more words")]), model
    ).collect()
    assert (prediction.lang_pred, prediction.ambiguous) == (language, not rows)
    assert identify_languages(make_texts_df(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).where("held_out")
    rows = predictions.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert len(rows) > 100 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.97
