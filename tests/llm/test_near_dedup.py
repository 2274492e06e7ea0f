from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from parkpulse.llm.bag_minhash import EMPTY_SLOT, compute_bag_signatures
from parkpulse.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tests.llm.corpus import (
    replace_words,
    sorted_tuples,
    random_text,
    make_texts_df,
    words,
)


def compute_signatures(bags, num_slots):
    entries = [
        (i, element, bag[element]) for i, bag in enumerate(bags) for element in bag
    ]
    bag_indices, elements, weights = np.array(entries).T
    return compute_bag_signatures(
        bag_indices, elements.astype(np.uint64), weights, len(bags), num_slots
    )


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts):
    token_lists = [words(text) for text in texts]
    bags = [
        Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
        for tokens in token_lists
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and weighted_jaccard(bags[i], bags[j]) >= 0.8:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "one, other",
    [
        ({1: 1, 2: 1, 3: 1}, {2: 1, 3: 1, 4: 1}),
        ({1: 5}, {1: 7}),
        ({1: 100, 2: 3, 3: 40}, {1: 37, 2: 90, 4: 11}),
        ({1: 1_000_000, 2: 1}, {1: 700_000}),
        (dict.fromkeys(range(900), 2), dict.fromkeys(range(100, 1000), 3)),
    ],
)
def test_slot_match_rate_approximates_weighted_jaccard(one, other):
    shifted_bags = [
        {element + 10_000 * trial: weight for element, weight in bag.items()}
        for trial in range(60)
        for bag in (one, other)
    ]
    signatures = compute_signatures(shifted_bags, 256)
    match_rate = (signatures[0::2] == signatures[1::2]).mean()
    assert match_rate == pytest.approx(
        weighted_jaccard(Counter(one), Counter(other)), abs=0.015
    )


def test_signature_is_independent_of_other_bags():
    bag = {7: 3, 8: 1}
    batch_signatures = compute_signatures(
        [dict.fromkeys(range(50_000), 1), {}, bag], 64
    )
    assert (batch_signatures[2] == compute_signatures([bag], 64)[0]).all()
    assert (batch_signatures[1] == EMPTY_SLOT).all()


@pytest.mark.parametrize("block_texts", [512, 6])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_texts):
    original = random_text(1, 200)
    passage = random_text(2, 100)
    texts = [replace_words(original, seed % 9, seed) for seed in range(90)]
    texts += [f"{passage} {random_text(seed, seed % 40)}" for seed in range(100, 150)]
    texts += [random_text(seed, 60) for seed in range(200, 230)]
    texts += [random_text(3, 200)]
    for seed in range(20):
        texts.append(replace_words(texts[-1], 3, seed))
    texts += [f"{random_text(4, 20)} " * repeats for repeats in (2, 3, 9, 10)]
    labels = brute_force_clusters(texts)
    docs_df = make_texts_df(spark, enumerate(texts))
    actual = find_near_duplicate_classes(
        docs_df, SimilarityConfig(block_texts=block_texts)
    ).collect()
    assert list(map(tuple, sorted(actual))) == [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert labels[-4:] == [
        len(texts) - 4,
        len(texts) - 3,
        len(texts) - 2,
        len(texts) - 2,
    ]


def test_large_near_duplicate_cluster_skips_tile_verification(
    spark, large_data_plans, monkeypatch
):
    monkeypatch.setattr("parkpulse.llm.near_dedup._verify_tile", None)
    texts = [
        random_text(1, 300),
        *(replace_words(random_text(1, 300), 2, seed) for seed in range(1500)),
    ]
    actual = find_near_duplicate_classes(
        make_texts_df(spark, enumerate(texts))
    ).collect()
    assert Counter(row[1:] for row in actual) == {
        (0, 1501, True): 1,
        (0, 1501, False): 1500,
    }


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 120_000)
    duplicate_text = random_text(2, 49)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "a b"),
        (6, "a\tb "),
        (7, "b a"),
    ]
    rows += [(8, long_text), (None, replace_words(long_text, 50, 1)), (None, "no id")]
    rows += [
        (9, duplicate_text),
        (9, duplicate_text),
        (10, duplicate_text.replace(duplicate_text.split()[20], "other")),
    ]
    docs_df = make_texts_df(spark, rows)
    assert sorted_tuples(
        find_near_duplicate_classes(docs_df).collect()
    ) == sorted_tuples(
        [(doc_id, doc_id, 1, True) for doc_id in (1, 2, 3, 4, 7, None)]
        + [(5, 5, 2, True), (6, 5, 2, False), (8, 8, 2, True), (None, 8, 2, False)]
        + [(9, 9, 3, True), (9, 9, 3, True), (10, 9, 3, False)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 3, 4, 5, 7, 8, 9, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_classes(make_texts_df(spark, [])).collect() == []
