import random
from collections import Counter
from math import log10, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from parkpulse.definitions import load_definition
from parkpulse.llm.language_model import (
    SamplerConfig,
    score_texts,
    train_language_model,
)
from parkpulse.llm.packed import FAN_OUT, Buckets, repartition_by_bucket
from parkpulse.llm.queries import document_perplexity
from parkpulse.llm.seating import PitmanYor
from tests.llm.corpus import (
    connect_duckdb,
    sorted_tuples,
    random_text,
    make_texts_df,
    words,
)
from tests.support import recording_plans, settings

FAST_SAMPLER = SamplerConfig(burn_in=0, samples=2)


def seatings(num_customers):
    """Yield the table sizes of every Chinese restaurant process seating of distinct customers."""
    if not num_customers:
        yield []
        return
    for sizes in seatings(num_customers - 1):
        yield [*sizes, 1]
        yield from (
            [*sizes[:i], sizes[i] + 1, *sizes[i + 1 :]] for i in range(len(sizes))
        )


def test_gibbs_sampler_converges_to_exact_posterior():
    prior = PitmanYor(0.6, 1.5)
    customers = np.array([5, 3])
    base_probs = np.array([0.2, 0.5])
    exact = Counter()
    for first in seatings(5):
        for second in seatings(3):
            sizes = first + second
            table_weight = prod(
                prior.strength + prior.discount * i for i in range(len(sizes))
            )
            seat_weight = prod(
                seat - prior.discount for size in sizes for seat in range(1, size)
            )
            base_weight = 0.2 ** len(first) * 0.5 ** len(second)
            exact[len(first), len(second)] += table_weight * seat_weight * base_weight

    chains, rng = 40_000, np.random.default_rng(0)
    tables = np.ones((chains, 2), np.int64)
    for _ in range(15):
        rates = prior.opening_rates(tables.sum(axis=1), rng)[:, None] * base_probs
        tables = prior.reseat(np.tile(customers, chains), rates.ravel(), rng).reshape(
            -1, 2
        )
    observed = Counter(map(tuple, tables.tolist()))
    assert (
        max(abs(observed[key] / chains - exact[key] / exact.total()) for key in exact)
        < 0.01
    )


@pytest.mark.parametrize("discount", [0.3, 0.8])
@pytest.mark.parametrize("rate", [0.01, 1.0, 30.0, 400.0, 50_000.0])
def test_sampled_table_counts_approximate_exact_mean_for_many_customers(discount, rate):
    prior, customers = PitmanYor(discount, 1.0), 600
    table_counts = np.arange(1, customers + 1)
    log_weights = prior.log_stirling(customers)[customers, 1:] + table_counts * np.log(
        rate
    )
    exact_mean = np.average(
        table_counts, weights=np.exp(log_weights - log_weights.max())
    )
    samples = prior.reseat(
        np.full(5000, customers), np.full(5000, rate), np.random.default_rng(0)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(exact_mean, rel=0.12)


@pytest.fixture(scope="module")
def two_word_model(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a b", "B", "", "", None])) for i in range(300)]
    return train_language_model(
        make_texts_df(spark, rows), FAST_SAMPLER, block_bytes=100
    )


def test_text_probabilities_sum_to_one(spark, two_word_model):
    texts = longest = [""]
    for _ in range(8):
        longest = [
            f"{text} {word}" for text in longest for word in ("a", "b", "unknown")
        ]
        texts = texts + longest
    scored = score_texts(
        make_texts_df(spark, enumerate(texts)), two_word_model
    ).collect()
    assert two_word_model.buckets.count > 1
    assert 0.9995 < sum(10**row.score for row in scored) <= 1


def test_scores_match_hand_computed_probabilities(spark):
    """Each word in "a b" occurs once, so only one seating is possible."""
    sampler = SamplerConfig(
        PitmanYor(0.5, 1.0), PitmanYor(0.25, 2.0), burn_in=0, samples=1
    )
    model = train_language_model(make_texts_df(spark, [(1, "a b")]), sampler)
    p_oov = (2 + 0.25 * 3) / 4 / 5
    p_unigram = 0.75 / 5 + p_oov
    p_bigram = 0.5 / 2 + 0.75 * p_unigram
    p_backoff = 0.75 * p_unigram
    rows = [(1, "A\tb"), (2, "a zebra"), (3, None)]
    result = score_texts(make_texts_df(spark, rows), model).orderBy("doc_id").collect()
    expected = [p_bigram**3, p_bigram * 0.75 * p_oov * p_unigram, p_backoff]
    assert [row.score for row in result] == pytest.approx(
        [log10(value) for value in expected]
    )
    assert result[0].perplexity == pytest.approx(1 / p_bigram)


def test_model_is_independent_of_partitioning(spark):
    rows = [(i, random_text(i, 80, vocabulary=12)) for i in range(60)]
    results = []
    for docs in (make_texts_df(spark, rows, 1), make_texts_df(spark, rows[::-1], 5)):
        model = train_language_model(docs, FAST_SAMPLER, block_bytes=4000)
        results.append(
            sorted_tuples(score_texts(docs, model, block_bytes=3000).collect())
        )
    assert results[0] == results[1]


@pytest.mark.usefixtures("large_data_plans")
def test_context_resampling_shuffles_only_sampled_values(spark):
    docs = make_texts_df(
        spark, [(i, random_text(i, 80, vocabulary=12)) for i in range(30)]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), recording_plans(
        spark
    ) as plans:
        train_language_model(docs, FAST_SAMPLER, block_bytes=4000)
    sweep_plans = [plan for plan in plans if "FlatMapCoGroupsInArrow" in plan]
    assert [plan.count(") Exchange") for plan in sweep_plans] == [1, 1]
    assert not spark.catalog.listTables(pattern="parkpulse_*")


@pytest.mark.usefixtures("large_data_plans")
def test_bucketed_and_shuffled_scores_match_including_edge_cases(spark):
    edge_cases = [
        (None, None),
        (None, "a b"),
        (1, ""),
        (2, " \t"),
        (3, "b É"),
        (3, "b É"),
    ]
    docs = make_texts_df(
        spark,
        [*edge_cases, *((i, random_text(i, 80, vocabulary=12)) for i in range(30))],
    )
    results = []
    for bucketing_enabled in ("true", "false"):
        with settings(
            spark, {"spark.sql.sources.bucketing.enabled": bucketing_enabled}
        ):
            model = train_language_model(docs, FAST_SAMPLER, block_bytes=4000)
            results.append(
                sorted_tuples(score_texts(docs, model, block_bytes=3000).collect())
            )
        assert 1 < model.words.count() <= model.buckets.count
    assert len(results[0]) == 36 and results[0] == results[1]


def test_each_bucket_gets_its_own_partition(spark):
    df = spark.range(200).selectExpr("id % 20 AS bucket")
    sizes = repartition_by_bucket(df, Buckets.at_least(20)).groupBy("bucket").count()
    assert sorted(sizes.select(spark_partition_id()).collect()) == [
        (i,) for i in range(20)
    ]


def test_two_stage_shuffle_preserves_scores(spark):
    train_rows = [(i, random_text(i, 80, vocabulary=40)) for i in range(60)]
    test_rows = [(i, random_text(i, 80, vocabulary=90)) for i in range(60, 80)]
    block_bytes = sum(len(text) for _, text in train_rows) // 9 + 1
    docs = make_texts_df(spark, [*train_rows, *test_rows, (None, None)])
    results = {}
    for fan_out in (3, 9):
        model = train_language_model(
            make_texts_df(spark, train_rows), FAST_SAMPLER, block_bytes, fan_out
        )
        results[model.buckets] = sorted_tuples(
            score_texts(docs, model, block_bytes=3000).collect()
        )
    assert len(results[Buckets(3, 3)]) == 81
    assert results[Buckets(3, 3)] == results[Buckets(9, 1)]


@pytest.mark.parametrize("needed", [1, FAN_OUT, FAN_OUT + 1, 12_500_000])
def test_both_shuffle_stages_respect_fan_out_limit(needed):
    buckets = Buckets.at_least(needed)
    assert needed <= buckets.count <= needed * 1.001
    assert max(buckets.districts, buckets.per_district) <= FAN_OUT


def test_edge_case_rows(spark, two_word_model):
    rows = [
        (1, None),
        (2, ""),
        (None, "a É"),
        (3, "b"),
        (3, "b"),
        (4, "a b " * 100_000),
    ]
    result = score_texts(make_texts_df(spark, rows), two_word_model).collect()
    assert sorted_tuples((row.doc_id, row.n_tokens) for row in result) == sorted_tuples(
        (doc_id, len(words(text)) + 1) for doc_id, text in rows
    )
    assert len({row.score for row in result}) == 4
    assert all(np.isfinite(row.score) for row in result)


def test_empty_input(spark):
    model = train_language_model(
        make_texts_df(spark, []), SamplerConfig(burn_in=0, samples=1)
    )
    assert score_texts(make_texts_df(spark, []), model).collect() == []
    (row,) = score_texts(make_texts_df(spark, [(1, "new words")]), model).collect()
    assert (row.n_tokens, row.n_known, row.score, row.base_score) == (3, 0, 0, 0)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_corpus_dir):
    result = sorted(document_perplexity(spark, small_corpus_dir).collect())
    connection = connect_duckdb(small_corpus_dir, "documents")
    train_ids = pa.table({"doc_id": [row.doc_id for row in result if not row.held_out]})
    connection.register("training", train_ids)
    expected = sorted(connection.execute(load_definition("unigram_scores")).fetchall())
    assert [
        (row.doc_id, row.n_tokens, row.n_known, row.train_tokens) for row in result
    ] == [row[:4] for row in expected]
    assert [row.base_score for row in result] == pytest.approx(
        [row[4] for row in expected]
    )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
