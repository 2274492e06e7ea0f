import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from parkpulse.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_name,
    explode_copies,
)
from parkpulse.llm.queries import source_mix, build_standard_mix
from tests.llm.corpus import make_df, sorted_tuples, random_text, uses_python_workers

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes, cycle=(5, 2, 1)):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: cycle[i % len(cycle)] for i, source in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: budget * weights[source] / sum(weights.values())
            for source in weights
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_valid_mixture(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in docs) for source, docs in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        docs = by_source[source]
        assert {row.source_size for row in docs} == {sizes[source]}
        assert [row.target for row in docs] == pytest.approx([target] * len(docs))
        max_size = max(row.size * count for row, count in Counter(docs).items())
        assert (
            abs(sum(row.size * row.copies for row in docs) - target)
            <= max_size / 2 + 1e-6
        )
        assert max(row.copies for row in docs) <= min(
            2, min(row.copies for row in docs) + 1
        )


def test_source_totals_are_within_half_a_document_of_targets(spark, sample_dir):
    mixed = source_mix(spark, sample_dir)
    assert not uses_python_workers(mixed)
    assert_valid_mixture(mixed.collect())


def test_mix_handles_edge_cases_and_is_deterministic(spark, large_data_plans):
    rng = random.Random(9)
    sources = [None, "", "Z", "a", "é", "￮", "🙂", *["hot"] * 9]
    rows = [
        (i, rng.choice(sources), random_text(i, rng.randrange(30))) for i in range(600)
    ]
    rows += [
        (None, "a", "no id"),
        (1, "silent", None),
        (2, "silent", ""),
        *[(3, "Z", "a b")] * 3,
    ]
    rows += [(4, "long", random_text(1, 20_000))]
    first_run = build_standard_mix(make_df(spark, rows, SOURCE_DOCS_SCHEMA)).collect()
    assert len(first_run) == len(rows) and first_run[0]["key"] == "extra"
    assert_valid_mixture(first_run)
    assert sorted_tuples(
        build_standard_mix(make_df(spark, rows[::-1], SOURCE_DOCS_SCHEMA, 7)).collect()
    ) == sorted_tuples(first_run)


def test_sampling_is_weighted_by_quality(spark):
    """A document is excluded with probability exp(-quality * cutoff)."""
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "'web' AS source", "'word' AS text"
    )
    quality = when(col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    mixed = mix_sources(
        docs, round_robin_weights([1]), budget_share=0.4, quality=quality
    )
    (_, high_rate), (_, low_rate) = sorted(
        mixed.groupBy(col("doc_id") % 2).avg("copies").collect()
    )
    assert (high_rate + low_rate) / 2 == pytest.approx(0.4)
    assert 1 - high_rate == pytest.approx((1 - low_rate) ** 3, abs=0.02)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_equal_size_texts_are_sampled_individually_without_unique_ids(spark, doc_id):
    docs = make_df(
        spark,
        [(doc_id, "web", f"text {i:04}") for i in range(1000)],
        SOURCE_DOCS_SCHEMA,
    )
    mixed = mix_sources(docs, round_robin_weights([1]), budget_share=0.3)
    assert Counter(row.copies for row in mixed.collect()) == {1: 300, 0: 700}


def test_fills_full_epochs_first_and_excludes_unweighted_sources(spark):
    rows = [(i, "web" if i < 10 else "spam", "one two") for i in range(20)]
    missing_quality = when(col("doc_id") > 4, float("nan"))
    docs = make_df(spark, rows, SOURCE_DOCS_SCHEMA)
    weights = weights_by_name({"web": 1})
    mixed = mix_sources(
        docs, weights, budget_share=1.2, max_epochs=3, quality=missing_quality
    )
    assert sorted_tuples(
        explode_copies(mixed).groupBy("source", "epoch").count().collect()
    ) == [
        ("web", 0, 10),
        ("web", 1, 10),
        ("web", 2, 4),
    ]


def test_empty_input_returns_no_rows(spark):
    assert build_standard_mix(make_df(spark, [], SOURCE_DOCS_SCHEMA)).collect() == []
