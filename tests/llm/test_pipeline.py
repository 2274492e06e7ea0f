"""Tests for the corpus pipeline, using two synthetic languages."""

import random
from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from parkpulse.llm.bpe import decode
from parkpulse.llm.workspace import SHUFFLE_CLEANUP_SETTING, persist_table, workspace
from parkpulse.sources.files import Folder
from parkpulse.sources.scratch import shared_folder
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_df, sorted_tuples


def random_language_text(alphabet, seed, num_words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(num_words))


def test_each_stage_processes_previous_stage_output(spark, vocabulary):
    passage = random_language_text("abcdef", -1, 60)
    texts = {
        n: random_language_text("abcdef" if n % 2 else "uvwxyz", n + 100)
        for n in range(30)
    }
    texts |= {
        30: None,
        31: "",
        32: "1 2 3",
        33: texts[1],
        35: texts[3] + " fade",
        37: passage,
    }
    texts |= {5: f"{texts[5]} {passage}", 7: f"{passage} {texts[7]}"}
    texts[9] = random_language_text("abcdef", 9, 30_000)
    rows = [
        (n, text, "aa" if n % 2 else "zz", f"source{n % 3}", len(text or ""))
        for n, text in texts.items()
    ]
    rows += [rows[0], (None, random_language_text("abcdef", 99), None, None, None)]

    stage_dfs = []
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = stage(spark, docs_df.withColumn("score", lit("extra")), "unused")
        assert (
            docs_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ArrowEvalPython")
            <= 1
        )
        docs_df = persist_table(docs_df)
        stage_dfs.append(docs_df)
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert stage_dfs[0].columns == corpus_pipeline.DOCUMENT_COLUMNS
    identified, deduped, trimmed, mixed = (df.collect() for df in stage_dfs[:-1])

    def count_ids(records):
        return Counter(row[0] for row in records)

    assert count_ids(rows) - count_ids(identified) == Counter([30, 31, 32])
    assert [row.lang for row in identified if row.doc_id is None] == ["aa"]
    assert count_ids(identified) - count_ids(deduped) == Counter([0, 33, 35])
    assert count_ids(deduped) - count_ids(trimmed) == Counter([37])
    assert {
        (row.doc_id, len(row.text.split())) for row in set(trimmed) - set(deduped)
    } == {
        (5, 120),
        (7, 120),
    }
    assert all(row.n_chars in (None, len(row.text)) for row in trimmed)
    assert set(mixed) <= set(trimmed) and set(count_ids(mixed).values()) == {1, 2}
    decoded_df = stage_dfs[-1].select(
        "doc_id", decode("ids", vocabulary).cast("string")
    )
    assert sorted_tuples(decoded_df.collect()) == sorted_tuples(
        row[:2] for row in mixed
    )


def test_later_stages_handle_null_and_empty_text(spark):
    docs_df = make_df(
        spark,
        [(None, None, None, None, None), (1, "", "aa", "web", 0)],
        DOCUMENTS_SCHEMA,
    )
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.tokenize):
        assert stage(spark, docs_df, "unused").count() == 2
    assert corpus_pipeline.mix_to_weights(spark, docs_df, "unused").count() == 0


def test_empty_input_returns_no_tokens(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens_df.columns, tokens_df.collect()) == (
        ["doc_id", "ids", "n_tokens"],
        [],
    )


def test_workspace_removes_tables_and_restores_config(spark):
    scratch = Folder(spark, shared_folder(spark))
    initial_state = scratch.names(), spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with workspace(spark) as materialize:
        assert materialize(spark.range(5).repartition(2)).count() == 5
    assert (scratch.names(), spark.conf.get(SHUFFLE_CLEANUP_SETTING)) == initial_state
