"""From raw documents to the token ids of a training mix.

Each stage reads the full output of the previous stage, which is materialized as Parquet in
between. Every stage except the last returns ``DOCUMENT_COLUMNS`` and ignores extra columns. All
columns are nullable, text is never truncated, and empty input produces empty output. Usage::

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from parkpulse.llm.bpe import encode
from parkpulse.llm.language_id import identify_languages, train_language_id_model
from parkpulse.llm.mixing import explode_copies
from parkpulse.llm.near_dedup import drop_near_duplicates
from parkpulse.llm.queries import RANKS_FILE, read_table, build_standard_mix
from parkpulse.llm.substrings import remove_repeated_spans
from parkpulse.llm.vocabulary import Vocabulary
from parkpulse.llm.workspace import persist_table, workspace
from parkpulse.session import build_session
from parkpulse.sources.published import publish

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, and fill in missing ``lang`` values.

    The model is trained on the labeled documents; if there are none, all documents are dropped.
    Duplicate rows are either all kept or all dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return (
        identify_languages(docs, train_language_id_model(docs))
        .where(~col("ambiguous"))
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per duplicate group.

    Covers duplicate rows, exact duplicates and near-duplicates. Documents with no words are never
    treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans and drop documents that lose all their words as a result.

    ``n_chars`` is recomputed for modified documents. Documents that had no words are unchanged.
    """
    has_removed_spans = col("n_removed") > 0
    return (
        remove_repeated_spans(docs.select(DOCUMENT_COLUMNS))
        .where(~has_removed_spans | (col("n_removed") < col("n_words")))
        .withColumn(
            "n_chars", when(has_removed_spans, length("text")).otherwise(col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mix weights, emitting each document 0, 1 or 2 times with the same id."""
    return explode_copies(build_standard_mix(docs.select(DOCUMENT_COLUMNS))).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` per row. Null text yields no tokens."""
    encoded = encode(docs, Vocabulary.from_file(RANKS_FILE))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


PIPELINE_STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, last_stage) = PIPELINE_STAGES
    with workspace(spark) as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_table(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and publish the result as ``tokens`` in the output directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for the table of token ids")
    args = parser.parse_args()
    publish(run(build_session(), args.data_dir), f"{args.output_dir}/tokens")


if __name__ == "__main__":
    main()
