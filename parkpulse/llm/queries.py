"""Jobs that run the corpus operators on a directory of Parquet tables and return compact reports.

Reports contain digests in place of texts, ids and payloads, so that two runs can be compared
without storing both outputs.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
)

from parkpulse.llm.bpe import concat_pieces, decode, encode
from parkpulse.llm.columns import split_words
from parkpulse.llm.embedding_dedup import find_embedding_duplicates
from parkpulse.llm.language_id import identify_languages, train_language_id_model
from parkpulse.llm.language_model import score_texts, train_language_model
from parkpulse.llm.mixing import round_robin_weights, mix_sources
from parkpulse.llm.near_dedup import find_near_duplicate_classes
from parkpulse.llm.substrings import remove_repeated_spans
from parkpulse.llm.vocabulary import Vocabulary
from parkpulse.llm.warc import read_urls, write_archive
from parkpulse.sources.scratch import job_folder
from parkpulse.sources.warehouse import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out(num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the first of ``num_folds`` folds; false for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == 0, lit(False))


def build_standard_mix(docs_df: DataFrame) -> DataFrame:
    """Run :func:`mix_sources` with this module's source weights, share and epoch limit."""
    return mix_sources(
        docs_df, round_robin_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words in repeated spans and a digest of the other words."""
    docs_df = read_table(spark, data_dir, "documents")
    cleaned_df = remove_repeated_spans(docs_df.select("doc_id", "text"))
    text_digest = sha2(array_join(split_words("text"), " "), 256)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_language_model(docs_df.where(~is_held_out(10)))
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals[0].tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read each back through the index and summarise its record."""
    pages_df = read_table(spark, data_dir, "pages")
    archive_dir = job_folder(spark, output_dir, "archive")
    write_archive(pages_df, archive_dir, datetime.now(UTC))
    return read_urls(pages_df, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on an 80% split."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_language_id_model(docs_df.where(~is_held_out(5)))
    return identify_languages(docs_df.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings and select one representative per cluster."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(RANKS_FILE, tokenizer_dir)
    id_bytes = [
        token_id.to_bytes(4, "little") for token_id in range(len(vocabulary.pieces()))
    ]
    return encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_pieces("ids", id_bytes), 256).alias("ids_sha256"),
        sha2(decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document adds to the standard mix, and its source's target."""
    mixed_df = build_standard_mix(read_table(spark, data_dir, "documents"))
    num_sampled_words = col("size") * col("copies")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        num_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and select one representative per cluster."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents"))
