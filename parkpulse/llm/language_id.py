"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a linear classifier on byte n-grams. A
text is assigned the language whose codeword has the lowest loss, with each bit weighted by its
measured reliability for that language (Escalera, Pujol and Radeva, 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from parkpulse.llm.batches import iter_text_slices
from parkpulse.llm.columns import call_udf_once, unpack_row_with, pack_row
from parkpulse.llm.workspace import Store, workspace
from parkpulse.operators.frames import spread
from parkpulse.operators.joins import skew_aware_join

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_SIZE = 4
FEATURE_BITS = 14
BATCH_BYTES = 1 << 19
ROWS_PER_FIT = 512
RIDGE_PENALTY = 0.1

# Map every ASCII byte other than a lower-case letter to a space.
BYTE_CLASSES = np.array(
    [byte if byte >= 128 or chr(byte).islower() else 32 for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained model. ``codewords`` and ``reliability`` have shape (languages, bits), and
    ``weights`` has shape (features, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index and a score in [0, 1] for each row of margins.

        The score is the relative reduction in loss compared with the runner-up. A single-language
        model is compared with 1, the loss when all margins are zero.
        """
        pos_weights, neg_weights = (
            self.reliability * (self.codewords == bit) for bit in (1, -1)
        )
        losses = np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T
        sorted_losses = np.sort(losses, axis=1)
        runner_up = sorted_losses[:, 1] if len(self.languages) > 1 else 1.0
        return losses.argmin(axis=1), np.clip(1 - sorted_losses[:, 0] / runner_up, 0, 1)


def train_language_id_model(
    labelled_df: DataFrame, rows_per_language: int = 2000
) -> LanguageIdModel:
    """Train on ``labelled_df`` (``text, lang``), capping each language at ``rows_per_language``.

    Whole texts are sampled by hash, so the sample is deterministic and deduplicated. Rows with a
    null language or no letters are skipped; if none remain, the model has no languages. The
    classifiers are ridge regressions, fitted on shards of the sample and averaged.
    """
    valid_df = labelled_df.select("text", "lang").where(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    with workspace(labelled_df.sparkSession) as store:
        sample_df = store(_sample_per_language(valid_df, rows_per_language, store))
        language_counts = dict(sample_df.groupBy("lang").count().collect())
        if not language_counts:
            return LanguageIdModel([], *np.zeros((3, 0, 0)))
        languages = sorted(language_counts)
        codebook = codewords(len(languages))
        n_shards = ceil(sum(language_counts.values()) / ROWS_PER_FIT)
        label = array_position(lit(languages), col("lang")) - 1
        train_df = sample_df.select(
            "text",
            label.alias("label"),
            ((col("place") + label) % n_shards).alias("shard"),
        )
        train_df = spread(train_df, "shard")
        weights = _fit_summed_weights(train_df, codebook) / n_shards
        return LanguageIdModel(
            languages,
            codebook,
            weights,
            _estimate_bit_reliability(train_df, codebook, weights),
        )


def identify_languages(
    docs_df: DataFrame, model: LanguageIdModel, min_score: float = 0.05
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` to ``docs_df``, based on the full ``text``.

    The score is the relative reduction in loss compared with the runner-up language; scores below
    ``min_score`` are ambiguous. Ties go to the first language in code point order, with score 0.
    Text that is null or has no letters is ``und`` and ambiguous with score 0, as is all text if the
    model has no languages. Rows are scored independently, so duplicates get identical results.
    Empty input produces empty output.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _predict_languages(chunk, model) for chunk in _iter_text_batches(texts)
            )

    predictions_df = docs_df.select(
        pack_row(), call_udf_once(predict, "text").alias("found")
    )
    language = col("found.lang_pred")
    score = col("found.score")
    is_ambiguous = (score < min_score) | (score == 0)
    return unpack_row_with(
        predictions_df,
        {"lang_pred": language, "score": score, "ambiguous": is_ambiguous},
    )


def codewords(n_classes: int) -> np.ndarray:
    """Build well-separated +1/-1 codewords: exhaustive for up to six classes, otherwise random."""
    if n_classes <= 6:
        splits = np.arange(1, max(2, 2 ** (n_classes - 1)))
        return 2 * ((splits >> np.arange(n_classes)[:, None]) & 1) - 1
    rng = np.random.default_rng(n_classes)
    balanced_splits = np.tile(
        np.resize([1, -1], n_classes)[:, None], ceil(10 * log2(n_classes))
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda codebook: (codebook @ codebook.T)[
            np.triu_indices(n_classes, 1)
        ].max(),
    )


def _sample_per_language(
    valid_df: DataFrame, rows_per_language: int, store: Store
) -> DataFrame:
    """Sample each language's lowest-hash distinct texts, prefiltering by threshold before ranking."""
    hashed_df = valid_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    threshold = (2 * rows_per_language + 50) / approx_count_distinct("draw")
    thresholds_df = store(hashed_df.groupBy("lang").agg(threshold.alias("threshold")))
    return (
        skew_aware_join(hashed_df, thresholds_df, ["lang"])
        .where(col("draw") < col("threshold"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= rows_per_language)
        .select("text", "lang", "place")
    )


def _fit_summed_weights(train_df: DataFrame, codebook: np.ndarray) -> np.ndarray:
    bit_columns = [f"bit_{bit}" for bit in range(codebook.shape[1])]

    def fit_shard(shard: pa.Table) -> pa.Table:
        texts = shard["text"].combine_chunks()
        features = np.concatenate(
            [_extract_features(chunk) for chunk in _iter_text_batches(texts)]
        )
        kernel = features @ features.T + RIDGE_PENALTY * np.eye(len(features))
        dual_coef = np.linalg.solve(kernel, codebook[shard["label"].to_numpy()]).astype(
            np.float32
        )
        return pa.table(
            [np.arange(1 << FEATURE_BITS), *(dual_coef.T @ features)],
            ["feature", *bit_columns],
        )

    summed_weights_df = (
        train_df.groupBy("shard")
        .applyInArrow(
            lambda shard: fit_shard(
                shard.sort_by([("label", "ascending"), ("text", "ascending")])
            ),
            ", ".join(["feature long", *(f"{name} float" for name in bit_columns)]),
        )
        .groupBy("feature")
        .sum(*bit_columns)
    )
    return np.array(sorted(summed_weights_df.collect()), np.float32)[:, 1:]


def _estimate_bit_reliability(
    train_df: DataFrame, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit's accuracy, add-one smoothed and normalized to sum to 1 per language."""

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(codebook.shape, np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy()
            margins = [
                _extract_features(chunk) @ weights
                for chunk in _iter_text_batches(batch["text"])
            ]
            np.add.at(hits, labels, np.concatenate(margins) * codebook[labels] > 0)
        yield pa.record_batch([np.arange(hits.size), hits.ravel()], ["cell", "hits"])

    hits_df = (
        train_df.mapInArrow(count_correct_bits, "cell long, hits long")
        .groupBy("cell")
        .sum("hits")
    )
    hits = np.array(sorted(hits_df.collect()))[:, 1].reshape(codebook.shape) + 1.0
    return hits / hits.sum(axis=1, keepdims=True)


def _predict_languages(texts: pa.Array, model: LanguageIdModel) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        has_letter = np.asarray(pc.match_substring_regex(texts, LETTER_PATTERN))
        labels, raw_scores = model.decode(_extract_features(texts) @ model.weights)
        predictions = np.where(
            has_letter, np.array(model.languages, object)[labels], predictions
        )
        scores = np.where(has_letter, raw_scores.round(4), scores)
    columns = [pa.array(predictions, pa.string()), scores]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    slices = iter_text_slices(texts, BATCH_BYTES // 2, bytes_per_row=1 << 12)
    return (texts[row_slice].fill_null("") for row_slice in slices)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of its hashed byte n-gram relative frequencies."""
    separator, padding = (
        pa.scalar(" " * width, texts.type) for width in (0, MAX_NGRAM_SIZE - 1)
    )
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts), padding, separator
    )
    sizes = pc.binary_length(padded).to_numpy()
    data = np.frombuffer(padded.buffers()[2], np.uint8, sizes.sum())
    end_offsets = np.cumsum(sizes)
    counts = np.zeros(len(texts) << FEATURE_BITS, np.float32)
    for start in range(MAX_NGRAM_SIZE - 1, len(data), BATCH_BYTES):
        stop = min(start + BATCH_BYTES, len(data))
        bytes_per_text = np.diff(end_offsets.clip(start, stop), prepend=start)
        row_starts = np.repeat(np.arange(len(texts)) << FEATURE_BITS, bytes_per_text)
        normalized = BYTE_CLASSES[data[start - MAX_NGRAM_SIZE + 1 : stop]]
        flat_indices = []
        ngrams = np.uint32(0)
        blank_ngram = 0
        for offset in reversed(range(MAX_NGRAM_SIZE)):
            ngrams = ngrams << 8 | normalized[offset : offset + stop - start]
            blank_ngram = blank_ngram << 8 | 32
            feature_ids = (ngrams * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
            flat_indices.append((row_starts + feature_ids)[ngrams != blank_ngram])
        counts += np.bincount(
            np.concatenate(flat_indices), minlength=len(counts)
        ).astype(np.float32)
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
