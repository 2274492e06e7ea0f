"""Text scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each of its tables adds a customer to a shared parent restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. A Gibbs sweep resamples all
contexts given the parent, then the parent given their table counts; see
:mod:`parkpulse.llm.seating`. Token probabilities are averaged over the sweeps after burn-in.

No data is pruned, subsampled or broadcast. Word pairs are bucketed by the hash of the pair, so even
the most frequent context is spread over all tasks, and only totals are collected to the driver.
Words and pairs are identified by 64-bit hashes. DataFrames that are joined or looked up by bucket
are stored partitioned by it, so a sweep shuffles draws and tallies, but not its stored inputs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from parkpulse.llm.batches import (
    rebatch_by_bytes,
    hash_words,
    find_run_starts,
    splitmix64,
)
from parkpulse.llm.packed import (
    BUCKET_SCHEMA,
    FAN_OUT,
    REQUEST_SCHEMA,
    Buckets,
    split_by_bucket,
    flat_map,
    look_up,
    repartition_by_bucket,
    pack,
    records,
    reduce_buckets,
    relay_to_buckets,
    unpack,
)
from parkpulse.llm.seating import PitmanYor
from parkpulse.llm.workspace import Store, persist_table, workspace
from parkpulse.operators.frames import union_all

BLOCK_BYTES = 8 << 20
LOOKUP_WAVES = 2

# End-of-text token, also used as the context of a text's first word.
END_TOKEN = 0

KEY_FIELD = ("key", np.uint64)
PAIR_DTYPE = np.dtype(
    [("context", np.uint64), ("word", np.uint64), ("count", np.uint64)]
)
# A pair seen more than once; ``context`` and ``word`` are indices into its bucket's word list.
REPEATED_PAIR_DTYPE = np.dtype(
    [("context", np.int32), ("word", np.int32), ("count", np.int64)]
)
PAIR_COUNT_DTYPE = np.dtype([KEY_FIELD, ("count", np.int64)])
# ``tables`` counts a pair's tables beyond the first, summed over the retained sweeps.
PAIR_SEATING_DTYPE = np.dtype([("count", np.int64), ("tables", np.int64)])
KEYED_PAIR_SEATING_DTYPE = np.dtype([KEY_FIELD, *PAIR_SEATING_DTYPE.descr])
# Per-word counts: occurrences, tables in its restaurant, and customers in the parent.
TALLY_DTYPE = np.dtype(
    [KEY_FIELD, ("count", np.int64), ("tables", np.int64), ("customers", np.int64)]
)
DRAWS_DTYPE = np.dtype([("opening_rate", np.float32), ("parent_weight", np.float32)])
WORD_STATE_DTYPE = np.dtype(
    [*TALLY_DTYPE.descr, ("parent_tables", np.int64), *DRAWS_DTYPE.descr]
)
PER_SWEEP_FIELDS = ("tables", "customers", "parent_tables")


@dataclass(frozen=True)
class SamplerConfig:
    """Pitman-Yor parameters for both levels, and the number of burn-in and retained sweeps."""

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0)
    parent: PitmanYor = PitmanYor(discount=0.5, strength=10.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def random(self, *stream_key: int) -> np.random.Generator:
        """Return a seeded RNG for ``stream_key``, so a retried task draws the same values."""
        return np.random.default_rng([self.seed, *stream_key])

    def word_seating(self) -> np.dtype:
        """Return the dtype of a word record: its count and its seating in each retained sweep."""
        sweep_fields = [(name, np.int64, (self.samples,)) for name in PER_SWEEP_FIELDS]
        return np.dtype([("count", np.int64), *sweep_fields])


@dataclass(frozen=True)
class SweepTotals:
    """Training token count, vocabulary size, and a sweep's parent customer and table counts."""

    tokens: int
    words: int
    customers: int
    tables: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: two bucketed DataFrames in shared storage, and totals per retained sweep."""

    pairs: DataFrame
    words: DataFrame
    buckets: Buckets
    totals: list[SweepTotals]
    sampler: SamplerConfig


def train_language_model(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Train on the ``text`` of ``docs``, tokenized into ASCII-lowercased words plus an end token.

    A null or empty text yields only the end token. Long texts are not truncated, and duplicate rows
    all count. The result does not depend on input partitioning. Empty input produces a model that
    treats every token as the unknown word, with probability 1.

    One bucket is allocated per ``block_bytes`` of text. With more than ``fan_out`` buckets, records
    are shuffled through relays, which does not affect the result.
    """
    if sampler.samples < 1 or sampler.burn_in < 0:
        raise ValueError(
            "at least one sweep must be kept, and burn_in must not be negative"
        )
    texts = docs.select("text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    buckets = Buckets.at_least(ceil((total_bytes or 1) / block_bytes), fan_out)
    with workspace(docs.sparkSession) as store:
        partial_counts = texts.mapInArrow(
            partial(_count_pairs, buckets.districts, block_bytes), BUCKET_SCHEMA
        )
        schema = (
            "block long, counts binary, repeated binary, keys binary, tallies binary"
        )
        shuffled = repartition_by_bucket(
            relay_to_buckets(partial_counts, buckets, _combine_and_partition_pairs),
            buckets,
        )
        by_block = (buckets.partitions, "block")
        by_bucket = (buckets.partitions, "bucket")
        pairs = store(reduce_buckets(shuffled, _merge_pairs, schema), by_block)
        sweeps = list(_run_sweeps(pairs, buckets, sampler, store))[-sampler.samples :]
        seatings, states, totals = zip(*sweeps)
        table_counts = (
            union_all(seatings)
            .repartition(*by_block)
            .groupBy("block")
            .agg(collect_list("tables").alias("tables"))
        )
        # Hash join: a task's few buckets of table counts fit in memory, and the much larger pair
        # counts need no sort.
        pair_seatings = pairs.select("block", "counts").join(
            table_counts.hint("shuffle_hash"), "block", "left"
        )
        word_states = _collect_states_by_bucket(states)
        return LanguageModel(
            persist_table(
                flat_map(pair_seatings, _pack_pair_seatings, BUCKET_SCHEMA), by_bucket
            ),
            persist_table(
                flat_map(
                    word_states, partial(_pack_word_seatings, sampler), BUCKET_SCHEMA
                ),
                by_bucket,
            ),
            buckets,
            list(totals),
            sampler,
        )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute the likelihood of each row of ``docs`` (``doc_id, text``) under the model.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (the text's
    log10 probability), ``perplexity`` and ``base_score`` (the score under a unigram baseline with
    additive ``smoothing``). A null or empty text yields only the end token, and long texts are not
    truncated. There is one output row per input row, including duplicates and null ids, and
    identical texts get identical scores. Empty input returns no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    word_seating_dtype = model.sampler.word_seating()
    with workspace(docs.sparkSession) as store:
        blocks = store(
            docs.select("doc_id", "text")
            .mapInArrow(
                partial(_tokenize_blocks, block_bytes),
                f"ids array<{id_type}>, keys binary, tokens binary",
            )
            .withColumn("block", monotonically_increasing_id())
        )
        pairs = _look_up_pairs_by_block(blocks, model, store)
        build_requests = partial(_build_word_requests, model.buckets.districts)
        words = look_up(
            flat_map(blocks.select("block", "keys"), build_requests, REQUEST_SCHEMA),
            model.words,
            model.buckets,
            np.dtype([KEY_FIELD, *word_seating_dtype.descr]),
            word_seating_dtype,
        )
        enriched_blocks = (
            blocks.join(words.toDF("block", "words"), "block")
            .join(pairs, "block")
            .select("ids", "keys", "tokens", "words", "pairs")
        )
        scores = persist_table(
            flat_map(
                enriched_blocks,
                partial(_score_block, model.sampler, model.totals, smoothing),
                f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double",
            )
        )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _look_up_pairs_by_block(
    blocks: DataFrame, model: LanguageModel, store: Store
) -> DataFrame:
    """Look up each block's pair seatings. This is the largest shuffle, so it runs in waves."""
    num_districts = model.buckets.districts
    per_district = model.buckets.per_district
    wave_size = ceil(num_districts / LOOKUP_WAVES)
    waves = []
    for start in range(0, num_districts, wave_size):
        build_requests = partial(
            _build_pair_requests, num_districts, range(start, start + wave_size)
        )
        results = look_up(
            flat_map(
                blocks.select("block", "keys", "tokens"), build_requests, REQUEST_SCHEMA
            ),
            model.pairs.where(
                col("bucket").between(
                    start * per_district, (start + wave_size) * per_district - 1
                )
            ),
            model.buckets,
            KEYED_PAIR_SEATING_DTYPE,
            PAIR_SEATING_DTYPE,
        )
        waves.append(store(results).withColumn("wave", lit(start)))
    sorted_results = sort_array(collect_list(struct("wave", "found")))["found"]
    return union_all(waves).groupBy("block").agg(flatten(sorted_results).alias("pairs"))


def _run_sweeps(
    pairs: DataFrame, buckets: Buckets, sampler: SamplerConfig, store: Store
) -> Iterator[tuple[DataFrame, DataFrame, SweepTotals]]:
    """Yield the repeated pairs' table counts, the word states and the totals for each Gibbs sweep.

    The chain starts with one table per pair. A pair seen once always has exactly one table, so
    sweeps read only the repeated pairs and tally only their extra tables.
    """
    by_bucket = (buckets.partitions, "bucket")

    def route_tallies(df: DataFrame) -> DataFrame:
        partitioned = flat_map(
            df.select("tallies"),
            partial(_partition_tallies, buckets.districts),
            BUCKET_SCHEMA,
        )
        return relay_to_buckets(partitioned, buckets, _combine_and_partition_tallies)

    def reseat_parent(
        sweep: int, tallies: DataFrame, rate: float
    ) -> tuple[DataFrame, SweepTotals]:
        schema = (
            f"{BUCKET_SCHEMA}, tokens long, words long, customers long, tables long"
        )
        reseat = partial(_reseat_parent, sampler, sweep, rate)
        state = store(reduce_buckets(tallies, reseat, schema), by_bucket)
        sums = state.groupBy().sum("tokens", "words", "customers", "tables").first()
        return state, SweepTotals(*(value or 0 for value in sums))

    initial_tallies = store(
        reduce_buckets(route_tallies(pairs), _merge_tallies, BUCKET_SCHEMA)
    )
    build_requests = partial(_build_word_requests, buckets.districts)
    requests = flat_map(pairs.select("block", "keys"), build_requests, REQUEST_SCHEMA)
    if buckets.per_district == 1:
        requests = store(requests.repartition(*by_bucket), by_bucket)
    else:
        # Relays regroup the requests by sender, so pre-partitioning would not help.
        requests = store(requests)
    state, totals = reseat_parent(0, initial_tallies, 0.0)
    for sweep in range(1, sampler.burn_in + sampler.samples + 1):
        draws = look_up(
            requests, state, buckets, WORD_STATE_DTYPE, DRAWS_DTYPE, buckets.partitions
        )
        seating = store(
            flat_map(
                pairs.select("block", "repeated", "keys").join(draws, "block"),
                partial(_reseat_contexts, sampler, sweep, totals),
                "block long, tables binary, tallies binary",
            )
        )
        rate = sampler.parent.opening_rates(totals.tables, sampler.random(sweep))
        tallies = initial_tallies.union(route_tallies(seating))
        state, totals = reseat_parent(sweep, tallies, rate / (totals.words + 1))
        yield seating, state, totals


def _collect_states_by_bucket(states: Sequence[DataFrame]) -> DataFrame:
    """Return each ``bucket`` with its ``states`` in sweep order. All sweeps have the same words."""
    names = [f"sweep_{i}" for i in range(len(states))]
    aliased = (
        df.select("bucket", df.records.alias(name)) for df, name in zip(states, names)
    )
    joined = reduce(
        lambda left, right: left.join(right.hint("shuffle_hash"), "bucket"), aliased
    )
    return joined.select("bucket", array(*names).alias("states"))


def _tokenize(texts: pa.Array) -> np.ndarray:
    hashes, lengths = hash_words(pc.ascii_lower(texts))
    return np.insert(hashes, np.cumsum(lengths), END_TOKEN)


def _hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(contexts) + words)


def _count_pairs(
    buckets: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, block_bytes):
        words = _tokenize(block["text"])
        keys, indices, counts = _unique_with_counts(
            _hash_pairs(np.roll(words, 1), words)
        )
        pairs = records(
            PAIR_DTYPE, context=words[indices - 1], word=words[indices], count=counts
        )
        bucket_ids, blobs = zip(*_partition_pairs(buckets, keys, pairs))
        yield pa.record_batch({"bucket": bucket_ids, "records": blobs})


def _partition_pairs(
    buckets: int, keys: np.ndarray, pairs: np.ndarray
) -> Iterator[tuple]:
    for bucket, part in split_by_bucket(keys, pairs, buckets):
        yield bucket, pack(part.take(np.argsort(part["context"])), np.uint64)


def _combine_and_partition_pairs(buckets: int, parts: list[bytes]) -> Iterator[tuple]:
    partials = unpack(PAIR_DTYPE, *parts, unit=np.uint64)
    keys, indices, counts = _unique_with_counts(
        _hash_pairs(partials["context"], partials["word"]), partials["count"]
    )
    pairs = records(
        PAIR_DTYPE,
        context=partials["context"][indices],
        word=partials["word"][indices],
        count=counts,
    )
    return _partition_pairs(buckets, keys, pairs)


def _unique_with_counts(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted unique keys, the index of one occurrence of each, and their total counts."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    counts = (
        np.ones(len(keys), np.int64)
        if counts is None
        else counts[order].astype(np.int64)
    )
    return keys[order[starts]], order[starts], np.add.reduceat(counts, starts)


def _merge_pairs(bucket: int, parts: list[bytes]) -> tuple:
    partials = unpack(PAIR_DTYPE, *parts, unit=np.uint64)
    keys, indices, counts = _unique_with_counts(
        _hash_pairs(partials["context"], partials["word"]), partials["count"]
    )
    pair_words = np.stack([partials["context"][indices], partials["word"][indices]])
    all_words, (context_idx, word_idx) = np.unique(pair_words, return_inverse=True)
    tallies = _build_tallies(all_words, context_idx, word_idx, np.ones(len(keys)))
    tallies["count"] = np.bincount(word_idx, counts, len(all_words))
    words, (context_idx, word_idx) = np.unique(
        pair_words[:, counts > 1], return_inverse=True
    )
    repeated = records(
        REPEATED_PAIR_DTYPE,
        context=context_idx,
        word=word_idx,
        count=counts[counts > 1],
    )
    pair_counts = records(PAIR_COUNT_DTYPE, key=keys, count=counts)
    return bucket, pack(pair_counts), pack(repeated), pack(words), pack(tallies)


def _build_tallies(
    keys: np.ndarray, context_idx: np.ndarray, word_idx: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Count each table in its context's restaurant, and as a parent customer for its word."""
    context_tables, parent_customers = (
        np.bincount(idx, tables, len(keys)) for idx in (context_idx, word_idx)
    )
    return records(
        TALLY_DTYPE, key=keys, tables=context_tables, customers=parent_customers
    )


def _partition_tallies(buckets: int, blob: bytes) -> Iterator[tuple]:
    tallies = unpack(TALLY_DTYPE, blob)
    return (
        (bucket, pack(part))
        for bucket, part in split_by_bucket(tallies["key"], tallies, buckets)
    )


def _sum_tallies(parts: list[bytes], dtype: np.dtype) -> np.ndarray:
    tallies = unpack(TALLY_DTYPE, *parts)
    keys, key_idx = np.unique(tallies["key"], return_inverse=True)
    sums = {name: np.bincount(key_idx, tallies[name]) for name in TALLY_DTYPE.names[1:]}
    return records(dtype, key=keys, **sums)


def _combine_and_partition_tallies(buckets: int, parts: list[bytes]) -> Iterator[tuple]:
    return _partition_tallies(buckets, pack(_sum_tallies(parts, TALLY_DTYPE)))


def _merge_tallies(bucket: int, parts: list[bytes]) -> tuple:
    return bucket, pack(_sum_tallies(parts, TALLY_DTYPE))


def _reseat_parent(
    sampler: SamplerConfig, sweep: int, rate: float, bucket: int, parts: list[bytes]
) -> tuple:
    """Resample a bucket's parent table counts, and draw the next sweep's weights and rates."""
    rng = sampler.random(sweep, bucket, 1)
    words = _sum_tallies(parts, WORD_STATE_DTYPE)
    customers = words["customers"]
    tables = sampler.parent.reseat(customers, np.full(len(words), rate), rng)
    words["parent_tables"] = tables
    words["parent_weight"] = rng.gamma(customers - sampler.parent.discount * tables)
    words["opening_rate"] = sampler.contexts.opening_rates(words["tables"], rng)
    totals = words["count"].sum(), len(words), customers.sum(), tables.sum()
    return bucket, pack(words), *totals


def _reseat_contexts(
    sampler: SamplerConfig,
    sweep: int,
    totals: SweepTotals,
    block: int,
    repeated: bytes,
    keys: bytes,
    found: list[bytes],
) -> Iterator[tuple]:
    """Resample table counts for a bucket's repeated pairs, given a sampled parent distribution.

    A word's parent mass is the sampled weight of its tables plus its expected share of the mass
    reserved for new tables.
    """
    pairs = unpack(REPEATED_PAIR_DTYPE, repeated)
    draws = unpack(DRAWS_DTYPE, *found)
    parent = sampler.parent
    new_table_mass = (parent.strength + parent.discount * totals.tables) / (
        totals.words + 1
    )
    parent_probs = (draws["parent_weight"] + np.float64(new_table_mass)) / (
        parent.strength + totals.customers
    )
    rates = draws["opening_rate"][pairs["context"]] * parent_probs[pairs["word"]]
    tables = sampler.contexts.reseat(
        pairs["count"], rates, sampler.random(sweep, block, 2)
    )
    extra_tallies = _build_tallies(
        unpack(np.uint64, keys), pairs["context"], pairs["word"], tables - 1
    )
    yield block, pack(tables), pack(
        extra_tallies[extra_tallies["tables"] + extra_tallies["customers"] > 0]
    )


def _pack_pair_seatings(
    bucket: int, counts: bytes, sweeps: list[bytes] | None
) -> Iterator[tuple]:
    pairs = unpack(PAIR_COUNT_DTYPE, counts)
    seatings = records(KEYED_PAIR_SEATING_DTYPE, key=pairs["key"], count=pairs["count"])
    extra_tables = sum(unpack(np.int64, tables) - 1 for tables in sweeps or ())
    seatings["tables"][pairs["count"] > 1] = extra_tables
    yield bucket, pack(seatings)


def _pack_word_seatings(
    sampler: SamplerConfig, bucket: int, sweeps: list[bytes]
) -> Iterator[tuple]:
    states = unpack(WORD_STATE_DTYPE, *sweeps).reshape(len(sweeps), -1)
    fields = {name: states[name][0] for name in ("key", "count")}
    fields |= {name: states[name].T for name in PER_SWEEP_FIELDS}
    yield bucket, pack(
        records(np.dtype([KEY_FIELD, *sampler.word_seating().descr]), **fields)
    )


def _tokenize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document ids, its vocabulary, and its tokens as vocabulary indices."""
    for block in rebatch_by_bytes(batches, block_bytes):
        ids = pa.ListArray.from_arrays([0, len(block)], block["doc_id"])
        keys, tokens = np.unique(_tokenize(block["text"]), return_inverse=True)
        yield pa.record_batch(
            {
                "ids": ids,
                "keys": [pack(keys)],
                "tokens": [pack(tokens.astype(np.int32))],
            }
        )


def _build_word_requests(buckets: int, block: int, keys: bytes) -> Iterator[tuple]:
    words = unpack(np.uint64, keys)
    return (
        (block, bucket, pack(part))
        for bucket, part in split_by_bucket(words, words, buckets)
    )


def _build_pair_requests(
    buckets: int, wanted: range, block: int, keys: bytes, tokens: bytes
) -> Iterator[tuple]:
    words = unpack(np.uint64, keys)[unpack(np.int32, tokens)]
    pairs = np.sort(_hash_pairs(np.roll(words, 1), words))
    pairs = pairs[find_run_starts(pairs)]
    parts = split_by_bucket(pairs, pairs, buckets)
    return ((block, bucket, pack(part)) for bucket, part in parts if bucket in wanted)


def _score_block(
    sampler: SamplerConfig,
    totals: list[SweepTotals],
    smoothing: float,
    ids: list,
    keys: bytes,
    tokens: bytes,
    found_words: list[bytes],
    found_pairs: list[bytes],
) -> Iterator[tuple]:
    words = unpack(sampler.word_seating(), *found_words)
    pairs = unpack(PAIR_SEATING_DTYPE, *found_pairs)
    token_to_word = unpack(np.int32, tokens)
    hashes = unpack(np.uint64, keys)[token_to_word]
    token_to_pair = np.unique(
        _hash_pairs(np.roll(hashes, 1), hashes), return_inverse=True
    )[1]
    context_idx, word_idx = np.empty((2, len(pairs)), np.int64)
    context_idx[token_to_pair], word_idx[token_to_pair] = (
        np.roll(token_to_word, 1),
        token_to_word,
    )

    # Each occurrence of a word is followed by one token, so its count is also the number of
    # customers in its restaurant.
    counts = np.ascontiguousarray(words["count"])
    mean_tables = (pairs["count"] > 0) + pairs["tables"] / len(totals)
    prob_sums = np.zeros(len(pairs))
    for sweep, total in enumerate(totals):
        tables, customers, parent_tables = (
            words[name][:, sweep].copy() for name in PER_SWEEP_FIELDS
        )
        parent_probs = sampler.parent.predictive(
            customers,
            parent_tables,
            total.customers,
            total.tables,
            1 / (total.words + 1),
        )
        prob_sums += sampler.contexts.predictive(
            pairs["count"],
            mean_tables,
            counts[context_idx],
            tables[context_idx],
            parent_probs[word_idx],
        )
    unigram_probs = (counts + smoothing) / (
        totals[0].tokens + smoothing * (totals[0].words + 1)
    )

    doc_starts = np.flatnonzero(np.roll(hashes, 1) == END_TOKEN)
    token_metrics = (
        np.ones(len(hashes), np.int64),
        (counts > 0).astype(np.int64)[token_to_word],
        np.log10(unigram_probs)[token_to_word],
        np.log10(prob_sums / len(totals))[token_to_pair],
    )
    return zip(
        ids, *(np.add.reduceat(values, doc_starts).tolist() for values in token_metrics)
    )
