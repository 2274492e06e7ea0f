"""Mix sources to target weights using weighted sampling without replacement.

Each source is first repeated for as many full epochs as fit in its target. The remainder is filled
in order of exponential random keys divided by quality, which gives a weighted sample (Efraimidis
and Spirakis, 2006). Only built-in Spark functions are used, and texts are never sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_replace,
    row_number,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from parkpulse.llm.columns import coalesce_empty, unpack_row_with, pack_row, word_count
from parkpulse.llm.workspace import Store, persist_table, workspace
from parkpulse.operators.joins import skew_aware_join

MIN_QUALITY = 0.01

# Sampling keys are binned into log-scale steps; a step holds at most 1 / (e * this) of a source.
STEPS_PER_LOG_UNIT = 512


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    map_args = (
        arg for name, weight in weights.items() for arg in (name, float(weight))
    )
    weight_map = create_map(*map(lit, map_args))
    return coalesce(weight_map.cast("map<string, double>")[col("source")], lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_idx % len(weights)]


def prose_ratio(text: Column | str) -> Column:
    """Return the fraction of characters that are letters or spaces, as a simple quality score."""
    non_prose_chars = length(regexp_replace(text, r"[ \p{L}\p{M}]+", ""))
    return 1 - try_divide(non_prose_chars, length(text))


def mix_sources(
    docs: DataFrame,
    weights: Column,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` (``doc_id, source, text``) to include.

    The budget is ``budget_share`` times the total document size, split across sources by
    ``weights``, an expression over ``source``. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed by weight. Each source ends up within half a
    document of its target. ``size`` defaults to the word count and ``quality`` to
    :func:`prose_ratio`.

    Returns every row with ``size``, ``source_size``, ``target`` and ``copies`` added. The sample
    depends only on the rows and ``seed``. Null is treated as a separate source. Null or empty texts
    have size 0, and long texts are never split. A quality that is null, NaN or below
    ``MIN_QUALITY`` is set to that minimum. Sources without a positive weight get no copies.
    Distinct texts are sampled independently, even with null or equal ids. Duplicate rows all count,
    but share a sampling key and are selected together as one document. Empty input returns no rows.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be 1 or more"
        )
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    quality = prose_ratio("text") if quality is None else quality.cast("double")
    scored_docs = docs.select(
        pack_row(),
        "doc_id",
        "source",
        coalesce_empty(concat(lit("+"), "source")).alias("group"),
        size.alias("size"),
        greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY)).alias("quality"),
    )
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "group", "row.text"), 12
    )
    keyed_docs = scored_docs.withColumn(
        "key", -log((random_bits + 0.5) / 2.0**52) / col("quality")
    )
    step = floor(log(greatest("key", lit(1e-300))) * STEPS_PER_LOG_UNIT)
    keyed_docs = keyed_docs.withColumn("step", step)

    with workspace(docs.sparkSession) as store:
        keys = store(keyed_docs.select("source", "group", "size", "key", "step"))
        targets = store(
            _compute_source_targets(keys, weights, budget_share, max_epochs)
        )
        plan = persist_table(
            targets.join(_find_cutoffs(keys, targets, store), "group", "left")
        )

    in_last_epoch = (col("step") < col("last_step")) | (col("key") <= col("last_key"))
    copies = col("epochs") + when(in_last_epoch, 1).otherwise(0)
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_row_with(
        skew_aware_join(keyed_docs, plan, ["group"], "left"),
        output_cols | {"copies": copies},
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode :func:`mix_sources` output into one row per copy, with a zero-based ``epoch``."""
    epochs = F.slice(sequence(lit(0), "copies"), 1, col("copies").cast("int"))
    return mixed.withColumn("epoch", explode(epochs))


def _compute_source_targets(
    keys: DataFrame, weights: Column, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target size as full ``epochs`` plus a remainder, ``rest``.

    Sources hit their caps in order of cap-to-weight ratio. Capping any prefix of that order gives
    a lower bound on the budget per unit of weight, and the correct prefix maximizes that bound.
    """
    sources = (
        keys.groupBy("source", "group")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(weights.cast("double"), lit(0.0)))
        .withColumn("cap", col("source_size").cast("double") * max_epochs)
    )
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "group")
    capped_size = F.sum("cap").over(cap_window) - col("cap")
    uncapped_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(cap_window)
        + col("weight")
    )
    budget = F.sum("source_size").over(global_window) * budget_share
    lower_bound = when(
        col("weight") > 0, try_divide(budget - capped_size, uncapped_weight)
    )
    budget_per_weight = coalesce(F.max("bound").over(global_window), lit(0.0))
    return (
        sources.withColumn("bound", lower_bound)
        .withColumn("target", least("cap", col("weight") * budget_per_weight))
        .withColumn(
            "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        .withColumn("rest", col("target") - col("epochs") * col("source_size"))
        .select("group", "source_size", "target", "epochs", "rest")
    )


def _find_cutoffs(keys: DataFrame, targets: DataFrame, store: Store) -> DataFrame:
    """Find the sampling key at which each source's cumulative size reaches its ``rest``.

    The cumulative sum runs over steps first, then over individual keys only within the cutoff step,
    so no task sorts more than a small fraction of even the largest source.
    """
    step_window = Window.partitionBy("group").orderBy("step")
    cutoff_steps = store(
        keys.groupBy("group", "step")
        .agg(F.sum("size").alias("size"))
        .join(targets.select("group", "rest"), "group")
        .withColumn(
            "room", col("rest") - (F.sum("size").over(step_window) - col("size"))
        )
        .where((col("room") > 0) & (col("room") <= col("size")))
        .select("group", "step", "room")
    )
    key_window = Window.partitionBy("group").orderBy("key")
    return (
        skew_aware_join(keys, cutoff_steps, ["group", "step"])
        .groupBy("group", "step", "room", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "fits", F.sum("size").over(key_window) - col("size") / 2 <= col("room")
        )
        .groupBy("group", col("step").alias("last_step"))
        .agg(F.max(when(col("fits"), col("key"))).alias("last_key"))
    )
