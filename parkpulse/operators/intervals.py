"""Aggregate over date intervals without joining them to a calendar table.

Intervals are half-open: ``[start, stop)``. Each becomes a positive delta at its start and a
negative delta at its stop. Deltas are partially aggregated before the shuffle, and their running
total gives the level on any day. The cost is O(intervals + days), not O(intervals * days).

Every window here runs over rows already aggregated to one per key and date, so partition size is
bounded by the number of dates, even for hot keys.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from parkpulse.functions.dates import month_number, shifted_month_end
from parkpulse.functions.values import coalesce_zero
from parkpulse.operators.frames import explode_variants, union_all

_OPEN_END_DAY = 10_000_000


class Span(NamedTuple):
    """An interval and the weight it adds to the level of each day it covers."""

    start: Column
    stop: Column
    weight: Column


class Gauge(NamedTuple):
    """Deltas from :func:`level_changes` and the measures derived from their running totals."""

    changes: DataFrame
    figures: Mapping[str, Column]


def open_end() -> Column:
    """Return the sentinel stop date for open-ended intervals, which is after the year 9999."""
    return date_from_unix_date(lit(_OPEN_END_DAY))


def longest_interval_per_start(
    df: DataFrame, keys: Sequence[str], start: Column, stop: Column, *extra_aggs: Column
) -> DataFrame:
    """Return the longest interval per key and start date, as ``start`` and ``stop`` columns.

    A null stop is treated as open-ended. ``extra_aggs`` are computed over the same groups.
    """
    max_stop = F.max(coalesce(stop, open_end()))
    return df.groupBy(*keys, start.alias("start")).agg(
        max_stop.alias("stop"), *extra_aggs
    )


def max_previous_stop(stop: Column, start_window: WindowSpec) -> Column:
    """Return the latest stop among the preceding intervals, or null for the first interval."""
    return F.max(stop).over(start_window.rowsBetween(Window.unboundedPreceding, -1))


def trim_overlap(span: Span, start_window: WindowSpec) -> Span:
    """Trim ``span`` so that it does not overlap any earlier span in its window partition."""
    return span._replace(
        start=greatest(span.start, max_previous_stop(span.stop, start_window))
    )


def with_spell_start(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``spell_start``, the earliest start in each run of overlapping or adjacent intervals."""
    start_window = Window.partitionBy(*keys).orderBy("start")
    prev_stop = max_previous_stop(col("stop"), start_window)
    new_spell_start = when(
        prev_stop.isNull() | (col("start") > prev_stop), col("start")
    )
    marked_df = intervals.withColumn("spell_start", new_spell_start)
    return marked_df.withColumn("spell_start", F.max("spell_start").over(start_window))


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: Column, stop: Column
) -> DataFrame:
    """Merge overlapping or adjacent intervals per key, dropping empty intervals."""
    intervals = longest_interval_per_start(df, keys, start, stop).where(
        col("start") < col("stop")
    )
    return (
        with_spell_start(intervals, keys)
        .groupBy(*keys, col("spell_start").alias("start"))
        .agg(F.max("stop").alias("stop"))
    )


def level_changes(
    df: DataFrame, keys: Sequence[str], date_col: str, spans: Mapping[str, Span]
) -> DataFrame:
    """Return the net delta of each named span per key and date, with the date in ``date_col``."""
    # Spans may contain window expressions, which must be projected to columns before the explode.
    span_columns, span_variants = {}, []
    for series, span in enumerate(spans.values()):
        fields = {
            "start": span.start,
            "stop": span.stop,
            "weight": span.weight.cast("long"),
        }
        span_columns |= {f"{name}_{series}": value for name, value in fields.items()}
        span_variants.append(
            {"series": series} | {name: col(f"{name}_{series}") for name in fields}
        )

    start = col("start")
    stop = col("stop")
    weight = col("weight")
    endpoint_deltas = [
        {date_col: start, "change": weight},
        {date_col: stop, "change": -weight},
    ]
    totals = [
        F.sum(when(col("series") == series, col("change"))).alias(name)
        for series, name in enumerate(spans)
    ]
    return (
        df.withColumns(span_columns)
        .select(*keys, explode_variants(span_variants))
        .where(start < stop)
        .select(*keys, "series", explode_variants(endpoint_deltas))
        .groupBy(*keys, date_col)
        .agg(*totals)
    )


def levels_at(
    points: DataFrame, changes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add to each point the running total of its key's changes, up to and including its date."""
    running_window = Window.partitionBy(*keys).orderBy(date_col)
    series_cols = [name for name in changes.columns if name not in (*keys, date_col)]
    return (
        union_all([points.withColumn("_is_point", lit(True)), changes])
        .withColumns(
            {
                name: coalesce_zero(F.sum(name).over(running_window))
                for name in series_cols
            }
        )
        .where("_is_point")
        .drop("_is_point")
    )


def evaluate_gauges(
    points: DataFrame, gauges: Sequence[Gauge], keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add the measures of all gauges to ``points``, sharing a single shuffle and sort."""
    levels = levels_at(
        points, union_all(gauge.changes for gauge in gauges), keys, date_col
    )
    measures = (
        measure.alias(name)
        for gauge in gauges
        for name, measure in gauge.figures.items()
    )
    return levels.select(*points.columns, *measures)


def explode_months(
    df: DataFrame, first_date: Column, last_date: Column, month_col: str
) -> DataFrame:
    """Explode each row into one row per month from ``first_date`` to ``last_date``, inclusive.

    Rows with an empty month range are dropped. Use this only when row-level output is required,
    and clip both bounds to the reporting period first.
    """
    month_diff = month_number(last_date) - month_number(first_date)
    return (
        df.where(month_diff >= 0)
        .withColumn(month_col, explode(sequence(lit(0), month_diff)))
        .withColumn(month_col, shifted_month_end(first_date, col(month_col)))
    )
