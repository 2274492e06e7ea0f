"""Test the generic operators against brute-force results on random and adversarial inputs."""

import random
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    sort_array,
    spark_partition_id,
    when,
)

from parkpulse.operators import joins
from parkpulse.operators.counting import count_distinct_where
from parkpulse.operators.graphs import find_terminal_nodes, connected_components
from parkpulse.operators.intervals import (
    Span,
    level_changes,
    levels_at,
    merge_intervals,
)
from parkpulse.operators.joins import skew_aware_join, is_broadcastable
from parkpulse.operators.running import with_running_totals
from parkpulse.sources.warehouse import Warehouse
from tests.support import recording_plans, collect_sorted, settings


def test_conditional_distinct_counts_match_builtin_count_distinct(spark):
    df = spark.range(500).selectExpr(
        "id % 3 AS k", "nullif(id % 17, 4) AS e", "id % 5 AS v"
    )
    conditions = {
        "low": col("v") < 2,
        "never": col("v") > 9,
        "unknown": lit(None) == col("v"),
    }
    expected_df = df.groupBy("k").agg(
        *(
            count_distinct(when(condition, col("e")))
            for condition in conditions.values()
        ),
        F.sum("v"),
    )
    actual_df = count_distinct_where(
        df, ["k"], "e", conditions, sums={"total": col("v")}
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_levels_of_merged_intervals_count_distinct_active_entities(spark):
    rng = random.Random(1)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(30)]
    end_dates = [*days, None]
    intervals = [
        (0, rng.randrange(25), rng.choice(days), rng.choice(end_dates))
        for _ in range(90)
    ]
    intervals_df = spark.createDataFrame(
        intervals, "k int, entity int, first date, last date"
    )
    merged_df = merge_intervals(
        intervals_df, ["k", "entity"], col("first"), col("last")
    )
    spans = {"level": Span(col("start"), col("stop"), lit(1))}
    points_df = spark.createDataFrame([(0, day) for day in days], "k int, day date")
    levels_df = levels_at(
        points_df, level_changes(merged_df, ["k"], "day", spans), ["k"], "day"
    )
    assert collect_sorted(levels_df, "day", "level") == [
        (
            str(day),
            len(
                {
                    entity
                    for _, entity, start, end in intervals
                    if start <= day < (end or date.max)
                }
            ),
        )
        for day in days
    ]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third exact duplicates, a third null keys) and a lookup table."""
    df = spark.range(0, 900, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key",
        "if(id % 3 = 0, 0, id) AS value",
    )
    return df, spark.range(400).selectExpr("id DIV 2 AS key", "id AS partner")


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_keys_listed", [1, 100])
def test_salted_join_matches_plain_join(skewed, how, hot_keys_listed, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", hot_keys_listed)
    df, lookup_df = skewed
    expected_df = df.join(lookup_df, "key", how)
    assert collect_sorted(
        skew_aware_join(df, lookup_df, ["key"], how)
    ) == collect_sorted(expected_df)


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("hot", ["key = 0", "key IS NULL"])
def test_salted_join_spreads_duplicates_and_null_keys_across_partitions(
    spark, skewed, hot
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_aware_join(*skewed, ["key"], "left").withColumn(
            "task", spark_partition_id()
        )
        assert len(set(collect_sorted(joined_df.where(hot), "task"))) > 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_uses_requested_partition_count(skewed, how, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    df, lookup_df = skewed
    joined_df = skew_aware_join(df, lookup_df, ["key"], how, tasks=20)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert joined_df.rdd.getNumPartitions() == 20


@pytest.mark.parametrize("count, groups", [(1000, 500), (4000, 2000), (4000, 1)])
def test_running_totals_keep_partition_size_bounded_as_input_grows(
    spark, count, groups, monkeypatch
):
    monkeypatch.setattr("parkpulse.operators.frames.ROWS_PER_TASK", 200)
    monkeypatch.setattr("parkpulse.operators.running.BLOCK_BITS", 1)
    df = spark.range(count).selectExpr(
        f"id % {groups} AS k", "id DIV 2 - 99 AS place", "nullif(id % 7, 3) AS v"
    )
    expected_df = df.selectExpr(
        "*",
        "coalesce(sum(v) OVER (PARTITION BY k ORDER BY place), 0) AS v_so_far",
        "coalesce(sum(v) OVER (PARTITION BY k), 0) AS v_in_all",
    )
    totals_df = with_running_totals(df, ["k"], "place", ["v"])
    assert collect_sorted(totals_df) == collect_sorted(expected_df)
    assert max(totals_df.rdd.glom().map(len).collect()) <= 400


def test_running_totals_split_only_groups_above_size_threshold(spark, monkeypatch):
    monkeypatch.setattr("parkpulse.operators.running.BLOCK_BITS", 2)
    df = spark.range(300).selectExpr(
        "if(id < 100, -1, id % 45) AS k", "id - 99 AS place", "nullif(id % 7, 3) AS v"
    )
    df = df.selectExpr("*", "count(*) OVER (PARTITION BY k) AS size")
    expected_df = df.selectExpr(
        "*",
        "coalesce(sum(v) OVER (PARTITION BY k ORDER BY place), 0) AS v_so_far",
        "coalesce(sum(v) OVER (PARTITION BY k), 0) AS v_in_all",
    )
    with recording_plans(spark) as plans:
        totals_df = with_running_totals(
            df, ["k"], "place", ["v"], "size", expected_rows=300
        )
        actual = collect_sorted(totals_df)
    assert actual == collect_sorted(expected_df)
    assert len(plans) == 2 and "GreaterThan(size,4)" in plans[-1]


def test_salted_join_rejects_full_join_and_mismatched_key_types(skewed):
    df, lookup_df = skewed
    with pytest.raises(ValueError, match="full join"):
        skew_aware_join(df, lookup_df, ["key"], "full")
    with pytest.raises(ValueError, match="same types"):
        skew_aware_join(
            df, lookup_df.withColumn("key", col("key").cast("int")), ["key"]
        )


def test_is_broadcastable_uses_source_file_size_and_rejects_unknown_sizes(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
    warehouse = Warehouse.from_folder(spark, sample_dir)
    assert is_broadcastable(warehouse["dim_location"])
    assert not is_broadcastable(
        warehouse["fact_revenue"].select("sk_product").distinct().limit(1)
    )
    assert not is_broadcastable(spark.sparkContext.parallelize([(1,)]).toDF("key int"))


@pytest.mark.usefixtures("large_data_plans")
def test_connected_components_of_long_path_star_and_isolated_node(spark):
    path = list(range(40))
    leaves = list(range(100, 160))
    edges = [*pairwise(path), *((999, leaf) for leaf in leaves), (-5, -5)]
    labels_df = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    components_df = labels_df.groupBy("label").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted(components_df, "nodes") == [
        ([-5],),
        (path,),
        ([*leaves, 999],),
    ]


def test_finds_terminal_nodes_of_separate_and_merging_chains(spark):
    edges = [*pairwise(range(38)), (100, 30), (200, 201)]
    terminals_df = find_terminal_nodes(
        spark.createDataFrame(edges, "node long, next long")
    )
    expected_path_rows = [(node, 37, 37 - node) for node in range(37)]
    assert collect_sorted(terminals_df) == [
        *expected_path_rows,
        (100, 37, 8),
        (200, 201, 1),
    ]
