"""Link upgraded tickets to the tickets that replaced them.

No foreign key links the two. The successor is inferred as the same customer's first ticket whose
join date is after the old ticket's, on or after the upgrade date, and in the month of the upgrade.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    lag,
    last_day,
    min_by,
    struct,
    when,
)

from parkpulse.functions.rules import is_upgraded
from parkpulse.functions.values import coalesce_zero, all_not_null
from parkpulse.operators.graphs import find_terminal_nodes
from parkpulse.operators.joins import skew_aware_join
from parkpulse.sources.scratch import materialize
from parkpulse.sources.warehouse import Warehouse


def build_ticket_records(warehouse: Warehouse, *extra_cols: str) -> DataFrame:
    """Build one row per ticket with its join date, customer, ``extra_cols`` and ``upgraded_on``.

    Tickets missing a join date, a customer or any of ``extra_cols`` are dropped.
    """
    required_cols = ["sk_date_join", "sk_jumpercustomer", *extra_cols]
    upgraded_on = F.min(when(is_upgraded(), col("sk_date_upgrade"))).alias(
        "upgraded_on"
    )
    return (
        warehouse["fact_membership"]
        .where(all_not_null("sk_ticket"))
        .groupBy("sk_ticket")
        .agg(*(F.min(name).alias(name) for name in required_cols), upgraded_on)
        .dropna(subset=required_cols)
    )


def with_successor(tickets: DataFrame) -> DataFrame:
    """Add a ``successor`` struct to :func:`build_ticket_records` rows, dropping unmatched ones.

    Only the lowest ticket key per customer and join date is a candidate, which caps join fan-out at
    31 rows per ticket. Each candidate covers the dates since the previous candidate.
    """
    join_keys = ["sk_jumpercustomer", "month_end"]
    day_window = Window.partitionBy(*join_keys).orderBy("day")
    min_ticket_record = struct(
        *(min_by(name, "sk_ticket").alias(name) for name in tickets.columns)
    )
    candidates = (
        tickets.groupBy("sk_jumpercustomer", col("sk_date_join").alias("day"))
        .agg(min_ticket_record.alias("successor"))
        .withColumn("month_end", last_day("day"))
        .withColumn("day_before", lag("day").over(day_window))
    )
    upgraded = tickets.withColumn("month_end", last_day("upgraded_on"))
    earliest_join_date = greatest("upgraded_on", date_add("sk_date_join", 1))
    is_first_match = col("day_before").isNull() | (
        col("day_before") < earliest_join_date
    )
    return (
        skew_aware_join(
            upgraded.where(all_not_null("upgraded_on")), candidates, join_keys
        )
        .where((col("day") >= earliest_join_date) & is_first_match)
        .select(*tickets.columns, "successor")
    )


def count_upgrade_paths(warehouse: Warehouse) -> DataFrame:
    """Compute the upgrade count and mean days on the old plan per pair of old and new plans."""
    days_to_upgrade = datediff("successor.sk_date_join", "sk_date_join")
    return (
        with_successor(materialize(build_ticket_records(warehouse, "sk_product")))
        .groupBy(
            col("sk_product").alias("from_product"),
            col("successor.sk_product").alias("to_product"),
        )
        .agg(
            count("*").alias("upgrades"), avg(days_to_upgrade).alias("avg_days_before")
        )
    )


def resolve_upgrade_chains(warehouse: Warehouse) -> DataFrame:
    """Resolve each ticket to the final ticket in its upgrade chain.

    A successor always has a later join date, so chains are acyclic.
    """
    tickets = materialize(build_ticket_records(warehouse))
    edges = with_successor(tickets).select(
        col("sk_ticket").alias("node"), col("successor.sk_ticket").alias("next")
    )
    terminal_nodes = find_terminal_nodes(edges).withColumnRenamed("node", "sk_ticket")
    resolved_tickets = tickets.join(terminal_nodes, "sk_ticket", "left").withColumns(
        {
            "final_ticket": coalesce("last", "sk_ticket"),
            "upgrades_ahead": coalesce_zero("steps"),
        }
    )
    chain_start_dates = (
        tickets.join(terminal_nodes, "sk_ticket")
        .groupBy(col("last").alias("final_ticket"))
        .agg(F.min("sk_date_join").alias("first_join"))
    )
    return skew_aware_join(
        resolved_tickets, chain_start_dates, ["final_ticket"], "left"
    ).select(
        "sk_ticket",
        "final_ticket",
        "upgrades_ahead",
        coalesce("first_join", "sk_date_join").alias("chain_joined_on"),
    )


def upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upgrade counts and average time to upgrade between plans.

    One row per pair of plans, across all locations. Upgrades without a successor are excluded.
    """
    return count_upgrade_paths(Warehouse.at(spark, data_dir))


def upgrade_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace memberships through all their upgrades so that tenure carries over between tickets.

    One row per ticket, with its ``final_ticket``, the number of upgrades to reach it, and the
    earliest join date of all tickets that resolve to it.
    """
    return resolve_upgrade_chains(Warehouse.at(spark, data_dir))
