"""Membership analysis at the customer, household and family level."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    nullif,
)

from parkpulse.defaults import AS_OF
from parkpulse.functions.values import all_not_null
from parkpulse.operators.frames import spread, union_all
from parkpulse.operators.graphs import connected_components
from parkpulse.operators.intervals import (
    longest_interval_per_start,
    merge_intervals,
    open_end,
    with_spell_start,
)
from parkpulse.operators.joins import skew_aware_join
from parkpulse.sources.scratch import materialize
from parkpulse.sources.warehouse import Warehouse

# The overlap join can fan out quadratically, so its slices are much smaller than the default.
ACTIVE_TICKETS_PER_SLICE = 500


def merge_household_spells(warehouse: Warehouse) -> DataFrame:
    """Merge each household's memberships into spells (periods of continuous membership).

    Spells are computed from one row per household and join date, then joined back to the tickets.
    This avoids sorting all rows of a catch-all household in a single task.
    """
    household_keys = ["sk_household"]
    join_date = col("sk_date_join")
    end_date = col("sk_date_termination")
    memberships = (
        warehouse["fact_membership"]
        .where(all_not_null(*household_keys, "sk_date_join"))
        .where(end_date.isNull() | (end_date >= join_date))
    )
    longest_intervals = longest_interval_per_start(
        memberships, household_keys, join_date, end_date, count("*").alias("rows")
    )
    spell_intervals = with_spell_start(longest_intervals, household_keys)
    tickets = memberships.select(*household_keys, join_date.alias("start"), "sk_ticket")
    previous_end = lag("spell_end").over(
        Window.partitionBy(*household_keys).orderBy("spell_start")
    )
    return (
        skew_aware_join(
            tickets, spell_intervals, [*household_keys, "start"], counted_in="rows"
        )
        .groupBy(*household_keys, "spell_start")
        .agg(
            nullif(F.max("stop"), open_end()).alias("spell_end"),
            count_distinct("sk_ticket").alias("tickets"),
        )
        .withColumn("days_since_previous", datediff("spell_start", previous_end))
    )


def find_overlapping_tickets(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Find pairs of tickets held concurrently by the same customer before ``as_of``.

    An overlap begins when one ticket starts while another is active, so tickets are joined only on
    their customer's distinct start dates, whose count is bounded by the date range. Every match is
    a true overlap, which avoids comparing all pairs of a customer's tickets.
    """
    customer_key = "sk_jumpercustomer"
    intervals = materialize(
        merge_intervals(
            warehouse["fact_membership"].where(
                all_not_null(customer_key, "sk_ticket", "sk_date_join")
            ),
            [customer_key, "sk_ticket"],
            col("sk_date_join"),
            least("sk_date_termination", lit(as_of)),
        )
    )
    start_dates = (
        intervals.groupBy(customer_key)
        .agg(collect_set("start").alias("days"), count("*").alias("terms"))
        .where(col("terms") > 1)
    )
    start = col("start")
    stop = col("stop")
    ticket = col("sk_ticket")
    day = col("day")
    active_day = explode(F.filter("days", lambda d: (start <= d) & (d < stop)))
    active_tickets = (
        skew_aware_join(intervals, start_dates, [customer_key])
        .select(*intervals.columns, active_day.alias("day"))
        .transform(spread, "sk_ticket")
    )
    ticket_starts = intervals.select(
        customer_key, start.alias("day"), ticket.alias("new"), stop.alias("until")
    )
    return (
        skew_aware_join(
            active_tickets,
            ticket_starts,
            [customer_key, "day"],
            rows_per_slice=ACTIVE_TICKETS_PER_SLICE,
        )
        .where((start < day) | (ticket < col("new")))
        .groupBy(
            customer_key,
            least(ticket, "new").alias("ticket_a"),
            greatest(ticket, "new").alias("ticket_b"),
        )
        .agg(
            F.min(day).alias("first_day"),
            F.sum(datediff(least(stop, "until"), day))
            .cast("int")
            .alias("overlap_days"),
        )
    )


def build_family_edges(warehouse: Warehouse) -> DataFrame:
    """Build edges from holder to purchaser, and from each row to its household's min customer key."""
    customer_cols = ("sk_jumpercustomer", "sk_purchasingcustomer")
    purchase_edges = (
        warehouse["fact_membership"]
        .select(
            "sk_household",
            least(*customer_cols).alias("a"),
            greatest(*customer_cols).alias("b"),
        )
        .where(all_not_null("a"))
    )
    household_members = purchase_edges.where(all_not_null("sk_household")).drop("b")
    household_roots = household_members.groupBy("sk_household").agg(
        F.min("a").alias("b"), count("*").alias("rows")
    )
    household_edges = skew_aware_join(
        household_members, household_roots, ["sk_household"], counted_in="rows"
    )
    return union_all([purchase_edges, household_edges]).select("a", "b")


def group_families(warehouse: Warehouse) -> DataFrame:
    """Return each customer with the minimum key and size of their family (connected component)."""
    members = connected_components(build_family_edges(warehouse))
    families = members.groupBy("label").agg(
        F.min("node").alias("family_id"), count("*").alias("family_size")
    )
    members_with_family = skew_aware_join(
        members, families, ["label"], counted_in="family_size"
    )
    return members_with_family.select(
        col("node").alias("sk_customer"), "family_id", "family_size"
    )


def household_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's continuous membership spells, merging overlapping memberships.

    One row per spell, with its ticket count and the gap since the previous spell. A membership that
    starts on the day another ends extends the spell. ``spell_end`` is null for ongoing spells.
    """
    return merge_household_spells(Warehouse.at(spark, data_dir))


def overlapping_memberships(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find customers with concurrent memberships, who are double-counted and may be double-billed.

    One row per customer and ticket pair, with the overlap's first day and total number of days.
    """
    return find_overlapping_tickets(Warehouse.at(spark, data_dir), as_of)


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into families, linked transitively by purchases and shared households.

    In practice, customers sign up and churn as a family. ``family_id`` is the minimum customer key
    in the family.
    """
    return group_families(Warehouse.at(spark, data_dir))
