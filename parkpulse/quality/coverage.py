"""Find activity in the pass event log that the other fact tables do not account for."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, last_day, lit, when

from parkpulse.functions.rules import PassEvent
from parkpulse.functions.values import all_not_null
from parkpulse.measures.events import ticket_events
from parkpulse.measures.parks import PARK, map_to_park
from parkpulse.measures.revenue import revenue_lines
from parkpulse.operators.frames import union_all
from parkpulse.operators.intervals import Span, level_changes, levels_at, open_end
from parkpulse.sources.warehouse import Warehouse


def count_uncovered_activity(warehouse: Warehouse) -> DataFrame:
    """Count ticket-days with a check-in or payment per park-month, by ticket status on that day.

    Events are not joined to membership rows. Both are reduced to daily grain, and running totals
    per ticket give the number of membership rows that have started and that are still active.
    """
    join_date = col("sk_date_join")
    weight = lit(1)
    spans = {
        "begun": Span(join_date, open_end(), weight),
        "running": Span(join_date, coalesce("sk_date_termination", open_end()), weight),
    }
    tickets = warehouse["fact_membership"].where(all_not_null("sk_ticket"))
    changes = level_changes(tickets, ["sk_ticket"], "sk_date", spans)
    events = map_to_park(
        warehouse, ticket_events(warehouse, PassEvent.CHECKED_IN, PassEvent.PAID)
    )
    ticket_days = events.select("sk_ticket", "sk_date", *PARK, "eventtype").distinct()
    has_started = col("begun") > 0
    return (
        levels_at(ticket_days, changes, ["sk_ticket"], "sk_date")
        .groupBy(last_day("sk_date").alias("month_end"), *PARK, "eventtype")
        .agg(
            count("*").alias("ticket_days"),
            count_if(has_started & (col("running") == 0)).alias("after_end"),
            count_if(~has_started).alias("without_join"),
        )
    )


def find_revenue_outages(warehouse: Warehouse) -> DataFrame:
    """Find periods in which a park has member check-ins but no revenue lines."""
    sales = revenue_lines(warehouse).select(
        *PARK, col("sk_date_record").alias("sk_date")
    )
    visits = map_to_park(warehouse, ticket_events(warehouse, PassEvent.CHECKED_IN))
    sale_date = when(col("eventtype").isNull(), col("sk_date"))
    running_window = Window.partitionBy(*PARK).orderBy("sk_date")
    return (
        union_all([sales, visits.select(*PARK, "sk_date", "eventtype")])
        .groupBy(*PARK, "sk_date")
        .agg(F.max(sale_date).alias("sold_on"), count("eventtype").alias("check_ins"))
        .withColumn("last_revenue_day", F.max("sold_on").over(running_window))
        .where(col("sold_on").isNull())
        .groupBy(*PARK, "last_revenue_day")
        .agg(
            F.min("sk_date").alias("first_visit"),
            F.max("sk_date").alias("last_visit"),
            count("*").alias("visited_days"),
            F.sum("check_ins").alias("check_ins"),
        )
    )


def activity_outside_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report check-ins and payments on inactive tickets to detect unpaid entry and billing errors.

    Returns one row per month, ``eventtype`` and park where the event occurred, counting each ticket
    once per day. ``after_end`` counts days on which the membership had ended. ``without_join``
    counts days before the ticket's first join date, or for tickets with no join date. A membership
    at any location counts as coverage for the day.
    """
    return count_uncovered_activity(Warehouse.at(spark, data_dir))


def revenue_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a park has visits but no revenue, which may indicate a missing load.

    The snapshot understates such months without showing a gap. Returns one row per period without
    revenue. ``last_revenue_day`` is the last day with revenue before that period, or null if there
    is none. Low-traffic parks can have such days by chance, so investigate periods with many
    ``check_ins`` first.
    """
    return find_revenue_outages(Warehouse.at(spark, data_dir))
