"""Check-in analysis: dormant members, churn by visit frequency, activation and park usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    datediff,
    exists,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    last_day,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from parkpulse.defaults import AS_OF, HISTORY_START
from parkpulse.functions.dates import end_of_month, shifted_month_end
from parkpulse.functions.rules import (
    BILLING_CYCLE_DAYS,
    PassEvent,
    is_active_on,
    is_churned,
    cohort_maturity_date,
)
from parkpulse.functions.values import all_not_null, safe_divide
from parkpulse.measures.events import ticket_events
from parkpulse.measures.intake import new_memberships
from parkpulse.measures.parks import PARK, PARK_MONTH, map_to_park, map_to_park_month
from parkpulse.operators.frames import constant_rows, explode_variants, union_all
from parkpulse.operators.intervals import (
    Span,
    explode_months,
    level_changes,
    levels_at,
    merge_intervals,
)
from parkpulse.operators.merging import add_up
from parkpulse.sources.published import publish
from parkpulse.sources.scratch import job_folder, materialize
from parkpulse.sources.warehouse import Warehouse

DORMANT_DAYS = 60
FIRST_WEEK_DAYS = 7
FREQUENT_VISIT_DAYS = 4
# 2 ** 14 registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def get_check_ins(warehouse: Warehouse) -> DataFrame:
    """Return check-in events with a non-null ticket and date, across all locations."""
    return ticket_events(warehouse, PassEvent.CHECKED_IN)


def _get_tickets(warehouse: Warehouse) -> DataFrame:
    return warehouse["fact_membership"].where(all_not_null("sk_ticket"))


def find_dormant_tickets(
    warehouse: Warehouse, as_of: date, idle_days: int = DORMANT_DAYS
) -> DataFrame:
    """Return active tickets idle for at least ``idle_days`` since their last visit or join date."""
    members = (
        map_to_park(warehouse, _get_tickets(warehouse).where(is_active_on(as_of)))
        .groupBy(*PARK, "sk_ticket")
        .agg(F.min("sk_date_join").alias("joined_on"))
    )
    latest_check_ins = (
        get_check_ins(warehouse)
        .where(col("sk_date") <= as_of)
        .groupBy("sk_ticket")
        .agg(F.max("sk_date").alias("last_seen"))
    )
    last_visit = when(col("last_seen") >= col("joined_on"), col("last_seen"))
    return (
        members.join(latest_check_ins, "sk_ticket", "left")
        .select(*members.columns, last_visit.alias("last_visit"))
        .withColumn(
            "idle_days", datediff(lit(as_of), coalesce("last_visit", "joined_on"))
        )
        .where(col("idle_days") >= idle_days)
    )


def explode_member_months(
    memberships: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Explode memberships to one row per active month end; ``leaves`` flags next-month churn."""
    last_active_month = shifted_month_end("sk_date_termination", -1)
    active_months = explode_months(
        memberships.where(all_not_null("sk_ticket", "sk_date_join")),
        greatest("sk_date_join", lit(start_date)),
        least(last_active_month, lit(end_date)),
        "month_end",
    )
    churns_next_month = is_churned() & (col("month_end") == last_active_month)
    return active_months.withColumn("leaves", churns_next_month.eqNullSafe(True))


def _build_ticket_histories(warehouse: Warehouse) -> DataFrame:
    """Collect each ticket's active intervals (``spells``) and pre-churn month ends (``leaves``)."""
    join_month = last_day("sk_date_join")
    end_month = last_day("sk_date_termination")
    tickets = _get_tickets(warehouse).where(all_not_null("sk_date_join"))
    active_intervals = merge_intervals(tickets, ["sk_ticket"], join_month, end_month)
    pre_churn_months = (
        tickets.where(is_churned() & (join_month < end_month))
        .groupBy("sk_ticket")
        .agg(collect_set(shifted_month_end(end_month, -1)).alias("leaves"))
    )
    return (
        active_intervals.groupBy("sk_ticket")
        .agg(collect_list(struct("start", "stop")).alias("spells"))
        .join(pre_churn_months, "sk_ticket", "left")
    )


def compute_churn_by_visit_frequency(
    warehouse: Warehouse, since: date, as_of: date
) -> DataFrame:
    """Compute next-month churn by number of visit days, where the next month is complete.

    To avoid exploding memberships by month, all members are first counted in the zero-visit bucket
    using running totals, then visitors are moved to their actual bucket. Each month's visit days
    are tracked in an integer bitmask.
    """
    last_month = end_of_month(as_of, -2)
    month = col("month_end")
    histories = materialize(_build_ticket_histories(warehouse))
    baseline = histories.withColumn("visit_days", lit(0))
    intervals = baseline.select("visit_days", inline("spells"))
    churn_events = baseline.select("visit_days", explode("leaves").alias("exit"))
    spans = {
        "members": Span(col("start"), col("stop"), lit(1)),
        "left_next_month": Span(col("exit"), shifted_month_end("exit", 1), lit(1)),
    }
    deltas = level_changes(
        union_all([intervals, churn_events]), ["visit_days"], "month_end", spans
    )
    zero_visit_bucket = constant_rows(warehouse.spark, [{"visit_days": 0}])
    month_spine = explode_months(
        zero_visit_bucket, lit(since), lit(last_month), "month_end"
    )

    day_bitmask = bit_or(expr("shiftleft(1, day(sk_date) - 1)"))
    adjustments = [
        {"visit_days": bucket} | {name: col(name) * sign for name in spans}
        for bucket, sign in ((col("visit_days"), 1), (0, -1))
    ]
    visitor_adjustments = (
        get_check_ins(warehouse)
        .where(col("sk_date").between(since.replace(day=1), last_month))
        .groupBy("sk_ticket", last_day("sk_date").alias("month_end"))
        .agg(
            least(bit_count(day_bitmask), lit(FREQUENT_VISIT_DAYS)).alias("visit_days")
        )
        .join(histories, "sk_ticket")
        .where(
            exists("spells", lambda span: (span.start <= month) & (month < span.stop))
        )
        .groupBy("month_end", "visit_days")
        .agg(
            count("*").alias("members"),
            count_if(array_contains("leaves", month)).alias("left_next_month"),
        )
        .select("month_end", explode_variants(adjustments))
    )
    baseline_totals = levels_at(month_spine, deltas, ["visit_days"], "month_end")
    return (
        add_up(
            union_all([baseline_totals, visitor_adjustments]),
            ["month_end", "visit_days"],
        )
        .where(col("members") > 0)
        .withColumn("churn_rate", safe_divide(col("left_next_month"), col("members")))
    )


def count_visits_by_park_pair(warehouse: Warehouse) -> DataFrame:
    """Count visit days and visitors for each pair of home park and visited park."""
    latest_first = struct(-unix_micros("loaded_at"), "sk_location")
    home_parks = (
        map_to_park(warehouse, _get_tickets(warehouse))
        .groupBy("sk_ticket")
        .agg(F.min(latest_first)["sk_location"].alias("home_park"))
    )
    home_park_total = F.sum("visits").over(Window.partitionBy("home_park"))
    return (
        map_to_park(warehouse, get_check_ins(warehouse))
        .groupBy("sk_ticket", col("sk_location").alias("visited_park"))
        .agg(count_distinct("sk_date").alias("visits"))
        .join(home_parks, "sk_ticket")
        .groupBy("home_park", "visited_park")
        .agg(F.sum("visits").alias("visits"), count("*").alias("members"))
        .withColumn("share_of_home_visits", col("visits") / home_park_total)
    )


def measure_activation(warehouse: Warehouse, since: date, as_of: date) -> DataFrame:
    """Count members with a first-week or first-cycle check-in, per park and complete join month.

    ``since`` should not precede the start of the pass log, as earlier visits are not recorded.
    """
    start_date = since.replace(day=1)
    month = col("month_end")
    visits = (
        get_check_ins(warehouse)
        .where(col("sk_date").between(start_date, as_of))
        .groupBy("sk_ticket")
        .agg(collect_set("sk_date").alias("days"))
    )
    first_visit = array_min(F.filter("days", lambda day: day >= col("joined")))
    lag_days = col("waited")
    week_elapsed = date_add(month, FIRST_WEEK_DAYS) <= as_of
    cycle_elapsed = cohort_maturity_date(month, 1) <= as_of
    metrics = {
        "joiners": count("*"),
        "visited_in_first_week": when(
            week_elapsed, count_if(lag_days <= FIRST_WEEK_DAYS)
        ),
        "visited_in_first_cycle": when(
            cycle_elapsed, count_if(lag_days <= BILLING_CYCLE_DAYS)
        ),
        "never_visited": when(cycle_elapsed, count_if(lag_days.isNull())),
    }
    return (
        new_memberships(warehouse)
        .where(all_not_null("sk_ticket"))
        .where(col("sk_date_join").between(start_date, end_of_month(as_of, -1)))
        .groupBy(*PARK_MONTH, "sk_ticket")
        .agg(F.min("sk_date_join").alias("joined"))
        .join(visits, "sk_ticket", "left")
        .withColumn("waited", datediff(first_visit, "joined"))
        .groupBy(*PARK_MONTH)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


def build_visitor_sketches(warehouse: Warehouse) -> DataFrame:
    """Build a HyperLogLog sketch of checked-in tickets for each park-month."""
    return (
        map_to_park_month(warehouse, get_check_ins(warehouse), "sk_date")
        .groupBy(*PARK_MONTH)
        .agg(hll_sketch_agg("sk_ticket", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct visitors per park and across all parks, by month, year and all time."""
    month = col("month_end")
    grouping_sets = [
        {"area": area, "period": period}
        for area in (col("sk_location").cast("string"), "all")
        for period in (date_format(month, "yyyy-MM"), date_format(month, "yyyy"), "all")
    ]
    return (
        sketches.select("sketch", explode_variants(grouping_sets))
        .groupBy("area", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visiting_members"))
    )


def dormant_members(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List active members who have stopped visiting, so parks can reach them before they cancel.

    Returns one row per park and ticket that has not checked in anywhere for 60 days or more.
    """
    return find_dormant_tickets(Warehouse.at(spark, data_dir), as_of)


def churn_by_visit_frequency(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, since: date = HISTORY_START
) -> DataFrame:
    """Report next-month churn by monthly visit frequency.

    Returns one row per month and number of days with a check-in, where 4 means four or more.
    """
    return compute_churn_by_visit_frequency(Warehouse.at(spark, data_dir), since, as_of)


def cross_park_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each park's members check in, to show how much they use other parks.

    A ticket's home park comes from its latest record. A visit is a day with a check-in at a park.
    """
    return count_visits_by_park_pair(Warehouse.at(spark, data_dir))


def new_member_activation(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, since: date = HISTORY_START
) -> DataFrame:
    """Report how soon each park's new members make their first visit.

    Returns one row per park and complete join month. Check-ins at any park count, from the join
    date through ``as_of``. Each metric is null until its window (a week or a billing cycle) has
    elapsed since the end of the join month. ``never_visited`` is null until the cycle has elapsed.
    """
    return measure_activation(Warehouse.at(spark, data_dir), since, as_of)


def approx_visiting_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ``visitor_sketches`` table and estimate distinct visitors by area and period.

    ``area`` is a park key or 'all', and ``period`` is a month, a year or 'all'. Distinct counts
    are not additive, so rollups merge the sketches instead.
    """
    sketches = build_visitor_sketches(Warehouse.at(spark, data_dir))
    return estimate_visitors(
        publish(sketches, job_folder(spark, output_dir, "visitor_sketches"))
    )
