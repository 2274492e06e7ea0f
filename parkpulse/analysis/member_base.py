"""Member base metrics that supplement the report's month-end snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, last_day, least, lit

from parkpulse.analysis.pass_history import build_status_spells
from parkpulse.defaults import AS_OF, HISTORY_START
from parkpulse.functions.dates import last_complete_month, shifted_month_end
from parkpulse.functions.rules import OPEN_END_DATE, is_upgraded
from parkpulse.functions.values import all_not_null, safe_divide
from parkpulse.measures.active import (
    ANY_TENURE,
    count_active,
    dated_memberships,
    with_active_counts,
)
from parkpulse.measures.churn import summarize_churn
from parkpulse.measures.intake import count_new_members, count_upgrades
from parkpulse.measures.parks import PARK, PARK_MONTH, reported_locations
from parkpulse.measures.revenue import revenue_lines, trading_months
from parkpulse.operators.frames import union_all
from parkpulse.operators.intervals import (
    Span,
    explode_months,
    level_changes,
    levels_at,
    merge_intervals,
)
from parkpulse.plans.snapshot import net_change, join_to_spine
from parkpulse.sources.warehouse import Warehouse

DAYS_PER_WEEK = 7


def _build_ticket_spells(
    warehouse: Warehouse, start: Column, stop: Column
) -> DataFrame:
    tickets = dated_memberships(warehouse).where(all_not_null("sk_ticket"))
    return merge_intervals(tickets, [*PARK, "sk_ticket"], start, stop)


def _build_month_end_spells(warehouse: Warehouse) -> DataFrame:
    return _build_ticket_spells(
        warehouse, last_day("sk_date_join"), last_day("sk_date_termination")
    )


def build_member_rollforward(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Build the roll-forward (opening + entered - exited = closing) per reported park-month.

    Counts are based on the tickets active at each month end.
    """
    spells = _build_month_end_spells(warehouse)
    start = col("start")
    stop = col("stop")
    weight = lit(1)
    spans = {
        "entered": Span(start, shifted_month_end(start, 1), weight),
        "exited": Span(stop, shifted_month_end(stop, 1), weight),
        "closing": Span(start, stop, weight),
    }
    measure_fns = [count_new_members, count_upgrades, summarize_churn]
    reported = join_to_spine(
        trading_months(warehouse),
        as_of,
        (measure_fn(warehouse) for measure_fn in measure_fns),
    ).select(*PARK_MONTH, net_change().alias("reported_net_change"))
    net_movement = col("entered") - col("exited")
    changes = level_changes(spells, PARK, "month_end", spans)
    return levels_at(reported, changes, PARK, "month_end").select(
        *PARK_MONTH,
        (col("closing") - net_movement).alias("opening"),
        *spans,
        "reported_net_change",
        (net_movement - col("reported_net_change")).alias("unexplained"),
    )


def count_daily_active(warehouse: Warehouse) -> DataFrame:
    """Count active tickets per park and trading day, with the week-over-week change."""
    spells = _build_ticket_spells(
        warehouse, col("sk_date_join"), col("sk_date_termination")
    )
    start = col("start")
    stop = col("stop")
    weight = lit(1)
    spans = {
        "members_active": Span(start, stop, weight),
        "week_before": Span(
            date_add(start, DAYS_PER_WEEK), date_add(stop, DAYS_PER_WEEK), weight
        ),
    }
    trading_days = revenue_lines(warehouse).select(
        col("sk_date_record").alias("trading_day"), *PARK
    )
    changes = level_changes(spells, PARK, "trading_day", spans)
    return (
        levels_at(trading_days.distinct(), changes, PARK, "trading_day")
        .withColumn("change_7d", col("members_active") - col("week_before"))
        .drop("week_before")
    )


def find_spine_gaps(warehouse: Warehouse, since: date, as_of: date) -> DataFrame:
    """Find complete park-months from ``since`` onward with active members but no revenue lines."""
    parks = reported_locations(warehouse).select(
        col("sk_location_active").alias("sk_location")
    )
    calendar = explode_months(
        parks, lit(since), lit(last_complete_month(as_of)), "month_end"
    )
    revenue_months = trading_months(warehouse).withColumn(
        "last_revenue_month", col("month_end")
    )
    last_revenue_month = F.max("last_revenue_month").over(
        Window.partitionBy(*PARK).orderBy("month_end")
    )
    gap_months = (
        union_all([calendar.distinct(), revenue_months])
        .withColumn("last_revenue_month", last_revenue_month)
        .where(~col("last_revenue_month").eqNullSafe(col("month_end")))
    )
    return (
        with_active_counts(warehouse, gap_months, ANY_TENURE)
        .where(col("members_active") > 0)
        .select(*PARK_MONTH, "members_active", "last_revenue_month")
    )


def count_under_notice(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Count active tickets and those pending cancellation per reported park-month."""
    has_valid_notice = (
        all_not_null("sk_date_cancel")
        & (col("sk_date_termination") < OPEN_END_DATE)
        & ~is_upgraded()
    )
    cancelled = dated_memberships(warehouse).where(
        all_not_null("sk_ticket") & has_valid_notice
    )
    notice_periods = merge_intervals(
        cancelled,
        [*PARK, "sk_ticket"],
        last_day(greatest("sk_date_join", "sk_date_cancel")),
        last_day("sk_date_termination"),
    )
    spans = {"under_notice": Span(col("start"), col("stop"), lit(1))}
    changes = level_changes(notice_periods, PARK, "month_end", spans)
    counts = levels_at(
        join_to_spine(count_active(warehouse), as_of), changes, PARK, "month_end"
    )
    return counts.withColumn(
        "notice_share", safe_divide(col("under_notice"), col("members_active"))
    )


def count_paused(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Count active tickets and the paused subset per reported park-month.

    Memberships and pauses are joined as month-end intervals. A ticket can have only a few of
    these, which limits join fan-out.
    """
    pause_start = last_day("valid_from")
    pause_end = last_day("valid_to")
    pauses = build_status_spells(warehouse).where(
        (col("status") == "paused") & ~pause_start.eqNullSafe(pause_end)
    )
    spells_with_pauses = _build_month_end_spells(warehouse).join(pauses, "sk_ticket")
    paused_span = Span(greatest("start", pause_start), least("stop", pause_end), lit(1))
    changes = level_changes(
        spells_with_pauses, PARK, "month_end", {"members_paused": paused_span}
    )
    counts = levels_at(
        join_to_spine(count_active(warehouse), as_of), changes, PARK, "month_end"
    )
    return counts.withColumn(
        "paused_share", safe_divide(col("members_paused"), col("members_active"))
    )


def member_roll_forward(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile each park's opening and closing member counts with the reported net change.

    ``entered`` and ``exited`` compare the tickets active at consecutive month ends. ``unexplained``
    is the part of that movement not accounted for by the snapshot's joins, upgrades and churn.
    """
    return build_member_rollforward(Warehouse.at(spark, data_dir), as_of)


def daily_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active membership counts per park and trading day.

    ``change_7d`` compares with the same weekday a week before, whether or not the park traded then.
    """
    return count_daily_active(Warehouse.at(spark, data_dir))


def spine_gaps(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, since: date = HISTORY_START
) -> DataFrame:
    """Return park-months with active members that the report omits because they have no revenue.

    Gaps are typically caused by a refit or a closure. Each row includes the active member count
    and the park's last month with revenue.
    """
    return find_spine_gaps(Warehouse.at(spark, data_dir), since, as_of)


def members_under_notice(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count active members who have cancelled but are not yet reported as churn.

    One row per park and complete month, with the month-end count and share. Upgrades are excluded,
    and a notice on a ticket with no end date is treated as withdrawn.
    """
    return count_under_notice(Warehouse.at(spark, data_dir), as_of)


def paused_members(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count members who are reported as active while their membership is paused.

    One row per park and complete month. A ticket's month-end status comes from the pass event log,
    regardless of where the pause was recorded.
    """
    return count_paused(Warehouse.at(spark, data_dir), as_of)
