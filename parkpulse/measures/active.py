"""Active membership counts at month end, in total and by tenure band."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, least, lit

from parkpulse.functions.values import null_unless, all_not_null
from parkpulse.measures.parks import PARK, map_to_park
from parkpulse.measures.revenue import trading_months
from parkpulse.operators.intervals import (
    Gauge,
    Span,
    trim_overlap,
    level_changes,
    longest_interval_per_start,
    evaluate_gauges,
)
from parkpulse.sources.warehouse import Warehouse

Bands = Mapping[str, tuple[int, int | None]]

# First and last day of membership in each band; the join date is day 1.
ANY_TENURE: Bands = {"members_active": (1, None)}
TENURE_BANDS: Bands = {
    "active_age_lt1m": (1, 29),
    "active_age_1to3m": (30, 90),
    "active_age_3to6m": (91, 182),
    "active_age_6to9m": (183, 273),
    "active_age_9to12m": (274, 364),
    "active_age_12m_plus": (365, None),
}


def dated_memberships(warehouse: Warehouse) -> DataFrame:
    """Return memberships at reported parks that have a join date; only these can be active."""
    return map_to_park(
        warehouse, warehouse["fact_membership"].where(all_not_null("sk_date_join"))
    )


def _tenure_band_span(first_day: int, last_day: int | None) -> Span:
    """Return the span of month ends a membership spends in a band. Null tickets are not counted."""
    band_start = date_add("start", first_day - 1)
    band_stop = (
        col("stop") if last_day is None else least("stop", date_add("start", last_day))
    )
    return Span(
        F.last_day(band_start), F.last_day(band_stop), all_not_null("sk_ticket")
    )


def active_gauge(warehouse: Warehouse, bands: Bands) -> Gauge:
    """Build a gauge of distinct active tickets per band at month end; null if no row is active.

    A membership passes through each band once, so each band adds one interval. This keeps the cost
    independent of membership duration.
    """
    ticket_keys = [*PARK, "sk_ticket"]
    intervals = longest_interval_per_start(
        dated_memberships(warehouse),
        ticket_keys,
        col("sk_date_join"),
        col("sk_date_termination"),
    )
    ticket_window = Window.partitionBy(*ticket_keys).orderBy("start")
    spans = {
        name: trim_overlap(_tenure_band_span(*days), ticket_window)
        for name, days in bands.items()
    }
    spans["active_rows"] = Span(F.last_day("start"), F.last_day("stop"), lit(1))
    counts = null_unless(col("active_rows") > 0, {name: col(name) for name in bands})
    return Gauge(level_changes(intervals, PARK, "month_end", spans), counts)


def with_active_counts(
    warehouse: Warehouse, park_months: DataFrame, bands: Bands
) -> DataFrame:
    """Add the counts from :func:`active_gauge` to ``park_months``."""
    return evaluate_gauges(
        park_months, [active_gauge(warehouse, bands)], PARK, "month_end"
    )


def count_active(warehouse: Warehouse, bands: Bands = ANY_TENURE) -> DataFrame:
    """Count active tickets per band for each trading park-month that has an active row."""
    counts = with_active_counts(warehouse, trading_months(warehouse), bands)
    return counts.where(all_not_null(*bands))


def active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active memberships per park at each month end.

    Each ticket is counted once, based only on its dates. Park-months without revenue are omitted.
    """
    return count_active(Warehouse.at(spark, data_dir))


def tenure_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active memberships per park at month end in each of the six ``TENURE_BANDS``.

    A ticket with multiple join dates can appear in multiple bands.
    """
    return count_active(Warehouse.at(spark, data_dir), TENURE_BANDS)
