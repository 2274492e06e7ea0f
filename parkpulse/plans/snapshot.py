"""The month-end snapshot: 49 membership measures per park and complete month with revenue."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from parkpulse.defaults import AS_OF
from parkpulse.functions.dates import last_complete_month
from parkpulse.functions.values import coalesce_zero, safe_divide
from parkpulse.measures.active import ANY_TENURE, TENURE_BANDS, active_gauge
from parkpulse.measures.addons import count_parent_addons
from parkpulse.measures.churn import (
    DURATION_MEASURES,
    POOLED_DURATION_MEASURES,
    REASON_MEASURES,
    churn_gauge,
)
from parkpulse.measures.cohorts import (
    RETAINED_MEASURES,
    count_intake_and_retention,
    withhold_immature,
)
from parkpulse.measures.intake import count_reactivated, count_upgrades
from parkpulse.measures.parks import PARK, PARK_MONTH
from parkpulse.measures.revenue import sum_revenue
from parkpulse.measures.satisfaction import SCORE_MEASURES, count_satisfaction
from parkpulse.measures.socks import count_attached_socks
from parkpulse.operators.intervals import evaluate_gauges
from parkpulse.sources.published import publish
from parkpulse.sources.scratch import job_folder
from parkpulse.sources.warehouse import Warehouse

SNAPSHOT_TABLE = "month_end_snapshot"
SNAPSHOT_KEY = ["sk_date_record", "sk_location"]

# The published measures, in the order that the reporting model expects.
MEASURES = [
    "members_active",
    "potentials_total",
    "potentials_inpark",
    "potentials_online",
    "new_members_total",
    "new_members_inpark",
    "new_members_online",
    "upgrades_total",
    "new_members_excl_upgrades",
    "new_members_parent_addons",
    "parent_addons_under18",
    "members_reactivated",
    *REASON_MEASURES,
    "churn_first_month",
    "members_net_change",
    "osat_member_count",
    *SCORE_MEASURES,
    "socks_w_mbr_capped",
    "socks_w_mbr_capped_inpark",
    "sock_attach_rate_inpark",
    "recurring_dues_collected",
    "new_dues_collected_with_refunds",
    *DURATION_MEASURES,
    *POOLED_DURATION_MEASURES,
    "retention_cohort_size",
    *RETAINED_MEASURES,
    *TENURE_BANDS,
]


def join_to_spine(
    spine: DataFrame, as_of: date, measure_dfs: Iterable[DataFrame] = ()
) -> DataFrame:
    """Left join each measure group to the spine's complete months, with nulls where unmatched."""
    df = spine.where(col("month_end") <= last_complete_month(as_of))
    for measure_df in measure_dfs:
        df = df.join(measure_df, PARK_MONTH, "left")
    return df


def new_members_excluding_upgrades() -> Column:
    """Return new tickets minus upgrades, since each upgrade creates a ticket in the same month."""
    return coalesce_zero("new_members_total") - coalesce_zero("upgrades_total")


def net_change() -> Column:
    """Return the monthly net change in members: new members excluding upgrades, minus churn."""
    return new_members_excluding_upgrades() - coalesce_zero("churn_total")


def filter_complete_months(
    warehouse: Warehouse, as_of: date, membership_date_col: str = "sk_date_join"
) -> Warehouse:
    """Filter out fact rows dated after the last complete month.

    The filter uses the stored date columns, so it is pushed down to the scans.
    """
    return warehouse.through(
        last_complete_month(as_of),
        fact_membership=membership_date_col,
        fact_revenue="sk_date_record",
        fact_pass_event="sk_date",
        fact_survey_response="sk_date_survey",
    )


def build_snapshot(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Build the snapshot for the run date ``as_of``. Row order is not guaranteed."""
    return assemble_snapshot(
        sum_revenue(filter_complete_months(warehouse, as_of)), warehouse, as_of
    )


def assemble_snapshot(
    revenue_totals: DataFrame, warehouse: Warehouse, as_of: date
) -> DataFrame:
    """Combine precomputed potentials and dues with all other measures from ``warehouse``.

    Each measure group is aggregated to park-month grain before joining, so the wide joins are
    small. Groups scan the fact tables separately instead of sharing a cache, so each gets its own
    column pruning and predicate pushdown. Only the sock measures need unfiltered dates, because a
    later sale or new member changes how an earlier booking is counted.
    """
    facts = filter_complete_months(warehouse, as_of)
    facts_by_upgrade, facts_by_termination = (
        filter_complete_months(warehouse, as_of, date_col)
        for date_col in ("sk_date_upgrade", "sk_date_termination")
    )
    flow_measures = join_to_spine(
        revenue_totals,
        as_of,
        [
            count_intake_and_retention(facts),
            count_upgrades(facts_by_upgrade),
            count_parent_addons(facts),
            count_reactivated(facts),
            count_satisfaction(facts),
            count_attached_socks(warehouse),
        ],
    )
    gauges = [
        churn_gauge(facts_by_termination),
        active_gauge(facts, {**ANY_TENURE, **TENURE_BANDS}),
    ]
    measures = evaluate_gauges(flow_measures, gauges, PARK, "month_end")
    derived_cols = {
        "new_members_excl_upgrades": new_members_excluding_upgrades(),
        "members_net_change": net_change(),
        "sock_attach_rate_inpark": safe_divide(
            col("socks_w_mbr_capped_inpark"), col("new_members_inpark")
        ),
    }
    return withhold_immature(measures.withColumns(derived_cols), as_of).selectExpr(
        "month_end AS sk_date_record",
        "sk_location",
        *(f"CAST({name} AS DOUBLE) AS {name}" for name in MEASURES),
    )


def publish_snapshot(
    spark: SparkSession,
    source: str | Warehouse,
    output_dir: str | None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish and return the monthly snapshot for ``as_of``, which defaults to today.

    ``source`` is a warehouse or its location. All twelve inputs are validated against their schemas
    before anything is written. The Parquet directory ``month_end_snapshot`` under ``output_dir`` is
    replaced once the new output is complete. The result is sorted with the latest month first.
    """
    warehouse = Warehouse.at(spark, source) if isinstance(source, str) else source
    snapshot = build_snapshot(warehouse.checked(), as_of or date.today())
    published_df = publish(snapshot, job_folder(spark, output_dir, SNAPSHOT_TABLE))
    return published_df.orderBy(desc("sk_date_record"), "sk_location")


def month_end_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the full report: 49 membership measures per park and complete month.

    Calls :func:`publish_snapshot` with a fixed as-of date. The columns are documented in
    ``docs/snapshot_columns.md``.
    """
    return publish_snapshot(spark, data_dir, output_dir, as_of)
