"""Ticket-level detail for drilling down into the snapshot's counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from parkpulse.defaults import AS_OF
from parkpulse.functions.dates import shifted_month_end
from parkpulse.functions.values import all_not_null
from parkpulse.measures.active import dated_memberships
from parkpulse.measures.addons import addon_sales
from parkpulse.measures.churn import churned_memberships
from parkpulse.measures.intake import (
    new_memberships,
    reactivations,
    upgraded_memberships,
)
from parkpulse.measures.parks import PARK, PARK_MONTH
from parkpulse.measures.revenue import trading_months
from parkpulse.operators.frames import spread, union_all
from parkpulse.operators.intervals import explode_months, longest_interval_per_start
from parkpulse.operators.joins import broadcast_if_small
from parkpulse.plans.snapshot import filter_complete_months
from parkpulse.sources.published import publish
from parkpulse.sources.scratch import job_folder, materialize
from parkpulse.sources.warehouse import Warehouse

DETAIL_TABLE = "snapshot_member_detail"
PARK_TICKET = [*PARK, "sk_ticket"]


def _events(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Return the events that the snapshot counts in the month they occurred, keyed by flag."""
    facts, facts_by_upgrade, facts_by_termination = (
        filter_complete_months(warehouse, as_of, date_col)
        for date_col in ("sk_date_join", "sk_date_upgrade", "sk_date_termination")
    )
    return {
        "is_new": new_memberships(facts),
        "is_upgraded": upgraded_memberships(facts_by_upgrade),
        "is_churned": churned_memberships(facts_by_termination),
        "is_reactivated": reactivations(facts),
        "is_parent_addon": addon_sales(facts, PARK_MONTH),
    }


def list_counted_tickets(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return one row per park, month and ticket that contributes to a snapshot count.

    Tickets are shuffled as intervals and only then exploded into months. This avoids shuffling the
    result, which is many times larger than the membership fact table.
    """
    facts = filter_complete_months(warehouse, as_of)
    events = _events(warehouse, as_of)
    spine = materialize(trading_months(facts))
    month_bounds = spine.groupBy(*PARK).agg(
        F.min("month_end").alias("opened"), F.max("month_end").alias("latest")
    )
    join_date = col("sk_date_join")
    end_date = col("sk_date_termination")
    active_spans = longest_interval_per_start(
        dated_memberships(facts), PARK_TICKET, join_date, end_date
    )
    event_spans = (
        union_all(df.withColumn("flag", lit(flag)) for flag, df in events.items())
        .select(*PARK_TICKET, "flag", "held_by_minor", col("month_end").alias("start"))
        .distinct()
        .withColumn("stop", date_add("start", 1))
    )
    spans = (
        union_all([active_spans.withColumn("flag", lit("is_active")), event_spans])
        .where(all_not_null("sk_ticket"))
        .join(broadcast_if_small(month_bounds), PARK)
    )
    first_date = greatest("start", "opened")
    last_date = least(shifted_month_end("stop", -1), "latest")
    flag = col("flag")
    active_since = F.min(when(flag == "is_active", col("start")))
    return (
        explode_months(spread(spans, *PARK_TICKET), first_date, last_date, "month_end")
        .groupBy(*PARK_MONTH, "sk_ticket")
        .agg(
            *(bool_or(flag == name).alias(name) for name in ("is_active", *events)),
            (count_if("held_by_minor") > 0).alias("is_addon_under18"),
            (datediff("month_end", active_since) + 1).alias("tenure_days"),
        )
        .join(broadcast_if_small(spine), PARK_MONTH, "left_semi")
        .withColumnRenamed("month_end", "sk_date_record")
    )


def snapshot_member_detail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the snapshot's ticket-level drill-down table, partitioned by month.

    Seven flags mark a ticket as active, new, upgraded, churned, reactivated, a parent add-on or a
    minor's add-on. Their counts per park and month match the snapshot's measures.
    ``tenure_days`` is the tenure of an active membership at month end.
    """
    detail = list_counted_tickets(Warehouse.at(spark, data_dir), as_of)
    output_path = job_folder(spark, output_dir, DETAIL_TABLE)
    return publish(detail, output_path, partition_by=["sk_date_record"]).select(
        *detail.columns
    )
