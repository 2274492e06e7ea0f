"""Monthly membership acquisition: new tickets, upgrades and reactivations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from parkpulse.functions.rules import PassEvent, is_inpark, is_online, is_upgraded
from parkpulse.measures.events import pass_events
from parkpulse.measures.parks import PARK_MONTH, map_to_park_month
from parkpulse.operators.counting import count_distinct_where
from parkpulse.sources.warehouse import Warehouse


def new_memberships(warehouse: Warehouse) -> DataFrame:
    """Return membership rows keyed by park and join month."""
    return map_to_park_month(warehouse, warehouse["fact_membership"], "sk_date_join")


def upgraded_memberships(warehouse: Warehouse) -> DataFrame:
    """Return upgraded membership rows keyed by park and upgrade month."""
    upgraded = warehouse["fact_membership"].where(is_upgraded())
    return map_to_park_month(warehouse, upgraded, "sk_date_upgrade")


def reactivations(warehouse: Warehouse) -> DataFrame:
    """Return reactivation events keyed by park and month."""
    return map_to_park_month(
        warehouse, pass_events(warehouse, PassEvent.REACTIVATED), "sk_date"
    )


def new_member_conditions() -> dict[str, Column]:
    """Return the filter on :func:`new_memberships` for each count.

    Rows without a channel count toward the total only.
    """
    return {
        "new_members_total": lit(True),
        "new_members_inpark": is_inpark(),
        "new_members_online": is_online(),
    }


def count_new_members(warehouse: Warehouse) -> DataFrame:
    """Count distinct new tickets per park-month, including those created by an upgrade."""
    conditions = new_member_conditions()
    return count_distinct_where(
        new_memberships(warehouse), PARK_MONTH, "sk_ticket", conditions
    )


def count_upgrades(warehouse: Warehouse) -> DataFrame:
    """Count distinct tickets upgraded to another plan, per park and upgrade month."""
    ticket_count = count_distinct("sk_ticket").alias("upgrades_total")
    return upgraded_memberships(warehouse).groupBy(*PARK_MONTH).agg(ticket_count)


def count_reactivated(warehouse: Warehouse) -> DataFrame:
    """Count distinct reactivated tickets per park-month."""
    ticket_count = count_distinct("sk_ticket").alias("members_reactivated")
    return reactivations(warehouse).groupBy(*PARK_MONTH).agg(ticket_count)


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new memberships per park and join month, in total and by sales channel.

    Tickets without a channel count toward the total only, so the channels may not sum to it.
    """
    return count_new_members(Warehouse.at(spark, data_dir))


def upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgraded memberships per park and month.

    Counts the original tickets, excluding those without an upgrade date.
    """
    return count_upgrades(Warehouse.at(spark, data_dir))


def reactivated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactivated memberships per park and month.

    Each ticket is counted once per month, at the park where the event occurred.
    """
    return count_reactivated(Warehouse.at(spark, data_dir))
