"""Quarantine membership rows that would be dropped from the monthly metrics or distort them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, datediff, lit, nullif, when

from parkpulse.functions.rules import is_upgraded
from parkpulse.functions.values import all_not_null
from parkpulse.operators.joins import skew_aware_join, broadcast_if_small
from parkpulse.sources.published import publish
from parkpulse.sources.schemas import SCHEMAS
from parkpulse.sources.scratch import job_folder
from parkpulse.sources.warehouse import Warehouse

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def _quarantine_conditions() -> dict[str, Column]:
    start = col("sk_date_join")
    end = col("sk_date_termination")
    days = col("cancel_days")
    return {
        "days_mismatch": days != datediff(end, start),
        "ends_before_join": end < start,
        "missing_days": end.isNotNull() & days.isNull(),
        "missing_join": start.isNull(),
        "missing_reason": end.isNotNull() & col("cancel_reason").isNull(),
        "missing_ticket": col("sk_ticket").isNull(),
        "repeated_ticket": all_not_null("ticket_rows"),
        "undated_upgrade": is_upgraded() & col("sk_date_upgrade").isNull(),
        "unknown_location": col("known_location").isNull(),
    }


def validate_memberships(warehouse: Warehouse) -> DataFrame:
    """Return all membership rows with a ``verdict`` and any quarantine ``reasons`` added."""
    memberships = warehouse["fact_membership"]
    duplicates = (
        memberships.groupBy("sk_ticket")
        .agg(count("*").alias("ticket_rows"))
        .where(col("ticket_rows") > 1)
    )
    locations = warehouse["dim_location"].select(
        "sk_location", lit(True).alias("known_location")
    )
    reasons = concat_ws(
        ",", *(when(cond, name) for name, cond in _quarantine_conditions().items())
    )
    return (
        skew_aware_join(
            memberships, duplicates, ["sk_ticket"], "left", counted_in="ticket_rows"
        )
        .join(broadcast_if_small(locations), "sk_location", "left")
        .select(
            *SCHEMAS["fact_membership"].names, nullif(reasons, lit("")).alias("reasons")
        )
        .withColumn(
            "verdict", when(col("reasons").isNull(), ACCEPTED).otherwise(QUARANTINED)
        )
    )


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the valid rows as a drop-in replacement for ``fact_membership``."""
    return validated.where(col("verdict") == ACCEPTED).drop("reasons", "verdict")


def quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return the invalid rows with all source columns and their quarantine reasons."""
    return validated.where(col("verdict") == QUARANTINED).drop("verdict")


def membership_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the membership fact into accepted and quarantined rows, and return the latter.

    Both are written in one pass to the ``verdict=accepted`` and ``verdict=quarantined`` partitions
    of ``screened_memberships``. A rerun replaces both partitions together.
    """
    validated = validate_memberships(Warehouse.at(spark, data_dir))
    folder = job_folder(spark, output_dir, "screened_memberships")
    return quarantined_rows(
        publish(validated, folder, partition_by=["verdict"])
    ).select(
        "sk_ticket",
        "sk_location",
        "sk_date_join",
        "sk_date_termination",
        "loaded_at",
        "reasons",
    )
