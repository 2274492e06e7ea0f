"""Check that the snapshot's breakdowns sum to their totals.

Mismatches are possible: a null channel is excluded from the channel breakdown, and a ticket with
conflicting rows can be counted in two categories. A mismatch therefore indicates a source data
issue, and nothing is corrected here.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parkpulse.defaults import AS_OF
from parkpulse.functions.values import coalesce_zero
from parkpulse.measures.active import ANY_TENURE, TENURE_BANDS, with_active_counts
from parkpulse.measures.churn import summarize_churn
from parkpulse.measures.cohorts import count_intake_and_retention, withhold_immature
from parkpulse.measures.revenue import sum_potentials
from parkpulse.measures.satisfaction import SCORE_MEASURES, count_satisfaction
from parkpulse.operators.frames import explode_variants
from parkpulse.plans.snapshot import SNAPSHOT_KEY, join_to_spine
from parkpulse.sources.warehouse import Warehouse

# Maps each rule name to a total and the component measures that should sum to it.
IDENTITIES = {
    "potentials": ("potentials_total", ["potentials_inpark", "potentials_online"]),
    "new_members": ("new_members_total", ["new_members_inpark", "new_members_online"]),
    "churn": ("churn_total", ["churn_voluntary", "churn_involuntary"]),
    "osat": ("osat_member_count", list(SCORE_MEASURES)),
    "tenure": ("members_active", list(TENURE_BANDS)),
    "cohort": ("retention_cohort_size", ["churn_first_month", "retention_retained_m1"]),
}


def find_identity_violations(snapshot: DataFrame) -> DataFrame:
    """Return one row per snapshot row and violated rule, skipping suppressed immature cohorts."""
    comparisons = [
        {
            "rule_name": name,
            "total": coalesce_zero(total).cast("long"),
            "breakdown": sum(coalesce_zero(component) for component in components).cast(
                "long"
            ),
        }
        for name, (total, components) in IDENTITIES.items()
    ]
    is_suppressed = (col("rule_name") == "cohort") & col("churn_first_month").isNull()
    return (
        snapshot.select(
            *SNAPSHOT_KEY, "churn_first_month", explode_variants(comparisons)
        )
        .withColumn("difference", col("total") - col("breakdown"))
        .where((col("difference") != 0) & ~is_suppressed)
        .drop("churn_first_month")
    )


def snapshot_identity_checks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report park-months in which a snapshot total does not match its breakdown.

    Returns one row per violated rule in ``IDENTITIES``, with both values and their difference.
    """
    warehouse = Warehouse.at(spark, data_dir)
    measure_fns = [count_intake_and_retention, summarize_churn, count_satisfaction]
    flow_measures = join_to_spine(
        sum_potentials(warehouse), as_of, (fn(warehouse) for fn in measure_fns)
    )
    measures = with_active_counts(
        warehouse, flow_measures, {**ANY_TENURE, **TENURE_BANDS}
    )
    reportable_df = withhold_immature(measures, as_of)
    return find_identity_violations(
        reportable_df.withColumnRenamed("month_end", "sk_date_record")
    )
