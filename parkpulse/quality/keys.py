"""Key uniqueness and referential integrity checks for fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    least,
    lit,
    when,
)

from parkpulse.functions.rules import REPORTED_COUNTRIES
from parkpulse.functions.values import coalesce_zero, all_not_null
from parkpulse.operators.frames import constant_rows, explode_variants, union_all
from parkpulse.operators.joins import broadcast_if_small
from parkpulse.sources.published import publish
from parkpulse.sources.schemas import DIMENSIONS, FACTS
from parkpulse.sources.scratch import job_folder
from parkpulse.sources.warehouse import Warehouse

# (fact table, foreign key column, referenced dimension)
FOREIGN_KEYS = [
    ("fact_membership", "sk_location", "dim_location"),
    ("fact_membership", "sk_product", "dim_product"),
    ("fact_membership", "sk_jumpercustomer", "dim_customer"),
    ("fact_membership", "sk_booking", "dim_booking"),
    ("fact_revenue", "sk_location", "dim_location"),
    ("fact_revenue", "sk_booking", "dim_booking"),
    ("fact_revenue", "sk_product", "dim_product"),
    ("fact_revenue", "sk_transactionpaymentlabel", "dim_payment_label"),
    ("fact_pass_event", "sk_location", "dim_location"),
    ("fact_pass_event", "sk_eventtype", "dim_pass_event"),
    ("fact_survey_response", "sk_location", "dim_location"),
    ("fact_survey_response", "sk_survey", "dim_survey"),
    ("fact_survey_response", "sk_surveyqa", "dim_survey_qa"),
]


def dimension_entries(warehouse: Warehouse) -> DataFrame:
    """Union the referenceable rows of all dimensions as ``table_name``, ``key``, ``content``."""

    def select_entries(table: str) -> DataFrame:
        df = warehouse[table]
        if table == "dim_customer":
            df = df.where(col("dwiscurrentflag") == 1)
        key, *attributes = df.columns
        content = array(*(col(name).cast("string") for name in attributes)).alias(
            "content"
        )
        return df.select(lit(table).alias("table_name"), col(key).alias("key"), content)

    return union_all(select_entries(table) for table in DIMENSIONS)


def find_duplicate_keys(entries: DataFrame) -> DataFrame:
    """Return each duplicate dimension key with its ``row_count`` and number of ``variants``."""
    return (
        entries.where(all_not_null("key"))
        .groupBy("table_name", "key")
        .agg(count("*").alias("row_count"), count_distinct("content").alias("variants"))
        .where(col("row_count") > 1)
    )


def summarize_keys(entries: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Summarize key quality per dimension.

    Distinct key counts are derived from the duplicate counts to avoid a second shuffle.
    """
    all_tables = constant_rows(
        entries.sparkSession, [{"table_name": t} for t in DIMENSIONS]
    )
    key_stats = union_all(
        [
            entries.select("table_name", col("key").isNull().alias("null_key")),
            duplicates.select(
                "table_name", (col("row_count") - 1).alias("surplus"), "variants"
            ),
            all_tables,
        ]
    )
    summary = key_stats.groupBy("table_name").agg(
        count("null_key").alias("row_count"),
        count_if("null_key").alias("null_key_rows"),
        (count_if(~col("null_key")) - coalesce_zero(F.sum("surplus"))).alias(
            "distinct_keys"
        ),
        count("surplus").alias("repeated_keys"),
        count_if(col("variants") > 1).alias("conflicting_keys"),
    )
    return summary.withColumn(
        "passed", col("null_key_rows") + col("repeated_keys") == 0
    )


def count_orphans(warehouse: Warehouse) -> DataFrame:
    """Count null and orphaned references for each foreign key.

    Each fact table is scanned once, and only its distinct keys are looked up. Foreign keys are
    identified by index until the rows are counted, which keeps strings out of the large shuffle.
    """

    def select_foreign_keys(fact: str) -> DataFrame:
        fact_keys = [
            {"link": index, "key": col(column)}
            for index, (table, column, _) in enumerate(FOREIGN_KEYS)
            if table == fact
        ]
        return warehouse[fact].select(explode_variants(fact_keys))

    fact_table, key_column, dimension = (
        get(lit(list(names)), "link") for names in zip(*FOREIGN_KEYS)
    )
    dim_keys = dimension_entries(warehouse).select(
        "table_name", "key", lit(True).alias("known")
    )
    key_counts = (
        union_all(select_foreign_keys(fact) for fact in FACTS)
        .groupBy("link", "key")
        .count()
        .withColumn("table_name", dimension)
        .join(dim_keys.distinct(), ["table_name", "key"], "left")
    )
    fk_indices = constant_rows(
        warehouse.spark, [{"link": n} for n in range(len(FOREIGN_KEYS))]
    )
    row_count, key = col("count"), col("key")
    is_orphan = key.isNotNull() & col("known").isNull()
    return (
        union_all([key_counts, fk_indices])
        .groupBy(fact_table.alias("fact_table"), key_column.alias("key_column"))
        .agg(
            coalesce_zero(F.sum(row_count)).alias("row_count"),
            coalesce_zero(F.sum(when(key.isNull(), row_count))).alias("null_rows"),
            coalesce_zero(F.sum(when(is_orphan, row_count))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )


def count_out_of_scope(warehouse: Warehouse) -> DataFrame:
    """Count rows whose location version passes or fails the country filter, per fact and park."""
    in_scope = coalesce(col("country").isin(*REPORTED_COUNTRIES), lit(False))
    location_versions = warehouse["dim_location"].select(
        "sk_location", "sk_location_active", in_scope.alias("kept")
    )
    fact_rows = union_all(
        warehouse[fact].select(lit(fact).alias("fact_table"), "sk_location")
        for fact in FACTS
    )
    return (
        fact_rows.join(broadcast_if_small(location_versions), "sk_location")
        .groupBy("fact_table", col("sk_location_active").alias("sk_location"))
        .agg(
            count_if("kept").alias("kept_rows"),
            count_if(~col("kept")).alias("dropped_rows"),
        )
        .withColumn("history_cut", least("kept_rows", "dropped_rows") > 0)
    )


def dimension_key_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that dimension keys are unique, since duplicates fan out joins and inflate sums.

    Returns one row per dimension, with ``passed`` true if it has no null or duplicate keys. A
    duplicate key is conflicting if its rows differ. Only current customer rows are checked.

    Duplicate keys are written to the ``repeated_dimension_keys`` table.
    """
    entries = dimension_entries(Warehouse.at(spark, data_dir))
    report_path = job_folder(spark, output_dir, "repeated_dimension_keys")
    return summarize_keys(entries, publish(find_duplicate_keys(entries), report_path))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows dropped or left unclassified because of a null or unmatched foreign key.

    Returns one row per entry in ``FOREIGN_KEYS``. An orphan's key is missing from its dimension.
    """
    return count_orphans(Warehouse.at(spark, data_dir))


def location_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the country filter drops for each park.

    A mistyped country in a single location version removes part of a park's history. Returns one
    row per fact table and park. ``history_cut`` flags those with both kept and dropped rows.
    """
    return count_out_of_scope(Warehouse.at(spark, data_dir))
