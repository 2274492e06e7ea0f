"""Per-ticket dues allocation. Revenue is keyed by booking and product, which tickets can share."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    last_day,
    lit,
    size,
    struct,
    when,
)

from parkpulse.functions.values import to_money_total, coalesce_zero, all_not_null
from parkpulse.operators.frames import explode_variants, estimate_task_count, union_all
from parkpulse.operators.intervals import longest_interval_per_start
from parkpulse.operators.joins import skew_aware_join
from parkpulse.operators.merging import add_up
from parkpulse.operators.running import with_running_totals
from parkpulse.sources.published import replacing
from parkpulse.sources.scratch import job_folder, materialize
from parkpulse.sources.warehouse import Warehouse

SALE_KEYS = ["sk_booking", "sk_product"]
SALE_DAY_KEYS = [*SALE_KEYS, "sk_date_record"]
ENTRY_COLUMNS = ["line_count", "charged", "refunded"]


def get_dues_lines(warehouse: Warehouse) -> DataFrame:
    """Return revenue lines with a record date and non-zero dues, across all locations."""
    has_dues = col("membership_revenue") != 0
    return warehouse["fact_revenue"].where(all_not_null("sk_date_record") & has_dues)


def _get_sold_tickets(warehouse: Warehouse) -> DataFrame:
    return warehouse["fact_membership"].where(all_not_null(*SALE_KEYS, "sk_ticket"))


@dataclass(frozen=True)
class SalesAggregates:
    """Materialized aggregates of both fact tables, shared by the ledger and the suspense table."""

    lines: DataFrame
    """Revenue line ``count`` by sale, day and amount in ``cents``."""
    terms: DataFrame
    """Membership intervals (``terms``) per sale and ticket."""
    summary: DataFrame
    """The ``days``, ``lines`` and ``tickets`` of each sale with dues, including null keys."""
    line_tasks: int
    """Estimated task count for joins on the revenue lines."""
    offers: int
    """Number of candidate (ticket, day) pairs across all multi-ticket sales."""


def aggregate_sales(warehouse: Warehouse) -> SalesAggregates:
    """Scan each fact table once to build per-sale aggregates and size estimates for later steps."""
    cents = (col("membership_revenue") * 100).cast("long").alias("cents")
    lines = materialize(
        get_dues_lines(warehouse).groupBy(*SALE_DAY_KEYS, cents).count()
    )
    ticket_keys = [*SALE_KEYS, "sk_ticket"]
    join_date = col("sk_date_join")
    end_date = col("sk_date_termination")
    terms = materialize(
        longest_interval_per_start(
            _get_sold_tickets(warehouse), ticket_keys, join_date, end_date
        )
        .groupBy(*ticket_keys)
        .agg(collect_list(struct("start", "stop")).alias("terms"))
    )
    summary = materialize(
        union_all([lines, terms.drop("terms")])
        .groupBy(*SALE_KEYS)
        .agg(
            collect_set("sk_date_record").alias("days"),
            F.sum("count").alias("lines"),
            F.count("sk_ticket").alias("tickets"),
            F.min("sk_ticket").alias("first_ticket"),
        )
        .where(all_not_null("lines"))
    )
    day_count = size("days")
    ticket_count = col("tickets")
    estimated_rows, candidate_count = summary.agg(
        coalesce_zero(F.sum(col("lines") + day_count)),
        coalesce_zero(F.sum(when(ticket_count > 1, ticket_count * day_count))),
    ).first()
    line_tasks = estimate_task_count(lines, rows=estimated_rows)
    return SalesAggregates(
        lines.where(all_not_null(*SALE_KEYS)),
        terms,
        summary,
        line_tasks,
        candidate_count,
    )


def _join_sales_summary(
    lines: DataFrame, sales: SalesAggregates, how: str
) -> DataFrame:
    return skew_aware_join(
        lines, sales.summary, SALE_KEYS, how, counted_in="lines", tasks=sales.line_tasks
    )


def find_unmatched_lines(
    warehouse: Warehouse, sales: SalesAggregates | None = None
) -> DataFrame:
    """Return the dues lines, with all columns, whose booking and product match no ticket."""
    lines = get_dues_lines(warehouse)
    sales = sales or aggregate_sales(warehouse)
    has_no_ticket = coalesce_zero("tickets") == 0
    return (
        _join_sales_summary(lines, sales, "left")
        .where(has_no_ticket)
        .select(*lines.columns)
    )


def _build_entry_columns(
    line_count: Column, cents_per_line: Column
) -> dict[str, Column]:
    """Build ``ENTRY_COLUMNS`` for ``cents_per_line`` times ``count``, using the lines' sign."""
    amount = cents_per_line.cast("decimal(18,0)") * col("count").cast("decimal(12,0)")
    return {
        "line_count": line_count.cast("long"),
        "charged": when(col("cents") > 0, amount),
        "refunded": when(col("cents") < 0, -amount),
    }


def _allocate_single_ticket_sales(sales: SalesAggregates) -> DataFrame:
    """Allocate all lines of a single-ticket sale in full to that ticket, even if it is inactive."""
    entries = _build_entry_columns(col("count"), F.abs("cents"))
    return (
        _join_sales_summary(sales.lines, sales, "inner")
        .where(col("tickets") == 1)
        .withColumns({"sk_ticket": col("first_ticket"), **entries})
        .select("sk_ticket", "sk_date_record", *ENTRY_COLUMNS)
    )


def _rank_recipients(sales: SalesAggregates) -> DataFrame:
    """Rank the recipient tickets of each multi-ticket sale on each day with revenue lines.

    ``sharers`` is the recipient count and ``place`` is the zero-based rank by descending ticket key.
    """
    day = col("sk_date_record")
    is_active = exists("terms", lambda term: (term.start <= day) & (day < term.stop))
    candidates = (
        skew_aware_join(sales.terms, sales.summary, SALE_KEYS, counted_in="tickets")
        .where(col("tickets") > 1)
        .withColumn("sk_date_record", explode("days"))
        .withColumns({"active": is_active.cast("int"), "sold": lit(1)})
        .select(*SALE_DAY_KEYS, "sk_ticket", "tickets", "active", "sold")
    )

    def get_recipient_count(suffix: str) -> Column:
        return expr(f"if(active = 1, active_{suffix}, sold_{suffix})")

    candidates_with_counts = with_running_totals(
        candidates,
        SALE_DAY_KEYS,
        "sk_ticket",
        ["active", "sold"],
        counted_in="tickets",
        expected_rows=sales.offers,
    )
    return candidates_with_counts.where(
        (col("active") == 1) | (col("active_in_all") == 0)
    ).select(
        *SALE_DAY_KEYS,
        "sk_ticket",
        get_recipient_count("in_all").alias("sharers"),
        (get_recipient_count("in_all") - get_recipient_count("so_far")).alias("place"),
    )


def _build_postings(sales: SalesAggregates, recipients: DataFrame) -> DataFrame:
    """Build postings that each apply to every recipient from rank ``place`` onward.

    The equal share is posted at rank 0. One extra cent is posted at the first rank that receives
    part of the remainder.
    """
    recipient_count = col("sharers")
    count = col("count")

    def build_posting(
        rank: Column, line_count: Column, cents: Column
    ) -> dict[str, Column]:
        return {"place": rank.cast("long"), **_build_entry_columns(line_count, cents)}

    posting_variants = [
        build_posting(lit(0), count, expr("abs(cents) div sharers")),
        build_posting(
            recipient_count - F.abs("cents") % recipient_count, lit(0), lit(1)
        ),
    ]
    group_keys = [*SALE_DAY_KEYS, "sharers"]
    group_sizes = recipients.where(col("place") == 0).select(*group_keys)
    shared_lines = skew_aware_join(
        sales.lines, group_sizes, SALE_DAY_KEYS, tasks=sales.line_tasks
    )
    postings = shared_lines.select(*group_keys, explode_variants(posting_variants))
    return add_up(
        postings.where(col("place") < recipient_count), [*group_keys, "place"]
    )


def _allocate_multi_ticket_sales(sales: SalesAggregates) -> DataFrame:
    """Compute each recipient's daily allocation for multi-ticket sales.

    To avoid a many-to-many join between lines and tickets, amounts are posted at ranks within each
    day's recipients, and a recipient's share is the running total at its rank. A catch-all booking
    therefore costs O(lines + tickets * days) rather than O(lines * tickets).
    """
    recipients = materialize(_rank_recipients(sales))
    recipients_and_postings = union_all(
        [recipients, _build_postings(sales, recipients)]
    )
    # Each candidate (ticket, day) yields at most one recipient, and each rank at most one posting.
    allocations = with_running_totals(
        recipients_and_postings,
        SALE_DAY_KEYS,
        "place",
        ENTRY_COLUMNS,
        counted_in="sharers",
        expected_rows=2 * sales.offers,
    )
    return allocations.where(all_not_null("sk_ticket")).select(
        "sk_ticket",
        "sk_date_record",
        *(col(f"{name}_so_far").alias(name) for name in ENTRY_COLUMNS),
    )


def allocate_dues(
    warehouse: Warehouse, sales: SalesAggregates | None = None
) -> DataFrame:
    """Return allocated dues per ticket and month, with a running net total."""
    sales = sales or aggregate_sales(warehouse)
    ticket_window = Window.partitionBy("sk_ticket").orderBy("month_end")
    return (
        union_all(
            [_allocate_single_ticket_sales(sales), _allocate_multi_ticket_sales(sales)]
        )
        .groupBy("sk_ticket", last_day("sk_date_record").alias("month_end"))
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                to_money_total(F.sum(name) / 100).alias(name)
                for name in ("charged", "refunded")
            ),
        )
        .withColumn(
            "net_to_date",
            to_money_total(F.sum(col("charged") + col("refunded")).over(ticket_window)),
        )
    )


def ticket_dues_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each booking's payments and refunds to its tickets, to the cent.

    Each line is split equally among the tickets of its booking and product that are active on its
    date, or among all of them if none is active. Remainder cents go to the lowest ticket keys.
    Returns one row per ticket and month, with ``charged``, ``refunded`` and ``net_to_date``.

    Writes the result to ``dues_ledger/ledger`` and unmatched lines to ``dues_ledger/suspense``.
    Together they reconcile exactly to each month's dues, and a rerun replaces both at once.
    """
    warehouse = Warehouse.at(spark, data_dir)
    sales = aggregate_sales(warehouse)
    ledger = allocate_dues(warehouse, sales)
    output_path = job_folder(spark, output_dir, "dues_ledger")
    with replacing(spark, output_path) as staging_path:
        ledger.write.parquet(f"{staging_path}/ledger")
        find_unmatched_lines(warehouse, sales).write.parquet(f"{staging_path}/suspense")
    return spark.read.schema(ledger.schema).parquet(f"{output_path}/ledger")
