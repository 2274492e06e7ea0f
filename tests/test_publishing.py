"""Tests for report dimensions, member detail, the dues ledger and seasonality on synthetic data."""

from decimal import Decimal

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count_if, greatest

from parkpulse.analysis.ledger import (
    get_dues_lines,
    ticket_dues_ledger,
    find_unmatched_lines,
)
from parkpulse.analysis.seasons import join_churn_seasonality
from parkpulse.functions.dates import add_months
from parkpulse.plans.detail import snapshot_member_detail
from parkpulse.plans.report import REPORT_TABLES, catalog_names, publish_report
from parkpulse.plans.snapshot import SNAPSHOT_KEY, month_end_snapshot
from parkpulse.sources.schemas import SchemaError
from parkpulse.sources.warehouse import Warehouse
from tests.support import (
    OTHER_PARK,
    PARK,
    PLAN,
    assert_matches_definition,
    day,
    event_row,
    revenue_row,
    membership_row,
    payment_row,
    recording_plans,
    collect_sorted,
)


def test_rerun_overwrites_all_report_tables_for_path_and_catalog_reads(
    spark, warehouse_of, tmp_path
):
    lines = [
        revenue_row("2025-03-10"),
        revenue_row("2025-04-10", sk_location=OTHER_PARK),
    ]
    table_names = catalog_names(spark, warehouse_of(fact_revenue=lines), "inputs")
    destination = f"{tmp_path}/report"
    assert (
        publish_report(spark, table_names, destination, database="finance").count() == 2
    )
    report_df = publish_report(
        spark, table_names, destination, day("2025-04-30"), "finance"
    )
    assert [row[51:] for row in report_df.collect()] == [
        ("Hill Park", "West 1", "West", "US", 2025, 1)
    ]
    for table in REPORT_TABLES:
        parquet_rows = duckdb.sql(
            f"FROM '{destination}/{table}/**/*.parquet'"
        ).fetchall()
        assert (
            len(parquet_rows) == 1
            and parquet_rows == spark.table(f"finance.{table}").collect()
        )


@pytest.mark.parametrize(
    "columns", ["* EXCEPT (district)", "* EXCEPT (country), 1 AS country"]
)
def test_invalid_input_schema_fails_report_before_writing(
    spark, warehouse_of, tmp_path, columns
):
    table_names = catalog_names(spark, warehouse_of(), "inputs")
    spark.sql(f"SELECT {columns} FROM inputs.dim_location").createOrReplaceTempView(
        "faulty"
    )
    with pytest.raises((SchemaError, AnalysisException), match="district|country"):
        publish_report(
            spark, table_names | {"dim_location": "faulty"}, f"{tmp_path}/report"
        )
    assert not any(tmp_path.iterdir())


def test_member_detail_flag_counts_match_snapshot(spark, messy_dir):
    flag_to_measure = {
        "is_active": "members_active",
        "is_new": "new_members_total",
        "is_upgraded": "upgrades_total",
        "is_churned": "churn_total",
        "is_reactivated": "members_reactivated",
        "is_parent_addon": "new_members_parent_addons",
        "is_addon_under18": "parent_addons_under18",
    }
    grouped_detail = snapshot_member_detail(spark, messy_dir).groupBy(*SNAPSHOT_KEY)
    snapshot_df = month_end_snapshot(spark, messy_dir).select(
        *SNAPSHOT_KEY, *flag_to_measure.values()
    )
    expected_df = snapshot_df.fillna(0).where(greatest(*flag_to_measure.values()) > 0)
    assert collect_sorted(
        grouped_detail.agg(*map(count_if, flag_to_measure))
    ) == collect_sorted(expected_df)


def test_tenure_starts_at_earliest_active_membership(spark, warehouse_of):
    warehouse_dir = warehouse_of(
        fact_membership=[
            membership_row(1, "2025-01-31", "2025-03-31"),
            membership_row(1, "2025-03-01"),
        ],
        fact_pass_event=[event_row(2, "2025-03-31", "Reactivated")],
        fact_revenue=[revenue_row("2025-01-01"), revenue_row("2025-03-01")],
    )
    detail_df = snapshot_member_detail(spark, warehouse_dir)
    assert collect_sorted(
        detail_df, *SNAPSHOT_KEY, "sk_ticket", "is_reactivated", "tenure_days"
    ) == [
        ("2025-01-31", PARK, 1, False, 1),
        ("2025-03-31", PARK, 1, False, 31),
        ("2025-03-31", PARK, 2, True, None),
    ]


def test_remainder_cents_go_to_lowest_ticket_keys_preferring_active_tickets(
    spark, warehouse_of
):
    terms = [
        ("2025-01-01", "2025-01-10"),
        *[("2025-01-10", "2025-02-01")] * 2,
        (None, None),
    ]
    payments = [
        ("2025-01-10", "10.01"),
        ("2025-01-10", "10.01"),
        ("2025-02-01", "-0.02"),
    ]
    warehouse_dir = warehouse_of(
        fact_membership=[
            membership_row(n, *term, sk_booking=7) for n, term in enumerate(terms, 1)
        ]
        * 2,
        fact_revenue=[
            payment_row(*payment, sk_booking=7, sk_product=PLAN) for payment in payments
        ],
    )
    assert [
        tuple(map(str, row))
        for row in collect_sorted(ticket_dues_ledger(spark, warehouse_dir))
    ] == [
        ("1", "2025-02-28", "1", "0.00", "-0.01", "-0.01"),
        ("2", "2025-01-31", "2", "10.02", "0.00", "10.02"),
        ("2", "2025-02-28", "1", "0.00", "-0.01", "10.01"),
        ("3", "2025-01-31", "2", "10.00", "0.00", "10.00"),
        ("3", "2025-02-28", "1", "0.00", "0.00", "10.00"),
        ("4", "2025-02-28", "1", "0.00", "0.00", "0.00"),
    ]


def test_ledger_and_suspense_reconcile_with_dues_when_bookings_span_blocks(
    spark, messy_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("parkpulse.operators.running.BLOCK_BITS", 1)
    ledger_df = ticket_dues_ledger(spark, messy_dir, str(tmp_path))
    assert_matches_definition(ledger_df, "ticket_dues_ledger", messy_dir)
    dues_df = get_dues_lines(Warehouse.from_folder(spark, messy_dir))
    suspense_df = spark.read.parquet(f"{tmp_path}/dues_ledger/suspense")
    assert suspense_df.columns == dues_df.columns and suspense_df.count() > 0
    postings_df = (
        ledger_df.selectExpr("month_end", "charged + refunded AS amount")
        .union(suspense_df.selectExpr("last_day(sk_date_record)", "membership_revenue"))
        .union(dues_df.selectExpr("last_day(sk_date_record)", "-membership_revenue"))
    )
    assert {total for _, total in postings_df.groupBy("month_end").sum().collect()} == {
        Decimal(0)
    }


@pytest.mark.usefixtures("large_data_plans")
def test_ledger_matches_definition_with_small_partitions(spark, messy_dir, monkeypatch):
    monkeypatch.setattr("parkpulse.operators.frames.ROWS_PER_TASK", 100)
    assert_matches_definition(
        ticket_dues_ledger(spark, messy_dir), "ticket_dues_ledger", messy_dir
    )


@pytest.mark.usefixtures("large_data_plans")
def test_unmatched_lines_have_bounded_partition_sizes(spark, warehouse_of, monkeypatch):
    monkeypatch.setattr("parkpulse.operators.frames.ROWS_PER_TASK", 100)
    payments = [
        payment_row("2025-01-10", "1.00", sk_booking=n, sk_product=PLAN)
        for n in range(2000)
    ]
    warehouse_dir = warehouse_of(
        fact_membership=[membership_row(1, None, sk_booking=7)], fact_revenue=payments
    )
    partition_sizes = (
        find_unmatched_lines(Warehouse.from_folder(spark, warehouse_dir))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 1999 and max(partition_sizes) <= 200


@pytest.mark.usefixtures("large_data_plans")
def test_ledger_reads_memberships_once_and_revenue_once_per_output_table(
    spark, messy_dir
):
    with recording_plans(spark) as plans:
        ticket_dues_ledger(spark, messy_dir)
    assert sum("fact_membership.parquet" in plan for plan in plans) == 1
    assert sum("fact_revenue.parquet" in plan for plan in plans) == 2


@pytest.mark.usefixtures("large_data_plans")
def test_single_ticket_is_allocated_all_lines_and_null_keys_never_match(
    spark, warehouse_of, tmp_path
):
    terminated_row = membership_row(1, "2024-01-01", "2024-02-01", sk_booking=7)
    null_key_rows = [
        membership_row(key, None, sk_booking=n)
        for key, n in [(None, 7), (None, 8), (2, None)]
    ]
    payments = [
        ("10.01", 7),
        ("10.01", 7),
        ("-0.03", 7),
        ("0.00", 7),
        ("4.00", 8),
        ("5.00", None),
    ]
    lines = [
        payment_row("2025-01-10", dues, sk_booking=n, sk_product=PLAN)
        for dues, n in payments
    ]
    warehouse_dir = warehouse_of(
        fact_membership=[terminated_row, terminated_row, *null_key_rows],
        fact_revenue=lines * 2,
    )
    ledger_df = ticket_dues_ledger(spark, warehouse_dir, str(tmp_path))
    assert [tuple(map(str, row)) for row in collect_sorted(ledger_df)] == [
        ("1", "2025-01-31", "6", "40.04", "-0.06", "39.98")
    ]
    suspense_df = spark.read.parquet(f"{tmp_path}/dues_ledger/suspense")
    assert (
        collect_sorted(suspense_df, "sk_booking", "membership_revenue")
        == [(None, 5)] * 2 + [(8, 4)] * 2
    )


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("booking", [None, 8])
def test_unmatched_lines_with_skewed_booking_key_span_partitions(
    spark, warehouse_of, monkeypatch, booking
):
    monkeypatch.setattr("parkpulse.operators.frames.ROWS_PER_TASK", 50)
    payments = [
        payment_row("2025-01-10", f"{n}.50", sk_booking=booking) for n in range(600)
    ]
    warehouse_dir = warehouse_of(
        fact_membership=[membership_row(1, None, sk_booking=7)], fact_revenue=payments
    )
    partition_sizes = (
        find_unmatched_lines(Warehouse.from_folder(spark, warehouse_dir))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 200


@pytest.mark.parametrize("months, july_index", [(24, 6.5), (23, None)])
def test_seasonal_index_requires_trend_for_every_calendar_month(
    spark, warehouse_of, months, july_index
):
    month_starts = [add_months(day("2024-01-01"), offset) for offset in range(months)]
    warehouse_dir = warehouse_of(
        fact_membership=[
            membership_row(n, start)
            for start in month_starts
            for n in range(13 if start.month == 7 else 1)
        ],
        fact_revenue=[revenue_row(start) for start in month_starts],
    )
    seasonality_df = join_churn_seasonality(spark, warehouse_dir).drop("sk_location")
    expected_adjusted = july_index and 2
    assert collect_sorted(
        seasonality_df.where("month_end BETWEEN '2024-06-01' AND '2024-07-31'")
    ) == [
        ("2024-06-30", "churn_total", 0, None, None, None),
        (
            "2024-06-30",
            "new_members_total",
            1,
            None,
            july_index and 0.5,
            expected_adjusted,
        ),
        ("2024-07-31", "churn_total", 0, 0, None, None),
        ("2024-07-31", "new_members_total", 13, 2, july_index, expected_adjusted),
    ]
