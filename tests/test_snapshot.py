"""Tests for building and publishing the snapshot."""

import re
from datetime import date

import pytest

from parkpulse.functions.dates import last_complete_month
from parkpulse.plans.snapshot import (
    MEASURES,
    SNAPSHOT_KEY,
    build_snapshot,
    publish_snapshot,
)
from parkpulse.sources.schemas import SCHEMAS, SchemaError
from parkpulse.sources.warehouse import Warehouse, table_path
from tests.support import (
    SOCKS,
    day,
    revenue_row,
    membership_row,
    payment_row,
    collect_sorted,
    settings,
)


def test_publish_returns_complete_months_newest_first_and_overwrites_on_rerun(
    spark, warehouse_of, tmp_path
):
    last_month = last_complete_month(date.today())
    warehouse_dir = warehouse_of(
        fact_revenue=[
            revenue_row("2024-01-10"),
            revenue_row("2024-03-10"),
            revenue_row(last_month),
            revenue_row(date.today()),
        ],
        fact_membership=[
            membership_row(1, "2024-02-10"),
            membership_row(2, "2024-03-10", sk_booking=1),
        ],
    )
    current_df = publish_snapshot(spark, warehouse_dir, str(tmp_path))
    assert (
        current_df.columns == [*SNAPSHOT_KEY, *MEASURES]
        and len(current_df.columns) == 51
    )
    assert [row[0] for row in current_df.collect()] == [
        last_month,
        day("2024-03-31"),
        day("2024-01-31"),
    ]

    publish_snapshot(spark, warehouse_dir, str(tmp_path), day("2024-04-01"))
    stored_df = spark.read.parquet(f"{tmp_path}/month_end_snapshot")
    measure_columns = [
        "members_active",
        "members_net_change",
        "sock_attach_rate_inpark",
    ]
    cohort_columns = ["retention_cohort_size", "churn_first_month"]
    assert collect_sorted(
        stored_df, "sk_date_record", *measure_columns, *cohort_columns
    ) == [
        ("2024-01-31", None, 0, None, None, None),
        ("2024-03-31", 2, 1, None, 1, None),
    ]


def test_publish_writes_nothing_when_input_column_is_missing(
    spark, warehouse_of, tmp_path
):
    warehouse_dir = warehouse_of()
    spark.range(1).toDF("sk_survey").write.parquet(
        table_path(warehouse_dir, "dim_survey"), "overwrite"
    )
    with pytest.raises(SchemaError, match="membershipflag is missing"):
        publish_snapshot(spark, warehouse_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


@pytest.mark.usefixtures("large_data_plans")
def test_plan_prunes_columns_and_avoids_row_explosion(spark, messy_dir, capsys):
    build_snapshot(Warehouse.from_folder(spark, messy_dir), day("2026-06-15")).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThan(ticketquantity,0)" in plan
    pruned_columns = ["customer_jumper", "responsetext"]
    for forbidden in (*pruned_columns, "Expand", "NestedLoop", "Cartesian", "Python"):
        assert forbidden not in plan


@pytest.fixture
def warehouse(spark, warehouse_of):
    """Warehouse with a late January payment, unchanged February, matured March cohort and new May."""
    warehouse_dir = warehouse_of(
        fact_revenue=[
            payment_row("2026-01-10", "10.00"),
            payment_row("2026-01-11", "5.00", loaded_at="2026-05-15"),
            revenue_row("2026-02-10"),
            revenue_row("2026-03-10"),
            revenue_row("2026-05-10"),
        ],
        fact_membership=[membership_row(1, "2026-03-10")],
    )
    return Warehouse.from_folder(spark, warehouse_dir)


def get_fact_scans(df):
    """Return the table name and pushed filters for each fact table scan in the physical plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(
        r"FileScan .*/(fact_\w+)\.parquet.*PushedFilters: (.*), ReadSchema", plan
    )


def test_month_end_cutoff_is_pushed_down_to_all_but_sock_scans(spark, messy_dir):
    scans = get_fact_scans(
        build_snapshot(Warehouse.from_folder(spark, messy_dir), day("2024-01-15"))
    )
    cutoff_pattern = re.compile(r"LessThanOrEqual\(sk_date\w*,2023-12-31\)")
    unbounded_scans = sorted(
        (table, filters)
        for table, filters in scans
        if not cutoff_pattern.search(filters)
    )
    assert [table for table, _ in unbounded_scans] == [
        "fact_membership",
        "fact_revenue",
    ]
    assert len(scans) > 8
    assert re.search(r"(In|EqualTo)\(sk_product", unbounded_scans[1][1])
    assert re.search(r"(In|EqualTo)\(sk_eventtype", dict(scans)["fact_pass_event"])


def test_sock_sales_and_members_after_cutoff_count_toward_earlier_booking(
    spark, warehouse_of
):
    sock_sale = revenue_row(
        "2025-06-01", sk_booking=7, sk_product=SOCKS, ticketquantity=1
    )
    warehouse_dir = warehouse_of(
        fact_revenue=[revenue_row("2024-01-10"), sock_sale],
        fact_membership=[
            membership_row(1, "2024-01-10", sk_booking=7, conv_type="Online Sales"),
            membership_row(2, "2025-06-01", sk_booking=7, conv_type="In Store"),
            membership_row(3, "2025-06-01", "2024-01-20", "Refund"),
        ],
    )
    snapshot_df = build_snapshot(
        Warehouse.from_folder(spark, warehouse_dir), day("2024-02-01")
    )
    assert collect_sorted(snapshot_df, "socks_w_mbr_capped_inpark", "churn_total") == [
        (1, 1)
    ]


def test_snapshot_is_published_from_catalog_tables(spark, warehouse_of, tmp_path):
    new_member = membership_row(1, "2024-01-02")
    warehouse_dir = warehouse_of(
        fact_revenue=[revenue_row("2024-01-10")], fact_membership=[new_member]
    )
    for table in SCHEMAS:
        spark.read.parquet(
            table_path(warehouse_dir, table)
        ).createOrReplaceGlobalTempView(table)
    published_df = publish_snapshot(spark, "catalog:global_temp", str(tmp_path))
    assert collect_sorted(published_df, "sk_date_record", "members_active") == [
        ("2024-01-31", 1)
    ]
