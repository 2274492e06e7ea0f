"""Tests for the data quality jobs and their output tables against hand-calculated results."""

import pytest
from parkpulse.quality.coverage import activity_outside_membership, revenue_outages
from parkpulse.quality.keys import dimension_key_check
from parkpulse.quality.latest import (
    CurrentMemberships,
    membership_latest_upsert,
)
from parkpulse.quality.quarantine import (
    accepted_rows,
    membership_quarantine,
    quarantined_rows,
)
from parkpulse.sources.warehouse import Warehouse
from tests.support import (
    ABROAD,
    FORMER_KEY,
    PARK,
    add_file,
    day,
    event_row,
    revenue_row,
    membership_row,
    collect_sorted,
)


def test_accepted_plus_quarantined_rows_equal_input_after_rerun(
    spark, messy_dir, tmp_path
):
    for _ in range(2):
        membership_quarantine(spark, messy_dir, str(tmp_path))
    screened_df = spark.read.parquet(f"{tmp_path}/screened_memberships")
    combined_df = accepted_rows(screened_df).union(
        quarantined_rows(screened_df).drop("reasons")
    )
    assert collect_sorted(combined_df) == collect_sorted(
        Warehouse.from_folder(spark, messy_dir)["fact_membership"]
    )
    partition_dirs = {
        path.name
        for path in (tmp_path / "screened_memberships").iterdir()
        if path.is_dir()
    }
    assert partition_dirs == {"verdict=accepted", "verdict=quarantined"}


def test_upsert_merges_only_new_rows_when_batch_boundaries_change(
    spark, warehouse_of, tmp_path
):
    def make_row(loaded_at, termination_date=None):
        return membership_row(1, "2026-01-01", termination_date, loaded_at=loaded_at)

    warehouse_dir = warehouse_of(
        fact_membership=[make_row("2026-01-02"), make_row("2026-06-01")]
    )
    membership_latest_upsert(spark, warehouse_dir, str(tmp_path))
    add_file(
        warehouse_dir,
        "fact_membership",
        [make_row("2026-07-01", termination_date="2026-06-30")],
    )
    current_df = membership_latest_upsert(
        spark, warehouse_dir, str(tmp_path), [day("2026-03-01")]
    )
    assert collect_sorted(current_df, "sk_date_termination", "rows_seen") == [
        ("2026-06-30", 3)
    ]


def test_upsert_reprocesses_load_modified_after_merge(spark, warehouse_of, tmp_path):
    def run_upsert():
        current_df = membership_latest_upsert(spark, warehouse_dir, str(tmp_path))
        rejected_table = CurrentMemberships(
            spark, f"{tmp_path}/latest_memberships"
        ).rejected
        return (
            collect_sorted(current_df, "sk_ticket", "cancel_reason", "rows_seen"),
            rejected_table.read().count(),
        )

    warehouse_dir = warehouse_of(
        fact_membership=[
            membership_row(1, None, loaded_at=load_date)
            for load_date in ("2026-02-01", "2026-03-01")
        ]
    )
    assert run_upsert() == ([(1, None, 2)], 0)
    late_rows = [
        membership_row(ticket, None, reason="Lapsed", loaded_at="2026-03-01")
        for ticket in (1, None)
    ]
    late_file = add_file(
        warehouse_dir,
        "fact_membership",
        [*late_rows, membership_row(2, None, loaded_at="2026-02-10")],
    )
    assert run_upsert() == ([(1, "Lapsed", 3), (2, None, 1)], 1)
    corrected_rows = [row | {"cancel_reason": "Cancel Assumed"} for row in late_rows]
    add_file(warehouse_dir, "fact_membership", corrected_rows).replace(late_file)
    assert run_upsert() == ([(1, "Cancel Assumed", 3)], 1)


def test_duplicate_dimension_keys_are_reported(spark, warehouse_of, tmp_path):
    warehouse_dir = warehouse_of(
        dim_booking=[
            (1, "In Store"),
            (1, None),
            (1, None),
            (2, None),
            (None, None),
            (None, None),
        ],
        dim_customer=[(1, "2000-01-01", 1), (1, "2001-01-01", 0)],
    )
    summary_df = dimension_key_check(spark, warehouse_dir, str(tmp_path))
    assert collect_sorted(summary_df.where("NOT passed")) == [
        ("dim_booking", 6, 2, 2, 1, 1, False)
    ]
    duplicates_df = spark.read.parquet(f"{tmp_path}/repeated_dimension_keys")
    assert collect_sorted(duplicates_df) == [("dim_booking", 1, 3, 2)]


def test_visit_coverage_includes_join_date_and_excludes_termination_date(
    spark, warehouse_of
):
    visits = [
        event_row(1, f"2025-03-{day_of_month:02}", "Checked In")
        for day_of_month in (4, 5, 9, 10, 19, 20)
    ]
    warehouse_dir = warehouse_of(
        fact_membership=[
            membership_row(1, "2025-03-05", "2025-03-10"),
            membership_row(1, "2025-03-20", sk_location=ABROAD),
        ],
        fact_pass_event=[*visits, *visits, event_row(2, "2025-03-01", "Paid")],
    )
    assert collect_sorted(activity_outside_membership(spark, warehouse_dir)) == [
        ("2025-03-31", PARK, "Checked In", 6, 2, 1),
        ("2025-03-31", PARK, "Paid", 1, 0, 1),
    ]


def test_outage_ends_at_next_revenue_under_any_surrogate_key_of_park(
    spark, warehouse_of
):
    visits = [
        event_row(1, f"2025-03-0{day_of_month}", "Checked In")
        for day_of_month in (1, 2, 3, 3, 5, 6)
    ]
    sales = [
        revenue_row("2025-03-02"),
        revenue_row("2025-03-06", sk_location=FORMER_KEY),
    ]
    warehouse_dir = warehouse_of(fact_pass_event=visits, fact_revenue=sales)
    assert collect_sorted(revenue_outages(spark, warehouse_dir)) == [
        (PARK, None, "2025-03-01", "2025-03-01", 1, 1),
        (PARK, "2025-03-02", "2025-03-03", "2025-03-05", 2, 3),
    ]
