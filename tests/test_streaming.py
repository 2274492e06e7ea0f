"""Tests for streaming jobs across multiple micro-batches and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from parkpulse.sources.files import Folder
from parkpulse.sources.schemas import SCHEMAS
from parkpulse.sources.scratch import shared_folder
from parkpulse.sources.warehouse import Warehouse
from parkpulse.streaming.feeds import READ_STORED, FeedOptions
from parkpulse.streaming.membership_feed import (
    stream_active_members,
    stream_sock_attach,
)
from parkpulse.streaming.pass_feed import stream_dunning_alerts, stream_visit_streaks
from parkpulse.streaming.revenue_feed import RevenueLanding, stream_revenue_ingest
from parkpulse.streaming.survey_feed import stream_osat_rolling
from tests.support import (
    ABROAD,
    OTHER_PARK,
    PARK,
    SOCKS,
    add_file,
    answer_row,
    day,
    event_row,
    revenue_row,
    membership_row,
    payment_row,
    recording_plans,
    collect_sorted,
)


def test_file_is_ingested_regardless_of_modification_time(
    spark, warehouse_of, tmp_path
):
    warehouse_dir = warehouse_of()
    stream_revenue_ingest(spark, warehouse_dir, str(tmp_path))
    os.utime(
        add_file(warehouse_dir, "fact_revenue", [revenue_row("2023-01-01")]), (1e9, 1e9)
    )
    assert stream_revenue_ingest(spark, warehouse_dir, str(tmp_path)).count() == 1


@pytest.fixture
def deliver(spark, warehouse_of, tmp_path):
    """Return a helper that appends source rows, runs a streaming job and collects its output."""
    warehouse_dir = warehouse_of()

    def append_and_run(job, table, *rows, **options):
        if rows:
            add_file(warehouse_dir, table, rows)
        return collect_sorted(job(spark, warehouse_dir, str(tmp_path), **options))

    return append_and_run


def test_correction_replaces_entire_line_and_invalid_rows_are_quarantined(
    spark, deliver, tmp_path
):
    corrected = payment_row(
        "2025-03-10", "9.00", sk_booking=None, loaded_at="2025-03-20"
    )
    original = payment_row("2025-03-10", "19.00", sk_booking=5, loaded_at="2025-03-11")
    deliver(stream_revenue_ingest, "fact_revenue", corrected, revenue_row(None))
    deliver(
        stream_revenue_ingest, "fact_revenue", original, original, revenue_row(None)
    )
    landing = RevenueLanding(spark, f"{tmp_path}/revenue_landing")
    lines_df = landing.lines.read()
    quarantined_df = landing.quarantine.read()
    assert collect_sorted(
        lines_df, "membership_revenue", "sk_booking", "deliveries"
    ) == [(9, None, 3)]
    assert (
        quarantined_df.count() == 2
        and quarantined_df.columns == SCHEMAS["fact_revenue"].names
    )


def test_batch_with_duplicates_and_nulls_triggers_only_write_actions(
    spark, warehouse_of, tmp_path
):
    input_rows = [
        revenue_row("2025-03-10"),
        revenue_row("2025-03-10", sk_location=None),
        revenue_row(None),
    ] * 2
    batch_df = Warehouse.from_folder(spark, warehouse_of(fact_revenue=input_rows))[
        "fact_revenue"
    ]
    landing = RevenueLanding(spark, str(tmp_path))
    with recording_plans(spark) as plans:
        landing.apply_batch(batch_df, 0)
    assert len(plans) == 2
    assert all("WriteFiles" in plan and "InMemoryTableScan" in plan for plan in plans)
    landing.apply_batch(batch_df.limit(0), 1)
    assert collect_sorted(landing.lines.read(), "deliveries") == [(2,)]
    assert landing.quarantine.read().count() == 4


def test_newer_row_moves_terminates_or_removes_ticket_and_stale_row_is_ignored(deliver):
    def ingest_membership(loaded_at, location, termination_date=None):
        row = membership_row(
            1, "2025-01-01", termination_date, sk_location=location, loaded_at=loaded_at
        )
        return deliver(stream_active_members, "fact_membership", row)

    assert ingest_membership("2025-02-01", PARK) == [(PARK, 1, 1)]
    assert ingest_membership(
        "2025-04-01", OTHER_PARK, termination_date="2025-03-31"
    ) == [(OTHER_PARK, 1, 0)]
    assert ingest_membership("2025-03-01", PARK) == [(OTHER_PARK, 1, 0)]
    assert ingest_membership("2025-05-01", ABROAD) == []


def test_active_counts_update_with_as_of_date_without_new_rows(deliver):
    def ingest_and_count(as_of, *rows):
        return deliver(
            stream_active_members, "fact_membership", *rows, as_of=day(as_of)
        )

    assert ingest_and_count(
        "2025-01-31", membership_row(1, "2025-02-01", "2025-03-01")
    ) == [(PARK, 1, 0)]
    assert ingest_and_count("2025-02-01") == [(PARK, 1, 1)]
    assert ingest_and_count("2025-03-01") == [(PARK, 1, 0)]


def test_sock_sale_matches_late_arriving_membership(deliver):
    sock_sale = revenue_row(
        "2023-01-01", sk_booking=7, sk_product=SOCKS, ticketquantity=3
    )
    assert deliver(stream_sock_attach, "fact_revenue", sock_sale) == []
    new_member = membership_row(1, "2026-01-01", sk_booking=7)
    assert deliver(stream_sock_attach, "fact_membership", new_member) == [(7, 1, 3, 1)]


def test_read_stored_returns_table_without_consuming_new_input(deliver):
    def ingest_membership(ticket, **options):
        new_member = membership_row(ticket, "2026-01-01", sk_booking=7)
        return deliver(stream_sock_attach, "fact_membership", new_member, **options)

    assert ingest_membership(1) == [(7, 1, 0, 0)]
    assert ingest_membership(2, pace=READ_STORED) == [(7, 1, 0, 0)]
    assert ingest_membership(3) == [(7, 3, 0, 0)]


def test_late_check_in_merges_two_streaks(deliver):
    def ingest_check_ins(*visit_dates):
        visits = [event_row(1, visit_date, "Checked In") for visit_date in visit_dates]
        return deliver(stream_visit_streaks, "fact_pass_event", *visits)

    assert ingest_check_ins("2025-01-01", "2025-02-01") == [
        (1, "2025-01-01", "2025-01-01", 1),
        (1, "2025-02-01", "2025-02-01", 1),
    ]
    assert ingest_check_ins("2025-01-31", "2025-01-01") == [
        (1, "2025-01-01", "2025-02-01", 3)
    ]


def test_dunning_alert_fires_after_deadline_and_is_retracted_by_on_time_payment(
    deliver,
):
    def ingest_and_get_alerts(as_of, *events):
        return deliver(
            stream_dunning_alerts, "fact_pass_event", *events, as_of=day(as_of)
        )

    assert (
        ingest_and_get_alerts(
            "2025-02-03", event_row(1, "2025-01-01", "Payment Failed")
        )
        == []
    )
    assert ingest_and_get_alerts("2025-02-04") == [
        (1, "2025-01-01", "2025-02-03", None)
    ]
    assert ingest_and_get_alerts("2025-06-01", event_row(1, "2025-02-03", "Paid")) == []


def test_responses_match_late_arriving_survey_and_leave_no_scratch_tables(
    spark, deliver
):
    def ingest_and_count(table, *rows):
        return [row[2:] for row in deliver(stream_osat_rolling, table, *rows)]

    scratch_dir = Folder(spark, shared_folder(spark))
    initial_entries = scratch_dir.names()
    assert (
        ingest_and_count("fact_survey_response", answer_row(1, "5"), answer_row(2, "4"))
        == []
    )
    assert ingest_and_count("dim_survey", (1, "Yes"), (2, "No")) == [(1, 1, 0)] * 4
    assert (
        ingest_and_count("fact_survey_response", answer_row(1, "1"), answer_row(1, "5"))
        == [(1, 1, 1)] * 4
    )
    assert ingest_and_count("dim_survey", (1, "Yes"), (2, "Yes")) == [(2, 2, 1)] * 4
    assert scratch_dir.names() == initial_entries


def test_running_query_picks_up_new_surveys(spark, warehouse_of, tmp_path):
    warehouse_dir = warehouse_of(fact_survey_response=[answer_row(1, "1")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_osat_rolling,
            spark,
            warehouse_dir,
            str(tmp_path),
            FeedOptions(1, "1 second"),
        )
        while not (future.done() or spark.streams.active):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(warehouse_dir, "dim_survey", [(2, "Yes")])
            add_file(warehouse_dir, "fact_survey_response", [answer_row(2, "5")])
            # Wait twice: a trigger that started before the files existed can unblock the first call.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    mondays = ["2025-02-17", "2025-02-24", "2025-03-03", "2025-03-10"]
    assert collect_sorted(future.result()) == [
        (monday, PARK, 1, 1, 0) for monday in mondays
    ]
