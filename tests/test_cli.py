"""Tests for the command-line interface."""

from datetime import date

import pytest

from parkpulse.cli import build_parser, main
from parkpulse.jobs import JOBS
from parkpulse.streaming.feeds import FeedOptions
from tests.support import PARK, revenue_row, membership_row, collect_sorted


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_as_of_defaults_to_today_and_options_are_job_specific():
    parse = build_parser().parse_args
    args = parse(["stream_dunning_alerts", "in", "out", "--every", "5 minutes"])
    assert (args.as_of, args.pace) == (date.today(), FeedOptions(interval="5 minutes"))
    with pytest.raises(SystemExit):
        parse(["new_members", "in", "out", "--every", "5 minutes"])


def test_report_is_written_under_job_name(spark, warehouse_of, tmp_path):
    data_dir = warehouse_of(
        fact_membership=[
            membership_row(1, "2025-01-01"),
            membership_row(2, "2025-01-02"),
        ]
    )
    main(["dormant_members", data_dir, str(tmp_path), "--as-of", "2025-03-02"])
    report_df = spark.read.parquet(f"{tmp_path}/dormant_members")
    assert collect_sorted(report_df) == [(PARK, 1, "2025-01-01", None, 60)]


@pytest.mark.parametrize("job", ["month_end_snapshot", "member_roll_forward"])
def test_view_reflects_latest_run(spark, warehouse_of, tmp_path, job):
    data_dir = warehouse_of(
        fact_revenue=[revenue_row("2025-01-10"), revenue_row("2025-02-10")]
    )
    output_dir = str(tmp_path / "month`s reports")
    view = f"default.{job}"
    for as_of, expected_months in (("2025-02-01", 1), ("2025-03-01", 2)):
        main([job, data_dir, output_dir, "--as-of", as_of, "--view", view])
        assert spark.table(view).count() == expected_months
