"""Boundary-case tests for report jobs, using small synthetic inputs and hand-calculated results."""

from datetime import timedelta

import pytest
from pytest import approx

from parkpulse.jobs import JOBS
from tests.support import (
    ABROAD,
    ADDON,
    ADMISSION,
    FORMER_KEY,
    FRONT_DESK,
    OTHER_PARK,
    PARK,
    PLAN,
    SOCKS,
    UNLABELLED,
    answer_row,
    day,
    event_row,
    revenue_row,
    membership_row,
    payment_row,
    collect_sorted,
)

UNKNOWN_KEY = 99


@pytest.fixture
def run(spark, warehouse_of):
    """Return a function that runs a job by name against a warehouse built from the given rows."""
    return lambda job_name, **tables: JOBS[job_name](spark, warehouse_of(**tables))


def test_activation_ignores_pre_join_visits_and_suppresses_immature_cohorts(run):
    visits = {
        1: "2024-01-05",
        2: "2025-06-08",
        3: "2025-06-09",
        4: "2025-07-04",
        5: "2025-07-05",
    }
    join_dates = dict.fromkeys(visits, "2025-06-01") | {
        6: "2026-05-31",
        7: "2026-06-01",
    }
    checkins = [
        *visits.items(),
        (3, "2025-05-31"),
        (6, "2026-05-31"),
        (1, "2026-06-16"),
    ]
    result_df = run(
        "new_member_activation",
        fact_membership=[membership_row(*signup) for signup in join_dates.items()],
        fact_pass_event=[
            event_row(ticket, date, "Checked In") for ticket, date in checkins
        ],
    )
    assert collect_sorted(result_df) == [
        ("2025-06-30", PARK, 5, 1, 3, 1),
        ("2026-05-31", PARK, 1, 1, None, None),
    ]


def test_payback_excludes_upgrades_and_suppresses_churn_for_immature_cohorts(run):
    members = [
        membership_row(1, "2026-04-30", "2026-05-02", "Refund", cancel_days=2),
        membership_row(2, "2026-04-01", "2026-04-02", "Upgraded", cancel_days=1),
        membership_row(3, "2026-05-01", "2026-05-02", "Refund", cancel_days=1),
    ]
    result_df = run("promotion_payback", fact_membership=members)
    assert collect_sorted(
        result_df, "cohort_month", "members", "churn_first_month"
    ) == [
        ("2026-04-30", 1, 1),
        ("2026-05-31", 1, None),
    ]


def test_members_under_notice_excludes_upgrades_and_withdrawn_or_future_notices(run):
    cases = [
        ("2025-04-01", "Cancel Requested", "2025-03-31"),
        ("2025-04-20", "Upgraded", "2025-03-10"),
        (None, None, "2022-03-10"),
        ("2099-12-31", None, "2025-03-10"),
        ("2025-05-01", "Cancel Requested", "2025-04-01"),
        ("2025-03-31", "Cancel Requested", "2025-03-01"),
    ]
    members = [
        membership_row(
            ticket, "2021-01-01", end_date, reason, sk_date_cancel=notice_date
        )
        for ticket, (end_date, reason, notice_date) in enumerate(cases)
    ]
    result_df = run(
        "members_under_notice",
        fact_membership=members,
        fact_revenue=[revenue_row("2025-03-05")],
    )
    assert collect_sorted(result_df) == [("2025-03-31", PARK, 5, 1, 0.2)]


def test_flag_audit_treats_end_on_audit_date_and_null_flag_as_inactive(run):
    members = [
        membership_row(1, "2026-06-15", status_active=1),
        membership_row(2, "2026-01-01", "2026-06-15", status_active=1),
        membership_row(3, "2026-01-01", "2026-06-16"),
        membership_row(4, None, status_active=1),
        membership_row(None, "2026-01-01", status_active=1),
    ]
    assert collect_sorted(run("active_flag_audit", fact_membership=members * 2)) == [
        (PARK, 2, 3, 1, 2)
    ]


def test_resent_line_overstates_dues_by_sum_of_superseded_versions(run):
    original = payment_row(
        "2025-03-31", "20.00", transactionlineid=1, loaded_at="2025-04-01"
    )
    corrected = original | {"membership_revenue": "15.00", "loaded_at": "2025-04-09"}
    result_df = run(
        "resent_revenue_impact",
        fact_revenue=[original, original, corrected, payment_row(None, "7")],
    )
    assert collect_sorted(result_df) == [("2025-03-31", PARK, 2, 55, 15, 40)]


def test_dues_bridge_treats_skipped_month_as_stop_and_restart(run):
    payments = [(1, 1, "10"), (1, 2, "12"), (1, 3, "9"), (2, 1, "20"), (2, 3, "20")]
    revenue_rows = [
        payment_row(f"2026-0{month + 2}-01", dues, sk_booking=key)
        for key, month, dues in payments
    ]
    revenue_rows.append(payment_row("2026-04-01", "5", FRONT_DESK))
    result_df = run("recurring_dues_bridge", fact_revenue=revenue_rows)
    assert collect_sorted(result_df) == [
        ("2026-03-31", PARK, 0, 30, 0, 0, 0, 30),
        ("2026-04-30", PARK, 30, 0, 2, 0, -20, 12),
        ("2026-05-31", PARK, 12, 20, 0, -3, 0, 29),
    ]


def test_membership_base_preserves_duplicates_null_tickets_and_original_location_key(
    run,
):
    location_keys = [FORMER_KEY, FORMER_KEY, ABROAD, UNKNOWN_KEY, None]
    members = [membership_row(None, None, sk_location=key) for key in location_keys]
    result_df = run("membership_base", fact_membership=members)
    assert (
        collect_sorted(result_df, "sk_location", "sk_location_active")
        == [(FORMER_KEY, PARK)] * 2
    )


def test_tenure_rollup_is_weighted_by_churned_members_and_null_without_churn(run):
    churned_members = [(1, PARK, 100), (2, PARK, 200), (1, OTHER_PARK, 600)]
    result_df = run(
        "tenure_rollup",
        fact_membership=[
            membership_row(
                ticket,
                "2024-01-01",
                "2025-03-31",
                "Lapsed",
                sk_location=park,
                cancel_days=days,
            )
            for ticket, park, days in churned_members
        ],
        fact_revenue=[
            *(
                revenue_row("2025-03-01", sk_location=park)
                for park in (PARK, OTHER_PARK)
            ),
            revenue_row("2025-04-01"),
        ],
    )
    assert collect_sorted(
        result_df, "month_end", "area", "days_sum", "avg_months", "l12m_member_count"
    ) == [
        ("2025-03-31", "(none)", 600, approx(600 / 30.44), 1),
        ("2025-03-31", "West", 900, approx(300 / 30.44), 3),
        ("2025-03-31", "West 1", 300, approx(150 / 30.44), 2),
        ("2025-03-31", "all", 900, approx(300 / 30.44), 3),
        *(("2025-04-30", area, None, None, 2) for area in ("West", "West 1", "all")),
    ]


def test_period_rollup_sums_flows_and_takes_closing_balance_from_last_month(run):
    result_df = run(
        "kpi_period_rollup",
        fact_membership=[
            membership_row(1, "2025-01-31"),
            membership_row(2, "2025-03-31"),
            membership_row(3, "2025-01-01", sk_location=OTHER_PARK),
            membership_row(4, "2025-04-01"),
        ],
        fact_revenue=[
            *(
                payment_row(date, "10.00")
                for date in ("2025-01-01", "2025-03-31", "2025-04-01")
            ),
            revenue_row("2025-01-01", sk_location=OTHER_PARK),
        ],
    )
    assert collect_sorted(
        result_df.where("area = 'all'").drop("area_level", "area")
    ) == [
        ("quarter", "2025-01-01", 2, 3, 0, 20, 2, None),
        ("quarter", "2025-04-01", 1, 1, 0, 10, 3, None),
        ("year", "2025-01-01", 2, 4, 0, 30, 3, None),
    ]


def test_row_counts_as_late_from_second_day_after_month_end(run):
    load_times = ["2025-03-30", "2025-04-01 23:59:59", "2025-04-02", "2025-04-10"]
    revenue_rows = [
        revenue_row(None),
        *(revenue_row("2025-03-31", loaded_at=ts) for ts in load_times),
    ]
    result_df = run("late_arrival_profile", fact_revenue=revenue_rows)
    assert collect_sorted(result_df) == [
        ("fact_revenue", "2025-03-31", 4, 2, 1, 10, 10)
    ]


def test_counter_reconciliation_includes_duplicate_and_undated_events(run):
    result_df = run(
        "event_log_reconciliation",
        fact_membership=[
            membership_row(1, None, checkin_count=2),
            membership_row(1, None, refund_count=1),
        ],
        fact_pass_event=[
            *[event_row(1, None, "Checked In")] * 2,
            event_row(2, "2025-01-01", "Paid"),
        ],
    )
    assert collect_sorted(result_df) == [
        (1, "refund_count", 1, 0),
        (2, "recurr_pay_count", None, 1),
    ]


def test_orphan_audit_flags_customers_without_current_row_but_not_null_keys(run):
    result_df = run(
        "orphan_key_audit",
        fact_membership=[
            membership_row(1, None, sk_jumpercustomer=key) for key in (1, 2, 2, None)
        ],
        dim_customer=[(1, None, 1), (1, None, 1), (2, None, 0)],
    )
    assert len(rows := collect_sorted(result_df)) == 13
    assert ("fact_membership", "sk_jumpercustomer", 4, 1, 2, 1) in rows
    assert ("fact_revenue", "sk_booking", 0, 0, 0, 0) in rows


def test_scope_audit_flags_park_partially_excluded_by_mistyped_country(run):
    location_versions = [(1, 1, "US"), (2, 1, "US "), (3, 3, None)]
    result_df = run(
        "location_scope_audit",
        dim_location=location_versions,
        fact_revenue=[
            revenue_row(None, sk_location=key)
            for key in (1, 2, 2, 3, UNKNOWN_KEY, None)
        ],
    )
    assert collect_sorted(result_df) == [
        ("fact_revenue", 1, 1, 2, True),
        ("fact_revenue", 3, 0, 1, False),
    ]


@pytest.mark.parametrize(
    "days, dues, flagged", [(14, "16.01", 1), (14, "16.00", 0), (13, "99", 0)]
)
def test_anomaly_requires_fourteen_baseline_days_and_more_than_five_deviations(
    run, days, dues, flagged
):
    today = day("2025-03-31")
    baseline = [
        payment_row(today - timedelta(56 - offset), ("10", "12")[offset % 2])
        for offset in range(days)
    ]
    outside_window = payment_row(today - timedelta(57), "11")
    result_df = run(
        "daily_dues_anomalies",
        fact_revenue=[outside_window, *baseline, payment_row(today, dues)],
    )
    expected = [("2025-03-31", 11, 1)] * flagged
    assert (
        collect_sorted(
            result_df, "trading_day", "baseline_median", "baseline_deviation"
        )
        == expected
    )


def test_booking_is_due_only_for_full_month_and_billed_only_by_recurring_dues(run):
    terms = [("2025-02-28", "2025-04-01")] * 3
    terms += [("2025-03-01", None), ("2025-02-01", "2025-03-31")]
    result_df = run(
        "unbilled_memberships",
        fact_membership=[
            membership_row(key, *term, sk_booking=key) for key, term in enumerate(terms)
        ],
        fact_revenue=[
            payment_row("2025-03-31", "10", sk_booking=0),
            payment_row("2025-03-10", "-10", sk_booking=1),
            payment_row("2025-03-10", "10", FRONT_DESK, sk_booking=2),
        ],
    )
    assert collect_sorted(result_df) == [("2025-03-31", PARK, 3, 2)]


def test_lifetime_dues_start_at_earliest_join_date_and_are_not_double_counted(run):
    payments = [
        ("2024-12-31", "4"),
        ("2025-01-01", "6"),
        ("2025-03-01", "-2"),
        ("2025-04-01", None),
    ]
    result_df = run(
        "cohort_lifetime_dues",
        fact_membership=[
            membership_row(n, f"2025-0{n}-28", sk_booking=7) for n in (1, 2, 2)
        ],
        fact_revenue=[
            payment_row(date, dues, UNLABELLED, sk_booking=7) for date, dues in payments
        ],
    )
    assert collect_sorted(result_df) == [
        ("2025-01-31", 0, 2, 10, 10, 5),
        ("2025-01-31", 2, 2, -2, 8, 4),
    ]


def test_plan_retention_requires_mature_cohort_and_tenure_beyond_billing_cycle(run):
    members = [
        membership_row(days, "2026-04-01", "2026-05-05", cancel_days=days)
        for days in (33, 34)
    ]
    members += [
        membership_row(1, "2026-04-01", "2026-05-05"),
        membership_row(2, "2026-05-01"),
    ]
    members += [membership_row(3, "2026-04-01", reason="Upgraded")]
    result_df = run("retention_by_plan_and_channel", fact_membership=members)
    assert collect_sorted(result_df) == [(PLAN, "unknown", 1, 3, 1, approx(1 / 3))]


def test_roll_forward_reports_termination_without_reason_as_unexplained(run):
    members = [
        membership_row(1, "2025-02-28", "2025-03-31"),
        membership_row(2, "2025-02-28", "2025-04-01", "Lapsed"),
        membership_row(3, "2025-03-31"),
        membership_row(4, "2025-03-02", "2025-03-20", "Refund"),
    ]
    revenue_rows = [revenue_row("2025-03-01")]
    result_df = run(
        "member_roll_forward", fact_membership=members * 2, fact_revenue=revenue_rows
    )
    assert collect_sorted(result_df) == [("2025-03-31", PARK, 2, 1, 1, 2, 1, -1)]


def test_daily_active_members_counts_distinct_tickets_with_inclusive_start_and_exclusive_end(
    run,
):
    result_df = run(
        "daily_active_members",
        fact_membership=[
            *(
                membership_row(1, join_date, "2025-03-08")
                for join_date in ("2025-03-01", "2025-03-05")
            ),
            membership_row(2, None),
        ],
        fact_revenue=[revenue_row(f"2025-03-0{day_num}") for day_num in (1, 7, 8)],
    )
    assert collect_sorted(result_df.drop("sk_location")) == [
        ("2025-03-01", 1, 1),
        ("2025-03-07", 1, 1),
        ("2025-03-08", 0, -1),
    ]


def test_spine_gaps_reports_months_with_members_but_no_revenue(run):
    result_df = run(
        "spine_gaps",
        fact_membership=[membership_row(1, "2022-11-01", "2023-04-30")],
        fact_revenue=[revenue_row("2023-02-28")],
    )
    assert collect_sorted(result_df) == [
        ("2023-01-31", PARK, 1, None),
        ("2023-03-31", PARK, 1, "2023-02-28"),
    ]


def test_conversion_rate_uses_three_calendar_month_window_and_is_null_without_potentials(
    run,
):
    result_df = run(
        "conversion_rates",
        fact_membership=[
            membership_row(month, f"2025-0{month}-01") for month in (1, 2, 3, 4)
        ],
        fact_revenue=[
            revenue_row(f"2025-0{m}-01", potentials=n)
            for m, n in ((1, 10), (3, 0), (4, 4))
        ],
    )
    total_df = result_df.where("channel = 'total'")
    assert collect_sorted(
        total_df, "month_end", "conversion_rate", "conversion_rate_3m"
    ) == [
        ("2025-01-31", 0.1, 0.1),
        ("2025-03-31", None, 0.2),
        ("2025-04-30", 0.25, 0.5),
    ]


def test_parks_with_equal_churn_share_a_rank(run):
    parks = [(1, 1, "US", "", "West"), (2, 2, "US", "", "West"), (3, 3, "US", "", None)]
    members = [
        membership_row(park, "2025-01-01", sk_location=park) for park in (1, 2, 3)
    ]
    result_df = run(
        "churn_rate_rankings",
        dim_location=parks,
        fact_membership=[
            *members,
            membership_row(9, "2025-01-01", "2025-02-01", "Lapsed", sk_location=3),
        ],
        fact_revenue=[
            revenue_row("2025-01-10", sk_location=park) for park in (1, 2, 3)
        ],
    )
    assert collect_sorted(result_df) == [
        ("2025-02-28", 1, "West", 0, 1, 0, 1, 1),
        ("2025-02-28", 2, "West", 0, 1, 0, 1, 1),
        ("2025-02-28", 3, "(none)", 1, 2, 0.5, 3, 1),
    ]


def test_comparable_park_requires_thirteen_consecutive_months(run):
    prior_year_months = [f"2024-{month:02}-01" for month in range(1, 13)]
    complete_rows = [
        *(payment_row(date, "10") for date in prior_year_months),
        payment_row("2025-01-01", "15"),
    ]
    rows_with_gap = [
        row | {"sk_location": OTHER_PARK}
        for row in complete_rows[:5] + complete_rows[6:]
    ]
    result_df = run(
        "comparable_park_growth", fact_revenue=complete_rows + rows_with_gap
    )
    assert collect_sorted(result_df) == [("2025-01-31", 1, 15, 10, 0.5, 0, 0, None)]


def test_osat_churn_correlation_excludes_months_without_opening_members(run):
    result_df = run(
        "osat_churn_correlation",
        fact_membership=[
            membership_row(1, "2025-01-01"),
            membership_row(
                2, "2025-01-01", "2025-04-01", "Lapsed", sk_location=OTHER_PARK
            ),
        ],
        fact_revenue=[
            revenue_row("2025-03-01", sk_location=park) for park in (PARK, OTHER_PARK)
        ],
        fact_survey_response=[
            answer_row(1, "4"),
            answer_row(2, "3", sk_location=OTHER_PARK),
        ],
        dim_survey=[(1, "Yes"), (2, "Yes")],
    )
    unpaired_lags = [(lag, 0, None) for lag in range(2, 7)]
    assert collect_sorted(result_df) == [
        (0, 0, None),
        (1, 2, approx(-1)),
        *unpaired_lags,
    ]


def test_same_day_status_precedence_is_ended_then_active_then_paused(run):
    event_log = [
        (1, "Joined"),
        (2, "Paused"),
        (2, "Reactivated"),
        (3, "Paused"),
        (4, "Paid"),
    ]
    event_log += [(5, "Reactivated"), (5, "Lapsed"), (6, "Cancelled")]
    events = [
        event_row(1, f"2025-03-0{day_num}", event_name)
        for day_num, event_name in event_log
    ]
    assert collect_sorted(run("pass_status_spells", fact_pass_event=events)) == [
        (1, "2025-03-01", "2025-03-03", "active"),
        (1, "2025-03-03", "2025-03-05", "paused"),
        (1, "2025-03-05", None, "ended"),
    ]


def test_stop_event_matches_same_day_and_later_reactivations(run):
    event_log = [
        (1, "Reactivated"),
        (3, "Paused"),
        (3, "Lapsed"),
        (3, "Reactivated"),
        (9, "Reactivated"),
    ]
    events = [
        event_row(1, f"2025-03-0{day_num}", event_name)
        for day_num, event_name in event_log
    ]
    assert collect_sorted(run("reactivation_gaps", fact_pass_event=events * 2)) == [
        (1, "2025-03-01", None, None, None),
        (1, "2025-03-03", "2025-03-03", "Lapsed", 0),
        (1, "2025-03-09", "2025-03-03", "Lapsed", 6),
    ]


def test_seller_peer_rate_uses_same_park_sellers_and_is_null_without_peers(run):
    sales = [(PARK, 1, 2008), (PARK, 1, 2007), (PARK, 2, 2025), (OTHER_PARK, 1, 2024)]
    base_row = {"sk_product": ADDON, "sk_date_join": "2025-01-01"}
    columns = (
        "sk_location",
        "sk_bookingcreatedbyemployee",
        "sk_jumpercustomer",
        "sk_ticket",
    )
    result_df = run(
        "seller_addon_abuse",
        fact_membership=[
            base_row | dict(zip(columns, (*sale, ticket)))
            for ticket, sale in enumerate(sales)
        ],
        dim_customer=[
            (birth_year, f"{birth_year}-12-31", 1) for *_, birth_year in sales
        ],
    )
    assert collect_sorted(result_df) == [
        (PARK, 1, 2, 1, 0.5, 0),
        (PARK, 2, 1, 0, 0, 0.5),
        (OTHER_PARK, 1, 1, 1, 1, None),
    ]


def test_sock_allocation_to_day_guests_is_capped_at_socks_sold(run):
    line_items = [
        (1, SOCKS, 3),
        (1, SOCKS, -3),
        (1, ADMISSION, 2),
        (2, SOCKS, 1),
        (2, ADMISSION, 5),
    ]
    result_df = run(
        "sock_attach_bounds",
        fact_membership=[
            membership_row(n, "2025-03-01", sk_booking=b)
            for n, b in enumerate((1, 1, 2, 3))
        ],
        fact_revenue=[
            revenue_row(
                None, sk_booking=booking, sk_product=product, ticketquantity=units
            )
            for booking, product, units in line_items
        ],
    )
    assert collect_sorted(result_df) == [("2025-03-31", PARK, 4, 1, 3)]


def test_upgrade_matches_first_membership_starting_between_upgrade_date_and_month_end(
    run,
):
    def make_membership(ticket, customer, join_date, product, upgrade_date=None):
        fields = {
            "sk_jumpercustomer": customer,
            "sk_product": product,
            "sk_date_upgrade": upgrade_date,
        }
        return membership_row(
            ticket, join_date, reason=upgrade_date and "Upgraded", **fields
        )

    members = [
        make_membership(1, 1, "2025-03-01", 20, upgrade_date="2025-03-11"),
        make_membership(2, 1, "2025-03-10", 21),
        make_membership(4, 1, "2025-03-11", 23),
        make_membership(3, 1, "2025-03-11", 22),
        make_membership(5, 2, "2025-03-01", 20, upgrade_date="2025-03-31"),
        make_membership(6, 2, "2025-04-01", 24),
    ]
    assert collect_sorted(run("upgrade_paths", fact_membership=members)) == [
        (20, 22, 1, 10)
    ]


def test_visit_frequency_caps_visit_days_at_four_and_excludes_upgrades_from_churn(run):
    visits = [(1, day_num) for day_num in range(1, 6)] + [(2, 1), (2, 1), (4, 1)]
    result_df = run(
        "churn_by_visit_frequency",
        fact_membership=[
            membership_row(1, "2026-04-01", "2026-05-01", "Lapsed"),
            membership_row(2, "2026-04-30", "2026-05-31", "Upgraded"),
            membership_row(3, "2026-04-01", "2026-05-31", "Refund"),
            membership_row(4, "2026-04-01", "2026-04-30", "Refund"),
            membership_row(5, "2026-04-01", "2026-06-01", "Refund"),
        ],
        fact_pass_event=[
            event_row(ticket, f"2026-04-0{day_num}", "Checked In")
            for ticket, day_num in visits
        ],
    )
    assert collect_sorted(result_df) == [
        ("2026-04-30", 0, 2, 1, 0.5),
        ("2026-04-30", 1, 1, 0, 0),
        ("2026-04-30", 4, 1, 1, 1),
    ]


def test_home_park_comes_from_latest_in_scope_membership_row(run):
    versions = [
        (PARK, "2025-01-01"),
        (OTHER_PARK, "2025-02-01"),
        (ABROAD, "2025-03-01"),
    ]
    visits = [
        (1, PARK, 1),
        (1, FORMER_KEY, 1),
        (1, PARK, 2),
        (1, PARK, 3),
        (1, OTHER_PARK, 1),
    ]
    result_df = run(
        "cross_park_visits",
        fact_membership=[
            membership_row(1, None, sk_location=park, loaded_at=ts)
            for park, ts in versions
        ],
        fact_pass_event=[
            event_row(ticket, f"2025-03-0{day_num}", "Checked In", sk_location=park)
            for ticket, park, day_num in [*visits, (2, PARK, 1)]
        ],
    )
    assert collect_sorted(result_df) == [
        (OTHER_PARK, PARK, 3, 1, 0.75),
        (OTHER_PARK, OTHER_PARK, 1, 1, 0.25),
    ]


def test_streaming_dues_include_duplicates_and_refunds_and_are_null_without_amount(run):
    revenue_rows = [payment_row("2025-03-01", "10")] * 2 + [
        payment_row("2025-03-02", "-5")
    ]
    revenue_rows += [
        payment_row("2025-03-09", None, FRONT_DESK),
        payment_row("2025-03-31", "7", UNLABELLED),
    ]
    result_df = run("stream_dues_by_month", fact_revenue=revenue_rows)
    assert collect_sorted(result_df) == [("2025-03-31", PARK, 15, None, "2025-03-09")]


def test_projection_assumes_full_retention_at_tenures_with_no_observed_churn(run):
    """One of two new members churned after the first month end, and three joined in twelve months."""
    members = [
        membership_row(1, "2026-03-01"),
        membership_row(2, "2026-03-01", "2026-04-30"),
    ]
    members.append(membership_row(3, "2026-05-31"))
    rows = collect_sorted(run("member_base_projection", fact_membership=members))
    assert rows == [
        (PARK, horizon, approx(1.75 + (horizon - 1) / 8)) for horizon in range(1, 13)
    ]
