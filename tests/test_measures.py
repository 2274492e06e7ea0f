"""Tests for each measure's business rules, using small inputs with hand-computed results."""

from datetime import timedelta
from decimal import Decimal

from parkpulse.measures.active import active_members, tenure_bands
from parkpulse.measures.churn import (
    churn_by_reason,
    churn_duration,
    churn_duration_l12m,
)
from parkpulse.measures.intake import new_members, reactivated, upgrades
from parkpulse.measures.parks import location_map
from parkpulse.measures.revenue import recurring_and_new_dues, spine_potentials
from tests.support import (
    ABROAD,
    FORMER_KEY,
    FRONT_DESK,
    PARK,
    UNLABELLED,
    day,
    event_row,
    revenue_row,
    membership_row,
    payment_row,
    collect_sorted,
)


def test_location_map_filters_by_country(spark, empty_dir):
    assert collect_sorted(location_map(spark, empty_dir, countries=["MX"])) == [
        (ABROAD, ABROAD)
    ]


def test_park_with_mid_month_key_change_has_one_row(spark, warehouse_of):
    location_keys = [PARK, FORMER_KEY, ABROAD, None, 99]
    data_dir = warehouse_of(
        fact_revenue=[
            revenue_row("2025-03-10", sk_location=key, potentials=2)
            for key in location_keys
        ]
    )
    assert collect_sorted(spine_potentials(spark, data_dir)) == [
        ("2025-03-31", PARK, 4, 0, 0)
    ]


def test_potentials_count_once_per_booking_row_and_preserve_nulls_per_channel(
    spark, warehouse_of
):
    data_dir = warehouse_of(
        fact_revenue=[
            revenue_row("2025-03-10", sk_booking=1, potentials=3),
            revenue_row("2025-04-10", sk_booking=2, potentials=None),
        ],
        dim_booking=[
            (1, "Data Import"),
            (1, "Venue Manager"),
            (1, None),
            (2, "In Store"),
        ],
    )
    assert collect_sorted(spine_potentials(spark, data_dir)) == [
        ("2025-03-31", PARK, 9, 3, 3),
        ("2025-04-30", PARK, None, None, 0),
    ]


def test_refunds_are_netted_in_refund_month_and_unlabelled_dues_are_excluded(
    spark, warehouse_of
):
    data_dir = warehouse_of(
        fact_revenue=[
            payment_row("2025-03-01", "20.00"),
            payment_row("2025-03-31", "15.00", FRONT_DESK),
            payment_row("2025-04-01", "-15.00", FRONT_DESK),
            payment_row("2025-05-01", "99.00", UNLABELLED),
        ]
    )
    assert collect_sorted(recurring_and_new_dues(spark, data_dir)) == [
        ("2025-03-31", PARK, Decimal(20), Decimal(15)),
        ("2025-04-30", PARK, None, Decimal(-15)),
    ]


def test_active_members_join_by_month_end_and_terminate_after_it(spark, warehouse_of):
    data_dir = warehouse_of(
        fact_revenue=[
            revenue_row("2025-01-10"),
            revenue_row("2025-02-10"),
            revenue_row("2025-03-10"),
        ],
        fact_membership=[
            membership_row(None, "2025-02-01"),
            membership_row(1, "2025-03-31"),
            membership_row(1, "2025-03-02", "9999-12-31"),
            membership_row(2, "2025-03-01", "2025-04-01"),
            membership_row(3, "2025-03-01", "2025-03-31"),
            membership_row(4, "2025-04-01"),
            membership_row(5, None),
        ],
    )
    assert collect_sorted(active_members(spark, data_dir)) == [
        ("2025-02-28", PARK, 0),
        ("2025-03-31", PARK, 2),
    ]


def test_tenure_bands_have_no_gaps_or_overlaps(spark, warehouse_of):
    tenures = [1, 29, 30, 90, 91, 182, 183, 273, 274, 364, 365, 9000]
    data_dir = warehouse_of(
        fact_revenue=[revenue_row("2025-03-10")],
        fact_membership=[
            membership_row(days, day("2025-04-01") - timedelta(days))
            for days in tenures
        ],
    )
    assert collect_sorted(tenure_bands(spark, data_dir)) == [
        ("2025-03-31", PARK, 2, 2, 2, 2, 2, 2)
    ]


def test_new_member_with_null_channel_counts_only_in_total(spark, warehouse_of):
    channels = [
        "In Store",
        "Data Import",
        "online sales",
        "Online Sales",
        "Venue Manager",
        None,
    ]
    rows = [
        membership_row(n, "2025-03-10", conv_type=channel)
        for n, channel in enumerate(channels)
    ]
    data_dir = warehouse_of(fact_membership=rows * 2)
    assert collect_sorted(new_members(spark, data_dir)) == [
        ("2025-03-31", PARK, 6, 3, 2)
    ]


def test_upgrade_requires_reason_and_upgrade_date(spark, warehouse_of):
    data_dir = warehouse_of(
        fact_membership=[
            membership_row(1, None, reason="Upgraded", sk_date_upgrade="2025-03-10"),
            membership_row(2, None, reason="upgraded", sk_date_upgrade="2025-03-10"),
            membership_row(3, "2025-01-01", "2025-03-10", "Upgraded"),
        ]
    )
    assert collect_sorted(upgrades(spark, data_dir)) == [("2025-03-31", PARK, 1)]


def test_reactivations_match_on_event_name_and_count_distinct_tickets(
    spark, warehouse_of
):
    event_type_keys = {1: 70, 2: 71, 3: 72}
    events = [
        event_row(ticket, "2025-03-10", "Joined", sk_eventtype=key)
        for ticket, key in event_type_keys.items()
    ]
    data_dir = warehouse_of(
        dim_pass_event=[(70, "Reactivated"), (71, "Reactivated"), (72, "reactivated")],
        fact_pass_event=events * 2,
    )
    assert collect_sorted(reactivated(spark, data_dir)) == [("2025-03-31", PARK, 2)]


def test_churn_reasons_and_mean_count_rows_while_totals_count_distinct_tickets(
    spark, warehouse_of
):
    terminations = [
        (1, "Lapsed", 30),
        (1, "Lapsed", 90),
        (2, "Refund", None),
        (3, "Upgraded", 5),
    ]
    rows = [
        membership_row(ticket, None, "2025-03-10", reason, cancel_days=days)
        for ticket, reason, days in terminations
    ]
    data_dir = warehouse_of(
        fact_membership=[*rows, membership_row(4, None, "2025-03-10")]
    )
    assert collect_sorted(churn_by_reason(spark, data_dir)) == [
        ("2025-03-31", PARK, 1, 2, 2)
    ]
    assert collect_sorted(churn_duration(spark, data_dir)) == [
        ("2025-03-31", PARK, 1.97, 120, 2)
    ]


def test_mean_churn_duration_rounds_half_away_from_zero(spark, warehouse_of):
    # 761 days across 8 rows average exactly 3.125 months.
    rows = [
        membership_row(1, None, end_date, "Refund", cancel_days=days)
        for end_date, total_days in (("2025-03-10", 761), ("2025-04-10", -761))
        for days in [total_days, *[0] * 7]
    ]
    duration_df = churn_duration(spark, warehouse_of(fact_membership=rows))
    assert collect_sorted(duration_df, "dur_churn_avg_months") == [(-3.13,), (3.13,)]


def test_l12m_window_covers_twelve_calendar_months_and_counts_distinct_tickets(
    spark, warehouse_of
):
    terminations = [
        (1, "2024-03-31"),
        (2, "2024-04-01"),
        (2, "2025-03-31"),
        (3, "2025-04-01"),
    ]
    data_dir = warehouse_of(
        fact_revenue=[revenue_row("2023-01-10"), revenue_row("2025-03-10")],
        fact_membership=[
            membership_row(ticket, None, end_date, "Refund", cancel_days=761)
            for ticket, end_date in terminations
        ],
    )
    assert collect_sorted(churn_duration_l12m(spark, data_dir)) == [
        ("2025-03-31", PARK, 25.0, 1522, 1)
    ]
