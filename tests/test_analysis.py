"""Hand-computed test cases for the analysis jobs, and error bounds for the two approximate jobs."""

from decimal import Decimal

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, length, month, sequence

from parkpulse.analysis.dues import refunds_by_sale_month, unbilled_memberships
from parkpulse.analysis.earnings import deferred_dues, promotion_payback
from parkpulse.analysis.families import (
    family_groups,
    household_spells,
    overlapping_memberships,
)
from parkpulse.analysis.loyalty import (
    TENURE_PERCENTILES,
    approx_tenure_quantiles,
    member_winback,
    survival_curve,
)
from parkpulse.analysis.member_base import paused_members
from parkpulse.analysis.park_performance import tenure_adjusted_churn
from parkpulse.analysis.pass_history import dunning_recovery
from parkpulse.analysis.sales import (
    get_basket_items,
    build_block_pairs,
    signup_product_affinity,
)
from parkpulse.analysis.upgrades import upgrade_chains
from parkpulse.analysis.visits import (
    approx_visiting_members,
    estimate_visitors,
    build_visitor_sketches,
)
from parkpulse.definitions import load_definition
from parkpulse.sources.warehouse import Warehouse
from tests.support import (
    FRONT_DESK,
    OTHER_PARK,
    PARK,
    PLAN,
    assert_matches_definition,
    day,
    event_row,
    revenue_row,
    membership_row,
    payment_row,
    collect_sorted,
    run_sql,
)

parametrize_warehouses = pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])


def test_refund_is_attributed_to_latest_prior_sale(spark, warehouse_of):
    amounts = {
        "2025-01-10": "10",
        "2025-02-10": "10",
        "2025-03-10": "-4",
        "2025-03-11": "10",
    }
    item_keys = {"sk_booking": 1, "sk_product": PLAN}
    payments = [
        payment_row(paid_on, amount, FRONT_DESK, **item_keys)
        for paid_on, amount in amounts.items()
    ]
    assert collect_sorted(
        refunds_by_sale_month(spark, warehouse_of(fact_revenue=payments))
    ) == [
        ("2025-01-31", PARK, 10, 0, 0, 10),
        ("2025-02-28", PARK, 10, 0, -4, 6),
        ("2025-03-31", PARK, 6, -4, 0, 10),
    ]


def test_prepaid_dues_are_deferred_to_next_month_and_rounded_half_up(
    spark, warehouse_of
):
    payments = [
        payment_row("2025-04-01", "7"),
        payment_row("2025-04-11", "30"),
        payment_row("2025-04-16", "0.01"),
    ]
    assert collect_sorted(
        deferred_dues(spark, warehouse_of(fact_revenue=payments))
    ) == [
        ("2025-04-30", PARK, 0, Decimal("37.01"), Decimal("10.01"), 27),
        ("2025-05-31", PARK, Decimal("10.01"), 0, 0, Decimal("10.01")),
    ]


def test_initial_payment_below_half_of_plan_dues_is_a_promotion(spark, warehouse_of):
    billing = {"recurr_avg_dues": "20.00", "recurr_pay_count": 3}
    members = [
        membership_row(1, "2025-01-05", pay_initial="10.00", **billing),
        membership_row(2, "2025-01-06", pay_initial="9.00", **billing),
        membership_row(
            3, "2025-01-07", "2025-01-20", "Refund", pay_initial="1.00", cancel_days=13
        ),
        membership_row(4, "2025-01-08"),
    ]
    assert collect_sorted(
        promotion_payback(spark, warehouse_of(fact_membership=members * 2))
    ) == [
        ("2025-01-31", "full_price", 1, 0, 10, 60, 70),
        ("2025-01-31", "promotion", 2, 1, 10, 60, 35),
        ("2025-01-31", "unknown", 1, 0, 0, 0, 0),
    ]


def test_pauses_count_only_for_memberships_active_at_month_end(spark, warehouse_of):
    data_dir = warehouse_of(
        fact_revenue=[
            revenue_row("2025-01-10"),
            revenue_row("2025-02-10"),
            revenue_row("2025-03-10"),
        ],
        fact_membership=[
            membership_row(1, "2025-01-01"),
            membership_row(2, "2025-01-01", "2025-03-31"),
        ],
        fact_pass_event=[
            event_row(1, "2025-01-31", "Paused", sk_location=OTHER_PARK),
            event_row(1, "2025-02-28", "Reactivated"),
            event_row(2, "2025-02-01", "Paused"),
        ],
    )
    assert collect_sorted(paused_members(spark, data_dir)) == [
        ("2025-01-31", PARK, 2, 1, 0.5),
        ("2025-02-28", PARK, 2, 1, 0.5),
        ("2025-03-31", PARK, 1, 0, 0),
    ]


def test_adjusted_churn_controls_for_tenure_mix(spark, warehouse_of):
    def build_cohort(park, join_date, size):
        churned_member = membership_row(
            100 * park, join_date, "2026-05-20", "Lapsed", sk_location=park
        )
        return [
            churned_member,
            *(
                membership_row(100 * park + n, join_date, sk_location=park)
                for n in range(1, size)
            ),
        ]

    members = build_cohort(PARK, "2026-04-10", 2) + build_cohort(
        OTHER_PARK, "2023-01-10", 5
    )
    churn_df = tenure_adjusted_churn(
        spark, warehouse_of(fact_membership=members), day("2026-06-15")
    )
    assert collect_sorted(churn_df) == [
        pytest.approx((PARK, 2, 1, 1, 1, 0)),
        pytest.approx((OTHER_PARK, 60, 1, 1, 1, 0)),
    ]


def test_follow_up_table_lists_every_unbilled_booking(spark, messy_dir, tmp_path):
    unbilled_memberships(spark, messy_dir, str(tmp_path))
    unbilled_df = spark.read.parquet(f"{tmp_path}/unbilled_bookings")
    assert assert_matches_definition(unbilled_df, "unbilled_bookings", messy_dir) > 0


def test_survival_curve_censors_active_and_upgraded_tickets(spark, warehouse_of):
    data_dir = warehouse_of(
        fact_membership=[
            membership_row(1, "2026-06-01", "2026-06-03"),
            membership_row(2, "2026-06-01", "2026-06-04", "Upgraded"),
            membership_row(3, "2026-06-01", "2026-06-06"),
            membership_row(4, "2026-06-01", "2099-12-31"),
        ]
    )
    assert collect_sorted(survival_curve(spark, data_dir)) == [
        ("unknown", 2, 4, 1, 0.75),
        ("unknown", 5, 2, 1, 0.375),
    ]


def test_later_row_for_same_ticket_is_not_a_winback(spark, warehouse_of):
    rows = [
        membership_row(1, "2024-01-01", "2025-01-01", "Lapsed", sk_jumpercustomer=9),
        membership_row(1, "2025-01-05", sk_jumpercustomer=9),
        membership_row(2, "2025-01-01", sk_jumpercustomer=9),
        membership_row(3, "2026-01-01", sk_jumpercustomer=9),
    ]
    winbacks_df = member_winback(spark, warehouse_of(fact_membership=rows))
    assert collect_sorted(winbacks_df) == [("2025-01-31", "involuntary", 1, 0, 1)]


def test_adjacent_memberships_merge_into_one_spell_but_do_not_overlap(
    spark, warehouse_of
):
    terms = [
        (1, "2025-01-01", "2025-01-10"),
        (2, "2025-01-10", "2025-01-20"),
        (3, "2025-01-21", None),
        (4, "2026-06-10", None),
        (4, "2026-06-12", None),
    ]
    data_dir = warehouse_of(
        fact_membership=[
            membership_row(*term, sk_household=5, sk_jumpercustomer=9) for term in terms
        ]
    )
    assert collect_sorted(household_spells(spark, data_dir)) == [
        (5, "2025-01-01", "2025-01-20", 2, None),
        (5, "2025-01-21", None, 2, 1),
    ]
    assert collect_sorted(overlapping_memberships(spark, data_dir)) == [
        (9, 3, 4, "2026-06-10", 5)
    ]


def test_household_keys_do_not_collide_with_customer_keys(spark, warehouse_of):
    columns = ("sk_jumpercustomer", "sk_purchasingcustomer", "sk_household")
    links = [(4, 3, None), (3, None, 1), (None, 2, 1), (1, None, None), (None, None, 1)]
    data_dir = warehouse_of(
        fact_membership=[dict(zip(columns, link)) for link in links]
    )
    assert collect_sorted(family_groups(spark, data_dir)) == [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
    ]


def test_successor_starts_in_upgrade_month_with_ties_broken_by_lowest_ticket(
    spark, warehouse_of
):
    tickets = [
        (1, "2025-01-01", "2025-02-10"),
        (3, "2025-02-10", None),
        (2, "2025-02-10", "2025-03-31"),
        (4, "2025-03-31", "2025-04-30"),
        (5, "2025-05-01", None),
    ]
    rows = [
        membership_row(
            ticket,
            join_date,
            reason="Upgraded",
            sk_date_upgrade=upgrade_date,
            sk_jumpercustomer=9,
        )
        for ticket, join_date, upgrade_date in tickets
    ]
    assert collect_sorted(
        upgrade_chains(spark, warehouse_of(fact_membership=rows))
    ) == [
        (1, 4, 2, "2025-01-01"),
        (2, 4, 1, "2025-01-01"),
        (3, 3, 0, "2025-02-10"),
        (4, 4, 0, "2025-01-01"),
        (5, 5, 0, "2025-05-01"),
    ]


def test_oversized_baskets_are_counted_without_pair_explosion(spark, warehouse_of):
    all_products = range(30_000)
    baskets = [*[all_products] * 4, [1, 2], *([product] for product in all_products)]
    data_dir = warehouse_of(
        fact_membership=[{"sk_booking": booking} for booking in range(len(baskets))],
        fact_revenue=[
            revenue_row(None, sk_booking=booking, sk_product=product, ticketquantity=1)
            for booking, basket in enumerate(baskets)
            for product in basket
        ],
    )
    pairs = collect_sorted(signup_product_affinity(spark, data_dir))
    assert pairs == [(1, 2, 5, 6, 6, pytest.approx(5 * len(baskets) / 36))]


def test_large_baskets_are_paired_block_by_block(spark, warehouse_of, monkeypatch):
    monkeypatch.setattr("parkpulse.analysis.sales.BLOCK_PRODUCTS", 16)
    baskets = [random.Random(seed).sample(range(300), 200) for seed in range(9)] + [
        [1, 2],
        [1, 2],
    ]
    data_dir = warehouse_of(
        fact_membership=[{"sk_booking": booking} for booking in range(len(baskets))],
        fact_revenue=[
            revenue_row(None, sk_booking=booking, sk_product=product, ticketquantity=1)
            for booking, basket in enumerate(baskets)
            for product in basket
        ],
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    actual = [
        row[:3] for row in collect_sorted(signup_product_affinity(spark, data_dir))
    ]
    assert actual == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 5
    )
    block_pairs_df = build_block_pairs(
        get_basket_items(Warehouse.from_folder(spark, data_dir))
    )
    assert max(collect_sorted(block_pairs_df, F.size("near"))) < (40,)


def test_failed_retries_belong_to_one_dunning_case(spark, warehouse_of):
    failure_dates = ["2025-01-01", "2025-01-05", "2025-02-03", "2025-02-04"]
    events = [
        event_row(1, "2025-02-03", "Paid"),
        *(event_row(1, failed_on, "Payment Failed") for failed_on in failure_dates),
    ]
    assert collect_sorted(
        dunning_recovery(spark, warehouse_of(fact_pass_event=events))
    ) == [
        ("2025-01-31", 1, 1, 0, 0, 33.0),
        ("2025-02-28", 1, 0, 0, 1, None),
    ]


@parametrize_warehouses
def test_visitor_estimates_are_within_tolerance_and_reproducible_from_sketches(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    estimates = collect_sorted(approx_visiting_members(spark, data_dir, str(tmp_path)))
    exact_counts = {
        (row["area"], row["period"]): row["visitors"]
        for row in run_sql(data_dir, load_definition("exact_visitors")).to_pylist()
    }
    assert [row[:2] for row in estimates] == sorted(exact_counts)
    for area, period, estimate in estimates:
        assert estimate == pytest.approx(exact_counts[area, period], rel=0.05, abs=3)
    sketches_df = spark.read.parquet(f"{tmp_path}/visitor_sketches")
    assert collect_sorted(estimate_visitors(sketches_df)) == estimates


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark, warehouse_of):
    visits = [
        event_row(0, visit_date, "Checked In")
        for visit_date in ("2025-01-10", "2025-02-10")
    ]
    warehouse = Warehouse.from_folder(spark, warehouse_of(fact_pass_event=visits))
    first_ticket = month("sk_date") * 100_000
    ticket_keys = explode(sequence(first_ticket, first_ticket + 199_999))
    events_df = warehouse["fact_pass_event"].withColumn("sk_ticket", ticket_keys)
    sketches_df = build_visitor_sketches(warehouse.replacing(fact_pass_event=events_df))
    assert max(collect_sorted(sketches_df, length("sketch"))) < (17_000,)
    estimates = collect_sorted(
        estimate_visitors(sketches_df).where("area = 'all'").drop("area")
    )
    exact_counts = {
        "2025-01": 200_000,
        "2025-02": 200_000,
        "2025": 300_000,
        "all": 300_000,
    }
    assert dict(estimates) == pytest.approx(exact_counts, rel=0.05)


@parametrize_warehouses
def test_tenure_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = collect_sorted(approx_tenure_quantiles(spark, data_dir))
    tenures = {
        (row["sk_location"], row["churn_year"]): row["tenures"]
        for row in run_sql(data_dir, load_definition("leaver_tenures")).to_pylist()
    }
    assert [row[:2] for row in estimates] == sorted(tenures)
    for park, year, count, *quantiles in estimates:
        assert count == len(tenures[park, year])
        assert quantiles == sorted(quantiles)
        for percentile, value in zip(TENURE_PERCENTILES, quantiles):
            ranks = [
                rank
                for rank, days in enumerate(tenures[park, year], 1)
                if days == value
            ]
            assert (
                min(abs(rank - count * percentile / 100) for rank in ranks)
                <= count / 100 + 1
            )
