"""Job registry. Each job is called as ``job(spark, data_dir, ...)`` and returns a DataFrame."""

from parkpulse.analysis import (
    dues,
    earnings,
    families,
    ledger,
    loyalty,
    member_base,
    park_performance,
    pass_history,
    sales,
    seasons,
    upgrades,
    visits,
)
from parkpulse.measures import (
    active,
    addons,
    churn,
    cohorts,
    intake,
    parks,
    revenue,
    satisfaction,
    socks,
)
from parkpulse.models import aspects, leaving, projection, segments, themes
from parkpulse.plans import detail, history, report, rollups, snapshot
from parkpulse.quality import (
    arrivals,
    counters,
    coverage,
    identities,
    keys,
    latest,
    quarantine,
    resent,
)
from parkpulse.streaming import membership_feed, pass_feed, revenue_feed, survey_feed

# Jobs that maintain a table in their output directory and return its rows.
TABLE_JOBS = (
    snapshot.month_end_snapshot,
    history.snapshot_refresh_merge,
    history.snapshot_history_backfill,
    report.catalog_report_publish,
    detail.snapshot_member_detail,
    ledger.ticket_dues_ledger,
    quarantine.membership_quarantine,
    latest.membership_latest_upsert,
    revenue_feed.stream_revenue_ingest,
    revenue_feed.stream_dues_by_month,
    membership_feed.stream_active_members,
    membership_feed.stream_sock_attach,
    pass_feed.stream_reactivated,
    pass_feed.stream_visit_streaks,
    pass_feed.stream_dunning_alerts,
    survey_feed.stream_osat_rolling,
)

# Jobs that return a report for the caller to write.
REPORT_JOBS = (
    parks.location_map,
    parks.membership_base,
    revenue.spine_potentials,
    revenue.recurring_and_new_dues,
    active.active_members,
    active.tenure_bands,
    intake.new_members,
    intake.upgrades,
    intake.reactivated,
    addons.parent_addons,
    satisfaction.survey_osat,
    socks.sock_booking_bridge,
    socks.sock_attach,
    churn.churn_by_reason,
    churn.churn_duration,
    churn.churn_duration_l12m,
    cohorts.retention,
    cohorts.retention_gated,
    history.snapshot_restatements,
    rollups.tenure_rollup,
    rollups.kpi_period_rollup,
    identities.snapshot_identity_checks,
    keys.dimension_key_check,
    keys.orphan_key_audit,
    keys.location_scope_audit,
    arrivals.late_arrival_profile,
    counters.event_log_reconciliation,
    counters.active_flag_audit,
    resent.resent_revenue_impact,
    coverage.activity_outside_membership,
    coverage.revenue_outages,
    member_base.member_roll_forward,
    member_base.daily_active_members,
    member_base.spine_gaps,
    member_base.members_under_notice,
    member_base.paused_members,
    park_performance.conversion_rates,
    park_performance.churn_rate_rankings,
    park_performance.tenure_adjusted_churn,
    park_performance.comparable_park_growth,
    park_performance.osat_churn_correlation,
    seasons.join_churn_seasonality,
    dues.daily_dues_anomalies,
    dues.refunds_by_sale_month,
    dues.unbilled_memberships,
    dues.cohort_lifetime_dues,
    dues.recurring_dues_bridge,
    earnings.deferred_dues,
    earnings.promotion_payback,
    loyalty.survival_curve,
    loyalty.retention_by_plan_and_channel,
    loyalty.approx_tenure_quantiles,
    loyalty.member_winback,
    upgrades.upgrade_paths,
    upgrades.upgrade_chains,
    families.household_spells,
    families.overlapping_memberships,
    families.family_groups,
    sales.seller_addon_abuse,
    sales.sock_attach_bounds,
    sales.signup_product_affinity,
    pass_history.pass_status_spells,
    pass_history.reactivation_gaps,
    pass_history.dunning_recovery,
    visits.dormant_members,
    visits.churn_by_visit_frequency,
    visits.cross_park_visits,
    visits.new_member_activation,
    visits.approx_visiting_members,
    leaving.first_month_churn_model,
    leaving.active_churn_risk_model,
    leaving.member_lifetime_model,
    projection.member_base_projection,
    projection.recurring_dues_forecast,
    segments.member_segments,
    aspects.osat_driver_weights,
    themes.survey_comment_themes,
)

JOBS = {job.__name__: job for job in (*TABLE_JOBS, *REPORT_JOBS)}

# Output table name for each job whose full result is stored in a single table.
RESULT_TABLES = {job: job.__name__ for job in REPORT_JOBS} | {
    snapshot.month_end_snapshot: snapshot.SNAPSHOT_TABLE,
    history.snapshot_refresh_merge: history.PUBLISHED_TABLE,
    detail.snapshot_member_detail: detail.DETAIL_TABLE,
}
