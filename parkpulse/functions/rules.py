"""Business constants and the membership predicates built on them.

String comparisons are exact and case-sensitive: 'upgraded' does not match 'Upgraded'. Predicates
use SQL null semantics: a null channel is neither online nor in-park; a null reason is not churn.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, when

from parkpulse.functions.values import all_not_null

# Values of the warehouse's country, channel, cancel reason and product group columns.
REPORTED_COUNTRIES = ("US", "CA", "Hong Kong")
ONLINE_CHANNELS = ("Online Sales", "Venue Manager")
INVOLUNTARY_REASONS = ("Payment Issue", "Lapsed")
UPGRADE_REASON = "Upgraded"
SOCKS_GROUP = "Socks"
ADMISSION_GROUP = "Admission"

# The billing cycle length matches the dunning window. Retention milestones are in billing cycles.
BILLING_CYCLE_DAYS = 33
RETENTION_MILESTONES = (1, 2, 3, 4, 5, 6, 9, 12)

# Average month length, used to convert tenure from days to months.
DAYS_PER_MONTH = Decimal("30.44")

# Sentinel termination date that some source systems use for open-ended memberships.
OPEN_END_DATE = date(2099, 12, 31)


class PassEvent:
    """Names of the events in the pass log."""

    JOINED = "Joined"
    PAID = "Paid"
    PAYMENT_FAILED = "Payment Failed"
    CHECKED_IN = "Checked In"
    PAUSED = "Paused"
    CANCELLED = "Cancelled"
    LAPSED = "Lapsed"
    REACTIVATED = "Reactivated"
    UPGRADED = "Upgraded"
    REFUNDED = "Refunded"


def is_online(channel_col: str = "conv_type") -> Column:
    """Check whether the sales channel is an online channel."""
    return col(channel_col).isin(*ONLINE_CHANNELS)


def is_inpark(channel_col: str = "conv_type") -> Column:
    """Check whether the sales channel is known and is not an online channel."""
    return ~is_online(channel_col)


def channel_name(online_flag: Column) -> Column:
    """Map a true, false or null online flag to 'online', 'inpark' or 'unknown'."""
    return when(online_flag, "online").when(~online_flag, "inpark").otherwise("unknown")


def is_upgraded() -> Column:
    """Check whether the ticket was replaced by one on another plan. Never null."""
    return col("cancel_reason").eqNullSafe(UPGRADE_REASON)


def is_churned() -> Column:
    """Check whether the membership has a termination date and a non-upgrade cancel reason."""
    return all_not_null("sk_date_termination") & (
        col("cancel_reason") != UPGRADE_REASON
    )


def is_involuntary() -> Column:
    """Check whether the membership ended due to non-payment rather than by the member's choice."""
    return col("cancel_reason").isin(*INVOLUNTARY_REASONS)


def is_active_on(day: date) -> Column:
    """Check whether the membership is active on ``day``. The termination date is exclusive."""
    end_date = col("sk_date_termination")
    return (col("sk_date_join") <= day) & (end_date.isNull() | (end_date > day))


def left_in_first_cycle() -> Column:
    """Check whether the membership ended within its first billing cycle."""
    return all_not_null("sk_date_termination") & (
        col("cancel_days") <= BILLING_CYCLE_DAYS
    )


def survived_cycles(cycles: int) -> Column:
    """Check whether the membership is still open or lasted more than ``cycles`` billing cycles."""
    exceeds_cycles = col("cancel_days") > BILLING_CYCLE_DAYS * cycles
    return col("sk_date_termination").isNull() | exceeds_cycles


def cohort_maturity_date(cohort_month: Column | str, cycles: Column | int) -> Column:
    """Return the date when ``cycles`` billing cycles have elapsed for an entire monthly cohort."""
    return date_add(cohort_month, cycles * BILLING_CYCLE_DAYS)
