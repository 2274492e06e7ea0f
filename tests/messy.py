"""Generate a synthetic warehouse with deliberately dirty data.

Keys have low cardinality to force collisions and are skewed, with a third of the rows on one value.
Columns contain random nulls, and dates cluster around the boundaries that the jobs depend on.
"""

import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

from parkpulse.defaults import AS_OF
from parkpulse.functions.dates import end_of_month
from tests.support import EVENTS, LOOKUPS

CHANNELS = [
    "In Store",
    "Online Sales",
    "Venue Manager",
    "Data Import",
    "online sales",
    "",
]
REASONS = [
    "Upgraded",
    "Cancel Requested",
    "Payment Issue",
    "Lapsed",
    "Lapsed ",
    "upgraded",
]
TERMS = [-40, 0, 1, 10, 29, 30, 33, 34, 66, 67, 90, 91, 183, 274, 365, 396, 397]
AMOUNTS = ["-19.99", "0.00", "9.99", "19.99", "19.99", "20.01", "450.00"]
COMMENTS = [None, "", "Long queue!", "long WAIT\n", "très sale", "?!"]
MEMBER_FLAGS = ["Yes", "Yes", "yes", None]
FIRST_DAY = date(2025, 1, 1)


class _RandomDataGenerator(random.Random):
    def key(self, cardinality):
        return 1 if self.random() < 1 / 3 else self.randint(1, cardinality)

    def day(self):
        random_day = FIRST_DAY + timedelta(days=self.randint(0, 560))
        near_month_end = end_of_month(random_day) + timedelta(days=self.randint(-1, 1))
        near_as_of = AS_OF - timedelta(days=self.choice([-1, 0, 1, 33, 34, 59, 60]))
        return self.choices([random_day, near_month_end, near_as_of], [12, 6, 1])[0]

    def fact(self, rows, date_column):
        """Add ``loaded_at`` timestamps, inject nulls and exact duplicates, and shuffle the rows."""
        dirty_rows = []
        for row in rows:
            load_date = row[date_column] + timedelta(
                days=self.choice([-1, 1, 1, 1, 2, 14, 150])
            )
            loaded_at = datetime.combine(
                load_date, self.choice([time(0), time(23, 59)]), UTC
            )
            null_overrides = {name: None for name in row if self.random() < 0.05}
            null_overrides.pop("transactionlineid", None)
            dirty_rows.append(row | null_overrides | {"loaded_at": loaded_at})
        rows_with_duplicates = dirty_rows + self.choices(
            dirty_rows, k=len(dirty_rows) // 10
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def _generate_memberships(rng):
    for _ in range(220):
        customer_key = rng.key(120)
        join_date = rng.choices([rng.day(), date(1900, 1, 1)], [60, 1])[0]
        while join_date:
            term_days = rng.choice([*TERMS, None, None, None, None, 27_000])
            end_date = (
                None if term_days is None else join_date + timedelta(days=term_days)
            )
            reason = rng.choice([*REASONS, "Upgraded"]) if end_date else None
            yield {
                "sk_ticket": rng.key(400),
                "sk_location": rng.key(9),
                "sk_product": 9 + rng.key(8),
                "sk_booking": rng.key(60),
                "sk_bookingcreatedbyemployee": rng.key(4),
                "sk_household": rng.choice([rng.key(200), customer_key, customer_key]),
                "sk_jumpercustomer": customer_key,
                "sk_purchasingcustomer": rng.choice([rng.key(300), customer_key, None]),
                "sk_date_join": join_date,
                "sk_date_cancel": rng.choice([None, rng.day()]),
                "sk_date_termination": end_date,
                "sk_date_upgrade": rng.choice(
                    [end_date, end_date, end_date, rng.day()]
                ),
                "conv_type": rng.choice(CHANNELS),
                "cancel_reason": reason,
                "cancel_days": rng.choice([term_days, term_days, rng.choice(TERMS)]),
                "status_active": rng.randint(0, 1),
                "checkin_count": rng.randint(0, 3),
                "recurr_pay_count": rng.randint(0, 3),
                "refund_count": rng.randint(0, 1),
                "pay_initial": Decimal(rng.choice(["-5.00", "0.00", "1.00", "19.99"])),
                "recurr_avg_dues": Decimal(rng.choice(["9.99", "19.99", "34.50"])),
            }
            join_date = (
                end_date + timedelta(days=rng.randint(0, 2))
                if reason == "Upgraded"
                else None
            )


def _generate_revenue(rng):
    for _ in range(1500):
        yield {
            "transactionlineid": rng.key(900),
            "sk_location": rng.choices(range(1, 10), [30, 20, 40, 2, 2, 3, 1, 2, 1])[0],
            "sk_date_record": rng.day(),
            "sk_booking": rng.key(70),
            "sk_product": 9 + rng.randint(1, 8),
            "sk_transactionpaymentlabel": rng.key(6),
            "potentials": rng.choice([-1, 0, 0, 2, 5, None]),
            "ticketquantity": rng.choice([-1, 0, 1, 1, 3]),
            "membership_revenue": Decimal(rng.choice(AMOUNTS)),
        }


def _generate_events(rng):
    for _ in range(2000):
        yield {
            "sk_ticket": rng.choice([rng.key(40), rng.key(420)]),
            "sk_location": rng.key(9),
            "sk_date": rng.day(),
            "sk_eventtype": rng.choice(
                [rng.randint(1, 3), rng.randint(0, len(EVENTS) + 3)]
            ),
        }


def _generate_answers(rng):
    for _ in range(900):
        yield {
            "sk_survey": rng.key(80),
            "sk_surveyqa": rng.key(9),
            "sk_location": rng.key(9),
            "sk_date_survey": rng.day(),
            "responsenumeric": rng.choice([*"1234554", "99", "5.0", " 4", "N/A", ""]),
            "responsetext": rng.choice(COMMENTS),
        }


def generate_messy_tables(seed):
    """Return rows for all twelve tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    dirty_lookups = {
        "dim_location": [
            (5, 1, "us", None, None, None),
            (6, 60, "Hong Kong", None, "East", "East 1"),
            (7, 7, "US", None, None, "West 1"),
            (8, 7, None, None, "West", "West 1"),
        ],
        "dim_product": [
            (14, "Spa", "Rental", "socks"),
            (15, None, None, None),
            (16, "", "", "Socks"),
        ],
        "dim_payment_label": [(4, "Non-RECURRING"), (5, "")],
        "dim_survey_qa": [
            (6, "overall  satisfaction", "1"),
            (7, "overall satisfaction", None),
            (8, None, "1"),
        ],
        "dim_pass_event": list(
            enumerate(["Reactivated", "reactivated", None], len(EVENTS))
        ),
    }
    birthdates = [
        None,
        *(date(year, 12, 31) for year in (1900, 2007, 2008, 2015, 2025, 2030)),
    ]
    return {table: LOOKUPS[table] + rows for table, rows in dirty_lookups.items()} | {
        "fact_membership": rng.fact(_generate_memberships(rng), "sk_date_join"),
        "fact_revenue": rng.fact(_generate_revenue(rng), "sk_date_record"),
        "fact_pass_event": rng.fact(_generate_events(rng), "sk_date"),
        "fact_survey_response": rng.fact(_generate_answers(rng), "sk_date_survey"),
        "dim_booking": [
            (rng.key(70), rng.choice([*CHANNELS, None])) for _ in range(110)
        ],
        "dim_customer": [
            (rng.key(120), rng.choice(birthdates), rng.choice([0, 1, 1, None]))
            for _ in range(250)
        ],
        "dim_survey": [(rng.key(80), rng.choice(MEMBER_FLAGS)) for _ in range(160)],
    }
