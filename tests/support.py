"""Helpers for building small warehouses from synthetic rows and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from parkpulse.definitions import load_definition
from parkpulse.operators import joins
from parkpulse.sources.schemas import DAY, INSTANT, MONEY, SCHEMAS

day = date.fromisoformat

PARK, FORMER_KEY, OTHER_PARK, ABROAD = 1, 2, 3, 4
PLAN, ADDON, SOCKS, ADMISSION = 10, 11, 12, 13
RECURRING, FRONT_DESK, UNLABELLED = 1, 2, 3
OVERALL = 1
NO_OPINION = 2
CLEANLINESS = 3
PRICE = 4
COMMENT = 5
EVENTS = [
    "Joined",
    "Paid",
    "Payment Failed",
    "Checked In",
    "Paused",
    "Cancelled",
    "Lapsed",
    "Reactivated",
    "Upgraded",
    "Refunded",
]

LOOKUPS = {
    "dim_location": [
        (PARK, PARK, "US", "Hill Park", "West", "West 1"),
        (FORMER_KEY, PARK, "US", "Hill Park", "North", "North 1"),
        (OTHER_PARK, OTHER_PARK, "CA", "Lake Park", "West", None),
        (ABROAD, ABROAD, "MX", "Sun Park", "South", "South 1"),
    ],
    "dim_product": [
        (PLAN, "Monthly", "Plans", "Membership"),
        (ADDON, "Parent Add-On", None, "Membership"),
        (SOCKS, "Grip socks", "Gear", "Socks"),
        (ADMISSION, "Day pass", "Entry", "Admission"),
    ],
    "dim_payment_label": [
        (RECURRING, "Recurring billing"),
        (FRONT_DESK, "Front desk"),
        (UNLABELLED, None),
    ],
    "dim_survey_qa": [
        (OVERALL, "Your Overall Satisfaction?", "5"),
        (NO_OPINION, "Your Overall Satisfaction?", "99"),
        (CLEANLINESS, "How clean was it?", "5"),
        (PRICE, "How fair was the price?", "5"),
        (COMMENT, "Anything else?", None),
    ],
    "dim_pass_event": list(enumerate(EVENTS)),
}

_DEFAULTS = {"sk_location": PARK, "transactionlineid": 0, "loaded_at": "2023-01-01"}
_PARSERS = {
    DAY: day,
    INSTANT: lambda text: datetime.fromisoformat(text).replace(tzinfo=UTC),
    MONEY: Decimal,
}


def membership_row(ticket_key, joined, ended=None, reason=None, **columns):
    """Build a membership row. Dates, timestamps and amounts may be passed as strings."""
    dates = {"sk_date_join": joined, "sk_date_termination": ended}
    return (
        {"sk_ticket": ticket_key, "sk_product": PLAN, "cancel_reason": reason}
        | dates
        | columns
    )


def revenue_row(sale_date, **columns):
    """Build a revenue row."""
    return {"sk_date_record": sale_date} | columns


def payment_row(paid_on, amount, label_key=RECURRING, **columns):
    """Build a revenue row for a membership dues payment."""
    return revenue_row(
        paid_on,
        membership_revenue=amount,
        sk_transactionpaymentlabel=label_key,
        **columns,
    )


def event_row(ticket_key, event_date, event_name, **columns):
    """Build a pass event row."""
    row = {
        "sk_ticket": ticket_key,
        "sk_date": event_date,
        "sk_eventtype": EVENTS.index(event_name),
    }
    return row | columns


def answer_row(survey_key, score, question_key=OVERALL, **columns):
    """Build a survey response row, dated March 2025 by default."""
    keys = {
        "sk_survey": survey_key,
        "sk_surveyqa": question_key,
        "sk_date_survey": "2025-03-10",
    }
    return keys | {"responsenumeric": score} | columns


def add_file(data_dir, table, rows):
    """Append ``rows`` (dicts, or tuples in column order) to a table as a new Parquet file."""
    schema = SCHEMAS[table]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]

    def parse_value(name, value):
        parser = _PARSERS.get(schema[name].dataType)
        return parser(value) if parser and isinstance(value, str) else value

    defaults = {
        name: value for name, value in _DEFAULTS.items() if name in schema.names
    }
    records = [
        {name: parse_value(name, v) for name, v in (defaults | row).items()}
        for row in row_dicts
    ]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_arriving")
    return (table_dir / "_arriving").rename(file_path)


def write_warehouse(data_dir, **tables):
    """Write all twelve tables. Omitted tables use the standard lookup rows, if any, or are empty."""
    for table in SCHEMAS:
        add_file(data_dir, table, (LOOKUPS | tables).get(table, []))
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a warehouse directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def _sorted_tuples(records):
    def sort_key(record):
        values = (round(v, 6) if isinstance(v, float) else v for v in record)
        return [(value is not None, value) for value in values]

    return sorted(map(tuple, records), key=sort_key)


def collect_sorted(df, *columns):
    """Collect rows as sorted tuples, with nulls first and dates converted to strings."""
    rows = df.select(*columns or df.columns).collect()
    return _sorted_tuples(
        [str(v) if type(v) is date else v for v in row] for row in rows
    )


def _values_match(value, other):
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def assert_matches_definition(df, name, data_dir):
    """Assert ``df`` has the columns and rows of the named SQL definition; return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, load_definition(name))
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual_rows, expected_rows = (
        _sorted_tuples(zip(*(table[column].to_pylist() for column in df.columns)))
        for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{df.columns}\n{row}\nis not\n{expected_row}"
    return actual.num_rows


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def planning_for_large_data(spark):
    """Force large-data query plans by disabling broadcasts and lowering the hot key threshold."""
    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, patch.multiple(joins, BROADCAST_BYTES=0, ROWS_PER_SLICE=5):
        yield


@contextmanager
def recording_plans(spark):
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            run.executionId(): run
            for run in map(executions.apply, range(executions.size()))
        }

    plans, prior_executions = [], get_executions()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    plans += [
        run.physicalPlanDescription()
        for run_id, run in get_executions().items()
        if run_id not in prior_executions
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""
