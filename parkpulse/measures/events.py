"""Filter the pass event log by event name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parkpulse.functions.values import all_not_null
from parkpulse.operators.joins import join_with_key_pushdown
from parkpulse.sources.warehouse import Warehouse


def pass_events(warehouse: Warehouse, *event_names: str) -> DataFrame:
    """Return the named events with their ``eventtype``. Multiple keys can share an event name."""
    event_types = warehouse["dim_pass_event"].where(col("eventtype").isin(*event_names))
    return join_with_key_pushdown(
        warehouse["fact_pass_event"], event_types, "sk_eventtype"
    )


def ticket_events(warehouse: Warehouse, *event_names: str) -> DataFrame:
    """Return the :func:`pass_events` with the non-null ticket and date a ticket history needs."""
    return pass_events(warehouse, *event_names).where(
        all_not_null("sk_ticket", "sk_date")
    )
