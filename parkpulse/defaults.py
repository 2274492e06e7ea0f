"""Default job dates, pinned so that calls without explicit dates are reproducible."""

from datetime import date

AS_OF = date(2026, 6, 15)
"""Date of the warehouse extract. Scheduled runs pass their own; the CLI defaults to today."""

HISTORY_START = date(2023, 1, 1)
"""Earliest date with revenue and pass events in the warehouse."""

LOAD_BOUNDARIES = (date(2026, 1, 1), date(2026, 5, 15))
"""Cutoff dates between consecutive loads of the membership fact table."""
