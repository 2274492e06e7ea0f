"""Analyses beyond the month-end report: member base, dues, member journeys, families and visits."""
