"""Membership analytics for a chain of parks, as Spark jobs over a star-schema warehouse."""

from parkpulse.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
