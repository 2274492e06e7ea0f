"""Warehouse readers and storage for job output."""
