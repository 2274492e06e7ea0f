"""Month-end report measures, keyed by park and month, with one module per subject area."""
