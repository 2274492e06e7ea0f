"""Build, publish, refresh, archive and roll up the month-end snapshot."""
