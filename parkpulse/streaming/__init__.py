"""Structured Streaming jobs that incrementally update tables as warehouse files arrive."""
