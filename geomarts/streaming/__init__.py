"""Structured Streaming jobs that keep the marts current as event files arrive."""
