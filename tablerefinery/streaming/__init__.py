"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Data may arrive a year late and must never be dropped, so a watermark cannot be used to expire state.
These jobs therefore keep their state in the tables they maintain, not in Spark's state store, and
process every micro-batch idempotently.
"""
