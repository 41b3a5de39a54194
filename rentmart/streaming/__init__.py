"""Structured Streaming jobs that incrementally update warehouse tables.

Snapshots and reviews can arrive months or years late and must not be dropped, so no job uses a
watermark. State lives in Spark's state store, packed into one row per block of days, and each
micro-batch looks up only its own keys. Output tables are appended to without being read.
"""
