"""Structured Streaming jobs over a landing area laid out like a feed store.

Each feed lands as Parquet files under ``<landing>/feed_<name>.parquet``; files
arrive in ``landed_at`` order. The jobs read them with explicit schemas, keep
their progress in checkpoint folders, and are safe to stop and restart.
"""
