"""Structured Streaming versions of the incident and digit jobs.

Streams read arriving Parquet files with a declared schema, keep their
progress and operator state in a checkpoint folder, and write each
micro-batch through ``foreachBatch`` into batch-numbered folders that are
committed exactly once, so a stopped query restarts without losing or
repeating rows.
"""
