"""Streaming jobs that keep tables up to date despite late, duplicate or out-of-order records.

Late records must never be dropped, so watermarks cannot be used to bound state. Processed records are
therefore tracked in Parquet state tables (ledgers) rather than executor state stores, and each micro-batch
runs as a regular batch job, with partial aggregation and salted joins for hot keys.
"""
