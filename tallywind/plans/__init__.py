"""Multi-step jobs that write tables: ingestion, builds, data quality checks and incremental loads.

Each job takes an output directory. If omitted, it writes to a scratch directory that lasts until
the application ends, which is useful for trial runs.
"""
