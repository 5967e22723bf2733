"""diskpulse: Spark jobs for disk-health (S.M.A.R.T.) telemetry of storage fleets.

The package validates and types raw readings (from CSV files, Parquet tables or
JSON message topics), computes per-vault temperature statistics and ranks vaults
by their worst day of disk failures over tumbling event-time windows.  Every job
is a DataFrame transform built from Spark's own expressions, so the same code
runs in batch and in Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
