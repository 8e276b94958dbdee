"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output folder, and returns the started query. The
checkpoint is stored in that folder, so restarting a job with the same folder resumes it with
exactly-once semantics.

No job uses a watermark. Sessions arrive months late and sentinel dates are far in the future, so
any watermark would drop rows. State is therefore kept on disk, in RocksDB or Parquet.
"""
