"""Structured Streaming jobs that incrementally update stored tables as files arrive.

These jobs accept arbitrarily late events, so none uses a watermark. State with one small row per
key is kept in Spark's state store or in the output table. State as large as the event log is kept
in Parquet, where a batch reads only the affected days or key buckets.
"""
