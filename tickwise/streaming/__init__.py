"""Structured Streaming jobs over landing folders of staged downloads and payloads.

Every job is a ``foreachBatch`` sink or a stateful aggregation with a
checkpoint location, and every per-batch write is idempotent (key-based
merge, or an overwrite of the batch's own partition), so a restart that
replays a batch neither loses nor repeats rows.
"""
