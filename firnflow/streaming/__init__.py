"""Structured Streaming jobs that incrementally update stored tables as field data arrives.

Rows can arrive years late and may be duplicated. Late data must never be dropped, so no job uses a
watermark. State is stored in RocksDB or Parquet, not on the heap. Table writes are idempotent by
micro-batch id, so a restart neither loses nor duplicates data.
"""
