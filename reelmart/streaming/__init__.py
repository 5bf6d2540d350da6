"""Structured Streaming jobs that update tables incrementally as files arrive.

Rows in these feeds can arrive years late and must not be dropped, so no job sets a watermark. State is
either bounded by the date range, kept on disk in RocksDB, or held in the stored table itself.
"""
