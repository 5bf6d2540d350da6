"""Incremental updates to stored tables without a full rebuild. Every job in this package is idempotent."""
