"""Schemas for the six source feeds, and readers for Parquet, CSV files and landed deliveries."""
