"""Data quality: star schema checks, quarantine, and raw feed monitoring and profiling."""
