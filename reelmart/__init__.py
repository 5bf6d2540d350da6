"""A movie ratings warehouse on Spark: raw feeds, star schema, quality checks, KPIs and recommender evaluation."""
