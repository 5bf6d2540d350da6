"""The star schema: movie, user and date dimensions, and rating, belief and recommendation fact tables."""
