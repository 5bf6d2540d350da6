"""Reference SQL that lists the columns and row counts of a warehouse's raw tables, model tables and views."""

from reelmart.model.star import MODEL_TABLES
from reelmart.plain_sql import statement
from reelmart.sources.feeds import ALL_FEEDS

# Maps each view to a SQL statement with the same columns and row count.
_VIEWS = {
    "vw_user_kpis": "user_kpis_corrected",
    "vw_movie_kpis": "movie_kpis",
    "vw_top_10_movies": "top_movies",
    "vw_genre_performance": "genre_performance",
    "vw_ratings_temporal": "monthly_ratings",
    "vw_movies_50_plus": "much_rated_movies",
    "vw_recommendation_quality_metrics": "recommendation_quality",
    "vw_recommendation_error_by_genre": "error_by_genre",
    "vw_recommendation_error_by_movie": "error_by_movie",
}
_OBJECTS = [
    *[(name, "raw", f"FROM {name}") for name in ALL_FEEDS],
    *[(name, "model", statement(name)) for name in MODEL_TABLES],
    *[
        (name, "view", statement(statement_name))
        for name, statement_name in _VIEWS.items()
    ],
]

WAREHOUSE_INVENTORY = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS object_name, '{layer}' AS layer,
               (SELECT string_agg(lower(column_name), ',') FROM (DESCRIBE FROM ({query}))) AS column_names,
               (SELECT count() FROM ({query})) AS row_count"""
    for name, layer, query in _OBJECTS
)
