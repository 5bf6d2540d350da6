-- The number of rows of each published view.
SELECT 'vw_user_kpis' AS view_name, count() AS row_count FROM ${user_kpis_corrected}
UNION ALL SELECT 'vw_movie_kpis', count() FROM ${movie_kpis}
UNION ALL SELECT 'vw_top_10_movies', count() FROM ${top_movies}
UNION ALL SELECT 'vw_genre_performance', count() FROM ${genre_performance}
UNION ALL SELECT 'vw_ratings_temporal', count() FROM ${monthly_ratings}
UNION ALL SELECT 'vw_movies_50_plus', count() FROM ${much_rated_movies}
UNION ALL SELECT 'vw_recommendation_quality_metrics', count() FROM ${recommendation_quality}
UNION ALL SELECT 'vw_recommendation_error_by_genre', count() FROM ${error_by_genre}
UNION ALL SELECT 'vw_recommendation_error_by_movie', count() FROM ${error_by_movie}
