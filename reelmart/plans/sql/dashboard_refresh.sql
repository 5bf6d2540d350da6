-- Every number on the dashboard.
WITH bands AS (
    SELECT (CASE WHEN total_ratings > 0 THEN 10 ** floor(log10(total_ratings)) ELSE 0 END)::BIGINT AS band,
           count() AS total_users, sum(total_ratings) AS ratings, mean(avg_rating) AS avg_user_rating,
           mean(total_movies_seen) AS avg_movies_seen
    FROM ${user_kpis_corrected} GROUP BY 1
), items(panel, item, figures) AS (
    SELECT 'top_movies', title,
           MAP {'avg_rating': avg_rating, 'avg_rating_round': avg_rating_round, 'total_ratings': total_ratings}
    FROM ${top_movies}
    UNION ALL
    SELECT 'genres', genre, MAP {'avg_rating': avg_rating, 'total_ratings': total_ratings, 'total_movies': total_movies}
    FROM ${genre_performance}
    UNION ALL
    SELECT 'users', 'band ' || band, MAP {'total_users': total_users, 'total_ratings': ratings,
                                          'avg_user_rating': avg_user_rating, 'avg_movies_seen': avg_movies_seen}
    FROM bands
    UNION ALL
    SELECT 'monthly_volume', printf('%04d-%02d', year, month), MAP {'total_ratings': total_ratings}
    FROM ${monthly_ratings}
    UNION ALL
    SELECT 'recommender_quality', 'overall',
           MAP {'mae_global': mae_global, 'rmse_global': rmse_global, 'bias_global': bias_global,
                'accuracy_rate': accuracy_rate, 'total_observations': total_observations}
    FROM ${recommendation_quality}
    UNION ALL
    SELECT 'error_breakdowns', 'genre ' || genre, MAP {'mae_genre': mae_genre, 'total_predictions': total_predictions}
    FROM ${error_by_genre}
    UNION ALL
    SELECT 'error_breakdowns', 'movie ' || coalesce(movie_sk::VARCHAR, 'unknown'),
           MAP {'mae_movie': mae_movie, 'total_predictions': total_predictions}
    FROM ${error_by_movie}
)
SELECT panel, item, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value FROM items
