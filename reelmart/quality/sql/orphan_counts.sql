-- Rating facts whose key is not among the keys of its dimension.
SELECT count() FILTER (user_sk <> ALL (SELECT user_sk FROM ${dim_user})) AS orphan_users,
       count() FILTER (movie_sk <> ALL (SELECT movie_sk FROM ${dim_movie})) AS orphan_movies,
       count() FILTER (date_sk <> ALL (SELECT date_sk FROM ${dim_date})) AS orphan_dates
FROM ${fact_user_rating}
