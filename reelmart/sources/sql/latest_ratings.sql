-- Each user's latest valid rating of each movie.
FROM ${valid_ratings}
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY tstamp DESC, rating DESC) = 1
