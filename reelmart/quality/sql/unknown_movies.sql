-- Movie ids that the feeds use and the catalogue lacks.
SELECT movieid, count() FILTER (contains(feed, 'rating')) AS rating_rows,
       count() FILTER (contains(feed, 'belief')) AS belief_rows,
       count() FILTER (contains(feed, 'elicitation')) AS elicitation_rows,
       count() FILTER (contains(feed, 'recommendation')) AS recommendation_rows,
       count(DISTINCT userid) AS users, min(tstamp) AS first_seen, max(tstamp) AS last_seen
FROM ${timed_rows} ANTI JOIN raw_movies USING (movieid)
GROUP BY movieid
