-- The seen and certainty codes of the belief fact with their frequencies.
WITH beliefs AS (FROM raw_belief_data LEFT JOIN raw_movies USING (movieid))
SELECT 'C_IS_SEEN_VALUES' AS check_type, isseen AS code, count() AS qtd FROM beliefs GROUP BY 2
UNION ALL
SELECT 'D_USER_CERTAINTY_VALUES', usercertainty, count() FROM beliefs GROUP BY 2
