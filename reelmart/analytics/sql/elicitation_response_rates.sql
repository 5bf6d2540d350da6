-- Picks, answers and their rates per study month and list.
SELECT month_idx, src, count(DISTINCT movieid) FILTER (picked) AS movies_picked,
       count(DISTINCT movieid) FILTER (picked AND asked) AS movies_asked,
       count() FILTER (picked AND asked) AS answers, count() FILTER (picked IS NULL) AS stray_answers,
       count() FILTER (picked AND isseen IN (0, 1)) / nullif(answers, 0) AS response_rate,
       mean(isseen) FILTER (picked AND isseen IN (0, 1)) AS watch_rate
FROM (SELECT DISTINCT month_idx, src, movieid, true AS picked FROM raw_movie_elicitation_set)
FULL JOIN (SELECT month_idx, src, movieid, isseen, true AS asked FROM raw_belief_data) USING (month_idx, src, movieid)
WHERE month_idx IS NOT NULL AND src IS NOT NULL AND movieid IS NOT NULL
GROUP BY 1, 2
