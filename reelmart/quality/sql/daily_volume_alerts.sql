-- Days on which a feed is missing, collapses or spikes against the 28 days before.
WITH daily AS (
    SELECT feed, tstamp::DATE AS full_date, count() AS n FROM ${user_rows} WHERE tstamp IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT feed, unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM daily GROUP BY feed
), compared AS (
    SELECT feed, full_date, coalesce(n, 0) AS day_rows,
           sum(n) OVER (PARTITION BY feed ORDER BY full_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier
    FROM calendar LEFT JOIN daily USING (feed, full_date)
)
SELECT feed, full_date, day_rows, earlier / 28 AS baseline,
       CASE WHEN day_rows = 0 THEN 'missing'
            WHEN 3 * 28 * day_rows < earlier THEN 'drop'
            WHEN 28 * day_rows > 3 * earlier THEN 'spike'
       END AS alert
FROM compared WHERE earlier >= 28 AND alert IS NOT NULL
