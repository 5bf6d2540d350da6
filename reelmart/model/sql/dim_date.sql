-- Every observed date, numbered, with its calendar parts.
SELECT rank() OVER (ORDER BY d NULLS FIRST) AS date_sk, d AS full_date, year(d) AS year, month(d) AS month,
       day(d) AS day, quarter(d) AS quarter, strftime(d, '%U')::BIGINT AS week
FROM (SELECT DISTINCT tstamp::DATE AS d FROM ${timed_rows})
