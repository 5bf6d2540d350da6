-- Rating facts per month.
SELECT year, month, total_rows AS total_ratings FROM ${monthly_volume} WHERE fact_name = 'fact_user_rating' ORDER BY ALL
