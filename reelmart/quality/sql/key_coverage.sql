-- The keys that each fact uses beside the size of each dimension.
WITH sizes AS ${model_table_sizes},
used AS (UNPIVOT sizes ON user_keys AS 'user', movie_keys AS 'movie', date_keys AS 'date' INTO NAME entity VALUE n)
SELECT entity || '_coverage_' || event AS check_type, n AS fact_keys, sizes.row_count AS dim_keys
FROM used JOIN ${fact_names} USING (table_name) JOIN sizes ON sizes.table_name = 'dim_' || entity
