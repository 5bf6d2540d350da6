-- Rating rows with a value from 0.5 to 5.
FROM ${all_ratings} WHERE rating BETWEEN 0.5 AND 5
