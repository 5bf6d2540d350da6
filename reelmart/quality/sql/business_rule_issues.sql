-- Values off the rating scale, and unknown seen codes.
UNPIVOT (
    SELECT count() FILTER (rating NOT BETWEEN 0.5 AND 5 AND NOT isnan(rating)) AS RATING_RANGE_CHECK,
           count() FILTER (userpredictrating NOT BETWEEN 0.5 AND 5 AND NOT isnan(userpredictrating))
               AS USER_PREDICT_RANGE,
           count() FILTER (systempredictrating NOT BETWEEN 0.5 AND 5 AND NOT isnan(systempredictrating))
               AS SYSTEM_PREDICT_RANGE,
           count() FILTER (predictedrating NOT BETWEEN 0.5 AND 5 AND NOT isnan(predictedrating))
               AS RECOMMENDATION_RANGE_CHECK,
           count() FILTER (isseen NOT BETWEEN -1 AND 1) AS IS_SEEN_INVALID
    FROM ${keyed_events}
) ON COLUMNS(*) INTO NAME check_type VALUE issues
