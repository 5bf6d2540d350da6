-- Beliefs with a prediction and a stated expectation, and the difference of the two.
SELECT *, systempredictrating - userpredictrating AS miss
FROM raw_belief_data
WHERE systempredictrating IS NOT NULL AND userpredictrating >= 0 AND NOT isnan(userpredictrating)
