-- Scorable beliefs without NaN or infinity.
FROM ${scorable_beliefs} WHERE isfinite(systempredictrating) AND isfinite(userpredictrating)
