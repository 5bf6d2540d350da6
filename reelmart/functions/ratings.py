"""The rating scale and the rules that decide which predictions can be scored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from reelmart.functions.numeric import clip_to_range

# Ratings range from 0.5 to 5 in half-star increments. A rating of 4 or higher counts as liked.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKED_RATING = 4.0


def is_on_scale(column: str) -> Column:
    """Check that a value is between the minimum and maximum rating, inclusive. False for NaN."""
    return col(column).between(MIN_RATING, MAX_RATING)


def clip_to_scale(prediction: Column) -> Column:
    """Clip a prediction to the rating scale."""
    return clip_to_range(prediction, MIN_RATING, MAX_RATING)


def is_scorable_sql(predicted: str, expected: str) -> str:
    """Build a SQL predicate requiring both a prediction and the user's expected rating; -1 means "not asked"."""
    return f"{predicted} IS NOT NULL AND {expected} >= 0 AND NOT isnan({expected})"
