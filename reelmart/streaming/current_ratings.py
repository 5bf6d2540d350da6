"""Each user's current rating of each movie, upserted from the rating streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.sources.usable import USER_MOVIE_KEY, latest_ratings, filter_valid_ratings
from reelmart.storage.tables import TableStore
from reelmart.storage.upserts import UpsertTable
from reelmart.streaming.runtime import Sink

CURRENT_RATINGS = UpsertTable("current_ratings", USER_MOVIE_KEY, merge=latest_ratings)


def track_current_ratings(ratings: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the latest valid rating per user and movie by event time, regardless of arrival order."""
    return sink.start(
        CURRENT_RATINGS.name, filter_valid_ratings(ratings), CURRENT_RATINGS.upsert
    )


def current_ratings(store: TableStore) -> DataFrame:
    """Read the current rating and its timestamp for each user and movie."""
    return store.read(CURRENT_RATINGS.name)
