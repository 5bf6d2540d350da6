"""Join the recommendation stream with the rating streams.

Either side may arrive first, and may be years late. A stream-stream join would therefore have to keep the full
history in executor state. Instead, the history is a table partitioned by month, and each batch reads only the
data that its rows could match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    date_add,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelmart.evaluation.outcomes import RESPONSE_WINDOW
from reelmart.functions.dates import day_of, time_slot
from reelmart.operators.joins import block_join
from reelmart.operators.reshape import union_by_name
from reelmart.operators.skew import hot_key_condition
from reelmart.session import (
    estimated_bytes,
    get_shuffle_partitions,
    scaled_shuffle_partitions,
    run_concurrently,
)
from reelmart.sources.usable import (
    GRAIN,
    USER_MOVIE_KEY,
    filter_valid_ratings,
    filter_not_null,
)
from reelmart.storage.scratch import split_for_block
from reelmart.storage.tables import Transaction, Snapshot, month_expr
from reelmart.streaming.history import history_around
from reelmart.streaming.runtime import Sink

OUTCOMES = "recommendation_outcomes"

# Deduplicated history of all recommendations and valid ratings. Recommendations have a null rating.
_EVENTS = "seen_events"

# Target on-disk bytes of events per task, so that a large batch does not spill.
_TASK_BYTES = 16 * 1024**2


def track_outcomes(
    recommendations: DataFrame, ratings: DataFrame, sink: Sink
) -> StreamingQuery:
    """Match recommendations to the ratings that follow within the response window, appending each pair once."""
    events = union_by_name(
        [
            filter_valid_ratings(ratings),
            filter_not_null(recommendations, *GRAIN).select(*GRAIN),
        ]
    )
    return sink.start(OUTCOMES, events, _match_batch)


def _match_batch(change: Transaction, batch: DataFrame) -> None:
    """Append the batch's new events and pairs. A pair is written by the batch in which its second event arrives."""
    # The join scans its inputs several times, so stage the candidate events in a separate folder.
    with (
        split_for_block(
            _union_with_history(batch, change), "may_pair", parts=2
        ) as events,
        scaled_shuffle_partitions(events.sparkSession, [events]),
    ):
        outputs = {
            OUTCOMES: (_find_new_pairs(events.filter("may_pair")), None),
            _EVENTS: (
                events.filter("is_new").select(*batch.columns),
                month_expr("tstamp"),
            ),
        }
        run_concurrently(
            change.spark, lambda name: change.append(name, *outputs[name]), outputs
        )


def _union_with_history(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Union the batch's distinct events with the stored events they may match, distinguished by ``is_new``.

    Most user-movie keys have only a rating or only a recommendation. A single shuffle both deduplicates events and
    sets ``may_pair`` to false for those keys. Hot keys skip that check so their rows stay spread across partitions.
    """
    events = batch.withColumn("is_new", lit(True))
    if _EVENTS in snapshot:
        history_df = history_around(snapshot, _EVENTS, _get_lookup_dates(batch))
        events = union_by_name([events, history_df.withColumn("is_new", lit(False))])

    # Cap the task count, because a batch of unknown size gets a very large size estimate.
    shuffle_partitions = get_shuffle_partitions(batch.sparkSession)
    num_tasks = min(
        max(shuffle_partitions, estimated_bytes(events) // _TASK_BYTES),
        32 * shuffle_partitions,
    )
    is_hot_key = hot_key_condition(events, USER_MOVIE_KEY)
    non_skewed_df = (
        events if is_hot_key is None else events.filter(~is_hot_key)
    ).repartition(num_tasks, *USER_MOVIE_KEY)
    # This ordering makes duplicates adjacent, with any stored event first.
    window = Window.partitionBy(*USER_MOVIE_KEY).orderBy("tstamp", "rating", "is_new")
    same_time, same_rating = (
        lag(name).over(window).eqNullSafe(col(name)) for name in ("tstamp", "rating")
    )
    has_recommendation, has_rating, has_new_event = (
        bool_or(condition).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        for condition in (isnull("rating"), isnotnull("rating"), col("is_new"))
    )
    flagged_df = non_skewed_df.withColumns(
        {
            "is_copy": same_time & same_rating,
            "may_pair": has_recommendation & has_rating & has_new_event,
        }
    )
    deduplicated_df = flagged_df.filter("NOT is_copy AND (is_new OR may_pair)").drop(
        "is_copy"
    )
    if is_hot_key is None:
        return deduplicated_df
    skewed_df = (
        events.filter(is_hot_key)
        .groupBy(*batch.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )
    return deduplicated_df.unionByName(skewed_df.withColumn("may_pair", lit(True)))


def _get_lookup_dates(batch: DataFrame) -> DataFrame:
    """Return, for each event, a date in every month that may contain a duplicate or a match.

    Ratings look backward in time and recommendations look forward.
    """
    half_window = when(isnull("rating"), 1).otherwise(-1) * -(
        RESPONSE_WINDOW.days // -2
    )
    lookup_dates = [date_add(day_of("tstamp"), half_window * step) for step in range(3)]
    return batch.select("userid", explode(array(*lookup_dates)).alias("tstamp"))


def _find_new_pairs(events: DataFrame) -> DataFrame:
    """Return the recommendation-rating pairs in which at least one event is new.

    A rating can only match a recommendation in the same or the previous time slot, so the join is limited to those.
    New ratings join to both new and stored recommendations; stored ratings join only to new ones.
    """
    recommended_at = col("recommended_at")
    rated_at = col("rated_at")
    slot = time_slot(col("tstamp"), RESPONSE_WINDOW)
    recommendations = events.filter("rating IS NULL").select(
        *USER_MOVIE_KEY,
        col("tstamp").alias("recommended_at"),
        explode(array(slot, slot + 1)).alias("slot"),
        col("is_new").alias("newly_served"),
    )
    ratings = filter_not_null(events, "rating").select(
        *USER_MOVIE_KEY,
        "rating",
        col("tstamp").alias("rated_at"),
        slot.alias("slot"),
        explode(expr("if(is_new, array(true, false), array(true))")).alias(
            "newly_served"
        ),
    )
    return (
        block_join(ratings, recommendations, [*USER_MOVIE_KEY, "slot", "newly_served"])
        .filter(
            (rated_at > recommended_at) & (rated_at <= recommended_at + RESPONSE_WINDOW)
        )
        .select(*USER_MOVIE_KEY, recommended_at, rated_at, "rating")
    )
