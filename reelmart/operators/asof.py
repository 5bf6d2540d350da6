"""As-of joins: match each row to the nearest earlier or later event with the same key.

Joining on the key and filtering by time would produce a Cartesian product per key. Instead, both sides are
unioned and sorted by time, and a running aggregate propagates the nearest event.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    isnotnull,
    isnull,
    struct,
)

from reelmart.operators.joins import skew_aware_join
from reelmart.operators.ordered import max_so_far, min_so_far, add_running_totals
from reelmart.operators.reshape import union_by_name

# Maps each direction to its sort order and the running aggregate that selects the nearest event.
_DIRECTIONS = {
    "backward": (asc_nulls_first, max_so_far),
    "forward": (desc_nulls_first, min_so_far),
}


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    direction: Literal["backward", "forward"],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Add ``event_time`` and the numeric ``value_col`` of the nearest event strictly before or after each row.

    Both sides must have the ``keys`` and ``time_col`` columns, and both are read more than once. Ties on time go
    to the event with the highest value. Events with a null key, time or value are ignored. Unmatched rows get
    nulls in a left join and are dropped in an inner join.
    """
    events = events.select(*keys, time_col, value_col).dropna()
    all_keys = union_by_name([df, events]).select(*keys)
    # Most keys occur on one side only, so filter out unmatched keys before sorting where the join type allows.
    if how == "inner":
        df = _filter_by_keys(df, events, keys)
    else:
        events = _filter_by_keys(events, df, keys)
    event_struct = struct(
        col(time_col).alias("event_time"), F.max(value_col).alias(value_col)
    ).alias("_event")
    combined_df = union_by_name([df, events.groupBy(*keys, time_col).agg(event_struct)])

    sort_fn, agg_fn = _DIRECTIONS[direction]
    # Sort rows before events at equal times to exclude exact matches.
    order_by = [sort_fn(time_col), isnotnull("_event")]
    filled_df = add_running_totals(
        combined_df,
        keys,
        order_by,
        {"_nearest": agg_fn(col("_event"))},
        sample_from=all_keys,
    )
    joined_df = filled_df.filter(isnull("_event")).select(*df.columns, "_nearest.*")
    return joined_df.filter(isnotnull("event_time")) if how == "inner" else joined_df


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return skew_aware_join(
        df, other_df.select(*keys).distinct(), keys, "left_semi"
    ).select(*df.columns)
