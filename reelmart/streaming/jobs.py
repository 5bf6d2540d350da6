"""Streaming job definitions that read from a landing folder and write to a warehouse.

Each stream writes to the layer ``live_<name>``. Streams that need the movie catalogue or the dimensions read them
from a snapshot of the warehouse's model layer taken at startup.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.model.dimensions import DIM_MOVIE
from reelmart.model.facts import FACT_RATING
from reelmart.model.star import read_model
from reelmart.sources.deliveries import LANDED_FILES
from reelmart.sources.feeds import (
    BELIEFS,
    RATING_FEEDS,
    RECOMMENDATIONS,
    Feeds,
    union_ratings,
)
from reelmart.storage.tables import Snapshot, TableStore
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming import (
    attribution,
    current_ratings,
    ingest,
    metrics,
    outcomes,
    sessions,
)
from reelmart.streaming.runtime import Sink, read_landing_streams


class StreamDefinition(NamedTuple):
    """A stream's input tables, a function to start it from its feeds and a model snapshot, and its result reader."""

    inputs: tuple[str, ...]
    start: Callable[[Feeds, Snapshot, Sink], StreamingQuery]
    result: Callable[[TableStore], DataFrame]


STREAMS = {
    "landed_files": StreamDefinition(
        inputs=(LANDED_FILES,),
        start=lambda feeds, model, sink: ingest.load_landed_files(
            feeds[LANDED_FILES], sink
        ),
        result=ingest.daily_deliveries,
    ),
    "rating_facts": StreamDefinition(
        inputs=RATING_FEEDS,
        start=lambda feeds, model, sink: ingest.append_rating_facts(
            feeds, read_model(model), sink
        ),
        result=lambda store: store.read(FACT_RATING),
    ),
    "genre_months": StreamDefinition(
        inputs=RATING_FEEDS,
        start=lambda feeds, model, sink: metrics.track_genre_months(
            union_ratings(feeds), model.read(DIM_MOVIE), sink
        ),
        result=metrics.genre_months,
    ),
    "top_movies": StreamDefinition(
        inputs=RATING_FEEDS,
        start=lambda feeds, model, sink: metrics.track_top_movies(
            union_ratings(feeds), model.read(DIM_MOVIE), sink
        ),
        result=metrics.top_movies,
    ),
    "error_windows": StreamDefinition(
        inputs=(BELIEFS,),
        start=lambda feeds, model, sink: metrics.track_error_windows(
            feeds[BELIEFS], sink
        ),
        result=lambda store: store.read(metrics.ERROR_WINDOWS),
    ),
    "recommendation_checks": StreamDefinition(
        inputs=(RECOMMENDATIONS,),
        start=lambda feeds, model, sink: ingest.check_recommendations(
            feeds[RECOMMENDATIONS], model.read(DIM_MOVIE), sink
        ),
        result=ingest.daily_verdicts,
    ),
    "current_ratings": StreamDefinition(
        inputs=RATING_FEEDS,
        start=lambda feeds, model, sink: current_ratings.track_current_ratings(
            union_ratings(feeds), sink
        ),
        result=current_ratings.current_ratings,
    ),
    "outcomes": StreamDefinition(
        inputs=(*RATING_FEEDS, RECOMMENDATIONS),
        start=lambda feeds, model, sink: outcomes.track_outcomes(
            feeds[RECOMMENDATIONS], union_ratings(feeds), sink
        ),
        result=lambda store: store.read(outcomes.OUTCOMES),
    ),
    "attribution": StreamDefinition(
        inputs=(*RATING_FEEDS, RECOMMENDATIONS),
        start=lambda feeds, model, sink: attribution.track_attribution(
            feeds[RECOMMENDATIONS], union_ratings(feeds), sink
        ),
        result=lambda store: store.read(attribution.ATTRIBUTED_RATINGS),
    ),
    "sessions": StreamDefinition(
        inputs=RATING_FEEDS,
        start=lambda feeds, model, sink: sessions.track_sessions(
            union_ratings(feeds), sink
        ),
        result=sessions.current_sessions,
    ),
}


def start_stream(
    name: str,
    landing_dir: str,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume one of ``STREAMS``. Without an ``interval`` it stops after processing all available data."""
    stream = STREAMS[name]
    feeds = read_landing_streams(
        warehouse.spark, landing_dir, *stream.inputs, files_per_batch=files_per_batch
    )
    return stream.start(
        feeds,
        warehouse.model.snapshot(),
        Sink(_get_stream_store(name, warehouse), interval),
    )


def read_stream_result(name: str, warehouse: Warehouse) -> DataFrame:
    """Read the committed output of one of ``STREAMS``. Safe to call while the stream is running."""
    return STREAMS[name].result(_get_stream_store(name, warehouse))


def _get_stream_store(name: str, warehouse: Warehouse) -> TableStore:
    return warehouse.layer(f"live_{name}")
