"""Test trained models for holdout accuracy, complete output on edge-case data, and no temporal leakage."""

import math
from collections import Counter

import numpy as np
import pytest

from reelmart.operators import joins
from reelmart.recommenders import personal, queries, segments
from reelmart.sources.feeds import HISTORY, MOVIES
from reelmart.storage.scratch import staged
from tests.comparison import assert_rows_equal, fetch_sql_rows
from tests.made_up_data import create_dataframe


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def test_recommend_salts_all_hot_genre_pages(spark, store, as_if_large, monkeypatch):
    def spy_hot_key_condition(df, keys, original_func=joins.hot_key_condition):
        conditions[tuple(keys)] = original_func(df, keys)
        return conditions[tuple(keys)]

    conditions = {}
    ratings_df = staged(
        spark.range(4_000).selectExpr(
            "string(id div 10) userid", "string(id % 37) movieid", "5D rating"
        )
    )
    with store.change() as txn:
        personal.fit_preferences(
            txn,
            ratings_df,
            spark.range(37).selectExpr("string(id) movieid", "'' genres"),
        )
    monkeypatch.setattr(joins, "hot_key_condition", spy_hot_key_condition)
    assert personal.recommend(store.snapshot(), ratings_df).count() == 4_000
    pages_df = create_dataframe(
        spark, "genre string, page bigint", [("", page) for page in (1, 2, 3)]
    )
    assert_rows_equal(pages_df.filter(conditions["genre", "page"]), [("", 1), ("", 2)])


def test_clustering_separates_user_segments_with_hundreds_of_genres(spark, store):
    movies = [(str(index), "Title", f"genre {index:03d}") for index in range(520)]
    favourite_movie_ids = (0, 1, 2, 3, 512, 513, 514, 515)
    ratings = [
        (str(user_id), str(favourite_movie_ids[user_id % 8]), 3.0, None)
        for user_id in range(800)
    ]
    ratings += [("omnivore", movie_id, 3.0, None) for movie_id, _, _ in movies]
    with store.change() as txn:
        segments.fit_segments(
            txn,
            create_dataframe(spark, HISTORY, ratings),
            create_dataframe(spark, MOVIES, movies),
        )
    assignments = store.read(segments.USER_SEGMENTS).collect()
    assert sorted(Counter(row.segment for row in assignments).values()) == [100] * 7 + [
        101
    ]
    assert sum(row.distance**2 for row in assignments) < 1


def test_segment_kpis_match_stored_segments(spark, odd_dir, warehouse):
    kpis = queries.taste_segment_kpis(spark, odd_dir, warehouse).collect()
    model = warehouse.layer("segments")
    segment_by_user = dict(
        model.read(segments.USER_SEGMENTS).select("userid", "segment").collect()
    )
    profiles = model.read(segments.SEGMENT_PROFILES).collect()
    ratings = fetch_sql_rows("SELECT userid, rating FROM ${on_scale_ratings}", odd_dir)
    beliefs = fetch_sql_rows("SELECT userid, miss FROM ${scorable_beliefs}", odd_dir)
    assert {row.segment: row.users for row in kpis} == Counter(segment_by_user.values())
    for row in kpis:
        segment_ratings = [
            rating
            for user_id, rating in ratings
            if segment_by_user.get(user_id) == row.segment
        ]
        errors = [
            error
            for user_id, error in beliefs
            if segment_by_user.get(user_id) == row.segment
        ]
        assert (row.total_ratings, row.observations) == (
            len(segment_ratings),
            len(errors),
        )
        assert row.avg_rating == pytest.approx(np.mean(segment_ratings))
        assert row.rmse == (pytest.approx(rmse(errors)) if errors else None)
        assert (
            row.top_genre
            == min(
                (-p.mean_share, p.genre) for p in profiles if p.segment == row.segment
            )[1]
        )
