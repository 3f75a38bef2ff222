"""Tests for selecting a neighbour's top-rated unseen movie, with both array-based and row-based histories."""

import pytest

from affinity.catalog import recommend
from tests.helpers import assert_same_rows, create_df

HISTORIES = {
    1: {10: 5.0, 11: None},
    2: {10: 5.0, 11: 4.5, 13: 3.0, 12: 3.0},
    3: {10: 1.0, 14: None},
    4: {10: 2.0, 14: 0.0, 15: None},
}


@pytest.mark.parametrize("max_listed", [0, 3, 4])
def test_selects_top_rated_unseen_movie(spark, monkeypatch, max_listed):
    monkeypatch.setattr(recommend, "MAX_LISTED_MOVIES", max_listed)
    if max_listed == 4:
        monkeypatch.setattr(
            recommend,
            "number_rows",
            lambda *_, **__: pytest.fail("short histories went row by row"),
        )
    rows = [
        (user, *movie_rating)
        for user, history in HISTORIES.items()
        for movie_rating in history.items()
    ]
    history_df = create_df(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )
    pairs_df = create_df(
        spark,
        [(1, 2, 2), (3, 2, 1), (1, 3, 1), (2, 4, 1), (1, 4, 2)],
        "a bigint, b bigint, known bigint",
    )
    expected = [(1, 2, 12, 3.0), (3, 2, 11, 4.5), (2, 4, 14, 0.0), (1, 4, 14, 0.0)]
    assert_same_rows(recommend.find_top_unseen_movie(pairs_df, history_df), expected)
