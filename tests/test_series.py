"""Check that segmenting a series changes its partitioning without changing results."""

import random

import pytest

from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.conftest import setting
from wearline.frames import extend
from wearline.operators import series
from wearline.operators.series import SEGMENT, SEGMENT_ROWS_SETTING, SeriesLayout

UNSEGMENTED_LAYOUT = SeriesLayout(("name",), ("major", "minor"))


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(3)
    sort_keys_by_series = {
        "dense": [(n, 0.0) for n in range(120)],
        "sparse": [(rng.randrange(-(2**62), 2**62), 0.0) for _ in range(60)],
        "tied": [(7, 0.5 + n * 1e-15) for n in range(60)],
        None: [(n * n, -1.0) for n in range(40)],
        "single": [(1, 1.0)],
    }
    rows = [
        {"name": name, "major": major, "minor": minor, "amount": rng.randrange(100)}
        for name, sort_keys in sort_keys_by_series.items()
        for major, minor in sort_keys
    ]
    return make_df(
        spark, "name string, major bigint, minor double, amount bigint", rows
    )


@pytest.fixture(scope="module", params=["1", "5", "40"])
def layout(spark, points, request):
    with setting(spark, SEGMENT_ROWS_SETTING, request.param):
        fitted_layout = SeriesLayout.fit(
            points, UNSEGMENTED_LAYOUT.keys, UNSEGMENTED_LAYOUT.order
        )
    assert fitted_layout.cuts
    return fitted_layout


def test_lookback_windows_span_multiple_segments(points, layout):
    def compute_window_columns(layout):
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        windowed_df = extend(
            layout.with_context(points, depth=12, with_last=True),
            recent=f"collect_list(amount) OVER ({layout.window} ROWS 12 PRECEDING)",
            final=f"last(amount) OVER ({layout.window} {unbounded_frame})",
        )
        return layout.own_rows(windowed_df)

    assert_same_rows(
        compute_window_columns(layout), compute_window_columns(UNSEGMENTED_LAYOUT)
    )


def test_running_sums_carry_across_segments(points, layout):
    sum_exprs = {"place": "1", "so_far": "amount"}
    assert_same_rows(
        layout.with_running_sums(points, **sum_exprs),
        UNSEGMENTED_LAYOUT.with_running_sums(points, **sum_exprs),
    )


def test_segmented_join_matches_regular_join(spark, points, layout):
    lookup_df = make_df(
        spark,
        "name string, fact int",
        [{"name": "dense", "fact": 1}, {"name": "single", "fact": 2}],
    )
    for how in ("left", "left_anti"):
        assert_same_rows(
            layout.attach(points, lookup_df, how), points.join(lookup_df, "name", how)
        )


def test_segment_boundaries_can_be_reused_on_filtered_rows(points, layout):
    filtered_df = points.filter("amount < 15")
    assert_same_rows(
        layout.with_running_sums(filtered_df, place="1"),
        UNSEGMENTED_LAYOUT.with_running_sums(filtered_df, place="1"),
    )


def test_short_series_are_not_segmented(points):
    assert (
        SeriesLayout.fit(points, UNSEGMENTED_LAYOUT.keys, UNSEGMENTED_LAYOUT.order)
        == UNSEGMENTED_LAYOUT
    )


@pytest.fixture
def one_third_in_one_engine(spark):
    return spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id DIV 300 + 1) AS engine_id", "id * id AS cycle"
    )


def get_max_segment_size(layout, df):
    sizes_df = layout.segmented(df).groupBy("engine_id", SEGMENT).count()
    return sizes_df.agg({"count": "max"}).first()[0]


def test_long_series_is_segmented_evenly_despite_gaps(one_third_in_one_engine):
    layout = SeriesLayout.fit(one_third_in_one_engine, ["engine_id"], ["cycle"])
    assert len({boundary[0] for boundary in layout.cuts}) == 1
    assert (
        get_max_segment_size(layout, one_third_in_one_engine)
        < 2 * series.DEFAULT_SEGMENT_ROWS
    )


def test_segment_size_grows_to_respect_max_segments(
    spark, one_third_in_one_engine, monkeypatch
):
    monkeypatch.setattr(series, "MAX_SEGMENTS", 30)
    with setting(spark, SEGMENT_ROWS_SETTING, "100"):
        layout = SeriesLayout.fit(one_third_in_one_engine, ["engine_id"], ["cycle"])
    assert 0 < len(layout.cuts) <= 30
    assert get_max_segment_size(layout, one_third_in_one_engine) < 2 * 600_000 / 30
