"""Test that time joins find every pair at any density and alignment keeps shuffles small."""

import operator
from collections import Counter
from itertools import product
from random import Random

import pytest

from floorstream.distributed import moments
from floorstream.operators.alignment import camera_shifts
from tests.support.builders import frames_table, table
from tests.support.volumes import (
    SCENE_POINTS,
    make_two_camera_scene,
    measure_shuffle_bytes,
)


@pytest.mark.parametrize("comparison", [operator.ne, operator.lt])
def test_time_join_counts_each_pair_once_in_sparse_and_dense_data(
    spark, monkeypatch, comparison
):
    monkeypatch.setattr(moments, "MAX_SPARSE_ROWS", 60)
    rng = Random(3)
    times = [*rng.choices(range(-80, 80), k=200), *[-21] * 70, *[20] * 70]
    points = [
        (i % 3, micros, float(rng.randrange(4))) for i, micros in enumerate(times)
    ]
    expected = Counter(
        (a, b)
        for a, b in product(points, repeat=2)
        if comparison(a[0], b[0]) and abs(a[1] - b[1]) <= 2 and abs(a[2] - b[2]) <= 1
    )
    rows = (
        {"key": 1, "side": side, "micros": micros, "x": x} for side, micros, x in points
    )
    schema = "key int, side int, micros bigint, x double"
    split = moments.split_for_time_join(table(spark, rows, schema), ["key"], 2)
    assert not split.sparse.isEmpty() and not split.crowd.isEmpty()
    actual = Counter()
    for _, a, b in split.pairs({"x": 1}, ("side", comparison)).collect():
        actual[a[:3], b[:3]] += a.weight * b.weight
    assert actual == expected


def test_alignment_shuffle_bytes_per_point_are_bounded(spark, shuffled_joins):
    (shift,), shuffle_bytes = measure_shuffle_bytes(
        camera_shifts, frames_table(spark, make_two_camera_scene())
    )
    assert (shift.pairs, shift.shift_x, shift.shift_y) == pytest.approx((9_000, 0.1, 0))
    assert shuffle_bytes / SCENE_POINTS < 120
