"""Compare sketches, sampling and approximate search to exact results on real and edge-case data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from floorstream.models import similar_days
from floorstream.operators import heatmaps
from floorstream.plans.heatmaps.queries import (
    approx_covered_cells,
    sample_heatmap_points,
)
from floorstream.plans.learning.queries import similar_floor_days
from floorstream.plans.live.queries import approx_heavy_cells
from floorstream.plans.quality.queries import approx_delay_quantiles
from tests.support.builders import table
from tests.support.comparison import assert_same_rows, group_rows, query_definition


def test_covered_cell_estimates_are_within_five_percent(spark, data_dir, database):
    cell_counts = defaultdict(Counter)
    for point in query_definition(database, "points", "frame_time IS NOT NULL"):
        for period in (str(point.frame_time.date()), "ALL"):
            cell_counts[point.floor_id, period][point.x // 0.25, point.y // 0.25] += 1
    estimates = approx_covered_cells(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(cell_counts)
    for row in estimates:
        exact = cell_counts[row.floor_id, row.period]
        assert row.points == exact.total()
        assert row.cells_estimate == pytest.approx(len(exact), rel=0.05, abs=3)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, database
):
    delays = defaultdict(list)
    for row in query_definition(database, "archived_frames", "frame_time IS NOT NULL"):
        delay = (row.received_at - row.frame_time) // timedelta(microseconds=1)
        delays[row.topic, row.received_at.date()].append(delay)
    estimates = group_rows(
        approx_delay_quantiles(spark, data_dir).collect(), "topic", "received_day"
    )
    assert estimates.keys() == delays.keys()
    for key, rows in estimates.items():
        exact = sorted(delays[key])
        assert sorted(row.pct for row in rows) == [50, 90, 95, 99]
        for row in rows:
            lower = bisect_left(exact, row.delay_us) + 1
            upper = bisect_right(exact, row.delay_us)
            tolerance = 0.005 * len(exact) + 1
            assert row.frames == len(exact) and lower <= upper
            assert lower - tolerance <= len(exact) * row.pct / 100 <= upper + tolerance


def test_all_heavy_cells_are_reported_within_error_bound(spark, data_dir, database):
    estimates = group_rows(approx_heavy_cells(spark, data_dir).collect(), "floor_id")
    for floor, points in group_rows(
        query_definition(database, "points"), "floor_id"
    ).items():
        exact = Counter((math.floor(point.x), math.floor(point.y)) for point in points)
        actual = {(row.cell_x, row.cell_y): row for row in estimates.get(floor, [])}
        assert {
            cell for cell in exact if 50 * exact[cell] >= len(points)
        } <= actual.keys()
        for cell, row in actual.items():
            assert row.floor_points == len(points) <= 100 * exact[cell]
            assert abs(row.points_estimate - exact[cell]) <= len(points) / 100


def test_sample_is_uniform_and_independent_of_row_order(
    spark, data_dir, archive, database
):
    sample = sample_heatmap_points(spark, data_dir).collect()
    assert_same_rows(heatmaps.sample_points(archive.repartition(5)), sample)
    by_floor = group_rows(sample, "floor_id")
    for floor, points in group_rows(
        query_definition(database, "points"), "floor_id"
    ).items():
        sample_keys = {row[:4] for row in by_floor[floor]}
        sampled = [
            p
            for p in points
            if (p.record_id, p.object_index, floor, p.x) in sample_keys
        ]
        assert len(sampled) == len(by_floor[floor]) == min(len(points), 500)
        assert {row.floor_points for row in by_floor[floor]} == {len(points)}
        for field in ("x", "y", "received_at"):
            full, subset = (
                sorted(getattr(p, field) for p in rows) for rows in (points, sampled)
            )
            for threshold in full:
                cdfs = (
                    bisect_right(values, threshold) / len(values)
                    for values in (full, subset)
                )
                assert np.ptp(list(cdfs)) <= 0.15


def assert_near_neighbours(actual: list, vectors: dict) -> None:
    normalized = {
        day: np.divide(hours, np.linalg.norm(hours)) for day, hours in vectors.items()
    }
    neighbours = group_rows(actual, "floor_id", "frame_day")
    hits = 0
    for day, vector in normalized.items():
        cosines = {
            other: vector @ normalized[other]
            for other in normalized
            if other[0] != day[0]
        }
        top_k = sorted(
            (cosine for cosine in cosines.values() if cosine > 0), reverse=True
        )[:5]
        rows = sorted(neighbours.get(day, []), key=lambda row: row.neighbour_rank)
        neighbour_keys = [(row.other_floor_id, row.other_day) for row in rows]
        similarities = [row.similarity for row in rows]
        assert [row.neighbour_rank for row in rows] == list(range(1, len(top_k) + 1))
        assert len(set(neighbour_keys)) == len(neighbour_keys)
        assert similarities == pytest.approx(
            [cosines[other] for other in neighbour_keys]
        )
        assert similarities == sorted(similarities, reverse=True)
        hits += sum(similarity >= top_k[-1] - 0.01 for similarity in similarities)
    assert hits >= 0.9 * len(actual) > 0


def test_similar_days_recall_on_archive(spark, data_dir, database):
    vectors = defaultdict(lambda: [0] * 24)
    for row in query_definition(database, "distinct_frames", "object_count > 0"):
        vectors[row.floor_id, row.frame_time.date()][
            row.frame_time.hour
        ] += row.object_count
    assert_near_neighbours(similar_floor_days(spark, data_dir).collect(), vectors)


def test_similar_days_recall_with_duplicate_vectors_and_multiple_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_days, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 60, (900, 24)) * (rng.random((900, 24)) < 0.3)
    counts[::3] = counts[0]
    vectors = {
        (f"floor {index // 20}", date(2024, 3, 1 + index % 20)): hours.tolist()
        for index, hours in enumerate(counts)
        if hours.any()
    }
    days_df = table(
        spark,
        (
            {"floor_id": f, "frame_day": d, "by_hour": hours}
            for (f, d), hours in vectors.items()
        ),
        "floor_id string, frame_day date, by_hour array<bigint>",
    )
    assert_near_neighbours(similar_days.find_nearest_days(days_df).collect(), vectors)
