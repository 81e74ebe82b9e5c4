"""Check exact reports that plain SQL can't express against brute force on recorded and edge-case rows."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from floorstream.operators import floor_graphs, overlap, tracks
from floorstream.plans.heatmaps.queries import (
    density_clusters,
    people_heatmap,
    walking_distances,
)
from floorstream.plans.quality.queries import (
    camera_coverage_areas,
    suppress_duplicate_boxes,
)
from floorstream.plans.specifications import load_specification
from floorstream.plans.tracking.queries import cell_flow_rank
from tests.support import brute_force
from tests.support.builders import detection, frame, frames_table, table
from tests.support.comparison import (
    HAS_LOCAL_POSITION,
    assert_same_rows,
    group_rows,
    query_definition,
)


def test_density_clusters_match_reference_dbscan(spark, data_dir, database):
    scenes, expected = {}, []
    for point in query_definition(database, "points", "is_distinct"):
        scene = (point.floor_id, point.frame_time.replace(second=0, microsecond=0))
        scenes.setdefault(scene, {})[point.record_id, point.object_index] = (
            point.x,
            point.y,
        )
    for scene, positions in scenes.items():
        labels, core_points = brute_force.dbscan(
            positions, radius=0.5, min_neighbours=10
        )
        for cluster in set(labels.values()):
            members = {point_id for point_id in labels if labels[point_id] == cluster}
            x, y = zip(*(positions[point_id] for point_id in members), strict=True)
            sizes = (len(members & core_points), len(members))
            expected.append((*cluster, *scene, *sizes, min(x), max(x), min(y), max(y)))
    assert expected
    assert_same_rows(density_clusters(spark, data_dir), expected)


def test_walking_distances_match_shortest_paths(spark, data_dir, database):
    expected = []
    for floor, points in group_rows(
        query_definition(database, "points"), "floor_id"
    ).items():
        cells = Counter((int(point.x // 1), int(point.y // 1)) for point in points)
        _, hub = min((-count, cell) for cell, count in cells.items())
        distances = brute_force.shortest_path_lengths(cells, hub)
        expected += [(floor, *cell, *hub, distances.get(cell)) for cell in cells]
    assert_same_rows(walking_distances(spark, data_dir), expected)


def test_shortest_path_can_leave_and_reenter_tile(spark, monkeypatch):
    monkeypatch.setattr(floor_graphs, "TILE_SIDE", 3)
    corridor = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (3, 2),
        (2, 2),
        (1, 2),
        (0, 2),
        (-1, 3),
    ]
    cells = [*corridor, (9, 9)]
    cell_counts_df = table(
        spark,
        ({"floor_id": "f", "cell_x": x, "cell_y": y, "points": 1} for x, y in cells),
        "floor_id string, cell_x bigint, cell_y bigint, points bigint",
    )
    distances = brute_force.shortest_path_lengths(cells, hub=(-1, 3))
    actual_df = floor_graphs.walking_distances(cell_counts_df).select(
        "cell_x", "cell_y", "distance"
    )
    assert_same_rows(actual_df, [(*cell, distances.get(cell)) for cell in cells])


def expected_ranks(database, iterations: int) -> list[tuple]:
    expected = []
    sorted_points = sorted(
        query_definition(database, "track_points"), key=lambda point: point.step
    )
    for floor, points in group_rows(sorted_points, "floor_id").items():
        paths = {}
        for point in points:
            paths.setdefault(str(point.track), []).append((point.cell_x, point.cell_y))
        moves = [(a, b) for path in paths.values() for a, b in pairwise(path) if a != b]
        out_degree, in_degree = Counter(a for a, _ in moves), Counter(
            b for _, b in moves
        )
        scores = brute_force.page_rank(moves, iterations) if moves else {}
        expected += [
            (floor, *cell, in_degree[cell], out_degree[cell], scores[cell])
            for cell in scores
        ]
    assert expected
    return expected


def test_flow_rank_matches_reference_pagerank(spark, data_dir, database):
    assert_same_rows(
        cell_flow_rank(spark, data_dir), expected_ranks(database, iterations=20)
    )


def test_pagerank_is_unchanged_when_floor_exceeds_task_limit(
    archive, database, monkeypatch
):
    monkeypatch.setattr(floor_graphs, "MOVES_PER_TASK", 30)
    ranks_df = floor_graphs.compute_pagerank(
        tracks.count_moves(tracks.track_points(archive))
    )
    assert_same_rows(ranks_df, expected_ranks(database, iterations=20))


@pytest.mark.parametrize("positions_per_task", [overlap.POSITIONS_PER_TASK, 50])
def test_coverage_matches_convex_hull(
    spark, data_dir, database, monkeypatch, positions_per_task
):
    monkeypatch.setattr(overlap, "POSITIONS_PER_TASK", positions_per_task)
    detections = query_definition(database, "detections", HAS_LOCAL_POSITION)
    expected = []
    for key, rows in group_rows(detections, "floor_id", "camera_id").items():
        positions = {tuple(row.local_coordinates.values()) for row in rows}
        x, y = zip(*positions, strict=True)
        extent = (min(x), max(x), min(y), max(y))
        expected.append(
            (*key, len(positions), *extent, *brute_force.hull_measures(positions))
        )
    assert_same_rows(camera_coverage_areas(spark, data_dir), expected)


def test_point_and_line_have_zero_coverage_area(spark):
    point = [detection(0.0, 0.0), detection(-0.0, 0.0)]
    line = [detection(3.0 * step, 4.0 * step) for step in range(3)]
    areas_df = overlap.coverage_areas(
        frames_table(spark, [frame(0, point), frame(0, line, camera=2)])
    )
    metrics_df = areas_df.select("positions", "hull_area", "hull_perimeter")
    assert_same_rows(metrics_df, [(1, 0.0, 0.0), (3, 0.0, 20.0)])


def test_duplicate_boxes_match_greedy_suppression(spark, data_dir, database):
    expected = [
        (row.record_id, *suppressed)
        for row in query_definition(database, "valid_frames")
        for suppressed in brute_force.suppressed_boxes(
            [item["bbox"] for item in row.objects]
        )
    ]
    assert expected
    assert_same_rows(suppress_duplicate_boxes(spark, data_dir), expected)


def test_people_heatmap_counts_each_point_in_one_category(spark, data_dir, database):
    def is_valid_position(position: tuple) -> bool:
        return all(value is not None and abs(value) <= 1e9 for value in position)

    def resolve_position(item: dict, origin: dict) -> tuple:
        axis_pairs = [
            (origin[axis], (item["local_coordinates"] or {}).get(axis)) for axis in "xy"
        ]
        translated = tuple(None if None in pair else sum(pair) for pair in axis_pairs)
        return (
            translated
            if is_valid_position(translated)
            else tuple(item["world_coordinates"].values())
        )

    static_boxes = {
        row[:6]
        for row in database.execute(load_specification("static_detections")).fetchall()
    }
    categories = ("person", "other_class", "unknown", "static", "doubled")
    counts = defaultdict(lambda: dict.fromkeys(categories, 0))
    for row in query_definition(database, "distinct_frames"):
        boxes = [item["bbox"] for item in row.objects]
        duplicate_indices = {
            index for index, _, _ in brute_force.suppressed_boxes(boxes)
        }
        for index, item in enumerate(row.objects):
            if (
                row.floor_id,
                row.camera_id,
                *(item["bbox"] or {}).values(),
            ) in static_boxes:
                category = "static"
            elif index in duplicate_indices:
                category = "doubled"
            else:
                label = (item["type"] or "").strip(" ").lower()
                category = {"": "unknown", "person": "person"}.get(label, "other_class")
            x, y = resolve_position(item, row.location["world_coordinates"])
            if is_valid_position((x, y)):
                counts[row.floor_id, int(x // 1), int(y // 1)][category] += 1
    expected = [
        (*cell, *category_counts.values()) for cell, category_counts in counts.items()
    ]
    assert_same_rows(people_heatmap(spark, data_dir), expected)
