"""Synthetic test tables with ties, boundary values and corrupt data.

A few cameras share a few timestamps and a coarse grid of positions, so that thresholds are hit
exactly and tie-breaking rules decide results. Values at random nesting depths are then corrupted.
"""

import json
import math
from collections.abc import Iterator
from copy import deepcopy
from datetime import datetime, timedelta
from random import Random

from tests.support.builders import (
    SITE,
    START,
    as_sent,
    at,
    camera_id,
    detection,
    floor_id,
    frame,
    message,
    payload,
    xy,
)

_DAY = 86_400
_FIRST_ID = 5_000_000_000
# Just before hour, day, week and Unix epoch boundaries, and after the models' training period.
_CLIP_STARTS = (
    -3,
    15 * 3600 - 4,
    6 * _DAY + 15 * 3600 - 2,
    -START.timestamp() - 6,
    11 * _DAY,
)
_FRAME_GAPS = (
    0,
    0.05,
    0.1,
    0.1,
    0.1,
    0.1,
    0.1,
    0.1,
    0.1,
    0.5,
    1,
    1,
    2,
    2.000001,
    5,
    10,
    10.000001,
    30,
)
_DELAYS = (0, 0.2, 0.2, 1, 60, 61, -61, 600, 6 * 3600)
_EDGE_CASE_VALUES = {
    float: (math.nan, math.inf, -0.0, 1e9, -1e9, 1.0000001e9, 1e300, -5e-7),
    int: (0, -1, 960, 2**31 - 1, -(2**31)),
    str: ("", " ", "-1", "a|b", ' É"\n\\𝔘 ', "PERSON "),
}
_BAD_PAYLOADS = (
    None,
    b"",
    b" \t\r\n",
    b"{}",
    b"null",
    b"[]",
    b"12",
    b"[" + payload() + b"]",
    payload()[:-20],
    payload(version="?").replace(b"?", b"\xff"),
    payload(id=2**31),
    payload(id="7"),
    payload(id=7.5),
    payload(timestamp="soon"),
    payload(timestamp=1709542800),
    payload(location="here"),
    payload(objects={}),
    payload(objects=[detection(direction="north")]),
    payload(**{"@timestamp": "2024-02-30T00:00:00Z"}),
)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for each recorded table, with IDs that don't collide with real rows."""
    rng = Random(seed)
    archived_frames = _make_frames(rng, clips=70)
    sent_frames = _make_frames(rng, clips=25)
    return {
        "camera_frames": [
            {"record_id": _FIRST_ID + i} | row for i, row in enumerate(archived_frames)
        ],
        "camera_messages": _make_messages(rng, sent_frames, as_sent, "server-"),
        "floor_messages": _make_messages(rng, sent_frames, as_sent, "floor-raw-"),
        "compact_messages": 2
        * _make_messages(rng, sent_frames, _as_compact, "server-"),
        "camera_batch_files": _make_batch_files(rng, sent_frames),
        "stored_floors": _make_floor_documents(rng, sent_frames),
        "stored_cameras": _make_camera_documents(rng, sent_frames),
        "floor_zones": _make_zones(rng),
    }


def _make_frames(rng: Random, clips: int) -> list[dict]:
    frames = [row for _ in range(clips) for row in _make_clip(rng)]
    frames += map(deepcopy, rng.sample(frames, len(frames) // 8))
    for row in rng.choices(frames, k=len(frames) // 3):
        _corrupt_random_field(rng, row)
    rng.shuffle(frames)
    return frames


def _make_clip(rng: Random) -> Iterator[dict]:
    camera = camera_id(rng.randrange(4))
    floor = floor_id(rng.choice((0, 0, 0, 1)))
    format_id = rng.choice((str, str, str.upper, "{{{}}}".format, "urn:uuid:{}".format))
    seconds = rng.choice(_CLIP_STARTS)
    counter = rng.choice((0, 5, 2**31 - 99, -(2**31)))
    object_ids = rng.choices(
        ("-1", "-1", "", None, *"1234567"), k=rng.choice((0, 2, 5, 6, 22))
    )
    positions = [
        complex(rng.randint(-6, 6), rng.randint(-6, 6)) / 2 for _ in object_ids
    ]
    steps = rng.choice(((0,), (0, 0.25, 0.25j), (1, 1, 1.5, 1j)))
    for _ in range(rng.randint(1, 16)):
        seconds += rng.choice(_FRAME_GAPS)
        counter += rng.choice((0, 1, 1, 1, 1, 3))
        positions = [position + rng.choice(steps) for position in positions]
        yield frame(
            seconds,
            map(_make_detection, positions, object_ids),
            camera=format_id(camera),
            floor=format_id(floor),
            frame_id=counter,
            received_at=at(max(seconds, 0) + rng.choice(_DELAYS)),
        )


def _make_detection(spot: complex, number: str | None) -> dict:
    left = int(910 + 40 * spot.real)
    top = int(400 + 40 * spot.imag)
    box = (left, top, left + 100, top + 120)
    return detection(
        spot.real, spot.imag, number, box, direction=22.5 * int(4 * spot.real)
    )


def _corrupt_random_field(rng: Random, row: dict) -> None:
    """Set one field of a frame, at any depth, to null or an edge-case value of the same type."""
    fields = sorted(row.keys() - {"topic", "received_at"})
    parent = row
    key = rng.choice(fields + 8 * ["objects"])
    while parent[key] and isinstance(parent[key], dict | list) and rng.random() < 0.9:
        parent = parent[key]
        key = rng.choice(
            list(parent) if isinstance(parent, dict) else range(len(parent))
        )
    parent[key] = rng.choice((None, *_EDGE_CASE_VALUES.get(type(parent[key]), ())))


def _to_strict_json(value: object, **dumps_kwargs) -> str:
    """Serialize to strict JSON, replacing NaN and infinity with null."""
    return json.dumps(
        json.loads(json.dumps(value), parse_constant=lambda _: None), **dumps_kwargs
    )


def _make_messages(
    rng: Random, frames: list[dict], convert, topic_prefix: str
) -> list[dict]:
    sampled_frames = rng.sample(frames, 2 * len(frames) // 3)
    arrivals = [
        (_to_strict_json(convert(row)).encode(), row["received_at"])
        for row in sampled_frames
    ]
    arrivals += [(content, at(20 * _DAY)) for content in _BAD_PAYLOADS]
    return [
        message(
            0,
            content,
            f"{topic_prefix}{i % 2}",
            message_id=_FIRST_ID + i,
            received_at=time,
        )
        for i, (content, time) in enumerate(arrivals)
    ]


def _as_compact(row: dict) -> dict:
    def encode(index: int, item: dict) -> str:
        def join_tokens(values, separator: str = "|") -> str:
            return separator.join(
                "" if value is None else str(value) for value in values
            )

        box = join_tokens((item["bbox"] or {}).values())
        local, world = (
            join_tokens((item[f"{name}_coordinates"] or {}).values(), ",")
            for name in ("local", "world")
        )
        if index % 2:
            return join_tokens(
                (item["id"], box + ".7", item["type"], "#", local, world, 0.9)
            )
        angles = (item["direction"], item["orientation"])
        return join_tokens(
            ("seen", item["id"], "", box, *angles, item["type"], "#", local, world)
        )

    encoded = row["objects"] and [
        item and encode(i, item) for i, item in enumerate(row["objects"])
    ]
    return as_sent(row) | {"objects": encoded}


def _make_batch_files(rng: Random, frames: list[dict]) -> list[dict]:
    batches = [[*map(as_sent, rng.sample(frames, 12)), None, {}] for _ in range(8)]
    batches += [
        batches[0],
        [],
        None,
        [as_sent(frame()), {"id": "7"}],
        [{"timestamp": "soon"}],
        [3],
    ]
    texts = [_to_strict_json({"cameras": batch}, indent=1) for batch in batches]
    texts += ["", "\n", "{}", "[]", texts[0][:-9]]
    metadata = {"file_name": "../a.json", "uploaded_at": START}
    return [
        metadata | {"file_id": _FIRST_ID + i, "file_text": text}
        for i, text in enumerate(texts)
    ]


def _make_histories(rng: Random, entries: list[dict]) -> list[list | None]:
    """Generate histories with duplicate, null and expired entries, plus an empty and a null one."""

    def maybe_backdate(time: datetime | None) -> datetime | None:
        return time and time - timedelta(days=rng.choice((0, 0, 5)))

    entries = [
        entry | {"timestamp": maybe_backdate(entry["timestamp"])}
        for entry in entries[:30]
    ]
    return [rng.choices([None, *entries], k=40), [], None, rng.choices(entries, k=3)]


def _make_floor_documents(rng: Random, frames: list[dict]) -> list[dict]:
    def to_entry(row: dict) -> dict:
        coordinates = row["objects"] and [
            item and item["world_coordinates"] for item in row["objects"]
        ]
        return {"coordinates": coordinates, "timestamp": row["frame_time"]}

    return [
        {
            "floor_id": floor_id(index),
            "location_id": None if index == 1 else SITE,
            "level": "1",
            "world_coordinates": xy(1.0, None),
            "heatmap_datapoints": history,
        }
        for index, history in enumerate(
            _make_histories(rng, list(map(to_entry, frames)))
        )
    ]


def _make_camera_documents(rng: Random, frames: list[dict]) -> list[dict]:
    events = [row | {"timestamp": row["frame_time"]} for row in frames]
    floor_ids = (floor_id(0), None, floor_id(1), floor_id(0).upper())
    return [
        {"camera_id": camera_id(index), "floor_id": floor_ids[index], "events": history}
        for index, history in enumerate(_make_histories(rng, events))
    ]


def _make_zones(rng: Random) -> list[dict]:
    """Generate polygons on the detection grid, so many positions lie on edges and vertices."""

    def make_vertex() -> dict:
        return xy(rng.randint(-8, 8) / 2, rng.randint(-8, 8) / 2)

    square = [xy(0.0, 0.0), xy(2.0, 0.0), xy(2.0, 2.0), xy(0.0, 2.0)]
    polygons = [[make_vertex() for _ in range(rng.randint(3, 7))] for _ in range(16)]
    polygons += [
        square,
        square,
        [*square, square[0]],
        square[:1] * 3,
        square[:2],
        [],
        None,
    ]
    polygons += [
        [*square, vertex]
        for vertex in (None, xy(None, 1.0), xy(math.nan, 1.0), xy(-9e3, 1.0))
    ]
    floor_ids = (
        floor_id(0),
        floor_id(0),
        floor_id(0).upper(),
        f"urn:uuid:{floor_id(1)}",
        "x",
        None,
    )
    return [
        {
            "zone_id": _FIRST_ID + index,
            "floor_text": rng.choice(floor_ids),
            "zone_name": rng.choice(("Till", None)),
            "zone_kind": rng.choice(("private", "private", "Private", "till", None)),
            "outline": polygon,
        }
        for index, polygon in enumerate(2 * polygons)
    ]
