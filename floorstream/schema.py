"""Spark DDL schemas for camera messages and the tables shared between jobs.

A *frame* is one camera's output at a point in time; its *detections* are listed in ``objects``.
All fields are nullable. Undeclared fields are dropped on read, which keeps ``sensor.uri``, and
any credentials it contains, out of all outputs.
"""

XY_TYPE = "struct<x: double, y: double>"
LOCATION_TYPE = (
    f"struct<id: string, floor: string, level: string, world_coordinates: {XY_TYPE}>"
)
SENSOR_TYPE = f"struct<id: string, description: string, local_coordinates: {XY_TYPE}>"
DETECTOR_TYPE = (
    "struct<id: string, description: string, source: string, version: string>"
)
DETECTION_TYPE = f"""struct<
    id: string, direction: double, orientation: double, type: string,
    local_coordinates: {XY_TYPE}, world_coordinates: {XY_TYPE},
    event_type: struct<id: string, type: string>,
    bbox: struct<tlx: int, tly: int, brx: int, bry: int>>"""

IMAGE_WIDTH = 1920
IMAGE_HEIGHT = 1080

# JSON frames. The frame time is an ISO-8601 string in either ``timestamp`` or ``@timestamp``.
_JSON_HEADER = f"""
    version string, id int, timestamp string, `@timestamp` string,
    location {LOCATION_TYPE}, sensor {SENSOR_TYPE}, analyticsModule {DETECTOR_TYPE}"""
JSON_FRAME = f"{_JSON_HEADER}, objects array<{DETECTION_TYPE}>"
JSON_COMPACT_FRAME = f"{_JSON_HEADER}, objects array<string>"
JSON_BATCH_FILE = f"cameras array<struct<{JSON_FRAME}>>"

# A broker record: one JSON frame in ``payload``.
MESSAGE = """
    message_id bigint, topic string, received_at timestamp, message_key binary, payload binary"""

# A floor's topic is this prefix followed by the floor ID exactly as the camera sent it.
FLOOR_TOPIC_PREFIX = "floor-raw-"
QUARANTINE_TOPIC = "floor-quarantine"
QUARANTINE = """
    message_id bigint, topic string, received_at timestamp,
    reason string, stage string, payload_bytes bigint"""

# A typed frame. ``record_id`` identifies the source record and is used as a tiebreaker.
FRAME = f"""
    record_id bigint, topic string, received_at timestamp,
    version string, frame_id int, frame_time timestamp,
    location {LOCATION_TYPE}, sensor {SENSOR_TYPE}, analytics_module {DETECTOR_TYPE},
    objects array<{DETECTION_TYPE}>"""
CURATED_FRAME = f"""{FRAME},
    floor_id string, location_id string, camera_id string, object_count int,
    copies bigint, is_first_copy boolean, frame_day date"""
RECORD_COLUMNS = ("record_id", "topic", "received_at")
FRAME_COLUMNS = (
    "version",
    "frame_id",
    "frame_time",
    "location",
    "sensor",
    "analytics_module",
    "objects",
)

# Documents: attributes that are overwritten on update, plus a history with one entry per frame.
FLOOR_ENTRY_TYPE = f"struct<coordinates: array<{XY_TYPE}>, timestamp: timestamp>"
FLOOR_ATTRIBUTES = (
    f"floor_id string, location_id string, level string, world_coordinates {XY_TYPE}"
)
FLOOR_DOCUMENT = f"{FLOOR_ATTRIBUTES}, heatmap_datapoints array<{FLOOR_ENTRY_TYPE}>"

CAMERA_EVENT_TYPE = f"""struct<
    frame_id: int, version: string, timestamp: timestamp, objects: array<{DETECTION_TYPE}>>"""
CAMERA_ATTRIBUTES = f"""
    camera_id string, description string, local_coordinates {XY_TYPE},
    analytics_module {DETECTOR_TYPE}, floor_id string"""
CAMERA_DOCUMENT = f"{CAMERA_ATTRIBUTES}, events array<{CAMERA_EVENT_TYPE}>"

# A named floor zone. ``outline`` holds the polygon's vertices in local coordinates.
ZONE = f"zone_id bigint, floor_text string, zone_name string, zone_kind string, outline array<{XY_TYPE}>"
