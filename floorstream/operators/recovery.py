"""Fill in missing frame ids and attributes from the camera and floor documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from floorstream.distributed.lookups import join_lookup
from floorstream.functions import struct_of
from floorstream.functions.text import canonical_id, is_uuid
from floorstream.operators.frames import entity_keys


def fill_gaps(frames: DataFrame, floors: DataFrame, cameras: DataFrame) -> DataFrame:
    """Fill missing values in successfully parsed frames and revalidate them with ``entity_keys``.

    Non-UUID ids and null structs count as missing. The camera document supplies the floor, camera
    position and analytics module; the resolved floor's document supplies the location id and world
    coordinates. Other fields are unchanged, and values stay missing if no document matches.
    """
    camera = struct("floor_id", "local_coordinates", "analytics_module").alias("camera")
    floor = struct("location_id", "world_coordinates").alias("floor")
    resolved_floor_id = _uuid_or("location.floor", "camera.floor_id")
    keyed = frames.withColumn("camera_id", canonical_id("sensor.id"))
    with_camera = join_lookup(
        keyed, cameras.select("camera_id", camera), ["camera_id"], "left"
    )
    with_floor_id = with_camera.withColumn("floor_id", canonical_id(resolved_floor_id))
    position = coalesce("sensor.local_coordinates", "camera.local_coordinates")
    filled_columns = {
        "location": struct_of(
            id=_uuid_or("location.id", "floor.location_id"),
            floor=resolved_floor_id,
            level="location.level",
            world_coordinates=coalesce(
                "location.world_coordinates", "floor.world_coordinates"
            ),
        ),
        "sensor": col("sensor").withField("local_coordinates", position),
        "analytics_module": coalesce("analytics_module", "camera.analytics_module"),
    }
    enriched = join_lookup(
        with_floor_id, floors.select("floor_id", floor), ["floor_id"], "left"
    )
    return entity_keys(enriched.withColumns(filled_columns).select(*frames.columns))


def _uuid_or(id_col: str, fallback_col: str) -> Column:
    return when(is_uuid(id_col), col(id_col)).otherwise(coalesce(fallback_col, id_col))
