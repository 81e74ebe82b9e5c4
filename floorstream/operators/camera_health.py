"""Camera health metrics: attribute changes, frame loss, frozen feeds, clock offsets and delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    max_by,
    sha2,
    stddev_samp,
    struct,
    to_json,
    transform,
    try_divide,
    unhex,
    when,
)

from floorstream.distributed.lookups import join_lookup
from floorstream.distributed.sequences import (
    label_runs,
    lower_median,
    max_before,
    previous_row,
    count_before,
    scan,
)
from floorstream.functions import is_true, struct_of
from floorstream.functions.times import SECOND, micros_between, utc_date
from floorstream.operators.frames import (
    FRAME_ORDER,
    CAMERA_FRAME_ORDER,
    VIEW_KEY,
    arrival_delay,
    distinct_frames,
    first_copies,
    frame_sample_predicate,
    timed_frames,
    valid_frames,
)
from floorstream.storage.scratch import materialize

# A longer gap between two frames is idle time, during which the counter may keep incrementing.
MAX_FRAME_GAP = 5 * SECOND
MAX_CLOCK_OFFSET = SECOND
DELAY_PERCENTILES = [50, 90, 95, 99]
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
DELAY_SKETCH_SIZE = 4096


def attribute_versions(frames: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each camera's floor, label, position and detector version.

    A version is valid from its first frame until the next version's first frame. Reverting to
    earlier values starts a new version.
    """
    attributes = struct_of(
        floor_id="floor_id",
        description="sensor.description",
        camera_x="sensor.local_coordinates.x",
        camera_y="sensor.local_coordinates.y",
        module_version="analytics_module.version",
    )
    with_attributes = timed_frames(frames).withColumn("attributes", attributes)
    runs = label_runs(
        first_copies(with_attributes).select(
            "camera_id", *CAMERA_FRAME_ORDER, "attributes"
        ),
        ["camera_id"],
        CAMERA_FRAME_ORDER,
        compared=["attributes"],
        continues=col("attributes") == col("previous.attributes"),
        name=struct(*CAMERA_FRAME_ORDER),
        sample=frame_sample_predicate(),
    )
    floor_changed = is_true(
        col("attributes.floor_id") != col("previous.attributes.floor_id")
    )
    versions = runs.groupBy("camera_id", "run", "attributes").agg(
        count("*").alias("frames"), bool_or(floor_changed).alias("moved")
    )
    numbered = scan(versions, ["camera_id"], ["run"], place=count_before())
    end_times = numbered.selectExpr(
        "camera_id", "place - 1 AS place", "run.frame_time AS valid_to"
    )
    return numbered.join(end_times, ["camera_id", "place"], "left").selectExpr(
        "camera_id",
        "place + 1 AS version_number",
        "attributes.*",
        "run.frame_time AS valid_from",
        "valid_to",
        "frames",
        "moved",
    )


def stale_overwrites(frames: DataFrame) -> DataFrame:
    """Summarise out-of-order frames (those that arrived after a newer one) per camera and frame day.

    Each such frame would move a last-write-wins store back in time by its ``setback``.
    ``ends_stale`` indicates whether the store's final state would be stale.
    """
    day_key = ("camera_id", "frame_day")
    arrival_order = ("received_at", "record_id")
    arrivals = timed_frames(frames).select(
        "camera_id",
        utc_date("frame_time").alias("frame_day"),
        "received_at",
        *CAMERA_FRAME_ORDER,
    )
    is_out_of_order = col("setback") > 0
    return (
        scan(arrivals, day_key, arrival_order, newest=max_before("frame_time"))
        .withColumn("setback", greatest(micros_between("frame_time", "newest"), lit(0)))
        .groupBy(*day_key)
        .agg(
            count("*").alias("frames"),
            count_if(is_out_of_order).alias("overtaken_frames"),
            F.max("setback").alias("max_setback_us"),
            max_by("record_id", struct(*arrival_order)).alias("last_arrived_id"),
            max_by("record_id", struct(*CAMERA_FRAME_ORDER)).alias("newest_id"),
            max_by(is_out_of_order, struct(*arrival_order)).alias("ends_stale"),
        )
    )


def frame_losses(frames: DataFrame) -> DataFrame:
    """Count restarts, lost frames and resends per camera and day, based on the frame counter."""
    deduped = (
        distinct_frames(frames)
        .filter("frame_id IS NOT NULL")
        .select("camera_id", *CAMERA_FRAME_ORDER, "copies")
    )
    previous = previous_row("frame_id", "frame_time")
    id_delta = col("frame_id").cast("bigint") - col("previous.frame_id")
    is_gap = (id_delta > 1) & (
        micros_between("previous.frame_time", "frame_time") <= MAX_FRAME_GAP
    )
    return (
        scan(
            deduped,
            ["camera_id"],
            CAMERA_FRAME_ORDER,
            frame_sample_predicate(),
            previous=previous,
        )
        .groupBy("camera_id", utc_date("frame_time").alias("frame_day"))
        .agg(
            count("*").alias("frames"),
            F.sum(col("copies") - 1).alias("resent_frames"),
            count_if(id_delta < 0).alias("restarts"),
            count_if(is_gap).alias("gaps"),
            F.sum(when(is_gap, id_delta - 1).otherwise(0)).alias("lost_frames"),
        )
        .withColumn(
            "loss_rate", col("lost_frames") / (col("frames") + col("lost_frames"))
        )
    )


def frozen_feeds(frames: DataFrame, min_frames: int = 3) -> DataFrame:
    """Find runs in which a camera's deduplicated frames all contain identical detections.

    Frames are compared by a digest computed at scan time, so the detections are never shuffled.
    """
    digest = when(col("object_count") > 0, _hash_detections("objects"))
    hashed_frames = first_copies(timed_frames(frames).withColumn("picture", digest))
    runs = label_runs(
        hashed_frames.select(
            "camera_id", *CAMERA_FRAME_ORDER, "object_count", "picture"
        ),
        ["camera_id"],
        CAMERA_FRAME_ORDER,
        compared=["picture"],
        continues=col("picture") == col("previous.picture"),
        name=col("record_id"),
        sample=frame_sample_predicate(),
    )
    return (
        runs.filter("picture IS NOT NULL")
        .groupBy(col("run").alias("first_record_id"))
        .agg(
            max_by("record_id", struct(*CAMERA_FRAME_ORDER)).alias("last_record_id"),
            F.min("camera_id").alias("camera_id"),
            F.min("frame_time").alias("started_at"),
            F.max("frame_time").alias("ended_at"),
            count("*").alias("frames"),
            F.min("object_count").alias("object_count"),
        )
        .filter(col("frames") >= min_frames)
        .withColumn("clock_frozen", col("started_at") == col("ended_at"))
    )


def clock_offsets(frames: DataFrame) -> DataFrame:
    """Estimate how far each camera's clock is ahead of the other cameras on its server.

    Cameras on the same server share a transport delay, so each camera's median delay is compared
    with the server's median of those medians. Both medians are exact.
    """
    medians = lower_median(
        distinct_frames(frames), ["topic", "camera_id"], arrival_delay()
    )
    camera_delays = materialize(
        medians.selectExpr(
            "topic", "camera_id", "count AS frames", "median AS median_delay_us"
        )
    )
    server_delays = lower_median(camera_delays, ["topic"], col("median_delay_us"))
    return (
        join_lookup(
            camera_delays,
            server_delays.selectExpr("topic", "median AS topic_delay_us"),
            ["topic"],
        )
        .withColumn("offset_us", col("topic_delay_us") - col("median_delay_us"))
        .withColumn("out_of_sync", F.abs("offset_us") > MAX_CLOCK_OFFSET)
    )


def delay_quantiles(frames: DataFrame) -> DataFrame:
    """Estimate arrival delay percentiles per server and arrival day, over all timestamped rows.

    The sketch stores integer microseconds, so each estimate is an observed delay, however large.
    """
    sketch = kll_sketch_agg_bigint(arrival_delay(), DELAY_SKETCH_SIZE)
    ranks = lit([pct / 100 for pct in DELAY_PERCENTILES])
    percentiles = arrays_zip(lit(DELAY_PERCENTILES), "delays")
    return (
        frames.filter("frame_time IS NOT NULL")
        .groupBy("topic", utc_date("received_at").alias("received_day"))
        .agg(
            count("*").alias("frames"),
            kll_sketch_get_quantile_bigint(sketch, ranks).alias("delays"),
        )
        .select("*", inline(percentiles).alias("pct", "delay_us"))
        .select("topic", "received_day", "pct", "frames", "delay_us")
    )


def detector_versions(frames: DataFrame) -> DataFrame:
    """Compare detections per frame for each camera and detector version with the previous version.

    Versions are ordered by first arrival, not by version number.
    """
    version_window = Window.partitionBy("camera_id").orderBy(
        "first_received_at", "module_version"
    )
    versioned = timed_frames(frames).withColumn(
        "module_version", col("analytics_module.version")
    )
    return (
        first_copies(versioned)
        .filter("module_version IS NOT NULL")
        .groupBy("camera_id", "module_version")
        .agg(
            count("*").alias("frames"),
            F.min("received_at").alias("first_received_at"),
            avg("object_count").alias("mean_count"),
            stddev_samp("object_count").alias("stddev_count"),
        )
        .withColumn("previous_version", lag("module_version").over(version_window))
        .withColumn(
            "count_ratio",
            try_divide("mean_count", lag("mean_count").over(version_window)),
        )
    )


def attribute_conflicts(frames: DataFrame) -> DataFrame:
    """Find cameras whose latest valid frame conflicts with their floor's latest attributes.

    Every frame overwrites its floor's site, level and origin, so the floor's document reverts
    whenever such a camera sends a frame.
    """
    floor_attributes = struct(
        "location_id", "location.level", "location.world_coordinates"
    ).alias("claim")
    latest_frame = F.max(struct(*FRAME_ORDER, "floor_id", floor_attributes)).alias(
        "last"
    )
    latest_by_view = materialize(
        valid_frames(frames).groupBy(*VIEW_KEY).agg(latest_frame)
    )
    latest_by_camera = (
        latest_by_view.groupBy("camera_id")
        .agg(F.max("last").alias("last"))
        .select("last.*")
    )
    latest_by_floor = latest_by_view.groupBy("floor_id").agg(
        F.max("last")["claim"].alias("latest")
    )
    return (
        join_lookup(latest_by_camera, latest_by_floor, ["floor_id"])
        .filter("claim != latest")
        .selectExpr(
            *VIEW_KEY,
            "frame_time AS last_seen",
            "claim.location_id != latest.location_id AS other_location",
            "claim.level IS DISTINCT FROM latest.level AS other_level",
            "claim.world_coordinates != latest.world_coordinates AS other_origin",
        )
    )


def _hash_detections(objects_col: str) -> Column:
    """Return a SHA-256 digest that is identical for equal detection arrays."""

    def normalise_detection(detection: Column) -> Column:
        local = detection["local_coordinates"]
        world = detection["world_coordinates"]
        angles = (detection["direction"], detection["orientation"])
        numbers = (*angles, local["x"], local["y"], world["x"], world["y"])
        return struct_of(
            **{name: detection[name] for name in ("id", "type", "event_type", "bbox")},
            has_local=local.isNotNull(),
            # Adding zero normalises -0.0 to 0.0.
            numbers=array(*(number + 0.0 for number in numbers)),
        )

    return unhex(sha2(to_json(transform(objects_col, normalise_detection)), 256))
