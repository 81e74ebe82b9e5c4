"""Shuffle size measurement, and a synthetic scene to use as its input."""

from collections.abc import Callable
from pathlib import Path
from random import Random
from unittest.mock import patch

from pyspark.sql import DataFrame

from tests.support.builders import detection, frame

SCENE_POINTS = 18_000


def measure_shuffle_bytes(
    job: Callable[[DataFrame], DataFrame], df: DataFrame
) -> tuple[list, int]:
    """Run a job in a local session and return its rows and the total size of its shuffle files."""
    context = df.sparkSession.sparkContext._jsc.sc()
    local_dirs = context.env().blockManager().diskBlockManager().localDirsString()
    baseline_shuffle_id = context.newShuffleId()
    df_class = type(df)
    # The spy keeps every checkpointed plan alive, or Spark might remove its files too soon.
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ):
        result_df = job(df)
        rows = result_df.collect()
        files = (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        )
        job_files = (
            file for file in files if int(file.name.split("_")[1]) > baseline_shuffle_id
        )
        return rows, sum(file.stat().st_size for file in job_files)


def make_two_camera_scene() -> list[dict]:
    """Generate 300 groups of three people, each seen for 10 s by two cameras offset by 10 cm."""
    rng, frames = Random(0), []
    for group in range(300):
        starts = [(rng.uniform(0, 40), 3 * lane + rng.random()) for lane in range(3)]
        for step in range(10):
            for camera in (1, 2):
                objects = []
                for lane, (x, y) in enumerate(starts):
                    left = 600 * lane + rng.randrange(400)
                    top = rng.randrange(700)
                    box = (left, top, left + 100, top + 300)
                    objects.append(
                        detection(x + step / 2 + camera / 10, y, str(lane), box)
                    )
                frames.append(frame(200 * group + step, objects, camera))
    return frames
