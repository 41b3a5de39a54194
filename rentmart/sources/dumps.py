"""Write human-readable dumps of a job's intermediate results for debugging."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame


def build_timestamped_path(root: str) -> str:
    """Return a path under ``root`` named with the current UTC timestamp."""
    return f"{root}/{datetime.datetime.now(datetime.timezone.utc):%Y%m%dT%H%M%S.%fZ}"


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write JSON Lines to a new folder, keeping null fields and escaping line breaks."""
    df.write.json(folder, ignoreNullFields=False)
