"""Reproducible random draws for text generation.

A draw depends only on (seed, walk_id, step), never on partitioning or task
order: h = the first 15 hex digits of MD5('seed:walk_id:step') read as an
integer (60 bits, so it fits a BIGINT).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(walk_id: str | Column, step: str | Column, seed: int = 42) -> Column:
    walk_id = F.col(walk_id) if isinstance(walk_id, str) else walk_id
    step = F.col(step) if isinstance(step, str) else step
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), walk_id.cast("string"), step.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
