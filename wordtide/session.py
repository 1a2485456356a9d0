"""Session helpers: sensible defaults and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "wordtide", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Only when it is
    unset (local runs, tests) does it pick a folder under the SQL warehouse
    location and register it as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = warehouse.rstrip("/") + "/_wordtide_checkpoints"
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` to the shared checkpoint folder, cutting its
    lineage so that lost executors never force a recomputation from the
    sources. The plan is persisted while the checkpoint is written, so it is
    computed once rather than once for the count and again for the write."""
    checkpoint_root(df.sparkSession)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


#: Parquet options for tables with very long values, such as a hot tag's authors: the
#: writer checks its memory every few rows, and a reader, which may take in a whole row
#: group at once, finds small ones. Lists of names take a third of the space with Zstandard
#: that they take with Snappy, in about the same time.
LONG_VALUES = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1", "parquet.block.size": str(8 << 20),
               "parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "4"}
#: The same for tables of few rows, such as reports, that are read back whole: Spark's reader
#: holds up to 4096 rows of a row group at once, which would be gigabytes of them.
FEW_LONG_ROWS = {**LONG_VALUES, "parquet.block.row.count.limit": "2"}


def expect_long_values(spark: SparkSession) -> None:
    """Have the session's Parquet writers use :data:`LONG_VALUES`, for results that the
    caller writes. By default a writer holds 100 to 10,000 rows before it looks at its
    memory, which is too late for rows of megabytes. Lists are gathered from sorted rows,
    one group after the other; a hash table would hold up to 128 groups' lists at once.
    Settings made before stay."""
    for key, value in {**LONG_VALUES, "spark.sql.execution.useObjectHashAggregateExec": "false"}.items():
        key = "spark.sql.parquet.compression.codec" if key == "compression" else key
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def saved(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, for results that
    several steps use. Later reads take only the columns they need."""
    path = scratch_path(df.sparkSession, label) + "/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
