"""Zipped corpus archives read as one row per line.

Archives are listed with Spark's binaryFile source without loading their
bytes. Members are then listed and read on the executors, each member by one
task that streams it in bounded chunks, so neither a large archive nor a
large member has to fit in one record or in memory.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's task functions by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
BATCH_LINES = 8192


def _open(path: str):
    """Open a file given as a Hadoop-style URI, locally or through pyarrow."""
    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return open(local, "rb")
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            with _open(path) as fh, zipfile.ZipFile(fh) as zf:
                for info in zf.infolist():
                    if not info.is_dir():
                        rows.append((path, info.filename, info.file_size))
        yield pd.DataFrame(rows, columns=["path", "member", "size"])


def _split_lines(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Lines of a byte stream; only b'\\n' ends a line. A final unterminated
    piece is a line too."""
    open_line = []  # pieces of a line that goes on in the next chunk, joined once
    while chunk := stream.read(chunk_bytes):
        first, *others = chunk.split(b"\n")
        open_line.append(first)
        if others:
            yield b"".join(open_line)
            yield from others[:-1]
            open_line = others[-1:]
    if rest := b"".join(open_line):
        yield rest


def _read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, member in zip(pdf["path"], pdf["member"]):
            with _open(path) as fh, zipfile.ZipFile(fh) as zf, zf.open(member) as stream:
                buf = []
                for raw in _split_lines(stream):
                    buf.append(raw.decode("utf-8", errors="replace"))
                    if len(buf) >= BATCH_LINES:
                        yield pd.DataFrame({"path": path, "member": member, "line": buf})
                        buf = []
                if buf:
                    yield pd.DataFrame({"path": path, "member": member, "line": buf})


def scan_zip_lines(spark: SparkSession, root: str, shard_pattern: str = r"([0-9]+)\.zip$",
                   parallelism: int | None = None, first: int | None = None,
                   last: int | None = None) -> DataFrame:
    """(shard, member, line) for every line of every member of every archive
    under ``root``. ``shard`` is the number captured by ``shard_pattern``
    from the archive's file name. With ``first`` and ``last``, only archives
    numbered in that inclusive range are opened; numbers without an archive
    are skipped."""
    shard = F.regexp_extract("path", shard_pattern, 1).cast("int")
    archives = (spark.read.format("binaryFile")
                .option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
                .load(root).select("path"))
    if first is not None:
        archives = archives.where(shard >= first)
    if last is not None:
        archives = archives.where(shard <= last)
    members = archives.mapInPandas(_list_members, "path STRING, member STRING, size BIGINT")
    n = parallelism or spark.sparkContext.defaultParallelism
    lines = (members.repartition(n, "path", "member")
             .mapInPandas(_read_members, "path STRING, member STRING, line STRING"))
    return lines.select(shard.alias("shard"), "member", "line")
