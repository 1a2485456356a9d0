"""Running a streaming query for a bounded time or to the end of its input."""

from __future__ import annotations

import threading
import time

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TRIGGER_INTERVAL = "10 seconds"

#: For :func:`start`: streaming state is kept in RocksDB on local disks, not in the heap, where
#: a busy feed's open panes would take the room that reports with long lists need. A query that
#: goes on from an older checkpoint keeps the kind of state it has.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def with_trigger(writer: DataStreamWriter, until_end: bool, live: bool = False) -> DataStreamWriter:
    """Every 10 seconds for a live feed; ``until_end`` replays what is there
    in as many batches as the source's rate limit asks for, then stops. A replay
    can keep the live feed's pace (``live``); :func:`follow` then ends it."""
    if until_end and not live:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=TRIGGER_INTERVAL)


def run(query: StreamingQuery, run_for_s: float | None = None,
        stop_after_batches: int | None = None) -> StreamingQuery:
    """Wait for the query to end, or stop it after ``run_for_s`` seconds or
    once ``stop_after_batches`` batches have completed.

    A stop requested here may interrupt a batch in flight; that batch is
    redone from the checkpoint on restart, so the interruption is not an
    error. Any other failure of the query is raised.
    """
    requested_stop = False
    if stop_after_batches is not None:
        while query.isActive:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
                requested_stop = True
                query.stop()
                break
            time.sleep(0.05)
    elif run_for_s is not None:
        query.awaitTermination(run_for_s)
        if query.isActive:
            requested_stop = True
            query.stop()
    else:
        query.awaitTermination()
    if query.exception() is not None and not requested_stop:
        raise query.exception()
    return query


def follow(query: StreamingQuery, run_for_s: float | None = None) -> bool:
    """Let a query run on its trigger until it has taken in all its input, or
    for ``run_for_s`` seconds, then stop it. Returns whether it reached the end."""
    ended = threading.Event()

    def wait() -> None:
        try:
            query.processAllAvailable()
            ended.set()
        except Exception:
            if query.isActive:
                raise

    waiter = threading.Thread(target=wait, daemon=True)
    waiter.start()
    waiter.join(run_for_s)
    # stopping ends the wait as well, so look first
    reached, failure = ended.is_set(), query.exception()
    query.stop()
    if failure is not None:
        raise failure
    return reached


def start(spark, writer: DataStreamWriter, state_partitions: int | None = None,
          **settings: str) -> StreamingQuery:
    """Start a query with its own state partition count and settings.

    A streaming query keeps the session settings it was started with, and
    its state partition count is fixed in the checkpoint on the first start.
    The count defaults to the cluster's parallelism, so state stores match
    the executors rather than a batch-sized shuffle setting. The session's
    own settings are restored once the query has started.
    """
    wanted = {"spark.sql.shuffle.partitions":
              str(state_partitions or max(2, spark.sparkContext.defaultParallelism)), **settings}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
