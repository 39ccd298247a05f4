"""Spark session configuration and helpers for running independent actions concurrently."""

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

# An iterative fit may be between Spark jobs when it is cancelled, so cancellation is retried at this interval.
_CANCEL_INTERVAL_SECS = 0.02

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("duecast").config(
        map=RECOMMENDED_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Results keep the order of ``actions``. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [_submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def run_within[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], seconds: float
) -> list[T]:
    """Like :func:`run_concurrently`, but cancel actions that time out and return the remaining results."""
    tag = f"duecast-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable[[], T]) -> T:
        spark.sparkContext.addJobTag(tag)
        return action()

    if seconds <= 0:
        return []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            _submit(pool, spark, partial(run_with_job_tag, action))
            for action in actions
        ]
        finished, timed_out = wait(futures, timeout=seconds)
        while wait(timed_out, timeout=_CANCEL_INTERVAL_SECS).not_done:
            spark.sparkContext.cancelJobsWithTag(tag)
    return [future.result() for future in futures if future in finished]


def _submit[T](
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], T]
) -> Future[T]:
    """Submit an action that inherits the caller's job group, scheduler pool and context variables."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
