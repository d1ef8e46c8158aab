"""Spark sessions and settings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # A single run or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression more than doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Tuning settings that control how work is partitioned. They do not affect results.
SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
SMALL_INPUT_BYTES = Setting("spark.claimflow.smallInputBytes", 32 * 2**20)
BROADCAST_BYTES = Setting("spark.claimflow.broadcastBytes", 8 * 2**20)
HEAVY_KEY_ROWS = Setting("spark.claimflow.heavyKeyRows", 100_000)


def build_session(
    app_name: str = "claimflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is not given, it is taken from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


_DEFAULTS_IN_USE: Counter[tuple[int, str]] = Counter()
_DEFAULTS_LOCK = Lock()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Contexts may overlap across threads. Settings are reference counted and unset when the last context exits.
    """
    session_id = spark._jsparkSession.hashCode()
    with _DEFAULTS_LOCK:
        acquired_keys = [
            key
            for key in settings
            if _DEFAULTS_IN_USE[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            if not _DEFAULTS_IN_USE[session_id, key]:
                spark.conf.set(key, settings[key])
            _DEFAULTS_IN_USE[session_id, key] += 1
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            for key in acquired_keys:
                _DEFAULTS_IN_USE[session_id, key] -= 1
                if not _DEFAULTS_IN_USE[session_id, key]:
                    del _DEFAULTS_IN_USE[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the session can run in parallel."""
    return spark.sparkContext.defaultParallelism
