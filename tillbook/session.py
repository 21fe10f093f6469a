"""SparkSession setup for the CLI, and context managers for job-scoped configuration."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Daily loads and micro-batches reuse more plans than fit in the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_defaults_lock = threading.Lock()
_holders: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    app_name: str = "tillbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    The master and shuffle partition count are left to `spark-submit` and the cluster defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session.

    Thread-safe: each setting is reference-counted and unset when the last block using it exits.
    """
    with _defaults_lock:
        acquired_keys = [
            key
            for key in settings
            if _holders[spark, key] or not spark.conf.get(key, None)
        ]
        for key in acquired_keys:
            if not _holders[spark, key]:
                spark.conf.set(key, settings[key])
            _holders[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in acquired_keys:
                _holders[spark, key] -= 1
                if not _holders[spark, key]:
                    del _holders[spark, key]
                    spark.conf.unset(key)


@contextmanager
def forced_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply the `settings` that are not None and restore the previous values on exit."""
    previous_values = {
        key: spark.conf.get(key, None) for key in settings if settings[key] is not None
    }
    for key in previous_values:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
