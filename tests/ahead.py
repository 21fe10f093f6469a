"""Run test cases concurrently in the background, since Spark is mostly idle on tiny tables."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tillbook.plans.ordered import MIN_SLICE_ROWS_SETTING
from tillbook.plans.scratch import scratch_scope

# Force small inputs through the large-data code paths, in a time zone with a half-hour offset.
CLUSTER_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}
_MAX_CONCURRENT_CASES = 6


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session whose settings and views are isolated from other test cases."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def checked_ahead(
    spark: SparkSession,
    request: pytest.FixtureRequest,
    test: Callable,
    check: Callable[..., None],
) -> Iterator[Callable[..., None]]:
    """Submit `check` to a thread pool with the parameters of each selected case of `test`.

    Yields a function that takes the same parameters, waits for that check and re-raises any error.
    """

    def run_case(params: dict) -> None:
        with scratch_scope():
            check(**params)

    # The first `foreachBatch` would start the callback server, but that is not thread-safe.
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_CASES)
    futures = {
        frozenset(params.items()): pool.submit(run_case, params) for params in cases
    }
    try:
        yield lambda **params: futures[frozenset(params.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
