"""Spark session setup tuned for these jobs. Any classic (non-Connect) session also works."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from wardveil.functions.draws import KEY_PATTERN

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Redact masking keys from query plans and event logs.
    "spark.sql.redaction.string.regex": KEY_PATTERN,
    # Streaming state retains every event and order, so it outgrows the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs run many queries with similar generated code and never add session artifacts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of each column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 12

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
_HUGE_METHOD_LIMIT = "8000"

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Cluster size and ``spark.checkpoint.dir`` are the submitter's."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile."""
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    previous_limit = spark.conf.get(conf_key)
    spark.conf.set(conf_key, _HUGE_METHOD_LIMIT)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_limit)


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small jobs don't leave the cluster idle.

    If any action fails, the first error is raised after all actions have finished.
    """
    items = list(items)
    if len(items) < 2:
        return {item: action(item) for item in items}
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures)}
