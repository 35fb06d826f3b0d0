"""Spark session creation, configuration overrides and parallelism helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# With this many splits per core, a few empty splits or stragglers barely affect core utilization.
_SPLITS_PER_CORE = 8


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session. On a cluster, let `spark-submit` configure the session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        # A load runs more distinct stages than fit in the default cache of 100 compiled classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Favor batch throughput over short GC pauses. Huge pages cut page faults as the heap grows.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    builder = SparkSession.builder.appName("wanderlake").master(f"local[{cores}]")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


# Per session and config key: the original value under None, then active overrides, oldest first.
_active_conf_overrides: dict[tuple[SparkSession, str], dict[object, str]] = {}
_CONF_OVERRIDE_LOCK = Lock()


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block. Each setting must have a default.

    Blocks in different threads may exit in any order. The last one restores the original value.
    """
    override_id, overridden_keys = object(), []
    try:
        with _CONF_OVERRIDE_LOCK:
            for key, value in values.items():
                _active_conf_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key)}
                )[override_id] = value
                overridden_keys.append(key)
                spark.conf.set(key, value)
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            for key in overridden_keys:
                overrides = _active_conf_overrides[spark, key]
                del overrides[override_id]
                spark.conf.set(key, next(reversed(overrides.values())))
                if len(overrides) == 1:
                    del _active_conf_overrides[spark, key]


def limit_split_size(spark: SparkSession, max_bytes: int) -> AbstractContextManager:
    """Cap input splits at `max_bytes` within a `with` block, keeping any lower existing limit."""
    current_limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(min(current_limit, max_bytes))}
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use the cluster's cores.

    For a few highly compressed files, the shuffle pays off before work that costs far more than
    reading, such as parsing. A large table already has enough partitions and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def repartition_evenly(df: DataFrame, id_column: str) -> DataFrame:
    """Like `ensure_parallelism`, but balance rows evenly across cores for very expensive work.

    About one split per core is not enough: splits without a row group are empty, time filters
    eliminate most files, and a small second wave of tasks leaves the other cores idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = max(df.rdd.getNumPartitions() // cores, 1)
    return (
        df.repartition(n_waves * cores, id_column) if n_waves < _SPLITS_PER_CORE else df
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `action` on all items concurrently so that their Spark jobs share the cluster.

    Waits for all calls to finish before returning or raising. Results are in the order of `items`.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
