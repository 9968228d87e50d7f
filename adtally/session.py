"""SparkSession creation, configuration and execution helpers."""

import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# These settings do not affect job results. Adaptive query execution is only needed to
# split skewed join keys and skewed date partitions across tasks.
_RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Per session and config key: the original value, then the override from each active
# ``session_settings`` context. Contexts in different threads may exit in any order.
_setting_layers: WeakKeyDictionary[SparkSession, dict[str, dict]] = WeakKeyDictionary()
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "adtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    options = {**_RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    layers = _setting_layers.setdefault(spark, {})
    token = object()

    def apply_latest_value(key: str) -> None:
        value = next(reversed(layers[key].values()))
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    with _settings_lock:
        for key, value in settings.items():
            layers.setdefault(key, {"session": spark.conf.get(key, None)})[
                token
            ] = value
            apply_latest_value(key)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                del layers[key][token]
                apply_latest_value(key)
                if len(layers[key]) == 1:
                    del layers[key]


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark to list or read hundreds of small files per task instead of a few."""
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return session_settings(spark, settings)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Use before expensive work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost blocks are recomputed from their lineage."""
    aqe_settings = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with session_settings(rows.sparkSession, aqe_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_job_properties(action)) for action in actions]
        return [future.result() for future in futures]
