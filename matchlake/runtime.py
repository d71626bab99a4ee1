"""Spark runtime helpers for sessions, shared scratch directories, caching, checkpointing and concurrency."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Generated code is compiled once per class loader, and an isolated session fetches each class over the network.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings. The library also works with any other session."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("matchlake").config(map=options).getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def required_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(
    spark: SparkSession, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session with the same cluster, catalog and configuration, applying ``settings`` as overrides."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | (settings or {})
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="matchlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_shared_dir(spark)}/{unique_name(prefix)}"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory for intermediate tables. It can be deleted once the application ends."""
    return f"{_get_shared_dir(spark)}/steps_{spark.sparkContext.applicationId}"


def checkpoint_to_shared_dir(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, so that executor loss cannot change its contents."""
    _get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Materialise ``frame`` as Parquet under ``get_checkpoint_dir`` and read it back.

    A checkpoint inherits the size estimate of its plan, and in iterative joins that estimate grows without
    bound. Reading back from Parquet resets the estimate to the actual size.
    """
    path = f"{get_checkpoint_dir(frame.sparkSession)}/{unique_name('step')}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    iterations: int,
    save_every: int = 5,
) -> DataFrame:
    """Apply ``step`` repeatedly, truncating lineage every ``save_every`` iterations to keep plans and retries short."""
    for iteration in range(1, iterations + 1):
        df = step(df)
        if iteration % save_every == 0:
            df = written(df)
    return df


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse across several actions, and unpersist it on exit.

    The cache is populated eagerly, so Spark knows the actual size when it chooses between a broadcast and a
    shuffle. Lineage is preserved, and lost blocks are recomputed.
    """
    frame.persist()
    try:
        frame.write.format("noop").mode("append").save()
        yield frame
    finally:
        frame.unpersist()


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
