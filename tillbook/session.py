"""Spark session setup and the shared working directory for jobs."""

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    # Split join partitions skewed by a hot payment entry or order key, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs already pre-filter payments, so Spark's runtime Bloom filter would add a redundant invoice scan.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # Checkpoints only hold intermediate results, so Spark can clean up unreferenced ones.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Listing a year of daily partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Compile generated code once for all micro-batches, and avoid per-session class loaders.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs ten JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. They also run in any other session and leave its config unchanged."""
    builder = SparkSession.builder.appName("tillbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def compute_num_partitions(
    spark: SparkSession, n_items: int, items_per_task: int
) -> int:
    """Return a partition count that is a multiple of the core count, with up to about `items_per_task` items each."""
    n_cores = max(spark.sparkContext.defaultParallelism, 2)
    return n_cores * max(math.ceil(n_items / items_per_task / n_cores), 1)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        is_local = sc.master == "local" or sc.master.startswith("local[")
        if not checkpoint_dir and not is_local:
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return a job's output directory: `output` if given, otherwise a new path under the shared directory."""
    if output:
        return str(output).rstrip("/")
    path = f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    logging.getLogger(__name__).warning(
        "%s was given no output folder, and stores its tables in %s", job_name, path
    )
    return path


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
