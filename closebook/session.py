"""SparkSession setup, the shared work folder, and helpers for running Spark actions."""

from __future__ import annotations

import logging
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TASK_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_BYTES_PER_TASK = 64 << 20
# Rows sorted or hashed in memory take up to twenty times their Parquet size.
HELD_BYTES_PER_TASK = 8 << 20
# Target compressed bytes per task when Spark sizes the partitions; see `limit_task_size`.
SMALL_TASK_BYTES = 16 << 20
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_SIZE = 2**63 - 1

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages, so generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Maps (session, setting name) to the override's reference count and the original value.
_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on its time zone or ANSI mode."""
    builder = SparkSession.builder.appName("closebook")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="closebook-"))
    return spark.sparkContext.getCheckpointDir()


def generate_unique_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder, for runs without an explicit work folder."""
    return f"{shared_folder(spark)}/closebook-{generate_unique_name()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so they survive executor loss.

    Unlike a checkpoint, Parquet files give Spark accurate size statistics, so it broadcasts the
    result only if it is actually small.
    """
    spark = rows.sparkSession
    folder = new_work_folder(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the source file size of `rows` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    If it is unset, derive it from the input size of `rows`, with a minimum of one partition per
    core.
    """
    spark = rows.sparkSession
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get(_PARTITIONS_SETTING, None)
        or max(
            spark.sparkContext.defaultParallelism,
            estimate_input_bytes(rows) // _BYTES_PER_TASK,
        )
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` to the full shuffle partition count, for small but CPU-heavy data.

    Adaptive query execution coalesces by size and would otherwise produce a few long-running tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def estimate_required_partitions(rows: DataFrame, times: int = 1) -> int:
    """Return `get_shuffle_partitions`, or more to fit `times` copies of `rows` in task memory."""
    min_partitions = math.ceil(times * estimate_input_bytes(rows) / HELD_BYTES_PER_TASK)
    return max(get_shuffle_partitions(rows), min_partitions)


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the count with input size, for tasks that buffer all rows."""
    return rows.repartition(estimate_required_partitions(rows), *keys)


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a file scan only if it has fewer splits than available cores."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= num_cores
        else scan.repartition(num_cores)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each action's shuffle files as soon as the action completes.

    Otherwise they remain until the next garbage collection, which can be half an hour later.
    """
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        # With concurrent jobs, only the one that enabled the setting restores it.
        if original_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


@contextmanager
def limit_task_size(spark: SparkSession, *joined: DataFrame) -> Iterator[None]:
    """Cap the target size of scan and adaptive shuffle partitions for actions in this context.

    Spark sizes partitions by compressed bytes, so one task can end up sorting millions of narrow or
    repetitive rows. It also never adds partitions to a join, so the initial count is raised to fit
    the `joined` tables. Unlike a repartition, this still allows broadcast joins and skew splitting.
    """
    settings = {
        name: min(_get_setting_bytes(spark, name), SMALL_TASK_BYTES)
        for name in _TASK_SIZE_SETTINGS
    }
    min_partitions = math.ceil(
        sum(map(estimate_input_bytes, joined)) / HELD_BYTES_PER_TASK
    )
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
    if min_partitions > int(initial_partitions or spark.conf.get(_PARTITIONS_SETTING)):
        settings[_INITIAL_PARTITIONS_SETTING] = min_partitions
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


def _get_setting_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: int | str
) -> Iterator[None]:
    """Temporarily override a setting. If overrides overlap, the last to exit restores it."""
    key = spark, name
    with _overrides_lock:
        ref_count, original_value = _overrides.get(key) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, value)
        _overrides[key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop(key)
            if ref_count > 1:
                _overrides[key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def run_with_retries(step: Callable[[], T], name: str, max_retries: int = 1) -> T:
    """Run an idempotent step, retrying up to `max_retries` times on failure."""
    for _ in range(max_retries):
        try:
            return step()
        except Exception:
            log.warning("%s failed and is tried again", name, exc_info=True)
    return step()
