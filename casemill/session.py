"""Spark session creation, configuration and shared directory management."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from casemill.sources.filesystem import HadoopFolder

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single Gold build generates more classes than the default cache size of 100 and would evict all other entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-application setup state, guarded by a lock because jobs may access it from multiple threads.
_scratch_roots: dict[tuple[str, str], str] = {}
_shipped_app_ids: set[str] = set()
_setup_lock = threading.RLock()

_OPEN_FILES_PER_TASK = 32

# Per session: the number of active unsorted writes, and the exit stack that restores the original setting.
_unsorted_write_counts: Counter = Counter()
_unsorted_settings: dict[Any, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("casemill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="casemill-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if set, otherwise a unique path in the shared directory that is deleted on application exit."""
    if out_dir:
        return out_dir
    with _setup_lock:
        cache_key = (spark.sparkContext.applicationId, get_shared_dir(spark))
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = HadoopFolder(
                spark, cache_key[1]
            ).scratch_until_exit()
    return f"{_scratch_roots[cache_key]}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so Python tasks do not need it installed."""
    with _setup_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for module in package_dir.glob("**/*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = HadoopFolder(spark, resolve_output_dir(spark))
        folder.create("casemill-tasks.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/casemill-tasks.zip")
        _shipped_app_ids.add(spark.sparkContext.applicationId)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core, instead of one task per agency directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, so tasks that write only a few partitions skip the sort by partition.

    The setting must not change during a write, so it is restored only when the last thread exits.
    """
    session = spark._jsparkSession
    writer_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK)
    }
    with _setup_lock:
        if not _unsorted_write_counts[session]:
            _unsorted_settings.setdefault(session, ExitStack()).enter_context(
                configured(spark, writer_conf)
            )
        _unsorted_write_counts[session] += 1
    try:
        yield
    finally:
        with _setup_lock:
            _unsorted_write_counts[session] -= 1
            if not _unsorted_write_counts[session]:
                del _unsorted_write_counts[session]
                _unsorted_settings.pop(session).close()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
