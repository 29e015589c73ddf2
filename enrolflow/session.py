"""Session settings and the shared working folder.

Jobs that cut lineage (fixpoint loops, dense ids) or write tables need a
folder every executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``.  Only when it is unset and Spark runs in local mode
(tests, a laptop) does :func:`shared_dir` create a private one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are written for: adaptive execution (coalesces
# small shuffles, converts joins to broadcast from measured sizes and splits
# skewed join partitions), UTC session time and ANSI semantics.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Launch-time setting for long jobs: delete a checkpoint's files once nothing
# references it, so per-round checkpoints of loops do not pile up.
CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume; returns ``spark``."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def shuffle_parts(spark: SparkSession, at_least: int) -> Iterator[None]:
    """Shuffles of what runs inside are cut into ``at_least`` parts, which adaptive execution joins again where
    they are small. So a task's share doesn't grow with the table when the session has few shuffle partitions."""
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    parts = int(before or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(key, str(max(parts, at_least)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "enrolflow") -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config(CLEAN_CHECKPOINTS, "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    SparkContext).  If neither is set, a local-mode session gets a fresh
    private folder; a cluster session raises, because a machine-local folder
    would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="enrolflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'tables', 'users')``."""
    base = shared_dir(spark).rstrip("/")
    return "/".join([base, *parts])


def store_dir(spark: SparkSession) -> str:
    """The folder of what outlives a session: keyed tables, models, stream offsets and state.

    Spark gives each session a folder of its own inside the one that ``spark.checkpoint.dir`` names;
    the store lies beside those, so the next session finds it.
    """
    return f"{shared_dir(spark).rstrip('/').rsplit('/', 1)[0]}/enrolflow-store"


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per call)."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or path.startswith("/") or "://" not in path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    if path.startswith("file:"):
        return os.path.exists(path[len("file:"):])
    if "://" not in path:
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)
