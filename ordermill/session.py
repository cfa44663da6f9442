"""Session settings and the shared working folder.

Jobs that cut lineage or publish intermediate tables write under the folder
the cluster names in ``spark.checkpoint.dir``.  Only when a session has none
(a local test run) is a fresh local folder created and set.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Rows sent to a Python worker at once hold about this many bytes.  Each task
# keeps several copies of a batch, in Spark and in the worker.
ARROW_BATCH_BYTES = 8 * 1024 * 1024

# Number of range buckets a dense numbering uses when the session gives no
# shuffle partition count.
DEFAULT_BUCKETS = 200


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="ordermill-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work root."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


class _Scratch(threading.local):
    """Folders written by materialize inside each open scratch() block of a thread."""

    def __init__(self):
        self.blocks: list[list[str]] = []


_scratch = _Scratch()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that ``materialize`` writes inside the block when it ends, also by an error.

    Frames built inside must be written elsewhere before the block ends.
    """
    made: list[str] = []
    _scratch.blocks.append(made)
    try:
        yield
    finally:
        _scratch.blocks.remove(made)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value inside the block."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def freed_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of every query in the block as soon as that query ends.

    Otherwise they stay until Spark collects the plans, and the shuffles of
    all steps of a job lie on disk together.
    """
    return _setting(spark, SHUFFLE_CLEANUP_KEY, "true")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once to a fresh folder of the work root and read it back.

    This cuts the lineage: later actions read the written columns (pruned to
    what they use) instead of recomputing the plan, and a lost executor
    re-reads files from the shared folder.
    """
    path = fresh_folder(df.sparkSession, purpose)
    if _scratch.blocks:
        _scratch.blocks[-1].append(path)
    with freed_shuffles(df.sparkSession), _setting(df.sparkSession, ARROW_BATCH_KEY, str(ARROW_BATCH_BYTES)):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame, by: str | None = None) -> DataFrame:
    """Give every core its share of the rows of a scanned frame.

    A Parquet file is read in many splits, but the rows of one row group all
    arrive in a single one, and the others may be empty.  So the rows of every
    split are counted, which for whole files reads only their footers.  The
    frame is returned unchanged when no split holds more than twice the share
    of one core; otherwise all row-wise work would wait for that split.
    Hashing on a unique column ``by`` spreads rows evenly and
    deterministically without the local sort a round-robin split needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.groupBy(F.spark_partition_id().alias("split")).agg(F.count(F.lit(1)).alias("held"))
    largest, rows = splits.agg(F.max("held"), F.sum("held")).first()
    if not rows or largest * cores <= 2 * rows:
        return df
    parts = max(cores, df.rdd.getNumPartitions())
    return df.repartition(parts, by) if by else df.repartition(parts)


def shuffle_partitions(spark: SparkSession) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value)) if value else DEFAULT_BUCKETS
    except ValueError:
        return DEFAULT_BUCKETS


def local_session(app_name: str = "ordermill", cores: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
