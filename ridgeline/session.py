"""Session helpers: shared folders, training partitions and concurrent fits."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

OUTPUT_DIR_CONF = "spark.ridgeline.output.dir"

#: Training rows in a partition. Fewer make more tasks for each level of each tree.
ROWS_A_PARTITION = 100_000


def shared_dir(spark: SparkSession) -> str | None:
    """The folder the cluster shares for checkpoints, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path
    return spark.sparkContext.getCheckpointDir()


def is_single_machine(spark: SparkSession) -> bool:
    """Whether driver and tasks share one process, and so one file system."""
    return re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master) is not None


def _own_folder(spark: SparkSession, use: str) -> str:
    """A fresh local folder, for sessions that run in one process and name no shared one."""
    if not is_single_machine(spark):
        raise ValueError(
            f"{use} need a folder that all executors share: set spark.checkpoint.dir"
        )
    return tempfile.mkdtemp(prefix="ridgeline-")


def enable_checkpoints(spark: SparkSession) -> str:
    """Point the context's reliable checkpoints at the shared folder and return its path.

    Jobs cut their lineage there, so a lost executor costs the work since the last
    checkpoint. A cluster session without a shared folder fails at once; a session within
    one process takes a folder of its own.
    """
    path = shared_dir(spark) or _own_folder(spark, "checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.ridgeline.output.dir``, else the shared checkpoint
    folder. Without either, a cluster session fails and a session within one process writes
    to its own checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or enable_checkpoints(spark)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under :func:`output_root`, for one job run."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def spread(df: DataFrame, rows_a_partition: int = ROWS_A_PARTITION) -> DataFrame:
    """Deal a training table out by a hash of its rows, ``rows_a_partition`` to a partition.

    Tree learners draw their samples partition by partition, so the partitions are part of a
    fit's result. They follow from the rows alone, never from the size of the cluster.
    """
    row = F.xxhash64(*df.columns)
    return df.repartition(-(-df.count() // rows_a_partition) or 1, row).sortWithinPartitions(row)


def cache_for_training(df: DataFrame) -> DataFrame:
    """Spread and persist a table that several fits will pass over many times."""
    # Counting the rows and dealing them out are two passes, but the table is computed once.
    computed = df.persist(StorageLevel.MEMORY_AND_DISK)
    dealt = spread(computed).persist(StorageLevel.MEMORY_AND_DISK)
    dealt.count()
    computed.unpersist()
    return dealt


def run_concurrently(
    tasks: Iterable[Callable[[], T]], parallelism: int = 4, session: SparkSession | None = None
) -> list[T]:
    """Run independent Spark actions (such as model fits) from several driver threads.

    Each fit is a sequence of small distributed jobs; running several at once keeps the
    executors busy while the driver picks splits for another model. Tasks that call this
    themselves pass the ``session``, since their thread has no active one.
    """
    tasks = list(tasks)
    if parallelism <= 1 or len(tasks) <= 1:
        return [task() for task in tasks]
    session = session or SparkSession.getActiveSession()
    wrap = inheritable_thread_target(session) if session else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(wrap(task)) for task in tasks]
        return [f.result() for f in futures]
