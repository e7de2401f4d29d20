"""Session settings and the shared working folder.

Jobs that must write before they can answer (streaming checkpoints, sinks
read back, lineage cuts) write under the folder named by the session's
`spark.checkpoint.dir`, which on a cluster is shared storage every executor
reaches.  Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Independent jobs that one call hands to Spark at a time.
JOBS_AT_ONCE = 4

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# measured sizes (broadcasting a side only when it is small), splits skewed
# join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keyed streaming state (deduplication, per-order and per-customer
    # state) can outgrow executor memory; RocksDB keeps it on local disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared working folder, from `spark.checkpoint.dir`.

    The folder is also registered as the SparkContext's checkpoint folder,
    so `checkpoint()` and MLlib's periodic checkpoints write there.  When the
    setting is absent and Spark runs in local mode, a new temporary folder is
    made and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage (HDFS, S3, ...) "
            "reachable by every executor"
        )
    local = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job under the shared working folder."""
    return f"{shared_dir(spark)}/tillroll/{purpose}/{uuid.uuid4().hex}"


def run_together(spark: SparkSession, jobs: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Run jobs that don't need each other side by side; returns their results by name.

    A job's last tasks, planning and commits then leave no cores idle.  After
    an error no further job starts, those running come to their end, and the
    error is raised.
    """
    pool = ThreadPoolExecutor(JOBS_AT_ONCE)
    try:
        running = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
        wait(running.values(), return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    return {name: job.result() for name, job in running.items()}
