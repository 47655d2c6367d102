"""Session settings and shared storage locations.

Jobs run in whatever session the caller supplies. :func:`build_session` is a
convenience for scripts and tests with settings sized for large ledgers:
adaptive execution re-plans joins and partition counts from runtime sizes,
splits skewed join partitions, and converts a join to a broadcast only when
the measured side is small.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Spark would note the calling line of every column expression for its error messages,
    # which slows down building large plans. Turn it on to look for a failing expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Remove checkpoint files once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    partition holds about 128 MB of shuffled data; adaptive execution merges
    small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Streaming state, materialised intermediate tables and lineage cuts go
    here, never to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root


def use_shared_checkpoints(spark: SparkSession) -> str:
    """Point the context's checkpoints at ``spark.checkpoint.dir`` when they have no folder yet.

    ``DataFrame.checkpoint`` writes to the context's folder, which Spark
    fills from ``spark.checkpoint.dir`` only at start-up; a session that set
    the option later still checkpoints to the folder it names.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(spark))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """``df.checkpoint(eager)`` into the shared checkpoint folder.

    ``df`` is computed and written now; all later plans, and recovery after a
    lost executor, read the written files. A lazy checkpoint would compute it
    once for every branch of the first job and once more to write it.
    """
    use_shared_checkpoints(df.sparkSession)
    return df.checkpoint(eager=eager)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "ledgerflow", f"{purpose}-{uuid.uuid4().hex}")
