"""Session settings and the shared working folder for jobs.

Jobs that cut lineage or stage intermediate tables write under the folder
named by ``spark.checkpoint.dir``, which on a cluster is a shared file
system every executor can reach.  Nothing is ever written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the library relies on.  Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
# Streaming state goes to RocksDB, which keeps it on local disk instead of
# the executor heap, with changelog checkpoints so each micro-batch uploads
# only what changed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "encore", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings (callers may add or override any)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When none is set, a folder in the SQL warehouse is used, which every task
    reaches as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh :func:`work_dir` that is removed again when the block ends, also after a failure."""
    path = work_dir(spark, job)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
