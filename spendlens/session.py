"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources import fs

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC so TIMESTAMP values render as instants.

    The operators themselves do not depend on the session zone; this only makes
    ``ts`` columns and ``show()`` output read the same on every cluster.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    A local session without that setting gets a new private folder; on a cluster the
    missing setting is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="spendlens-checkpoints-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete an execution's shuffle files when it ends, unless the session decides otherwise.

    Jobs that store several intermediate results would else hold the files of all of them.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is None:
        spark.conf.set(SHUFFLE_CLEANUP, "true")


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder, so that a lost executor costs no recomputation."""
    shared_folder(df.sparkSession)
    free_shuffles(df.sparkSession)
    # Spark reads the cleanup setting when a DataFrame is made.
    return df.select("*").checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder in the shared one and read back; the folder goes when the session's process ends.

    Unlike :func:`cut` it forgets how rows were partitioned, so a join that follows shuffles
    them by itself and can split a skewed key at run time.
    """
    spark = df.sparkSession
    path = "%s/stored-%s" % (shared_folder(spark), uuid.uuid4().hex)
    free_shuffles(spark)
    df.write.parquet(path)
    fs.remove_own_at_exit(spark, path)
    return spark.read.parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared one, deleted with all it holds when the block ends."""
    path = "%s/scratch-%s" % (shared_folder(spark), uuid.uuid4().hex)
    try:
        yield path
    finally:
        fs.remove_own(spark, path)
