"""Session helpers: a recommended session builder and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every stagegate job is written for: UTC rendering, adaptive query
# execution (runtime join-strategy choice, partition coalescing, skew splits).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stagegate",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it
    is the only place jobs write intermediate tables.  Only in local mode may it
    be unset; a private folder is then created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="stagegate-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/stagegate/{purpose}-{uuid.uuid4().hex}"


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside the block when it ends.

    For steps that store their results elsewhere, such as a stream's batches.
    A step that fails starts anew and does not need its tables either.
    """
    written: list[str] = []
    token = _temporary.set(written)
    try:
        yield
    finally:
        _temporary.reset(token)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for folder in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared root and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the plan only
    once (a checkpoint of an unpersisted plan runs it twice), and the table
    survives the loss of any executor.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    if (written := _temporary.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
