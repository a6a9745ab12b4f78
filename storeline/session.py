"""Session-level helpers: shared work folders and a local session for tests."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this folder must live on shared storage, because jobs write
    intermediate tables and streaming checkpoints there.  Only a local-mode
    session without the setting gets a fresh temporary folder, registered as
    the context's checkpoint dir so every later call agrees on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs")
    root = tempfile.mkdtemp(prefix="storeline-")
    # spark.checkpoint.dir cannot change at run time; registering the folder
    # as the context's checkpoint dir makes later calls find it.
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Let each query that starts in the block delete its shuffle files when it ends.

    Otherwise they stay until Spark's driver happens to collect its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    ours = spark.conf.get(name, None) is None
    if ours:
        spark.conf.set(name, "true")
    try:
        yield
    finally:
        if ours:
            spark.conf.unset(name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps read the written rows instead of computing
    them again, also after executors were lost.
    """
    path = work_dir(df.sparkSession, name)
    with _shuffle_files_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Give a function like :func:`stored` whose tables are deleted at the end of the ``with`` block.

    For large tables that nothing reads once the block's own result is stored.
    """
    paths = []

    def store(df: DataFrame, name: str) -> DataFrame:
        paths.append(work_dir(spark, name))
        with _shuffle_files_freed(spark):
            df.write.option("compression", "zstd").parquet(paths[-1])
        return spark.read.schema(df.schema).parquet(paths[-1])

    try:
        yield store
    finally:
        for path in paths:
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def local_session(app_name: str = "storeline", cores: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI).

    Its catalog keeps table folders in a temporary directory, not the working
    directory.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="storeline-catalog-"))
        .getOrCreate()
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object storage)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
