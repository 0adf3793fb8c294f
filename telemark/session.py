"""Session-level helpers: shared work folders and lineage cuts.

Jobs that write tables or checkpoints put them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The library only reads that
setting; whoever builds the session decides where it points.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session.

    Raises when neither the SparkContext nor the session configuration
    names one, because a machine-local fallback would break on a cluster.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (HDFS, S3, a shared mount)"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared folder for one run."""
    return f"{shared_dir(spark)}/telemark/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where a small intermediate result (a dictionary, a count table) is
    read by several branches of later plans: the checkpoint makes every
    branch see the same rows and survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible store."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def add_new_rows(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose keys the Parquet table at ``path`` doesn't hold.

    Only the key columns of the table are read.  A run that was stopped while
    it committed can so be repeated: rows that made it are left out.
    """
    spark = df.sparkSession
    if path_exists(spark, path) and has_files(spark, path):
        df = df.join(spark.read.parquet(path).select(*keys), keys, "left_anti")
    writer = df.write.mode("append")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a table folder holds data files, in partitions or directly."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(jpath))


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as a Parquet table at ``path`` unless it is already committed.

    A table is committed once its ``_SUCCESS`` marker exists; rerunning a
    finished step is then a no-op, so nothing is lost or written twice.
    An unfinished earlier attempt leaves only uncommitted temporary files,
    so the write appends and nothing is ever deleted.  Returns whether it
    wrote.
    """
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return False
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True
