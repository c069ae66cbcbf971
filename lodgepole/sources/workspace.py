"""Where jobs write: folders under the cluster's shared checkpoint folder.

The shared folder is the session's ``spark.checkpoint.dir``, which every executor can reach.
Jobs that need scratch space or write intermediate tables take a fresh folder under it, so
concurrent runs never share files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this Spark application."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder all executors share")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder (created by the first write)."""
    return f"{shared_dir(spark)}/lodgepole/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its filesystem (local, HDFS, object stores alike).

    Asks the Hadoop filesystem of the path; where the JVM is not reachable from Python (a
    Spark Connect session) it falls back to probing with a read.
    """
    jvm = getattr(spark.sparkContext, "_jvm", None) if hasattr(spark, "sparkContext") else None
    if jvm is not None:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back.

    The result no longer depends on the steps before it, so a lost executor costs at most a
    re-read, and later steps may scan it several times.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
