"""Session helpers: reading named tables and finding a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode a fresh folder is
    created and registered when it is missing, so jobs and tests can run alone.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="ferrule-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables a job writes."""
    base = shared_dir(spark)
    return "/".join([base.rstrip("/"), "ferrule", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that Spark resolves it to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


FIT_PARTITION_BYTES = 64 << 20


def sized_partitions(df: DataFrame, row_bytes: int = 256) -> DataFrame:
    """Repartition ``df``, whose rows take about ``row_bytes`` each, to parts of 64 MB for iterative fits.

    Iterative learners run many small jobs over the same cached rows; splitting a
    small table into many partitions only adds per-task overhead, while a large
    table still gets one partition per 64 MB.
    """
    parts = max(1, -(-df.count() * row_bytes // FIT_PARTITION_BYTES))
    return df.repartition(parts) if parts > 1 else df.coalesce(1)
