"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cohortlens", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI.

    ``driver_memory`` applies only when this call starts the JVM; in local mode
    the driver also runs the tasks, so it needs more than Spark's 1 GB default.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots, logs, models and checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage all
    executors share. Only a local-mode session without that setting gets a
    fresh folder of its own, which then is its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        root = root.rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cohortlens-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Checkpoint ``df`` into the shared work folder (reliable, survives executor loss)
    so that later uses read one fixed copy instead of recomputing it."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_shuffles(spark: SparkSession) -> None:
    """Has the session delete shuffle files as soon as the query that wrote them has ended.

    For jobs of many steps, each stored when it is done: otherwise the files of all steps stay
    on the executors' disks until the driver happens to collect its garbage.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def number_rows(df, column: str = "_row"):
    """``df`` with a unique number for each row, written to the shared work folder and read from there.

    Numbers given anew each time a table is read only agree while Spark splits its files
    alike, which depends on settings and on the cores at hand. Here they are stored beside
    the rows, so every later use finds the same row under a number.
    """
    numbered = df.withColumn(column, F.monotonically_increasing_id())
    folder = run_folder(df.sparkSession, "numbered-rows")
    numbered.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(numbered.schema).parquet(folder)
