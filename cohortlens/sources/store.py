"""Writing results: snapshots, day-partitioned logs, upserts and CSV exports.

Plain Parquet has no MERGE, so a change is written as a new snapshot folder
and never over the path being read. Appends are made idempotent by an
anti-join against what is already landed.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date
from cohortlens.functions.keys import current_predictions


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file (not a folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def by_day_for_write(df: DataFrame, day_col: str = "sent_date", key_col: str = "log_id") -> DataFrame:
    """Arrange rows for a day-partitioned write: ranges of (day, key) over as many tasks as
    the cluster has cores, so days are written in parallel with few files each and a day
    holding a large share of the rows still spreads over several tasks."""
    n = max(1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartitionByRange(n, day_col, key_col)


def write_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new snapshot folder and return it read back (lineage cut)."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def merge_predictions(store: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert by student_id: each student keeps the newest prediction (latest
    predicted_at, then highest prediction_id); students absent from the batch keep theirs."""
    rows = batch if store is None else store.unionByName(batch)
    return current_predictions(rows)


def upsert_predictions(spark: SparkSession, store_dir: str, batch: DataFrame,
                       number: tuple[str, int] | None = None) -> str:
    """Merge a scoring batch into the prediction store and write it as a new snapshot.

    The store folder holds numbered snapshots plus a ``CURRENT`` pointer file
    naming the newest; the pointer is replaced only after the snapshot is
    fully written, so a failed run leaves the previous snapshot current.

    ``number`` is a stream's name and the number of its batch. It is kept with the snapshot, and a
    batch that is already part of the store changes nothing.
    """
    current, applied = current_snapshot(spark, store_dir), applied_batches(spark, store_dir)
    if number and applied.get(number[0], -1) >= number[1]:
        return current
    store = spark.read.parquet(current) if current else None
    merged = merge_predictions(store, batch.select(*PREDICTION_COLUMNS))
    target = f"{store_dir.rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(target)
    if number:
        applied[number[0]] = number[1]
    if applied:
        _write_text(spark, f"{target}/_applied", json.dumps(applied))
    set_pointer(spark, store_dir, target)
    return target


def applied_batches(spark: SparkSession, store_dir: str) -> dict[str, int]:
    """The last batch of each stream that the current snapshot holds."""
    current = current_snapshot(spark, store_dir)
    if not current or not path_exists(spark, f"{current}/_applied"):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{current}/_applied")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode())
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    out.write(bytearray(text.encode()))
    out.close()


PREDICTION_COLUMNS = ["prediction_id", "student_id", "risk_score", "risk_label", "cluster_id",
                      "key_risk_factors", "predicted_at", "model", "stage"]


def current_snapshot(spark: SparkSession, store_dir: str) -> str | None:
    pointer = f"{store_dir.rstrip('/')}/CURRENT"
    if not path_exists(spark, pointer):
        return None
    return spark.read.text(pointer).first()[0].strip()


def set_pointer(spark: SparkSession, store_dir: str, target: str) -> None:
    """Point ``store_dir``'s CURRENT file at ``target``, replacing it only once written."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(f"{store_dir.rstrip('/')}/CURRENT")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{store_dir.rstrip('/')}/.CURRENT-{uuid.uuid4().hex}")
    fs = final.getFileSystem(conf)
    _write_text(spark, tmp.toString(), target)
    if fs.exists(final):
        fs.delete(final, False)
    fs.rename(tmp, final)


def land_email_log(raw: DataFrame, landed_dir: str) -> DataFrame:
    """Append log entries not yet landed, one row per log_id, partitioned by UTC day.

    Rows sharing a log_id are copies; late rows land in the partition of their
    own sent_date. Re-running on the same input appends nothing.
    """
    spark = raw.sparkSession
    fresh = raw.dropDuplicates(["log_id"]).withColumn("sent_date", utc_date(F.col("sent_at")))
    if path_exists(spark, landed_dir):
        # copies share sent_at, so only the landed days present in the input can hold them
        days = [r[0] for r in fresh.select("sent_date").distinct().collect()]
        landed = spark.read.parquet(landed_dir).where(F.col("sent_date").isin(days)).select("log_id")
        fresh = fresh.join(landed, "log_id", "left_anti")
    by_day_for_write(fresh).write.mode("append").partitionBy("sent_date").parquet(landed_dir)
    return spark.read.parquet(landed_dir)


def append_log(rows: DataFrame, log_dir: str, day_col: str = "sent_date") -> None:
    """Append rows to a day-partitioned log folder."""
    rows.write.mode("append").partitionBy(day_col).parquet(log_dir)


def export_csv(rows: DataFrame, headers: dict[str, str], folder: str, order: list[str]) -> str:
    """Write one CSV file with a header line, its lines in ``order``; fields with a comma, quote or line break
    are quoted with inner quotes doubled, and nulls become empty fields."""
    lines = rows.coalesce(1).sortWithinPartitions(*order)
    (lines.select(*[F.col(c).alias(h) for c, h in headers.items()]).write.mode("errorifexists")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("quoteAll", False).option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").csv(folder))
    return folder


def local_files(folder: str, suffix: str) -> list[str]:
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(suffix))
