"""Drift monitoring jobs: per-feature tests, dataset verdict, scheduled checks, history."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import DEFAULT_AS_OF
from cohortlens.operators import drift, risk
from cohortlens.session import run_folder
from cohortlens.sources import store
from cohortlens.sources.tables import Tables

MONITORED = risk.SCORE_FEATURES + ["risk_score"]
BASELINE_BEFORE = "2024-01-01"


def cohort_features(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                    baseline_before: str = BASELINE_BEFORE) -> DataFrame:
    """The nine monitored columns per student (nulls as 0) and the baseline flag:
    students enrolled before ``baseline_before`` form the baseline cohort."""
    t = Tables(spark, tables_dir)
    scored = risk.weighted_risk_score(t.student, t.student_milestone, t.ppm_record, as_of)
    flags = t.student.select("student_id", (F.col("enrollment_date") < F.lit(baseline_before).cast("date"))
                             .alias("is_baseline"))
    return scored.join(flags, "student_id").select(
        "student_id", "is_baseline", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MONITORED])


def feature_drift(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return drift.feature_drift(spark, cohort_features(spark, tables_dir, as_of), MONITORED)


def dataset_drift(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return drift.dataset_drift(feature_drift(spark, tables_dir, as_of))


def save_baseline(spark: SparkSession, baseline: DataFrame, baseline_dir: str, force: bool = False) -> bool:
    """Save the baseline's monitored columns once (again only when forced); True if written."""
    if store.path_exists(spark, f"{baseline_dir}/CURRENT") and not force:
        return False
    target = f"{baseline_dir}/snapshot-{uuid.uuid4().hex}"
    baseline.select(*[c for c in MONITORED if c in baseline.columns]).write.parquet(target)
    store.set_pointer(spark, baseline_dir, target)
    return True


def reset_baseline(spark: SparkSession, baseline_dir: str) -> None:
    """Forget the saved baseline: the pointer is removed, so the next check saves anew."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{baseline_dir}/CURRENT")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path):
        fs.delete(path, False)


REPORT_SCHEMA = ("drifted_features int, total_features int, drift_share double, dataset_drift boolean, "
                 f"alert boolean, feature_details {drift.DETAIL_TYPE}")


def drift_check(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, state_dir: str | None = None,
                force: bool = False) -> DataFrame:
    """Scheduled check: the first run saves the baseline and reports nothing; later runs
    compare the current cohort with the saved baseline and append a report to the log."""
    state = state_dir or run_folder(spark, "drift_check")
    cohort = cohort_features(spark, tables_dir, as_of)
    baseline_dir = f"{state}/baseline"
    if save_baseline(spark, cohort.where("is_baseline"), baseline_dir, force) or force:
        return spark.createDataFrame([], REPORT_SCHEMA)
    saved = spark.read.parquet(store.current_snapshot(spark, baseline_dir))
    shared = [c for c in MONITORED if c in saved.columns]
    both = (saved.select(F.lit(True).alias("is_baseline"), *shared)
            .unionByName(cohort.where(~F.col("is_baseline")).select(F.lit(False).alias("is_baseline"), *shared)))
    per_feature = drift.feature_drift(spark, both, shared)
    verdict = drift.dataset_drift(per_feature).first()
    details = [r.asDict() for r in per_feature.orderBy("feature").collect()]
    report = spark.createDataFrame([(verdict["drifted_features"], verdict["total_features"], verdict["drift_share"],
                                     verdict["dataset_drift"], verdict["alert"], details)], REPORT_SCHEMA)
    run_id, now = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
    (report.select(F.lit(run_id).alias("run_id"), F.lit(now.isoformat()).cast("timestamp").alias("created_at"),
                   "drifted_features", "total_features", "drift_share", "dataset_drift",
                   F.to_json(F.map_from_entries(F.transform("feature_details", lambda d: F.struct(
                       d["feature"], F.struct(d["drifted"].alias("drifted"), d["score"].alias("drift_score"),
                                              d["p_value"].alias("p_value"), d["test"].alias("stattest"))))))
                   .alias("feature_details"), F.lit(now.date().isoformat()).cast("date").alias("report_date"))
     .write.mode("append").partitionBy("report_date").parquet(f"{state}/drift_reports"))
    return report


DETAIL_MAP = "map<string,struct<drifted:boolean,drift_score:double,p_value:double,stattest:string>>"


def drift_history(spark: SparkSession, reports_dir: str, limit: int = 10) -> DataFrame:
    """The newest ``limit`` drift reports with parsed per-feature details and the alert flag."""
    reports = spark.read.parquet(reports_dir)
    return (reports.orderBy(F.col("created_at").desc(), F.col("run_id").desc()).limit(limit)
            .select("run_id", "created_at", "drifted_features", "total_features", "drift_share", "dataset_drift",
                    (F.col("drift_share") > drift.ALERT_SHARE).alias("alert"),
                    F.from_json("feature_details", DETAIL_MAP).alias("feature_details")))


def drift_check_and_history(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                            state_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the scheduled check twice on one state folder (save, then compare) and read the history."""
    state = state_dir or run_folder(spark, "drift_check")
    drift_check(spark, tables_dir, as_of, state)
    report = drift_check(spark, tables_dir, as_of, state)
    return report, drift_history(spark, f"{state}/drift_reports")
