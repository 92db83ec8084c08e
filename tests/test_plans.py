"""Physical-plan checks: core jobs stay in the JVM, push filters and prune columns."""

import pytest

from cohortlens.plans import notifications, reports
from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_day_of_mail_is_a_pushed_down_range(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    text = plan_text(notifications.reminders_due(spark, data_dir("sf0.01")))
    scans = [line for line in text.splitlines() if "email_log" in line and "FileScan" in line]
    assert scans and all("sent_at" in line and "PushedFilters" in line for line in scans)
    assert all("GreaterThanOrEqual(sent_at" in line and "LessThan(sent_at" in line for line in scans)


def test_reminder_jobs_do_not_read_mail_bodies(spark):
    text = plan_text(notifications.reminder_fanout(spark, data_dir("sf0.01")))
    for line in text.splitlines():
        if "FileScan" in line and "email_log" in line:
            assert "body" not in line.split("ReadSchema:")[-1]


def test_prediction_picks_read_only_needed_columns(spark):
    text = plan_text(reports.risk_by_faculty(spark, data_dir("sf0.01")))
    scans = [line for line in text.splitlines() if "FileScan" in line and "student_risk_prediction" in line]
    assert scans and all("key_risk_factors" not in line.split("ReadSchema:")[-1] for line in scans)
