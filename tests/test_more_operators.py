"""Examiner means, threshold decisions, run history and the training CSV round trip."""

import tempfile

from pyspark.sql import functions as F

from cohortlens.ml import evaluation
from cohortlens.operators import derive, reports
from cohortlens.sources.schemas import DROPOUT_TRAINING
from cohortlens.sources.tables import Tables
from cohortlens.sources.training_csv import CSV_HEADERS, read_training_csv
from conftest import data_dir
from helpers import normalise


def test_examiner_scores(spark):
    cols = ", ".join(f"{c} int" for c in derive.EXAMINER_SCORE_COLUMNS)
    rows = [(1, 10, *([5] * 10)), (2, 10, *([3] * 9 + [4])), (3, 20, *([1] * 10))]
    df = spark.createDataFrame(rows, f"report_id long, student_id long, {cols}")
    got = {r.student_id: (round(r.examiner_score_avg, 4), r.reports) for r in derive.examiner_scores(df).collect()}
    assert got == {10: (round((5.0 + 3.1) / 2, 4), 2), 20: (1.0, 1)}


def test_threshold_decision_modes(spark):
    df = spark.createDataFrame([([0.425, 0.575],), ([0.42, 0.58],), ([0.0, 0.0, 0.0],), ([0.2, 0.3, 0.5],)],
                               "p array<double>")
    binary = [r.d for r in df.limit(2).select(evaluation.threshold_decision(F.col("p")).alias("d")).collect()]
    assert binary == [0, 1]
    multi = [r.d for r in df.select(evaluation.threshold_decision(
        F.col("p"), threshold=None, multipliers=[1.0, 2.0, 0.5]).alias("d")).collect()]
    assert multi[2] == 0 and multi[3] == 1
    scaled = [r.d for r in df.select(evaluation.threshold_decision(
        F.col("p"), threshold=None, multipliers=[2.0, 1.0, 0.5]).alias("d")).collect()]
    assert scaled[3] == 0


def test_run_history_fills_counts(spark):
    import datetime as dt
    rows = [("kmeans", dt.date(2026, 1, 1), 5, None, 2, 3, None, None, None, 40.0, 1.0, 39.0, 41.0),
            ("staged", dt.date(2026, 2, 1), 4, 1, 1, 2, 1, 2, 1, None, None, None, None)]
    df = spark.createDataFrame(rows, "model string, run_date date, predictions long, high long, medium long, "
                                     "low long, stage1 long, stage2 long, stage3 long, score_mean double, "
                                     "score_std double, score_min double, score_max double")
    got = reports.run_history(df).collect()
    assert [r.model for r in got] == ["staged", "kmeans"]
    assert got[1].high == 0 and got[1].stage1 == 0 and got[0].score_mean is None


def test_training_csv_round_trip(spark):
    raw = Tables(spark, data_dir("odd")).dropout_training
    headers = {**CSV_HEADERS, "daytime_evening_attendance": CSV_HEADERS["daytime_evening_attendance"] + "\t"}
    folder = tempfile.mkdtemp(prefix="csv-") + "/export"
    (raw.select("record_id", *[F.col(c).alias(h) for c, h in headers.items()])
     .write.option("sep", ";").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = read_training_csv(spark, folder)
    cols = [f.name for f in DROPOUT_TRAINING.fields]
    assert back.columns == cols
    assert normalise([r.asDict() for r in back.collect()], cols) == normalise([r.asDict() for r in raw.collect()], cols)


def test_roster_ingest_merges_normalises_and_links(spark):
    from cohortlens.plans import ingest
    # made-up registry extracts for the test
    first = spark.createDataFrame([
        (" S1 ", "Ann  Lee", "MAIN", "2", "2024-09-01", "phd-ci", "Part Time"),
        ("S2", "Bo", None, "", "2025-02-01", "unknown", None),
        ("S3", "Cy Dee", "MAIN", "1", "2025-02-01", "M-CI", "Full-time"),
        ("", "Nobody", None, None, None, None, None)],
        "Student_ID string, Name string, Campus string, CAMPUS_ID string, Admission_Date string, "
        "Prog_short_Des string, Study_Method string")
    second = spark.createDataFrame([
        ("S1", "Ann Lee", "2025-06-01", "2025-05-20", None, None, None, "2026-12-01", None),
        ("S2", "Bo", "2025-11-01", "2026-06-01", None, None, None, None, None),
        ("S4", "Dee", None, None, None, None, None, None, None)],
        "Student_ID string, Name string, RPD_MAXDate string, RPD_ActualDate string, "
        "PublicationRequirement_MAXDate string, PublicationRequirement_paper1_ActualDay string, "
        "ThesisSem_StartDate string, ThesisSem_MAXDate string, ThesisSem_ActualDate string")
    program = spark.createDataFrame([(1, "PHD-CI", "Doctor", 3, "F3"), (2, "M-CI", "Master", 3, "F3")],
                                    "program_id long, program_short_desc string, program_description string, "
                                    "faculty_id long, faculty_description string")
    supervisor = spark.createDataFrame([(7, "Supervisor", 3, True), (5, "Supervisor", 3, False)],
                                       "supervisor_id long, role string, faculty_id long, is_active boolean")
    out = tempfile.mkdtemp(prefix="roster-") + "/run"
    ms = ingest.roster_ingest(spark, first, second, program, supervisor, "2026-04-28", out)
    students = {r.student_id_number: r for r in spark.read.parquet(f"{out}/student").collect()}
    assert set(students) == {"S1", "S2"}
    assert students["S1"].degree_type == "PhD" and students["S1"].study_method == "Part-time"
    assert students["S1"].email == "ann.lee@student.univ.example" and students["S2"].email == "s2@student.univ.example"
    assert students["S2"].campus_id == 1 and students["S2"].program_id == 1
    rejects = {(r.Student_ID, r.reason) for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {("S3", "missing_from_second"), ("S4", "missing_from_first")}
    rows = {(r.student_id_number, r.milestone_id): r for r in ms.collect()}
    assert rows[("S1", 1)].status == "Completed" and rows[("S2", 1)].actual_date is None
    assert rows[("S2", 1)].status == "Pending" and rows[("S1", 4)].status == "Pending"
    links = {(r.student_id_number, r.supervisor_id) for r in spark.read.parquet(f"{out}/student_supervisor").collect()}
    assert links == {("S1", 7), ("S2", 7)}


def test_filter_students_criteria(spark):
    import pytest

    from cohortlens.operators import cohorts
    t = Tables(spark, data_dir("sf0.01"))
    args = (t.student, t.student_risk_prediction, t.student_milestone, t.ppm_record, t.student_supervisor,
            t.supervisor, t.student_publication)
    with pytest.raises(ValueError):
        cohorts.filter_students(*args, {"ppm_unsatisfactory": False, "unknown_key": 1}, "2026-04-28")
    masters = cohorts.filter_students(*args, {"degree_type": "Masters"}, "2026-04-28").collect()
    assert 0 < len(masters) <= 100 and all(r.degree_type == "Master" for r in masters)
    names = [r.student_name for r in masters]
    assert names == sorted(names)
    flagged = cohorts.filter_students(*args, {"degree_type": "PhD", "rpd_overdue": True, "pub_deficit": False},
                                      "2026-04-28").collect()
    open_rpd = {r.student_id for r in t.student_milestone.where(
        "milestone_id = 1 AND actual_date IS NULL AND expected_date < DATE '2026-04-28'").collect()}
    assert flagged and all(r.student_id in open_rpd for r in flagged)
    assert all(r.risk_label in ("High", "Medium", "Low", "N/A") for r in flagged)
