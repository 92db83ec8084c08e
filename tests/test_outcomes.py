"""Outcome curves, warning backtests and supervisor assignment on hand-worked and whole tables."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import outcomes
from cohortlens.plans import outcomes as jobs
from cohortlens.plans.views import clustering_features
from cohortlens.sources.tables import Tables
from conftest import data_dir


def test_curve_of_a_hand_worked_cohort(spark):
    # Made-up students enrolled on one day: one leaves after 1 month, one graduates after 2, one is still there after 2.
    student = spark.createDataFrame([(i, "PhD", "2026-01-10") for i in (1, 2, 3, 4)], "student_id long, degree_type string, d string").select(
        "student_id", "degree_type", F.col("d").cast("date").alias("enrollment_date"))
    ends = spark.createDataFrame(
        [(1, 1, "Dropped Out", "2026-02-10"), (2, 2, "Graduated On-time", "2026-03-15"), (3, 4, "Dropped Out", None)],
        "outcome_id long, student_id long, final_status string, d string").withColumn("actual_end_date", F.col("d").cast("date"))
    rows = [tuple(r)[1:] for r in outcomes.study_outcome_curves(student, ends, "2026-03-20").orderBy("month").collect()]
    third = 1 / 3
    assert rows == [(0, 3, 0, 0, 1.0, 0.0, 0.0), (1, 3, 0, 1, pytest.approx(2 * third), 0.0, pytest.approx(third)),
                    (2, 2, 1, 0, pytest.approx(third), pytest.approx(third), pytest.approx(third))]


def test_shares_sum_to_one(spark):
    rows = jobs.study_outcome_curves(spark, data_dir("sf0.01")).collect()
    assert len(rows) > 50
    assert all(r.studying_share + r.graduated_share + r.dropped_share == pytest.approx(1) for r in rows)


def check_assignment(rows, waiting, supervisors, load):
    """The laws of a placement; ``supervisors`` maps ids to (faculty, cap)."""
    assert sorted((r.student_id, r.faculty_id) for r in rows) == sorted(waiting)
    load = Counter(load)
    got = Counter(r.supervisor_id for r in rows if r.supervisor_id is not None)
    faculties = defaultdict(list)
    for i, (faculty, cap) in supervisors.items():
        assert not got[i] or cap is None or load[i] + got[i] <= cap
        faculties[faculty].append((load[i] + got[i], cap, got[i]))
    for r in rows:
        assert r.supervisor_id is None or supervisors[r.supervisor_id][0] == r.faculty_id
        if r.supervisor_id is None:
            assert all(cap is not None and n >= cap for n, cap, _ in faculties[r.faculty_id])
    for staff in faculties.values():
        free = [n for n, cap, _ in staff if cap is None or n < cap]
        assert all(n <= min(free) + 1 for n, _, received in staff if received and free)


@pytest.mark.parametrize("seed", range(4))
def test_placements_are_even_and_within_caps(spark, seed):
    draw = random.Random(seed)
    staff = {i: (draw.randint(1, 3), draw.choice([None, 0, 2, 3, 5, 9] if seed else [1, 2, 4])) for i in range(1, 16)}
    load = {i: draw.randint(0, 7) for i in staff}
    links = [(10_000 + 10 * i + k, i) for i in staff for k in range(load[i])]
    waiting = [(i, draw.randint(1, 4)) for i in range(draw.choice([5, 40, 90]))]
    frames = (
        spark.createDataFrame(waiting, "student_id long, program_id long"),
        spark.createDataFrame([(i, i) for i in range(1, 5)], "program_id long, faculty_id long"),
        spark.createDataFrame([(i, f, True, "Both", cap) for i, (f, cap) in staff.items()],
                              "supervisor_id long, faculty_id long, is_active boolean, role string, max_students int"),
        spark.createDataFrame(links + links[:3], "student_id long, supervisor_id long"),
        spark.createDataFrame([(10_000, "Ongoing")], "student_id long, final_status string"))
    rows = outcomes.supervisor_assignment(*frames).collect()
    check_assignment(rows, waiting, staff, load)
    mixed = outcomes.supervisor_assignment(*[f.orderBy(F.rand(seed)).repartition(3) for f in frames]).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, rows))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_placements_of_whole_tables(spark, scale):
    t = Tables(spark, data_dir(scale))
    faculty = {r.program_id: r.faculty_id for r in t.program.collect()}
    taken = {r.student_id for r in t.student_supervisor.collect()}
    taken |= {r.student_id for r in t.graduation_outcome.collect() if r.final_status != "Ongoing"}
    waiting = [(r.student_id, faculty[r.program_id]) for r in t.student.collect() if r.program_id in faculty and r.student_id not in taken]
    staff = {r.supervisor_id: (r.faculty_id, r.max_students) for r in t.supervisor.collect()
             if r.is_active and r.role in ("Supervisor", "Both")}
    load = Counter(s for _, s in {(r.student_id, r.supervisor_id) for r in t.student_supervisor.collect()})
    check_assignment(jobs.supervisor_assignment(spark, data_dir(scale)).collect(), waiting, staff, load)


def test_clustering_export_has_examiner_means(spark):
    rows = clustering_features(spark, data_dir("sf0.01"))
    reported = Tables(spark, data_dir("sf0.01")).examiner_report.select("student_id").distinct()
    have = rows.where("examiner_score_avg between 1 and 5")
    assert have.count() == rows.join(reported, "student_id", "left_semi").count() > 0
