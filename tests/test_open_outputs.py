"""Queries whose output is not fixed: round trips and brute-force checks on built rows."""

import re

from pyspark.sql import functions as F

from cohortlens.operators import cohorts, reports


def test_chart_series_round_trip(spark):
    rows = spark.createDataFrame([("Jan", "A", 3.0), ("Feb", "A", 5.0), ("Jan", "B", 1.0), ("Mar", "B", 0.0)],
                                 "category string, series string, value double")
    nested = reports.nest_series(rows, "demo", "category", "value", "series")
    assert nested.count() == 1
    back = reports.flatten_series(nested).select("series", "category", "value")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.select("series", "category", "value").collect()))


def test_resolve_recipients_lowest_id_wins(spark):
    # made-up people and search terms for the test
    student = spark.createDataFrame([(5, "Zoë Ashby", "S005", "z@x"), (2, "Zoe Ashby", "S002", "y@x"),
                                     (9, "Li Wen", "S009", "w@x")],
                                    "student_id long, student_name string, student_id_number string, email string")
    supervisor = spark.createDataFrame([(3, "Dr. Ashby", "ST3", "a@x")],
                                       "supervisor_id long, name string, staff_id string, email string")
    terms = spark.createDataFrame([(1, "student", "ZOE"), (2, "supervisor", "ashby"), (3, "student", "s009"),
                                   (4, "student", "nobody"), (5, "student", "Li")],
                                  "term_id long, kind string, term string")
    got = {r.term_id: (r.person_id, r.resolved) for r in cohorts.resolve_recipients(terms, student, supervisor).collect()}
    assert got == {1: (2, True), 2: (3, True), 3: (9, True), 4: (None, False), 5: (9, True)}


def test_reminder_context_first_match_and_note(spark):
    import datetime as dt
    # made-up students and milestones for the test
    student = spark.createDataFrame([(1, "Ann Lee", "S1", "a@x"), (2, "Anna Lee", "S2", "b@x")],
                                    "student_id long, student_name string, student_id_number string, email string")
    ms = spark.createDataFrame([(10, 1, 1, dt.date(2026, 4, 1), None, "Overdue"),
                                (11, 1, 4, dt.date(2026, 4, 28), None, "Pending"),
                                (12, 2, 1, dt.date(2026, 6, 1), None, "Pending")],
                               "id long, student_id long, milestone_id long, expected_date date, actual_date date, "
                               "status string")
    req = spark.createDataFrame([(1, "lee", "proposal"), (2, "anna", "Proposal"), (3, "lee", "seminar"),
                                 (4, "zed", "seminar")], "request_id long, student_term string, milestone_term string")
    got = {r.request_id: r for r in cohorts.reminder_context(req, student, ms, "2026-04-28").collect()}
    assert got[1].student_id == 1 and got[1].milestone_row_id == 10 and got[1].note == "overdue by 27 days"
    assert got[2].student_id == 2 and got[2].note is None
    assert got[3].milestone_row_id == 11 and got[3].note == "due today"
    assert got[4].student_id is None
    assert F is not None


def broadcast_pieces(df):
    """Joins that would send the pieces of all texts or terms to every executor."""
    return re.findall(r"BroadcastHashJoin \[[^]]*_piece.*", df._jdf.queryExecution().executedPlan().toString())


def test_pieces_of_names_are_not_broadcast(spark):
    # made-up people and search terms for the test
    student = spark.sql("SELECT 1L AS student_id, 'Ann Lee' AS student_name, 'S1' AS student_id_number, 'a@x' AS email")
    supervisor = spark.sql("SELECT 3L AS supervisor_id, 'Dr. Ashby' AS name, 'ST3' AS staff_id, 'b@x' AS email")
    terms = spark.sql("SELECT * FROM VALUES (1L, 'student', 'lee'), (2L, 'supervisor', 'longer than a piece') AS t(term_id, kind, term)")
    assert not broadcast_pieces(cohorts.resolve_recipients(terms, student, supervisor))


def test_reminders_skip_students_without_the_milestone(spark):
    # made-up students who share a name; only the second has the milestone asked for
    student = spark.sql("SELECT id AS student_id, 'Ann Lee' AS student_name, 'S' || id AS student_id_number, 'a@x' AS email FROM range(1, 4)")
    ms = spark.sql("SELECT id + 10 AS id, id AS student_id, if(id = 1, 1, 4) AS milestone_id, DATE '2026-04-01' AS expected_date, "
                   "CAST(NULL AS DATE) AS actual_date, 'Pending' AS status FROM range(1, 4)")
    req = spark.sql("SELECT 1L AS request_id, 'lee' AS student_term, 'seminar' AS milestone_term")
    found = cohorts.reminder_context(req, student, ms, "2026-04-28")
    assert not broadcast_pieces(found)
    assert [(r.student_id, r.milestone_row_id) for r in found.collect()] == [(2, 12)]
