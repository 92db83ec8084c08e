"""Jobs producing staff-facing lists and joined views of the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import DEFAULT_AS_OF
from cohortlens.operators import cohorts, views
from cohortlens.sources.tables import Tables


def student_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.student_roster(t.student, t.program, t.student_risk_prediction, t.student_supervisor,
                                t.supervisor)


def analytics_wide(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.analytics_wide(t.student, t.program, t.student_risk_prediction, t.student_milestone,
                                t.ppm_record, t.student_supervisor, t.supervisor, as_of)


def milestone_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.milestone_matrix(t.student_milestone, t.student)


def upcoming_deadlines(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       days: int = 30) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.upcoming_deadlines(t.student_milestone, t.student, t.student_supervisor, t.supervisor,
                                    as_of, days)


def overdue_milestones(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.overdue_milestones(t.student_milestone, t.student, t.student_supervisor, t.supervisor, as_of)


def ppm_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.ppm_history(t.ppm_record, t.student)


def prediction_list(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.prediction_list(t.student_risk_prediction, t.student, t.program, as_of)


def milestone_progress(spark: SparkSession, tables_dir: str, term: str = "ri",
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.milestone_progress(t.student, t.student_milestone, term, as_of)


def student_profile(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.student_profile(t.student, t.program, t.student_supervisor, t.supervisor,
                                 t.student_milestone, t.ppm_record, t.student_risk_prediction, as_of)


def stage_features(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.stage_features(t.student, t.student_milestone, t.ppm_record, t.student_publication,
                                t.graduation_outcome, as_of)


def clustering_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.clustering_features(t.student, t.student_milestone, t.ppm_record, t.graduation_outcome, t.examiner_report)


# ------------------------------------------------------------------ cohorts

def scope_to_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.scope_to_user(t.supervisor, t.student_supervisor, t.student)


def audience_segments(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.audience_segments(t.student, t.student_milestone, t.student_risk_prediction,
                                     t.ppm_record, as_of)


def search_students(spark: SparkSession, tables_dir: str, term: str = "an") -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.search_students(t.student, t.graduation_outcome, t.student_supervisor, t.supervisor, term)


def students_by_supervisor(spark: SparkSession, tables_dir: str, term: str = "ka") -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.students_by_supervisor(t.supervisor, t.student_supervisor, t.student,
                                          t.graduation_outcome, term)


def list_students(spark: SparkSession, tables_dir: str, degree_type: str | None = "PhD",
                  final_status: str | None = "Ongoing") -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.list_students(t.student, t.program, t.graduation_outcome, degree_type, final_status)


DEFAULT_FILTER = {"degree_type": "PhD", "is_part_time": True, "ppm_unsatisfactory": True}


def filter_students(spark: SparkSession, tables_dir: str, criteria: dict | None = None,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Students matching all given criteria (by default: part-time PhD students with an
    unsatisfactory review), distinct, by name, first hundred."""
    t = Tables(spark, tables_dir)
    return cohorts.filter_students(t.student, t.student_risk_prediction, t.student_milestone, t.ppm_record,
                                   t.student_supervisor, t.supervisor, t.student_publication,
                                   criteria or DEFAULT_FILTER, as_of)


def cross_filter(spark: SparkSession, tables_dir: str, faculty: str | None = "Faculty of Computing and Informatics",
                 degree_type: str | None = "PhD", study_method: str | None = "Part-time",
                 risk_label: str | None = None, enrollment_year: int | None = 2023,
                 supervisor_id: int | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wide = analytics_wide(spark, tables_dir, as_of)
    return cohorts.cross_filter(wide, faculty, degree_type, study_method, risk_label, enrollment_year,
                                supervisor_id)


def directory_search(spark: SparkSession, tables_dir: str, q: str = "lu") -> DataFrame:
    t = Tables(spark, tables_dir)
    roster = views.student_roster(t.student, t.program, t.student_risk_prediction, t.student_supervisor,
                                  t.supervisor)
    return cohorts.directory_search(roster, t.supervisor, t.program, q)


def lookup_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programmes with their faculty for entry forms, ordered by name."""
    t = Tables(spark, tables_dir)
    return t.program.select("program_id", "program_short_desc", "program_description", "faculty_id",
                            "faculty_description").orderBy("program_description", "program_id")


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# the jobs above return, used by the tests to check them.

_CURRENT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id
                ORDER BY predicted_at DESC, prediction_id DESC) AS rn FROM student_risk_prediction) WHERE rn = 1)"""
_FIRST_OUTCOME = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY outcome_id) AS rn
                     FROM graduation_outcome) WHERE rn = 1)"""
_MAIN_LINKS = """(SELECT l.student_id, s.supervisor_id AS main_supervisor_id, s.name AS main_supervisor_name
                  FROM student_supervisor l LEFT JOIN supervisor s ON l.supervisor_id = s.supervisor_id
                  WHERE l.role = 'Main')"""

STUDENT_ROSTER_SQL = f"""
SELECT st.student_id, st.student_name, st.student_id_number, p.program_short_desc, p.faculty_description,
       st.degree_type, st.study_method, c.risk_label, c.risk_score, m.main_supervisor_id, m.main_supervisor_name
FROM student st JOIN program p USING (program_id) LEFT JOIN {_CURRENT} c USING (student_id)
     LEFT JOIN {_MAIN_LINKS} m USING (student_id)
"""

MILESTONE_MATRIX_SQL = """
SELECT m.id, m.student_id, s.student_name, m.milestone_id, m.expected_date, m.actual_date, m.status
FROM student_milestone m JOIN student s USING (student_id)
"""

UPCOMING_DEADLINES_SQL = f"""
SELECT m.id, m.student_id, s.student_name, m.milestone_id, m.expected_date,
       CAST(date_diff('day', DATE '2026-04-28', m.expected_date) AS INTEGER) AS days_left, ml.main_supervisor_name
FROM student_milestone m JOIN student s USING (student_id) LEFT JOIN {_MAIN_LINKS} ml USING (student_id)
WHERE m.status = 'Pending' AND m.expected_date BETWEEN DATE '2026-04-28' AND DATE '2026-04-28' + 30
"""

OVERDUE_MILESTONES_SQL = f"""
SELECT m.id, m.student_id, s.student_name, m.milestone_id, m.expected_date,
       CAST(date_diff('day', m.expected_date, DATE '2026-04-28') AS INTEGER) AS days_overdue, ml.main_supervisor_name
FROM student_milestone m JOIN student s USING (student_id) LEFT JOIN {_MAIN_LINKS} ml USING (student_id)
WHERE m.status = 'Overdue' OR (m.status = 'Pending' AND m.expected_date < DATE '2026-04-28')
"""

PPM_HISTORY_SQL = """
WITH st AS (SELECT student_id, count(*) FILTER (WHERE result = 'US') AS us_count FROM ppm_record GROUP BY student_id)
SELECT r.ppm_id, r.student_id, s.student_name, r.ppm_year, r.ppm_cycle,
       CASE r.ppm_cycle WHEN 1 THEN 'First Half' WHEN 2 THEN 'Second Half' ELSE CAST(r.ppm_cycle AS VARCHAR) END
         AS cycle_name,
       COALESCE(r.result, 'Pending') AS result_text, st.us_count,
       CASE WHEN st.us_count >= 3 THEN 'TERMINATED' WHEN st.us_count = 2 THEN 'AT RISK' ELSE 'OK' END AS standing
FROM ppm_record r JOIN student s USING (student_id) JOIN st USING (student_id)
"""

LIST_STUDENTS_SQL = f"""
SELECT s.student_id, s.student_name, s.student_id_number, s.degree_type, s.study_method, s.enrollment_date,
       p.program_short_desc, o.final_status
FROM student s JOIN program p USING (program_id) LEFT JOIN {_FIRST_OUTCOME} o USING (student_id)
WHERE s.degree_type = 'PhD' AND o.final_status = 'Ongoing'
"""

SCOPE_TO_USER_SQL = """
SELECT DISTINCT supervisor_id, student_id FROM (
  SELECT a.supervisor_id, s.student_id FROM supervisor a, student s WHERE a.role IN ('Admin', 'Both')
  UNION ALL
  SELECT l.supervisor_id, l.student_id FROM student_supervisor l JOIN supervisor a USING (supervisor_id)
  WHERE l.role IN ('Main', 'Co') AND a.role NOT IN ('Admin', 'Both')
    AND l.student_id IN (SELECT student_id FROM student))
"""

AUDIENCE_SEGMENTS_SQL = f"""
SELECT DISTINCT segment, student_id FROM (
  SELECT 'rpd_due_7d' AS segment, student_id FROM student_milestone WHERE actual_date IS NULL AND milestone_id = 1
    AND expected_date BETWEEN DATE '2026-04-28' AND DATE '2026-04-28' + 7
  UNION ALL SELECT 'rpd_due_30d', student_id FROM student_milestone WHERE actual_date IS NULL AND milestone_id = 1
    AND expected_date BETWEEN DATE '2026-04-28' AND DATE '2026-04-28' + 30
  UNION ALL SELECT 'rpd_overdue', student_id FROM student_milestone WHERE actual_date IS NULL AND milestone_id = 1
    AND expected_date < DATE '2026-04-28'
  UNION ALL SELECT 'pub_due_30d', student_id FROM student_milestone WHERE actual_date IS NULL AND milestone_id = 3
    AND expected_date BETWEEN DATE '2026-04-28' AND DATE '2026-04-28' + 30
  UNION ALL SELECT 'high_risk', student_id FROM {_CURRENT} c WHERE risk_label = 'High'
  UNION ALL SELECT 'medium_risk', student_id FROM {_CURRENT} c WHERE risk_label = 'Medium'
  UNION ALL SELECT 'ppm_unsatisfactory', student_id FROM ppm_record WHERE result = 'US'
  UNION ALL SELECT 'all_active', student_id FROM student WHERE email IS NOT NULL AND email <> '')
WHERE student_id IN (SELECT student_id FROM student)
"""

PREDICTION_LIST_SQL = f"""
SELECT c.student_id, s.student_name, p.program_short_desc, p.faculty_description, c.risk_score, c.risk_label,
  c.key_risk_factors, c.model, c.stage, c.predicted_at,
  (CASE WHEN s.enrollment_date <= DATE '2026-04-28'
        THEN (2026 * 12 + 4) - (year(s.enrollment_date) * 12 + month(s.enrollment_date))
             - CASE WHEN 28 < day(s.enrollment_date) THEN 1 ELSE 0 END
        ELSE -((year(s.enrollment_date) * 12 + month(s.enrollment_date)) - (2026 * 12 + 4)
               - CASE WHEN day(s.enrollment_date) < 28 THEN 1 ELSE 0 END) END) <= 3 AS is_new_student
FROM {_CURRENT} c JOIN student s USING (student_id) JOIN program p USING (program_id)
"""

STUDENTS_BY_SUPERVISOR_SQL = f"""
SELECT l.id AS link_id, l.supervisor_id, sv.name AS supervisor_name, l.student_id, s.student_name, l.role,
       s.enrollment_date, o.final_status
FROM student_supervisor l JOIN supervisor sv USING (supervisor_id) JOIN student s USING (student_id)
     LEFT JOIN {_FIRST_OUTCOME} o USING (student_id)
WHERE strip_accents(lower(sv.name)) LIKE '%ka%'
"""

MILESTONE_PROGRESS_SQL = """
SELECT m.id, m.student_id, s.student_name, m.milestone_id, m.expected_date, m.actual_date, m.status,
  CASE WHEN m.status = 'Pending' AND m.expected_date IS NOT NULL THEN
    CASE WHEN m.expected_date > DATE '2026-04-28'
           THEN CAST(date_diff('day', DATE '2026-04-28', m.expected_date) AS VARCHAR) || ' days remaining'
         WHEN m.expected_date = DATE '2026-04-28' THEN 'DUE TODAY'
         ELSE CAST(date_diff('day', m.expected_date, DATE '2026-04-28') AS VARCHAR) || ' days overdue' END END AS note
FROM student_milestone m JOIN student s USING (student_id)
WHERE strip_accents(lower(s.student_name)) LIKE '%ri%' OR strip_accents(lower(s.student_id_number)) LIKE '%ri%'
"""

ANALYTICS_WIDE_SQL = f"""
WITH d AS (SELECT student_id, arg_min(expected_date, id) AS e, arg_min(actual_date, id) AS a
           FROM student_milestone WHERE milestone_id = 1 GROUP BY student_id),
pp AS (SELECT student_id, count(*) FILTER (WHERE result = 'US') AS us, count(*) AS total FROM ppm_record
       GROUP BY student_id)
SELECT st.student_id, st.student_name, st.student_id_number, st.degree_type, st.study_method, st.gender,
  CAST(year(st.enrollment_date) AS INTEGER) AS enrollment_year, st.is_cross_discipline, st.in_research_group,
  st.weekly_work_hours, st.has_external_work, st.family_support,
  CASE WHEN st.entry_gpa <> 0 THEN st.entry_gpa END AS entry_gpa, p.program_short_desc AS program,
  p.faculty_description AS faculty, st.country_id, st.funding_id, m.main_supervisor_id AS supervisor_id,
  m.main_supervisor_name AS supervisor_name, c.risk_score, c.risk_label, c.key_risk_factors,
  CAST(CASE WHEN d.student_id IS NULL THEN 0 WHEN d.a IS NOT NULL THEN date_diff('day', d.e, d.a)
            WHEN d.e IS NOT NULL THEN date_diff('day', d.e, DATE '2026-04-28') ELSE 0 END AS INTEGER) AS rpd_delay_days,
  COALESCE(pp.us, 0) AS ppm_us_count, COALESCE(pp.total, 0) AS ppm_total,
  CASE WHEN pp.us >= 3 THEN 'TERMINATED' WHEN pp.us = 2 THEN 'AT RISK' WHEN pp.us IS NOT NULL THEN 'OK' END
    AS ppm_status
FROM student st JOIN program p USING (program_id) LEFT JOIN {_CURRENT} c USING (student_id)
     LEFT JOIN d USING (student_id) LEFT JOIN pp USING (student_id) LEFT JOIN {_MAIN_LINKS} m USING (student_id)
"""

SEARCH_STUDENTS_SQL = f"""
WITH sup AS (SELECT l.student_id, string_agg(sv.name || ' (' || l.role || ')', ', '
                                             ORDER BY sv.name || ' (' || l.role || ')') AS supervisors
             FROM student_supervisor l JOIN supervisor sv USING (supervisor_id) GROUP BY l.student_id)
SELECT s.student_id, s.student_name, s.student_id_number, s.degree_type, o.final_status,
       COALESCE(sup.supervisors, 'Not assigned') AS supervisors
FROM student s LEFT JOIN {_FIRST_OUTCOME} o USING (student_id) LEFT JOIN sup USING (student_id)
WHERE strip_accents(lower(s.student_name)) LIKE '%an%' OR strip_accents(lower(s.student_id_number)) LIKE '%an%'
"""

CROSS_FILTER_SQL = f"""
SELECT student_id, supervisor_id, faculty, degree_type, study_method, risk_label, enrollment_year
FROM ({ANALYTICS_WIDE_SQL})
WHERE faculty = 'Faculty of Computing and Informatics' AND degree_type = 'PhD' AND study_method = 'Part-time'
  AND enrollment_year = 2023
"""

DIRECTORY_SEARCH_SQL = f"""
SELECT DISTINCT kind, id FROM (
  SELECT 'student' AS kind, student_id AS id FROM ({STUDENT_ROSTER_SQL})
  WHERE contains(lower(student_name), 'lu') OR contains(lower(student_id_number), 'lu')
     OR contains(lower(main_supervisor_name), 'lu')
  UNION ALL
  SELECT 'supervisor', supervisor_id FROM supervisor sv
  WHERE contains(lower(sv.name), 'lu') OR contains(lower(sv.staff_id), 'lu')
     OR sv.faculty_id IN (SELECT faculty_id FROM program WHERE contains(lower(faculty_description), 'lu')))
"""
