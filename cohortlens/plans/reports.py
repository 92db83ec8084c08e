"""Jobs producing cohort reports, counters and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import DEFAULT_AS_OF
from cohortlens.functions.keys import current_predictions, first_outcomes
from cohortlens.ml import evaluation
from cohortlens.operators import derive, reports
from cohortlens.sources.tables import Tables


def dashboard_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.dashboard_summary(t.student, t.graduation_outcome, t.student_milestone, t.ppm_record, as_of)


def analytics_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.analytics_summary(t.student, t.graduation_outcome, t.student_milestone, t.ppm_record, as_of)


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.facet_values(t.student, t.program)


def reminder_response(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.reminder_response(t.email_log, t.student_milestone, as_of)


def examiner_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's mean over examiner reports of the mean of the ten scores."""
    return derive.examiner_scores(Tables(spark, tables_dir).examiner_report)


def supervisor_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.supervisor_load(t.supervisor, t.student_supervisor)


def faculty_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.faculty_outcomes(t.student, t.program, t.graduation_outcome)


def discipline_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.discipline_outcomes(t.student, t.graduation_outcome)


def funding_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.funding_outcomes(t.student, t.graduation_outcome)


def milestone_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.milestone_completion(Tables(spark, tables_dir).student_milestone)


def milestone_timeliness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.milestone_timeliness(Tables(spark, tables_dir).student_milestone, as_of)


def rpd_status_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.rpd_status_counts(Tables(spark, tables_dir).student_milestone, as_of)


def milestone_effective_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.milestone_effective_counts(t.student_milestone, t.student, t.program, as_of)


def publication_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.publication_counts(Tables(spark, tables_dir).student_publication)


def ppm_result_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ppm_result_counts(Tables(spark, tables_dir).ppm_record)


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_distribution(Tables(spark, tables_dir).student_risk_prediction)


def stage_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stage_distribution(Tables(spark, tables_dir).student_risk_prediction)


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.outcome_counts(Tables(spark, tables_dir).graduation_outcome)


def enrollment_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.enrollment_by_month(Tables(spark, tables_dir).student)


def enrollment_by_year(spark: SparkSession, tables_dir: str, degree_type: str | None = "PhD") -> DataFrame:
    return reports.enrollment_by_year(Tables(spark, tables_dir).student, degree_type)


def headcount_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.headcount_by_dimension(t.student, t.program)


def risk_by_faculty(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.risk_by_faculty(t.student, t.program, t.student_risk_prediction)


def cohort_kpis(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.cohort_kpis(t.student, t.program, t.student_risk_prediction, t.student_milestone, as_of)


def ppm_open_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ppm_open_slots(Tables(spark, tables_dir).ppm_record)


def scoped_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.scoped_summary(t.supervisor, t.student_supervisor, t.student, t.student_risk_prediction,
                                  t.student_milestone, as_of)


def demographic_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demographic_shares(Tables(spark, tables_dir).student)


def top_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_risk_factors(Tables(spark, tables_dir).student_risk_prediction)


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries(Tables(spark, tables_dir).student)


def recent_emails(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.recent_emails(t.email_log, t.student, limit)


def risk_watchlist(spark: SparkSession, tables_dir: str, label: str = "High") -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.risk_watchlist(t.student_risk_prediction, t.student, label)


def risk_delay_series(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.risk_delay_series(t.student, t.student_milestone, t.student_risk_prediction, as_of)


def delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.delay_quantiles_approx(Tables(spark, tables_dir).student_milestone)


def distinct_recipients_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distinct_recipients_approx(Tables(spark, tables_dir).email_log)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.run_summary(Tables(spark, tables_dir).student_risk_prediction)


def run_history(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The newest scoring runs of the prediction history with their summary metrics."""
    return reports.run_history(reports.run_summary(Tables(spark, tables_dir).student_risk_prediction), limit)


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart series of three reports (outcome pie, monthly enrolment line, faculty-by-risk
    stacked bars), nested and flattened back to (chart, series, category, value) rows."""
    t = Tables(spark, tables_dir)
    pie = reports.nest_series(reports.outcome_counts(t.graduation_outcome), "status_pie", "final_status", "count")
    line = reports.nest_series(reports.enrollment_by_month(t.student), "enrollment_trend", "month", "count")
    crosstab = reports.risk_by_faculty(t.student, t.program, t.student_risk_prediction)
    stacked_rows = crosstab.select("faculty_description", F.inline(F.array(*[
        F.struct(F.lit(lbl).alias("risk_label"), F.col(lbl.lower()).alias("students"))
        for lbl in ("High", "Medium", "Low")])))
    stacked = reports.nest_series(stacked_rows, "risk_by_faculty", "faculty_description", "students", "risk_label")
    return reports.flatten_series(pie.unionByName(line).unionByName(stacked))


def _evaluated(t: Tables) -> DataFrame:
    """Students with a current prediction and an outcome, with label and dropout flag."""
    current = current_predictions(t.student_risk_prediction, "risk_label", "risk_score")
    outcome = first_outcomes(t.graduation_outcome, "final_status")
    return (t.student.select("student_id").join(current, "student_id").join(outcome, "student_id")
            .withColumn("dropped_out", F.col("final_status") == "Dropped Out"))


def risk_outcome_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    spine = spark.createDataFrame([(lbl, fs) for lbl in reports.RISK_LABELS for fs in reports.FINAL_STATUSES],
                                  "risk_label string, final_status string")
    counts = _evaluated(t).groupBy("risk_label", "final_status").agg(F.count(F.lit(1)).alias("count"))
    return spine.join(counts, ["risk_label", "final_status"], "left").select(
        "risk_label", "final_status", F.coalesce("count", F.lit(0)).alias("count"))


def risk_outcome_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _evaluated(Tables(spark, tables_dir))
    return evaluation.binary_metrics(rows, F.col("dropped_out"), F.col("risk_label") == "High")


def risk_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _evaluated(Tables(spark, tables_dir))
    return evaluation.roc_auc(rows, F.col("dropped_out"), F.col("risk_score"))


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# the jobs above return, used by the tests to check them.

CURRENT_PREDICTION_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id
                                            ORDER BY predicted_at DESC, prediction_id DESC) AS rn
               FROM student_risk_prediction) WHERE rn = 1
"""

FIRST_OUTCOME_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY outcome_id) AS rn
               FROM graduation_outcome) WHERE rn = 1
"""

SUPERVISOR_LOAD_SQL = """
SELECT s.supervisor_id, s.name, s.role, s.is_active, COALESCE(c.n, 0) AS student_count, s.max_students,
       COALESCE(s.max_students IS NOT NULL AND COALESCE(c.n, 0) >= s.max_students, false) AS at_limit
FROM supervisor s LEFT JOIN (SELECT supervisor_id, count(DISTINCT student_id) AS n FROM student_supervisor
                             GROUP BY supervisor_id) c USING (supervisor_id)
"""

FACULTY_OUTCOMES_SQL = f"""
WITH o AS ({FIRST_OUTCOME_SQL})
SELECT p.faculty_id, p.faculty_description, count(*) AS students,
  count(*) FILTER (WHERE o.final_status = 'Graduated On-time') AS on_time,
  count(*) FILTER (WHERE o.final_status = 'Graduated Delayed') AS delayed,
  count(*) FILTER (WHERE o.final_status = 'Dropped Out') AS dropped_out,
  count(*) FILTER (WHERE o.final_status = 'Ongoing') AS ongoing,
  round(avg(CASE WHEN o.actual_end_date IS NOT NULL THEN
    (year(o.actual_end_date) * 12 + month(o.actual_end_date)) - (year(s.enrollment_date) * 12 + month(s.enrollment_date))
    - CASE WHEN day(o.actual_end_date) < day(s.enrollment_date) THEN 1 ELSE 0 END END), 1) AS avg_months,
  round(100.0 * count(*) FILTER (WHERE o.final_status = 'Graduated Delayed') / count(*), 1) AS delay_rate
FROM student s JOIN program p USING (program_id) LEFT JOIN o USING (student_id)
GROUP BY p.faculty_id, p.faculty_description
"""

_DELAY_BY_SQL = """
WITH o AS ({first})
SELECT s.{key}, count(*) AS students, count(*) FILTER (WHERE o.is_delayed) AS delayed,
  round(100.0 * count(*) FILTER (WHERE o.is_delayed) / count(*), 1) AS delay_rate,
  round(avg(CASE WHEN o.actual_end_date IS NOT NULL THEN
    (year(o.actual_end_date) * 12 + month(o.actual_end_date)) - (year(s.enrollment_date) * 12 + month(s.enrollment_date))
    - CASE WHEN day(o.actual_end_date) < day(s.enrollment_date) THEN 1 ELSE 0 END END), 1) AS avg_months
FROM student s LEFT JOIN o USING (student_id) WHERE s.{key} IS NOT NULL GROUP BY s.{key}
"""
DISCIPLINE_OUTCOMES_SQL = _DELAY_BY_SQL.format(first=FIRST_OUTCOME_SQL, key="discipline_id")
FUNDING_OUTCOMES_SQL = _DELAY_BY_SQL.format(first=FIRST_OUTCOME_SQL, key="funding_id")

MILESTONE_COMPLETION_SQL = """
SELECT milestone_id, count(*) AS total, count(*) FILTER (WHERE status = 'Completed') AS completed,
  count(*) FILTER (WHERE status = 'Pending') AS pending, count(*) FILTER (WHERE status = 'Overdue') AS overdue,
  round(100.0 * count(*) FILTER (WHERE status = 'Completed') / count(*), 1) AS completion_pct,
  round(COALESCE(avg(CASE WHEN actual_date IS NOT NULL AND expected_date IS NOT NULL
                     THEN date_diff('day', expected_date, actual_date) END), 0.0), 1) AS avg_delay_days
FROM student_milestone GROUP BY milestone_id
"""

MILESTONE_TIMELINESS_SQL = """
SELECT milestone_id,
  count(*) FILTER (WHERE actual_date IS NOT NULL AND expected_date IS NOT NULL AND actual_date <= expected_date) AS on_time,
  count(*) FILTER (WHERE actual_date IS NOT NULL AND expected_date IS NOT NULL AND actual_date > expected_date) AS late,
  count(*) FILTER (WHERE actual_date IS NULL AND expected_date >= DATE '2026-04-28') AS pending,
  count(*) FILTER (WHERE actual_date IS NULL AND expected_date < DATE '2026-04-28') AS overdue
FROM student_milestone GROUP BY milestone_id
"""

RPD_STATUS_COUNTS_SQL = """
SELECT CASE WHEN actual_date IS NOT NULL AND actual_date <= expected_date THEN 'On Time'
            WHEN actual_date > expected_date THEN 'Submitted Late'
            WHEN expected_date IS NOT NULL AND expected_date < DATE '2026-04-28' THEN 'Overdue'
            WHEN expected_date IS NOT NULL THEN 'Pending' ELSE 'Not Scheduled' END AS bucket, count(*) AS count
FROM student_milestone WHERE milestone_id = 1 GROUP BY 1
"""

MILESTONE_EFFECTIVE_COUNTS_SQL = """
WITH r AS (SELECT m.milestone_id,
             CASE WHEN m.status = 'Pending' AND m.expected_date < DATE '2026-04-28' THEN 'Overdue' ELSE m.status END AS s
           FROM student_milestone m WHERE m.student_id IN (SELECT student_id FROM student JOIN program USING (program_id)))
SELECT milestone_id, count(*) FILTER (WHERE s = 'Completed') AS completed,
       count(*) FILTER (WHERE s = 'Pending') AS pending, count(*) FILTER (WHERE s = 'Overdue') AS overdue
FROM r GROUP BY milestone_id
"""

PUBLICATION_COUNTS_SQL = """
SELECT CASE WHEN status IN ('Accepted', 'Published') THEN 'Accepted / Published'
            WHEN status IN ('Under Review', 'Submitted') THEN 'Under Review'
            WHEN status = 'Rejected' THEN 'Rejected' ELSE status END AS bucket, count(*) AS count
FROM student_publication GROUP BY 1
"""

PPM_RESULT_COUNTS_SQL = "SELECT result, count(*) AS count FROM ppm_record GROUP BY result"

RISK_DISTRIBUTION_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL}),
spine AS (SELECT * FROM (VALUES ('High', 1), ('Medium', 2), ('Low', 3)) v(risk_label, position)),
n AS (SELECT risk_label, count(*) AS count FROM c GROUP BY risk_label)
SELECT spine.risk_label, CAST(spine.position AS INTEGER) AS position, COALESCE(n.count, 0) AS count,
  COALESCE(round(100.0 * COALESCE(n.count, 0) / NULLIF((SELECT count(*) FROM c), 0), 1), 0.0) AS pct
FROM spine LEFT JOIN n USING (risk_label)
"""

STAGE_DISTRIBUTION_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL}) SELECT model, stage, count(*) AS count FROM c GROUP BY model, stage
"""

OUTCOME_COUNTS_SQL = "SELECT final_status, count(*) AS count FROM graduation_outcome GROUP BY final_status"

ENROLLMENT_BY_MONTH_SQL = """
SELECT strftime(enrollment_date, '%Y-%m') AS month, count(*) AS count FROM student GROUP BY 1
"""

ENROLLMENT_BY_YEAR_SQL = """
SELECT CAST(year(enrollment_date) AS INTEGER) AS year, count(*) FILTER (WHERE degree_type = 'PhD') AS count
FROM student GROUP BY 1
"""

HEADCOUNT_BY_DIMENSION_SQL = """
SELECT dimension, value, count(*) AS students FROM (
  SELECT 'faculty' AS dimension, p.faculty_description AS value FROM student s JOIN program p USING (program_id)
  UNION ALL SELECT 'discipline', CAST(discipline_id AS VARCHAR) FROM student
  UNION ALL SELECT 'funding', CAST(funding_id AS VARCHAR) FROM student
  UNION ALL SELECT 'country', CAST(country_id AS VARCHAR) FROM student) WHERE value IS NOT NULL
GROUP BY dimension, value
"""

RISK_BY_FACULTY_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL})
SELECT p.faculty_description, count(*) FILTER (WHERE c.risk_label = 'High') AS high,
  count(*) FILTER (WHERE c.risk_label = 'Medium') AS medium,
  count(*) FILTER (WHERE COALESCE(c.risk_label, 'Low') = 'Low') AS low
FROM student s JOIN program p USING (program_id) LEFT JOIN c USING (student_id) GROUP BY p.faculty_description
"""

PPM_OPEN_SLOTS_SQL = """
SELECT student_id, ppm_year, count(*) AS cycles_used, count(*) >= 2 AS "full",
  CAST(CASE WHEN count(*) >= 2 THEN NULL WHEN bool_or(ppm_cycle = 1) THEN 2 ELSE 1 END AS INTEGER) AS next_cycle
FROM ppm_record GROUP BY student_id, ppm_year
"""

DEMOGRAPHIC_SHARES_SQL = """
WITH l AS (SELECT 'degree_type' AS dimension, COALESCE(degree_type, 'Unknown') AS value FROM student
           UNION ALL SELECT 'study_method', COALESCE(study_method, 'Unknown') FROM student
           UNION ALL SELECT 'gender', COALESCE(gender, 'Unknown') FROM student)
SELECT dimension, value, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM l GROUP BY dimension, value
"""

TOP_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY students DESC, country) AS INTEGER) AS rank, country, students FROM (
  SELECT COALESCE(CAST(country_id AS VARCHAR), 'Unknown') AS country, count(*) AS students FROM student GROUP BY 1)
QUALIFY rank <= 8
"""

TOP_RISK_FACTORS_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL}),
f AS (SELECT unnest(key_risk_factors) AS factor FROM c),
n AS (SELECT factor, count(*) AS count FROM f GROUP BY factor)
SELECT CAST(row_number() OVER (ORDER BY count DESC, factor) AS INTEGER) AS rank, factor, count FROM n
QUALIFY rank <= 10
"""

RISK_WATCHLIST_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL})
SELECT CAST(row_number() OVER (ORDER BY c.risk_score DESC, c.student_id) AS INTEGER) AS rank, c.student_id,
       s.student_name, c.risk_score, c.key_risk_factors[1] AS top_factor
FROM c JOIN student s USING (student_id) WHERE c.risk_label = 'High'
"""

RECENT_EMAILS_SQL = """
WITH e AS (SELECT DISTINCT * FROM email_log)
SELECT CAST(row_number() OVER (ORDER BY e.sent_at DESC, e.log_id DESC) AS INTEGER) AS rank, e.log_id, e.student_id,
       s.student_name, e.recipient_type, e.recipient_email, e.subject, e.trigger_type, e.urgency_level, e.sent_at
FROM e JOIN student s USING (student_id) QUALIFY rank <= 50
"""

RISK_OUTCOME_CONFUSION_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL}), o AS ({FIRST_OUTCOME_SQL}),
ev AS (SELECT c.risk_label, o.final_status FROM student s JOIN c USING (student_id) JOIN o USING (student_id)),
spine AS (SELECT l.risk_label, f.final_status
          FROM (VALUES ('High'), ('Medium'), ('Low')) l(risk_label),
               (VALUES ('Graduated On-time'), ('Graduated Delayed'), ('Dropped Out'), ('Ongoing')) f(final_status))
SELECT spine.risk_label, spine.final_status, count(ev.risk_label) AS count
FROM spine LEFT JOIN ev ON spine.risk_label = ev.risk_label AND spine.final_status = ev.final_status
GROUP BY spine.risk_label, spine.final_status
"""

RISK_SCORE_AUC_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL}), o AS ({FIRST_OUTCOME_SQL}),
ev AS (SELECT c.risk_score AS s, o.final_status = 'Dropped Out' AS pos
       FROM student st JOIN c USING (student_id) JOIN o USING (student_id)),
g AS (SELECT s, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM ev GROUP BY s),
r AS (SELECT s, p, n, COALESCE(sum(n) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc,
       CAST(COALESCE(sum(p), 0) AS BIGINT) AS n_pos, CAST(COALESCE(sum(n), 0) AS BIGINT) AS n_neg FROM r
"""

RUN_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM student_risk_prediction)
SELECT model, CAST(timezone('UTC', predicted_at) AS DATE) AS run_date, count(*) AS predictions,
  count(*) FILTER (WHERE risk_label = 'High') AS high, count(*) FILTER (WHERE risk_label = 'Medium') AS medium,
  count(*) FILTER (WHERE risk_label = 'Low') AS low, count(*) FILTER (WHERE stage = 1) AS stage1,
  count(*) FILTER (WHERE stage = 2) AS stage2, count(*) FILTER (WHERE stage = 3) AS stage3,
  avg(CAST(risk_score AS DOUBLE)) AS score_mean, stddev_pop(CAST(risk_score AS DOUBLE)) AS score_std,
  min(CAST(risk_score AS DOUBLE)) AS score_min, max(CAST(risk_score AS DOUBLE)) AS score_max
FROM r GROUP BY 1, 2
"""

DASHBOARD_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM student) AS total_students,
  (SELECT count(*) FROM graduation_outcome WHERE final_status = 'Graduated On-time'
     AND student_id IN (SELECT student_id FROM student)) AS graduated_on_time,
  (SELECT count(*) FROM graduation_outcome WHERE final_status = 'Graduated Delayed'
     AND student_id IN (SELECT student_id FROM student)) AS graduated_delayed,
  (SELECT count(*) FROM graduation_outcome WHERE final_status = 'Dropped Out'
     AND student_id IN (SELECT student_id FROM student)) AS dropped_out,
  (SELECT count(*) FROM graduation_outcome WHERE final_status = 'Ongoing'
     AND student_id IN (SELECT student_id FROM student)) AS ongoing,
  (SELECT count(DISTINCT student_id) FROM student_milestone WHERE status = 'Overdue'
     OR (status = 'Pending' AND expected_date < DATE '2026-04-28')) AS overdue_students,
  (SELECT count(DISTINCT student_id) FROM student_milestone WHERE status = 'Pending'
     AND expected_date BETWEEN DATE '2026-04-28' AND DATE '2026-04-28' + 7) AS due_7_students,
  (SELECT count(DISTINCT student_id) FROM student_milestone WHERE status = 'Pending'
     AND expected_date BETWEEN DATE '2026-04-28' AND DATE '2026-04-28' + 30) AS due_30_students,
  (SELECT count(*) FROM (SELECT student_id FROM ppm_record GROUP BY student_id
                         HAVING count(*) FILTER (WHERE result = 'US') = 2)) AS at_risk_students
"""

RISK_DELAY_SERIES_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL}),
d AS (SELECT student_id, arg_min(expected_date, id) AS e, arg_min(actual_date, id) AS a
      FROM student_milestone WHERE milestone_id = 1 GROUP BY student_id)
SELECT s.student_id, c.risk_label,
  CAST(CASE WHEN d.student_id IS NULL THEN 0 WHEN d.a IS NOT NULL THEN date_diff('day', d.e, d.a)
            WHEN d.e IS NOT NULL THEN date_diff('day', d.e, DATE '2026-04-28') ELSE 0 END AS INTEGER) AS rpd_delay_days,
  COALESCE(c.risk_score, 0) AS risk_score, s.student_name
FROM student s JOIN c USING (student_id) LEFT JOIN d USING (student_id)
"""

COHORT_KPIS_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL}),
d AS (SELECT student_id, arg_min(expected_date, id) AS e, arg_min(actual_date, id) AS a
      FROM student_milestone WHERE milestone_id = 1 GROUP BY student_id),
r AS (SELECT s.student_id, c.risk_label, c.risk_score,
        CASE WHEN d.student_id IS NULL THEN 0 WHEN d.a IS NOT NULL THEN date_diff('day', d.e, d.a)
             WHEN d.e IS NOT NULL THEN date_diff('day', d.e, DATE '2026-04-28') ELSE 0 END AS delay
      FROM student s JOIN program USING (program_id) LEFT JOIN c USING (student_id) LEFT JOIN d USING (student_id))
SELECT count(*) AS total, count(*) FILTER (WHERE risk_label = 'High') AS high,
  CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE risk_label = 'High') / count(*), 1) ELSE 0.0 END
    AS high_pct,
  CASE WHEN count(*) > 0 THEN COALESCE(round(avg(CAST(risk_score AS DOUBLE)), 1), 0.0) ELSE 0.0 END AS avg_score,
  CAST(CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE delay > 0) / count(*), 0) ELSE 0 END AS INTEGER)
    AS overdue_pct
FROM r
"""

SCOPED_SUMMARY_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL}),
flags AS (SELECT s.student_id, c.risk_label,
            bool_or(m.status = 'Overdue' OR (m.status = 'Pending' AND m.expected_date < DATE '2026-04-28')) AS overdue,
            bool_or(m.status = 'Pending' AND m.expected_date BETWEEN DATE '2026-04-28' AND DATE '2026-04-28' + 30)
              AS due_30
          FROM student s LEFT JOIN c USING (student_id) LEFT JOIN student_milestone m USING (student_id)
          GROUP BY s.student_id, c.risk_label),
scope AS (SELECT a.supervisor_id, s.student_id FROM supervisor a, student s WHERE a.role IN ('Admin', 'Both')
          UNION SELECT l.supervisor_id, l.student_id FROM student_supervisor l JOIN supervisor a USING (supervisor_id)
          WHERE l.role IN ('Main', 'Co') AND a.role NOT IN ('Admin', 'Both')
            AND l.student_id IN (SELECT student_id FROM student))
SELECT sv.supervisor_id, count(f.student_id) AS total,
  count(*) FILTER (WHERE f.risk_label = 'High') AS high, count(*) FILTER (WHERE f.risk_label = 'Medium') AS medium,
  count(*) FILTER (WHERE f.risk_label = 'Low') AS low, count(*) FILTER (WHERE f.overdue) AS overdue,
  count(*) FILTER (WHERE f.due_30) AS due_30
FROM supervisor sv LEFT JOIN scope USING (supervisor_id) LEFT JOIN flags f USING (student_id)
GROUP BY sv.supervisor_id
"""

RISK_OUTCOME_METRICS_SQL = f"""
WITH c AS ({CURRENT_PREDICTION_SQL}), o AS ({FIRST_OUTCOME_SQL}),
ev AS (SELECT c.risk_label = 'High' AS pred, o.final_status = 'Dropped Out' AS act
       FROM student s JOIN c USING (student_id) JOIN o USING (student_id)),
n AS (SELECT count(*) FILTER (WHERE pred AND act) AS tp, count(*) FILTER (WHERE pred AND NOT act) AS fp,
             count(*) FILTER (WHERE NOT pred AND act) AS fn, count(*) FILTER (WHERE NOT pred AND NOT act) AS tn FROM ev),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS pp, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rp,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS pn, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS rn
      FROM n),
f AS (SELECT *, CASE WHEN pp + rp > 0 THEN 2 * pp * rp / (pp + rp) ELSE 0 END AS fp1,
             CASE WHEN pn + rn > 0 THEN 2 * pn * rn / (pn + rn) ELSE 0 END AS fn1, tp + fp + fn + tn AS total FROM m)
SELECT metric, value FROM f, LATERAL (VALUES
  ('accuracy', CASE WHEN total > 0 THEN (tp + tn) / total ELSE 0 END), ('precision_pos', pp), ('recall_pos', rp),
  ('f1_pos', fp1), ('precision_neg', pn), ('recall_neg', rn), ('f1_neg', fn1), ('macro_f1', (fp1 + fn1) / 2),
  ('weighted_f1', CASE WHEN total > 0 THEN (fp1 * (tp + fn) + fn1 * (tn + fp)) / total ELSE 0 END),
  ('support_pos', CAST(tp + fn AS DOUBLE)), ('support_neg', CAST(tn + fp AS DOUBLE))) v(metric, value)
"""


ANALYTICS_SUMMARY_SQL = """
WITH m AS (SELECT student_id,
    bool_or(status = 'Overdue' OR (status = 'Pending' AND expected_date < DATE '2026-04-28')) AS o,
    bool_or(status = 'Pending' AND expected_date BETWEEN DATE '2026-04-28' AND DATE '2026-05-28') AS d
  FROM student_milestone GROUP BY student_id),
p AS (SELECT student_id, count(*) FILTER (WHERE result = 'US') AS us FROM ppm_record GROUP BY student_id)
SELECT 'students' AS metric, count(*) AS value FROM student
UNION ALL SELECT 'overdue_students', count(*) FILTER (WHERE o) FROM m
UNION ALL SELECT 'due_30_students', count(*) FILTER (WHERE d) FROM m
UNION ALL SELECT 'at_risk_students', count(*) FILTER (WHERE us = 2) FROM p
UNION ALL SELECT 'terminated_students', count(*) FILTER (WHERE us >= 3) FROM p
UNION ALL SELECT 'degree:' || degree_type, count(*) FROM student WHERE degree_type IS NOT NULL GROUP BY degree_type
UNION ALL SELECT 'status:' || final_status, count(*) FROM graduation_outcome
  WHERE final_status IS NOT NULL AND student_id IN (SELECT student_id FROM student) GROUP BY final_status
"""

FACET_VALUES_SQL = """
SELECT DISTINCT 'faculty' AS facet, faculty_description AS value FROM student JOIN program USING (program_id)
WHERE faculty_description IS NOT NULL
UNION ALL
SELECT DISTINCT 'enrollment_year', CAST(year(enrollment_date) AS VARCHAR) FROM student JOIN program USING (program_id)
WHERE enrollment_date IS NOT NULL
"""

REMINDER_RESPONSE_SQL = """
WITH r AS (SELECT DISTINCT log_id, student_id, milestone_id, urgency_level, CAST(sent_at AS DATE) AS d FROM email_log
  WHERE trigger_type = 'Auto' AND recipient_type = 'Student' AND milestone_id IS NOT NULL),
m AS (SELECT student_id, milestone_id, min(actual_date) AS done FROM student_milestone GROUP BY ALL),
c AS (SELECT milestone_id, urgency_level, count(*) AS reminders, count(*) FILTER (WHERE done < d) AS already_done,
    count(*) FILTER (WHERE done >= d AND done <= d + 30) AS completed_30d
  FROM r JOIN m USING (student_id, milestone_id) WHERE d + 30 <= DATE '2026-04-28' GROUP BY ALL)
SELECT *, completed_30d / nullif(reminders - already_done, 0) AS response_rate FROM c
"""
