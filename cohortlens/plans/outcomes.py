"""Jobs on how studies end and who supervises them, with reference SQL where SQL can state the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import DEFAULT_AS_OF
from cohortlens.operators import outcomes
from cohortlens.sources.tables import Tables


def study_outcome_curves(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shares graduated, dropped out and still studying by months since enrolment."""
    t = Tables(spark, tables_dir)
    return outcomes.study_outcome_curves(t.student, t.graduation_outcome, as_of)


def warning_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each past scoring run foresaw the dropouts that came after it."""
    t = Tables(spark, tables_dir)
    return outcomes.warning_backtest(t.student_risk_prediction, t.graduation_outcome)


def supervisor_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A main supervisor for every ongoing student without any."""
    t = Tables(spark, tables_dir)
    return outcomes.supervisor_assignment(t.student, t.program, t.supervisor, t.student_supervisor, t.graduation_outcome)


STUDY_OUTCOME_CURVES_SQL = """
WITH first AS (SELECT student_id, arg_min(final_status, outcome_id) AS status, arg_min({'d': actual_end_date}, outcome_id).d AS ended
               FROM graduation_outcome GROUP BY student_id),
spells AS (SELECT degree_type, enrollment_date AS s, status LIKE 'Graduated%' AS g, status = 'Dropped Out' AS d,
                  CASE WHEN status LIKE 'Graduated%' OR status = 'Dropped Out' THEN ended ELSE DATE '2026-04-28' END AS e
           FROM student LEFT JOIN first USING (student_id)),
counted AS (SELECT degree_type, g, d, CAST((year(e) * 12 + month(e)) - (year(s) * 12 + month(s))
                   - CASE WHEN day(e) < day(s) THEN 1 ELSE 0 END AS INT) AS months FROM spells WHERE s <= e),
grid AS (SELECT degree_type, unnest(range(0, max(months) + 1)) AS month FROM counted GROUP BY degree_type),
risk AS (SELECT grid.degree_type, CAST(month AS INT) AS month, count(*) AS observed, count(*) FILTER (g AND months = month) AS graduated,
                count(*) FILTER (d AND months = month) AS dropped_out
         FROM grid JOIN counted ON counted.degree_type = grid.degree_type AND months >= month GROUP BY ALL),
curve AS (SELECT *, product(1 - (graduated + dropped_out) / observed) OVER (PARTITION BY degree_type ORDER BY month) AS studying_share
          FROM risk),
steps AS (SELECT *, coalesce(lag(studying_share) OVER (PARTITION BY degree_type ORDER BY month), 1) AS before FROM curve)
SELECT degree_type, month, observed, graduated, dropped_out, studying_share,
       sum(graduated / observed * before) OVER (PARTITION BY degree_type ORDER BY month) AS graduated_share,
       sum(dropped_out / observed * before) OVER (PARTITION BY degree_type ORDER BY month) AS dropped_share
FROM steps
"""

WARNING_BACKTEST_SQL = """
WITH first AS (SELECT student_id, arg_min(final_status, outcome_id) AS status, arg_min({'d': actual_end_date}, outcome_id).d AS ended
               FROM graduation_outcome GROUP BY student_id),
latest AS (SELECT model, CAST(timezone('UTC', predicted_at) AS DATE) AS run_date, student_id,
                  max({'t': predicted_at, 'i': prediction_id, 'label': risk_label, 'score': risk_score}) AS p
           FROM student_risk_prediction GROUP BY ALL),
runs AS (SELECT DISTINCT model, run_date FROM latest),
judged AS (SELECT model, run_date, student_id, p.score AS score, p.label = 'High' AS high, coalesce(status = 'Dropped Out', false) AS positive
           FROM latest LEFT JOIN first USING (student_id) WHERE status IS NULL OR status = 'Ongoing' OR ended > run_date),
pairs AS (SELECT a.model, a.run_date, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS auc
          FROM judged a JOIN judged b ON a.model = b.model AND a.run_date = b.run_date AND a.positive AND NOT b.positive GROUP BY ALL)
SELECT model, run_date, count(student_id) AS students, count(*) FILTER (positive) AS dropouts, count(*) FILTER (high) AS flagged,
       count(*) FILTER (high AND positive) AS hits,
       count(*) FILTER (high AND positive) / nullif(count(*) FILTER (high), 0) AS precision,
       count(*) FILTER (high AND positive) / nullif(count(*) FILTER (positive), 0) AS recall, any_value(auc) AS auc
FROM runs LEFT JOIN judged USING (model, run_date) LEFT JOIN pairs USING (model, run_date) GROUP BY model, run_date
"""
