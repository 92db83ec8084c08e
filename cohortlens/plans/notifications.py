"""Jobs planning mail: reminders, fan-out, PPM alerts, rendering, batch mail, digests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import DEFAULT_AS_OF
from cohortlens.functions.keys import global_rank
from cohortlens.operators import cohorts, notify, screening
from cohortlens.session import run_folder
from cohortlens.sources.store import path_exists
from cohortlens.sources.tables import Tables


def mail_log(spark: SparkSession, t: Tables, appended_dir: str | None) -> DataFrame:
    """The mail log as recorded plus anything this system appended since, in one frame."""
    log = t.email_log
    if appended_dir and path_exists(spark, appended_dir):
        log = log.unionByName(spark.read.parquet(appended_dir).select(*log.columns))
    return log


def reminders_due(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return notify.reminders_due(t.student_milestone, t.student, t.email_log, as_of)


def reminder_fanout(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    due = notify.reminders_due(t.student_milestone, t.student, t.email_log, as_of)
    return notify.reminder_fanout(due, t.student, t.student_supervisor, t.supervisor)


def ppm_alerts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return notify.ppm_alerts(t.ppm_record, t.student, t.student_supervisor, t.supervisor, t.email_log, as_of)


def render_reminders(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return notify.render_reminders(reminder_fanout(spark, tables_dir, as_of), t.student, as_of)


def daily_outbox(t: Tables, log: DataFrame, as_of: str) -> DataFrame:
    """The day's outbox: rendered reminders plus rendered PPM alerts."""
    due = notify.reminders_due(t.student_milestone, t.student, log, as_of)
    fan = notify.reminder_fanout(due, t.student, t.student_supervisor, t.supervisor)
    cols = ["student_id", "milestone_id", "days_before", "recipient_type", "recipient_email",
            "urgency_level", "subject", "body"]
    reminders = notify.render_reminders(fan, t.student, as_of).select(*cols)
    alerts = notify.render_ppm_alerts(
        notify.ppm_alerts(t.ppm_record, t.student, t.student_supervisor, t.supervisor, log, as_of), t.student)
    alerts = alerts.select("student_id", F.lit(None).cast("bigint").alias("milestone_id"),
                           F.lit(None).cast("int").alias("days_before"), "recipient_type", "recipient_email",
                           "urgency_level", "subject", "body")
    return reminders.unionByName(alerts)


def daily_reminder_run(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       log_dir: str | None = None) -> DataFrame:
    """The 08:00 job: plan the day's reminders and PPM alerts and append them to the mail log.

    ``log_dir`` is the day-partitioned folder of rows this job appends; the
    mail log read for de-duplication is the recorded log plus that folder, so
    a second run on the same day plans nothing. The outbox is written as its
    own snapshot before the append, and that snapshot is returned.
    """
    t = Tables(spark, tables_dir)
    run = run_folder(spark, "daily_reminder_run")
    log_dir = log_dir or f"{run}/email_log_appended"
    outbox = daily_outbox(t, mail_log(spark, t, log_dir), as_of)
    outbox.write.mode("errorifexists").parquet(f"{run}/outbox")
    planned = spark.read.parquet(f"{run}/outbox")
    max_id = mail_log(spark, t, log_dir).agg(F.max("log_id")).first()[0] or 0
    sent_at = dt.datetime.fromisoformat(as_of).replace(hour=8, tzinfo=dt.timezone.utc)
    rows = (global_rank(planned, [F.col("student_id"), F.col("recipient_type"), F.col("recipient_email"),
                                  F.col("milestone_id"), F.col("urgency_level"), F.col("subject")], "_n")
            .select((F.lit(max_id) + F.col("_n")).cast("bigint").alias("log_id"), "student_id",
                    "recipient_type", "recipient_email", "subject", "body",
                    F.lit("Auto").alias("trigger_type"), "urgency_level", "milestone_id",
                    F.lit(sent_at.isoformat()).cast("timestamp").alias("sent_at"),
                    F.lit(as_of).cast("date").alias("sent_date")))
    rows.write.mode("append").partitionBy("sent_date").parquet(log_dir)
    return planned


def mail_merge(spark: SparkSession, tables_dir: str, segment: str = "rpd_overdue",
               subject: str = "Proposal defence follow-up",
               template: str = ("Dear {name}, record {student_id}: your proposal defence is overdue. "
                                "{advisor}Please book a panel date."),
               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Personalised batch mail to one audience; nothing when the template is blocked."""
    t = Tables(spark, tables_dir)
    audience = cohorts.audience_segments(t.student, t.student_milestone, t.student_risk_prediction,
                                         t.ppm_record, as_of).where(F.col("segment") == segment)
    rows = (audience.join(t.student.select("student_id", "student_name", "email"), "student_id")
            .where(F.col("email").isNotNull() & (F.col("email") != "")))
    if screening.template_blocked(template) is not None:
        rows = rows.where(F.lit(False))
    body = F.replace(F.lit(template), F.lit("{name}"), F.col("student_name"))
    body = F.replace(body, F.lit("{student_id}"), F.col("student_id").cast("string"))
    body = F.regexp_replace(body, r"\{[^}]*\}", "")
    return rows.select("student_id", F.col("email").alias("recipient_email"), F.lit(subject).alias("subject"),
                       body.alias("body"))


def weekly_digest(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return notify.weekly_digest(t.student_milestone, t.student, t.student_risk_prediction, t.ppm_record, as_of)


def alert_feed(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return notify.alert_feed(t.student_milestone, t.student, t.student_risk_prediction, as_of)


def screen_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening.screen_outbox(Tables(spark, tables_dir).email_log)


def redact_injection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assistant replies in the chat log with injected lines replaced by a marker."""
    chats = Tables(spark, tables_dir).chat_history.where(F.col("role") == "assistant")
    return screening.redact_injection_lines(chats, "message", "redacted").select(
        "chat_id", "session_id", "redacted_lines", "redacted")


def screen_obfuscated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User chat messages with the block verdict and reason."""
    chats = Tables(spark, tables_dir).chat_history.where(F.col("role") == "user")
    return screening.screen_obfuscated_text(chats, "message").select(
        "chat_id", "supervisor_id", "session_id", "blocked", "reason")


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# the jobs above return, used by the tests to check them.

_SENT_TODAY = """(SELECT DISTINCT student_id, milestone_id, urgency_level FROM email_log
                  WHERE trigger_type = 'Auto' AND sent_at >= TIMESTAMPTZ '2026-04-28 00:00:00+00'
                    AND sent_at < TIMESTAMPTZ '2026-04-29 00:00:00+00')"""

REMINDERS_DUE_SQL = f"""
WITH rules AS (SELECT * FROM (VALUES (30, 'Normal'), (15, 'Urgent'), (7, 'Critical'), (0, 'Critical'))
               r(days_before, urgency_level)),
hits AS (SELECT m.id, m.student_id, m.milestone_id, r.days_before, r.urgency_level,
                CAST(date_diff('day', DATE '2026-04-28', m.expected_date) AS INTEGER) AS days_left
         FROM student_milestone m, rules r
         WHERE m.student_id IN (SELECT student_id FROM student)
           AND ((r.days_before > 0 AND m.status = 'Pending' AND m.expected_date = DATE '2026-04-28' + r.days_before)
             OR (r.days_before = 0 AND m.expected_date < DATE '2026-04-28' AND m.status <> 'Completed')))
SELECT h.id, h.student_id, h.milestone_id, CAST(h.days_before AS INTEGER) AS days_before, h.urgency_level, h.days_left
FROM hits h WHERE NOT EXISTS (SELECT 1 FROM {_SENT_TODAY} s WHERE s.student_id = h.student_id
                              AND s.milestone_id = h.milestone_id AND s.urgency_level = h.urgency_level)
"""

REMINDER_FANOUT_SQL = f"""
WITH due AS ({REMINDERS_DUE_SQL})
SELECT d.student_id, d.milestone_id, d.days_before, d.urgency_level, d.days_left, 'Student' AS recipient_type,
       s.email AS recipient_email
FROM due d JOIN student s USING (student_id) WHERE s.email IS NOT NULL
UNION ALL
SELECT d.student_id, d.milestone_id, d.days_before, d.urgency_level, d.days_left, 'Supervisor', sv.email
FROM due d JOIN student_supervisor l USING (student_id) JOIN supervisor sv USING (supervisor_id)
WHERE d.days_before IN (15, 7, 0) AND l.role IN ('Main', 'Co')
UNION ALL
SELECT d.student_id, d.milestone_id, d.days_before, d.urgency_level, d.days_left, 'Admin', a.email
FROM due d, supervisor a WHERE d.days_before = 0 AND a.role IN ('Admin', 'Both') AND a.is_active
"""

PPM_ALERTS_SQL = """
WITH st AS (SELECT student_id, count(*) FILTER (WHERE result = 'US') AS us_count FROM ppm_record GROUP BY student_id),
cand AS (SELECT student_id, us_count, CASE WHEN us_count >= 3 THEN 'TERMINATED' ELSE 'AT RISK' END AS standing
         FROM st WHERE us_count >= 2 AND student_id IN (SELECT student_id FROM student)
           AND student_id NOT IN (SELECT student_id FROM email_log WHERE trigger_type = 'Auto'
                                  AND sent_at >= TIMESTAMPTZ '2026-04-28 00:00:00+00'
                                  AND sent_at < TIMESTAMPTZ '2026-04-29 00:00:00+00'
                                  AND upper(subject) LIKE '%PPM%'))
SELECT c.student_id, c.standing, c.us_count, 'Supervisor' AS recipient_type, sv.email AS recipient_email,
       'Critical' AS urgency_level
FROM cand c JOIN student_supervisor l USING (student_id) JOIN supervisor sv USING (supervisor_id)
UNION ALL
SELECT c.student_id, c.standing, c.us_count, 'Admin', a.email, 'Critical'
FROM cand c, supervisor a WHERE c.standing = 'TERMINATED' AND a.role IN ('Admin', 'Both') AND a.is_active
"""

SCREEN_OUTBOX_SQL = """
WITH e AS (SELECT DISTINCT log_id, body, recipient_email FROM email_log),
c AS (SELECT log_id,
        CASE WHEN contains(lower(body), '<script') THEN '<script'
             WHEN contains(lower(body), 'javascript:') THEN 'javascript:'
             WHEN contains(lower(body), 'data:text/html') THEN 'data:text/html'
             WHEN contains(lower(body), '奖学金已取消') THEN '奖学金已取消'
             WHEN contains(lower(body), 'scholarship.*cancel') THEN 'scholarship.*cancel'
             WHEN contains(lower(body), '密码') THEN '密码'
             WHEN contains(lower(body), 'password') THEN 'password'
             WHEN contains(lower(body), 'pwd') THEN 'pwd' END AS blocked_by,
        COALESCE(strpos(recipient_email, '@') > 1
          AND contains(substr(split_part(substr(recipient_email, strpos(recipient_email, '@') + 1), '@', 1), 2,
                              greatest(length(split_part(substr(recipient_email, strpos(recipient_email, '@') + 1),
                                                         '@', 1)) - 2, 0)), '.'), false) AS address_ok
      FROM e)
SELECT log_id, blocked_by, address_ok, blocked_by IS NOT NULL OR NOT address_ok AS blocked FROM c
"""

MAIL_MERGE_SQL = """
SELECT s.student_id, s.email AS recipient_email, 'Proposal defence follow-up' AS subject,
  regexp_replace(replace(replace('Dear {name}, record {student_id}: your proposal defence is overdue. '
                                 || '{advisor}Please book a panel date.', '{name}', s.student_name),
                         '{student_id}', CAST(s.student_id AS VARCHAR)), '\\{[^}]*\\}', '', 'g') AS body
FROM student s
WHERE s.email IS NOT NULL AND s.email <> ''
  AND s.student_id IN (SELECT student_id FROM student_milestone
                       WHERE actual_date IS NULL AND milestone_id = 1 AND expected_date < DATE '2026-04-28')
"""
