"""Notification planning: reminders by escalation rule, fan-out, PPM alerts, digests.

These operators build outbox tables; nothing is sent. The de-duplication
against the mail log reads only the one day being planned (a pushed-down
timestamp range on sent_at), not the whole log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import as_date, days_between
from cohortlens.functions.keys import current_predictions
from cohortlens.operators import derive


@dataclass(frozen=True)
class ReminderRule:
    days_before: int
    urgency_level: str
    notify_student: bool
    notify_supervisor: bool
    notify_admin: bool


# Default escalation rules: (days before due, urgency, student, supervisors, administrators).
DEFAULT_RULES = (
    ReminderRule(30, "Normal", True, False, False),
    ReminderRule(15, "Urgent", True, True, False),
    ReminderRule(7, "Critical", True, True, False),
    ReminderRule(0, "Critical", True, True, True),
)

ADMIN_ROLES = ("Admin", "Both")


def day_of_log(email_log: DataFrame, as_of: str) -> DataFrame:
    """Mail-log rows sent on ``as_of``'s UTC date, as a range the Parquet scan can skip by."""
    start = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    lo = F.lit(start.isoformat()).cast("timestamp")
    hi = F.lit(end.isoformat()).cast("timestamp")
    return email_log.where((F.col("sent_at") >= lo) & (F.col("sent_at") < hi))


def reminders_due(milestones: DataFrame, student: DataFrame, email_log: DataFrame, as_of: str,
                  rules=DEFAULT_RULES) -> DataFrame:
    """Milestone rows each rule fires on today, minus those already reminded today.

    The rules become per-row expressions (no join): a future rule matches a
    Pending row due exactly that many days ahead, the overdue rule a row past
    due and not Completed.
    """
    today = as_date(as_of)
    e, s = F.col("expected_date"), F.col("status")
    hits = F.array_compact(F.array(*[
        F.when(((s == "Pending") & (e == F.date_add(today, r.days_before))) if r.days_before > 0
               else ((e < today) & (s != "Completed")),
               F.struct(F.lit(r.days_before).alias("days_before"),
                        F.lit(r.urgency_level).alias("urgency_level")))
        for r in rules]))
    due = (milestones.select("id", "student_id", "milestone_id", "expected_date",
                             F.explode(hits).alias("r"))
           .join(student.select("student_id"), "student_id", "left_semi")
           .select("id", "student_id", "milestone_id", F.col("r.days_before").alias("days_before"),
                   F.col("r.urgency_level").alias("urgency_level"),
                   days_between(e, today).alias("days_left")))
    sent = (day_of_log(email_log, as_of).where(F.col("trigger_type") == "Auto")
            .select("student_id", "milestone_id", "urgency_level").distinct())
    return due.join(sent, ["student_id", "milestone_id", "urgency_level"], "left_anti") \
        .select("id", "student_id", "milestone_id", "days_before", "urgency_level", "days_left")


def active_admin_emails(supervisor: DataFrame, bound: int = 10_000) -> list[str] | None:
    """Mailboxes of active administrators when there are at most ``bound`` of them.

    Administrators are a handful of office accounts; the list is checked
    against the bound before it is collected, and None is returned above it.
    """
    admins = supervisor.where(F.col("role").isin(*ADMIN_ROLES) & F.col("is_active")).select("email")
    rows = admins.limit(bound + 1).collect()
    return None if len(rows) > bound else [r["email"] for r in rows]


def to_admins(rows: DataFrame, supervisor: DataFrame) -> DataFrame:
    """Each row once per active administrator, as ('Admin', email)."""
    emails = active_admin_emails(supervisor)
    if emails is not None:
        return rows.select("*", F.explode(F.array(*[F.lit(x) for x in emails]).cast("array<string>"))
                           .alias("recipient_email")).withColumn("recipient_type", F.lit("Admin"))
    admins = (supervisor.where(F.col("role").isin(*ADMIN_ROLES) & F.col("is_active"))
              .select(F.col("email").alias("recipient_email")))
    return rows.crossJoin(admins).withColumn("recipient_type", F.lit("Admin"))


def _linked_supervisors(links: DataFrame, supervisor: DataFrame, roles=None) -> DataFrame:
    if roles is not None:
        links = links.where(F.col("role").isin(*roles))
    return (links.select("student_id", "supervisor_id")
            .join(supervisor.select("supervisor_id", F.col("email").alias("recipient_email")),
                  "supervisor_id").drop("supervisor_id"))


def reminder_fanout(due: DataFrame, student: DataFrame, links: DataFrame, supervisor: DataFrame,
                    rules=DEFAULT_RULES) -> DataFrame:
    """One outbox row per recipient: the student, linked supervisors, and admins per rule."""
    cols = ["student_id", "milestone_id", "days_before", "urgency_level", "days_left"]
    out_cols = cols + ["recipient_type", "recipient_email"]

    def rule_days(pred) -> list[int]:
        return [r.days_before for r in rules if pred(r)]

    to_student = (due.where(F.col("days_before").isin(rule_days(lambda r: r.notify_student)))
                  .join(student.select("student_id", F.col("email").alias("recipient_email")), "student_id")
                  .where(F.col("recipient_email").isNotNull())
                  .withColumn("recipient_type", F.lit("Student")).select(*out_cols))
    to_sups = (due.where(F.col("days_before").isin(rule_days(lambda r: r.notify_supervisor)))
               .join(_linked_supervisors(links, supervisor, ("Main", "Co")), "student_id")
               .withColumn("recipient_type", F.lit("Supervisor")).select(*out_cols))
    admin_rows = due.where(F.col("days_before").isin(rule_days(lambda r: r.notify_admin))).select(*cols)
    return to_student.unionByName(to_sups).unionByName(to_admins(admin_rows, supervisor).select(*out_cols))


def ppm_alerts(ppm: DataFrame, student: DataFrame, links: DataFrame, supervisor: DataFrame,
               email_log: DataFrame, as_of: str) -> DataFrame:
    """Critical alerts about students at risk or terminated by their review results."""
    standing = (derive.ppm_standing(ppm).where(F.col("standing").isin("AT RISK", "TERMINATED"))
                .join(student.select("student_id"), "student_id", "left_semi"))
    alerted = (day_of_log(email_log, as_of)
               .where((F.col("trigger_type") == "Auto") & F.upper(F.col("subject")).contains("PPM"))
               .select("student_id"))
    cand = standing.join(alerted, "student_id", "left_anti").select("student_id", "standing", "us_count")
    out = ["student_id", "standing", "us_count", "recipient_type", "recipient_email", "urgency_level"]
    to_sups = (cand.join(_linked_supervisors(links, supervisor), "student_id")
               .withColumn("recipient_type", F.lit("Supervisor")))
    to_adm = to_admins(cand.where(F.col("standing") == "TERMINATED"), supervisor)
    return (to_sups.unionByName(to_adm.select(*to_sups.columns))
            .withColumn("urgency_level", F.lit("Critical")).select(*out))


def reminder_band(days_left: Column, recipient_type: Column) -> Column:
    return (F.when(days_left <= 0, "overdue")
            .when((days_left >= 1) & (days_left <= 7), "urgent")
            .when((recipient_type == "Student") & (days_left <= 15), "soon")
            .otherwise("upcoming"))


def reminder_subject(milestone_id: Column, days_left: Column) -> Column:
    name = derive.milestone_name(milestone_id)
    return F.when(days_left > 0, F.format_string("Reminder: %s due in %d days", name, days_left)) \
        .otherwise(F.format_string("Action required: %s overdue", name))


def render_reminders(outbox: DataFrame, student: DataFrame, as_of: str) -> DataFrame:
    """Band, subject and body per reminder outbox row, worded for the student or for staff."""
    today = as_date(as_of)
    name = derive.milestone_name(F.col("milestone_id"))
    due_date = F.date_format(F.date_add(today, F.col("days_left")), "yyyy-MM-dd")
    when_text = F.when(F.col("days_left") > 0, F.format_string("is due in %d days", F.col("days_left"))) \
        .otherwise(F.format_string("was due %d days ago and is overdue", -F.col("days_left")))
    student_body = F.format_string(
        "Dear %s,\n\nyour %s, expected on %s, %s. Please agree the next steps with your "
        "supervisor.\n\nGraduate Office", F.col("student_name"), name, due_date, when_text)
    staff_body = F.format_string(
        "Dear colleague,\n\nthe %s of your student %s, expected on %s, %s.\n\nGraduate Office",
        name, F.col("student_name"), due_date, when_text)
    return (outbox.join(student.select("student_id", "student_name"), "student_id", "left")
            .withColumn("band", reminder_band(F.col("days_left"), F.col("recipient_type")))
            .withColumn("subject", reminder_subject(F.col("milestone_id"), F.col("days_left")))
            .withColumn("body", F.when(F.col("recipient_type") == "Student", student_body)
                        .otherwise(staff_body))
            .select(*outbox.columns, "band", "subject", "body"))


def render_ppm_alerts(alerts: DataFrame, student: DataFrame) -> DataFrame:
    """Subject and body of PPM alerts; every subject names PPM."""
    return (alerts.join(student.select("student_id", "student_name"), "student_id", "left")
            .withColumn("subject", F.format_string("PPM alert: %s is %s (%d unsatisfactory reviews)",
                                                   F.col("student_name"), F.col("standing"),
                                                   F.col("us_count")))
            .withColumn("body", F.format_string(
                "Dear colleague,\n\n%s has %d unsatisfactory PPM results and is now %s. Please "
                "review the progress plan.\n\nGraduate Office", F.col("student_name"),
                F.col("us_count"), F.col("standing"))))


def weekly_digest(milestones: DataFrame, student: DataFrame, predictions: DataFrame,
                  ppm: DataFrame, as_of: str) -> DataFrame:
    today = as_date(as_of)
    names = student.select("student_id", "student_name")
    open_ms = milestones.where(F.col("actual_date").isNull()).join(names, "student_id")
    e = F.col("expected_date")
    mname = derive.milestone_name(F.col("milestone_id"))
    due = open_ms.where(e.between(today, F.date_add(today, 7))).select(
        F.lit("due_7d").alias("section"), "student_id", "milestone_id",
        days_between(e, today).cast("double").alias("sort_value"),
        F.format_string("%s: %s due in %d days", F.col("student_name"), mname, days_between(e, today))
        .alias("line"))
    late = open_ms.where(e < today).select(
        F.lit("overdue").alias("section"), "student_id", "milestone_id",
        days_between(today, e).cast("double").alias("sort_value"),
        F.format_string("%s: %s overdue by %d days", F.col("student_name"), mname, days_between(today, e))
        .alias("line"))
    high = (current_predictions(predictions, "risk_label", "risk_score")
            .where(F.col("risk_label") == "High").join(names, "student_id")
            .select(F.lit("high_risk").alias("section"), "student_id",
                    F.lit(None).cast("bigint").alias("milestone_id"),
                    F.col("risk_score").cast("double").alias("sort_value"),
                    F.format_string("%s: high risk (score %s)", F.col("student_name"),
                                    F.col("risk_score").cast("string")).alias("line")))
    trouble = (derive.ppm_standing(ppm).where(F.col("standing").isin("AT RISK", "TERMINATED"))
               .join(names, "student_id")
               .select(F.lit("ppm_alert").alias("section"), "student_id",
                       F.lit(None).cast("bigint").alias("milestone_id"),
                       F.col("us_count").cast("double").alias("sort_value"),
                       F.format_string("%s: %s with %d unsatisfactory PPM results",
                                       F.col("student_name"), F.col("standing"), F.col("us_count"))
                       .alias("line")))
    order = F.when(F.col("section") == "due_7d", F.col("sort_value")).otherwise(-F.col("sort_value"))
    section_order = (F.when(F.col("section") == "due_7d", 1).when(F.col("section") == "high_risk", 2)
                     .when(F.col("section") == "overdue", 3).otherwise(4))
    return (due.unionByName(high).unionByName(late).unionByName(trouble)
            .orderBy(section_order, order, "student_id", "milestone_id"))


def alert_feed(milestones: DataFrame, student: DataFrame, predictions: DataFrame, as_of: str) -> DataFrame:
    today = as_date(as_of)
    names = student.select("student_id", "student_name")
    e = F.col("expected_date")
    warn = (milestones.where(F.col("actual_date").isNull() & e.between(today, F.date_add(today, 3)))
            .join(names, "student_id")
            .select(F.lit("warning").alias("level"), "student_id", "milestone_id",
                    days_between(e, today).alias("days_left"),
                    F.format_string("%s: %s due in %d days", F.col("student_name"),
                                    derive.milestone_name(F.col("milestone_id")), days_between(e, today))
                    .alias("message")))
    high = (current_predictions(predictions, "risk_label", "risk_score")
            .where(F.col("risk_label") == "High").join(names, "student_id")
            .select(F.lit("high").alias("level"), "student_id",
                    F.lit(None).cast("bigint").alias("milestone_id"), F.lit(None).cast("int").alias("days_left"),
                    F.format_string("%s is at high risk (score %s)", F.col("student_name"),
                                    F.col("risk_score").cast("string")).alias("message")))
    return warn.unionByName(high)
