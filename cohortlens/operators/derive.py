"""Per-row and per-student derived facts: tenure, schedules, statuses, delays, standing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import as_date, days_between, whole_months, whole_years

# Milestone codes of the records system.
RPD, PPM, PUBLICATION, SEMINAR, THESIS_SUBMISSION, VIVA, FINAL_SUBMISSION = 1, 2, 3, 4, 5, 6, 7

MILESTONE_NAMES = {
    1: "Research Proposal Defence", 2: "Progress Review (PPM)", 3: "Publication Requirement",
    4: "Thesis Seminar", 5: "Thesis Submission", 6: "Viva Voce", 7: "Final Thesis Submission",
}

# Months after enrolment at which a milestone falls due, by (degree, study mode).
SCHEDULE_MONTHS = {
    RPD: {("Master", "Full-time"): 6, ("Master", "Part-time"): 9,
          ("PhD", "Full-time"): 9, ("PhD", "Part-time"): 12},
    PUBLICATION: {("Master", "Full-time"): 15, ("Master", "Part-time"): 15,
                  ("PhD", "Full-time"): 24, ("PhD", "Part-time"): 24},
    SEMINAR: {("Master", "Full-time"): 18, ("Master", "Part-time"): 18,
              ("PhD", "Full-time"): 30, ("PhD", "Part-time"): 30},
}
UNKNOWN_PLAN_MONTHS = 18


def milestone_name(milestone_id: Column) -> Column:
    expr = F.lit(None).cast("string")
    for mid, name in sorted(MILESTONE_NAMES.items(), reverse=True):
        expr = F.when(milestone_id == mid, F.lit(name)).otherwise(expr)
    return F.coalesce(expr, F.concat(F.lit("Milestone "), milestone_id.cast("string")))


def student_tenure(student: DataFrame, as_of: str) -> DataFrame:
    """Age at enrolment, whole months enrolled by ``as_of`` and the new-student flag."""
    today = as_date(as_of)
    months = whole_months(F.col("enrollment_date"), today)
    return student.select(
        "student_id",
        whole_years(F.col("date_of_birth"), F.col("enrollment_date")).alias("age_at_enrollment"),
        months.alias("months_enrolled"),
        (months <= 3).alias("is_new_student"))


def time_to_degree(outcome: DataFrame, student: DataFrame) -> DataFrame:
    """Months from enrolment to the actual end per outcome row, with both delay flags."""
    return (outcome.join(student.select("student_id", "enrollment_date"), "student_id")
            .select("outcome_id", "student_id",
                    F.when(F.col("actual_end_date").isNotNull(),
                           whole_months(F.col("enrollment_date"), F.col("actual_end_date")))
                    .alias("time_to_degree_months"),
                    (F.col("actual_end_date") > F.col("expected_end_date")).alias("delayed_by_dates"),
                    "is_delayed"))


def _schedule_months(milestone_id: int, degree: Column, method: Column) -> Column:
    expr = F.lit(UNKNOWN_PLAN_MONTHS)
    for (deg, mode), months in SCHEDULE_MONTHS[milestone_id].items():
        expr = F.when((degree == deg) & (method == mode), F.lit(months)).otherwise(expr)
    return expr


def milestone_schedule(student: DataFrame) -> DataFrame:
    """The Pending RPD, PPM, publication and seminar rows a student gets at enrolment.

    Due dates are enrolment plus N months with the day clamped to the target
    month's end; the PPM row is undated.
    """
    deg, mode, start = F.col("degree_type"), F.col("study_method"), F.col("enrollment_date")
    rows = F.array(
        *[F.struct(F.lit(mid).cast("bigint").alias("milestone_id"),
                   (F.add_months(start, _schedule_months(mid, deg, mode)) if mid != PPM
                    else F.lit(None).cast("date")).alias("expected_date"))
          for mid in (RPD, PPM, PUBLICATION, SEMINAR)])
    return (student.select("student_id", F.inline(rows))
            .select("student_id", "milestone_id", "expected_date",
                    F.lit(None).cast("date").alias("actual_date"),
                    F.lit("Pending").alias("status")))


def status_effective(status: Column, expected: Column, today: Column) -> Column:
    """Stored status, except Pending past its due date reads as Overdue."""
    return F.when((status == "Pending") & (expected < today), F.lit("Overdue")).otherwise(status)


def status_dates(expected: Column, actual: Column, today: Column) -> Column:
    """Status judged from dates alone; finishing late counts as Overdue."""
    return (F.when(expected.isNull(), "Pending")
            .when(actual.isNotNull(), F.when(actual <= expected, "Completed").otherwise("Overdue"))
            .when(expected < today, "Overdue").otherwise("Pending"))


def status_timeliness(expected: Column, actual: Column, today: Column) -> Column:
    """On Time, Submitted Late, Overdue, Pending or Not Scheduled."""
    return (F.when(actual.isNotNull() & (actual <= expected), "On Time")
            .when(actual > expected, "Submitted Late")
            .when(expected.isNotNull() & (expected < today), "Overdue")
            .when(expected.isNotNull(), "Pending").otherwise("Not Scheduled"))


def status_ingest(expected: Column, actual: Column, today: Column) -> Column:
    """Status assigned when loading registry dates: future completions are still Pending."""
    return (F.when(actual <= today, "Completed").when(actual > today, "Pending")
            .when(expected <= today, "Overdue").otherwise("Pending"))


def milestone_status(milestones: DataFrame, as_of: str) -> DataFrame:
    """Every milestone row under the five status definitions side by side."""
    today, e, a = as_date(as_of), F.col("expected_date"), F.col("actual_date")
    return milestones.select(
        "id", F.col("status").alias("status_stored"),
        status_effective(F.col("status"), e, today).alias("status_effective"),
        status_dates(e, a, today).alias("status_dates"),
        status_timeliness(e, a, today).alias("status_timeliness"),
        status_ingest(e, a, today).alias("status_ingest"))


def milestone_firsts(milestones: DataFrame) -> DataFrame:
    """Per student with milestone rows: the RPD, publication and seminar rows (lowest id
    of a repeated pair) as structs m1, m3, m4 of (id, expected_date, actual_date)."""
    def first_of(mid: int) -> Column:
        return F.min(F.when(F.col("milestone_id") == mid,
                            F.struct("id", "expected_date", "actual_date"))).alias(f"m{mid}")

    return (milestones.where(F.col("milestone_id").isin(RPD, PUBLICATION, SEMINAR))
            .groupBy("student_id").agg(first_of(RPD), first_of(PUBLICATION), first_of(SEMINAR)))


DELAY_COLUMNS = ["rpd_delay_days", "rpd_completed", "publication_days", "seminar_delay_days", "seminar_completed"]


def delay_columns(as_of: str) -> list[Column]:
    """Delay and completion columns from the m1 / m3 / m4 structs (missing rows count as 0)."""
    today = as_date(as_of)

    def delay(mid: int) -> Column:
        e, a = F.col(f"m{mid}.expected_date"), F.col(f"m{mid}.actual_date")
        return (F.when(a.isNotNull(), days_between(a, e))
                .when(e.isNotNull(), days_between(today, e)).otherwise(F.lit(0)))

    def done(mid: int) -> Column:
        return F.coalesce(F.col(f"m{mid}.id").isNotNull() & F.col(f"m{mid}.actual_date").isNotNull(), F.lit(False))

    pub_e, pub_a = F.col(f"m{PUBLICATION}.expected_date"), F.col(f"m{PUBLICATION}.actual_date")
    return [delay(RPD).cast("int").alias("rpd_delay_days"), done(RPD).alias("rpd_completed"),
            F.when(pub_a.isNotNull(), 0).when(pub_e.isNotNull(), days_between(today, pub_e))
            .otherwise(0).cast("int").alias("publication_days"),
            delay(SEMINAR).cast("int").alias("seminar_delay_days"), done(SEMINAR).alias("seminar_completed")]


def with_milestone_delays(rows: DataFrame, milestones: DataFrame, as_of: str,
                          keep: list[str] | None = None) -> DataFrame:
    """``rows`` (one per student) with the delay columns attached by a single join, so
    callers that already hold their students need no second scan of the student table."""
    joined = rows.join(milestone_firsts(milestones), "student_id", "left").select(*rows.columns, *delay_columns(as_of))
    return joined if keep is None else joined.select(*rows.columns, *keep)


def milestone_delay(student: DataFrame, milestones: DataFrame, as_of: str) -> DataFrame:
    """Per student: RPD, publication and seminar delay in days and completion flags.

    A repeated (student, milestone) pair uses its lowest id. Done: actual minus
    expected; open: as_of minus expected; undated or missing: 0. The
    publication delay is 0 once done.
    """
    return with_milestone_delays(student.select("student_id"), milestones, as_of)


def ppm_standing(ppm: DataFrame) -> DataFrame:
    """Per reviewed student: US count, total reviews and OK / AT RISK / TERMINATED."""
    return (ppm.groupBy("student_id")
            .agg(F.count_if(F.col("result") == "US").alias("us_count"),
                 F.count(F.lit(1)).alias("total_reviews"))
            .withColumn("standing", standing_label(F.col("us_count"))))


def standing_label(us_count: Column) -> Column:
    return (F.when(us_count >= 3, "TERMINATED").when(us_count == 2, "AT RISK").otherwise("OK"))


# The ten 1-5 score columns of an examiner report.
EXAMINER_SCORE_COLUMNS = ["score_motivation", "score_objectives", "score_literature", "score_methodology",
                          "score_data_collection", "score_analysis", "score_contribution", "score_references",
                          "score_rigour", "score_general"]


def examiner_scores(reports: DataFrame) -> DataFrame:
    """Per student: the mean over their reports of each report's mean of ten scores, and the
    number of reports. A report's mean is its score sum / 10 (decimal(3,2) as stored)."""
    total = None
    for c in EXAMINER_SCORE_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    per_report = reports.select("report_id", "student_id", (total / 10).cast("decimal(3,2)").alias("score_avg"))
    return per_report.groupBy("student_id").agg(F.avg("score_avg").cast("double").alias("examiner_score_avg"),
                                                 F.count(F.lit(1)).alias("reports"))
