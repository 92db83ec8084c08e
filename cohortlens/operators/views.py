"""Joined views of the records: rosters, the analytics cohort, milestone and review lists.

All joins are on student_id. The fixed 24-row programme table is broadcast;
every other side is shuffled once on student_id, and Spark reuses that
partitioning across the chain of joins instead of re-shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import as_date, days_between, whole_years
from cohortlens.functions.keys import current_predictions, first_outcomes
from cohortlens.functions.text import contains_folded
from cohortlens.operators import derive, risk


_PREDICTION_FIELDS = ("risk_score", "risk_label", "key_risk_factors", "model", "stage", "predicted_at")


def main_links(links: DataFrame, supervisor: DataFrame) -> DataFrame:
    """Each Main link with its supervisor's id and name (null when the supervisor is unknown)."""
    sup = supervisor.select(F.col("supervisor_id").alias("main_supervisor_id"),
                            F.col("name").alias("main_supervisor_name"))
    return (links.where(F.col("role") == "Main")
            .select("student_id", F.col("supervisor_id").alias("_sid"))
            .join(sup, F.col("_sid") == F.col("main_supervisor_id"), "left").drop("_sid"))


def with_program(student: DataFrame, program: DataFrame) -> DataFrame:
    """Students with a known programme, with its short name and faculty."""
    prog = program.select("program_id", "program_short_desc", "faculty_id", "faculty_description")
    return student.join(F.broadcast(prog), "program_id")


def student_roster(student: DataFrame, program: DataFrame, predictions: DataFrame,
                   links: DataFrame, supervisor: DataFrame) -> DataFrame:
    """One row per student and Main link (a null-supervisor row without one)."""
    current = current_predictions(predictions, "risk_label", "risk_score")
    return (with_program(student, program)
            .join(current, "student_id", "left")
            .join(main_links(links, supervisor), "student_id", "left")
            .select("student_id", "student_name", "student_id_number", "program_short_desc",
                    "faculty_description", "degree_type", "study_method", "risk_label",
                    "risk_score", "main_supervisor_id", "main_supervisor_name")
            .orderBy("student_name", "student_id"))


def analytics_wide(student: DataFrame, program: DataFrame, predictions: DataFrame,
                   milestones: DataFrame, ppm: DataFrame, links: DataFrame,
                   supervisor: DataFrame, as_of: str) -> DataFrame:
    """The wide analytics cohort: profile, programme, risk, main supervisor, RPD delay, reviews."""
    current = current_predictions(predictions, "risk_score", "risk_label", "key_risk_factors")
    standing = derive.ppm_standing(ppm)
    cohort = with_program(student, program)
    return (derive.with_milestone_delays(cohort, milestones, as_of, keep=["rpd_delay_days"])
            .join(current, "student_id", "left")
            .join(standing, "student_id", "left")
            .join(main_links(links, supervisor), "student_id", "left")
            .select("student_id", "student_name", "student_id_number", "degree_type", "study_method",
                    "gender", F.year("enrollment_date").alias("enrollment_year"),
                    "is_cross_discipline", "in_research_group", "weekly_work_hours",
                    "has_external_work", "family_support",
                    F.when(F.col("entry_gpa") != 0, F.col("entry_gpa")).alias("entry_gpa"),
                    F.col("program_short_desc").alias("program"),
                    F.col("faculty_description").alias("faculty"), "country_id", "funding_id",
                    F.col("main_supervisor_id").alias("supervisor_id"),
                    F.col("main_supervisor_name").alias("supervisor_name"),
                    "risk_score", "risk_label", "key_risk_factors",
                    "rpd_delay_days",
                    F.coalesce("us_count", F.lit(0)).alias("ppm_us_count"),
                    F.coalesce("total_reviews", F.lit(0)).alias("ppm_total"),
                    F.col("standing").alias("ppm_status")))


def milestone_matrix(milestones: DataFrame, student: DataFrame) -> DataFrame:
    return (milestones.join(student.select("student_id", "student_name"), "student_id")
            .select("id", "student_id", "student_name", "milestone_id", "expected_date",
                    "actual_date", "status")
            .orderBy("milestone_id", "student_name", "id"))


def _with_main_supervisor(rows: DataFrame, links: DataFrame, supervisor: DataFrame) -> DataFrame:
    return rows.join(main_links(links, supervisor), "student_id", "left")


def upcoming_deadlines(milestones: DataFrame, student: DataFrame, links: DataFrame,
                       supervisor: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Pending milestones due within ``days`` days, per Main link, soonest first."""
    today = as_date(as_of)
    due = (milestones.where((F.col("status") == "Pending")
                            & F.col("expected_date").between(today, F.date_add(today, days)))
           .join(student.select("student_id", "student_name"), "student_id"))
    return (_with_main_supervisor(due, links, supervisor)
            .select("id", "student_id", "student_name", "milestone_id", "expected_date",
                    days_between(F.col("expected_date"), today).alias("days_left"),
                    "main_supervisor_name")
            .orderBy("expected_date", "student_name", "id"))


def effectively_overdue(status: Column, expected: Column, today: Column) -> Column:
    return (status == "Overdue") | ((status == "Pending") & (expected < today))


def overdue_milestones(milestones: DataFrame, student: DataFrame, links: DataFrame,
                       supervisor: DataFrame, as_of: str) -> DataFrame:
    """Effectively overdue milestones, per Main link, oldest first."""
    today = as_date(as_of)
    late = (milestones.where(effectively_overdue(F.col("status"), F.col("expected_date"), today))
            .join(student.select("student_id", "student_name"), "student_id"))
    return (_with_main_supervisor(late, links, supervisor)
            .select("id", "student_id", "student_name", "milestone_id", "expected_date",
                    days_between(today, F.col("expected_date")).alias("days_overdue"),
                    "main_supervisor_name")
            .orderBy(F.col("expected_date").asc_nulls_last(), "id"))


def ppm_history(ppm: DataFrame, student: DataFrame) -> DataFrame:
    """Reviews with readable cycle and result and the student's overall standing."""
    standing = derive.ppm_standing(ppm).select("student_id", "us_count", "standing")
    return (ppm.join(student.select("student_id", "student_name"), "student_id")
            .join(standing, "student_id")
            .select("ppm_id", "student_id", "student_name", "ppm_year", "ppm_cycle",
                    F.when(F.col("ppm_cycle") == 1, "First Half")
                    .when(F.col("ppm_cycle") == 2, "Second Half")
                    .otherwise(F.col("ppm_cycle").cast("string")).alias("cycle_name"),
                    F.coalesce(F.col("result"), F.lit("Pending")).alias("result_text"),
                    "us_count", "standing")
            .orderBy("student_id", "ppm_year", "ppm_cycle", "ppm_id"))


def prediction_list(predictions: DataFrame, student: DataFrame, program: DataFrame,
                    as_of: str) -> DataFrame:
    """Current predictions with student, programme, faculty and the new-student flag."""
    tenure = derive.student_tenure(student, as_of).select("student_id", "is_new_student")
    return (current_predictions(predictions, *_PREDICTION_FIELDS)
            .join(with_program(student.select("student_id", "student_name", "program_id"), program),
                  "student_id")
            .join(tenure, "student_id")
            .select("student_id", "student_name", "program_short_desc", "faculty_description",
                    "risk_score", "risk_label", "key_risk_factors", "model", "stage",
                    "predicted_at", "is_new_student")
            .orderBy(F.col("risk_score").desc(), "student_id"))


def milestone_progress(student: DataFrame, milestones: DataFrame, term: str, as_of: str) -> DataFrame:
    """Milestones of students matching ``term``, with a days-remaining or overdue note."""
    today = as_date(as_of)
    matched = student.where(contains_folded(F.col("student_name"), term)
                            | contains_folded(F.col("student_id_number"), term))
    e = F.col("expected_date")
    gap = F.abs(days_between(e, today)).cast("string")
    note = (F.when((F.col("status") == "Pending") & e.isNotNull(),
                   F.when(e > today, F.concat(gap, F.lit(" days remaining")))
                   .when(e == today, F.lit("DUE TODAY"))
                   .otherwise(F.concat(gap, F.lit(" days overdue")))))
    return (milestones.join(matched.select("student_id", "student_name"), "student_id")
            .select("id", "student_id", "student_name", "milestone_id", "expected_date",
                    "actual_date", "status", note.alias("note")))


def student_profile(student: DataFrame, program: DataFrame, links: DataFrame,
                    supervisor: DataFrame, milestones: DataFrame, ppm: DataFrame,
                    predictions: DataFrame, as_of: str) -> DataFrame:
    """One nested document per student.

    Children are gathered per student with ``collect_list`` and sorted inside
    the row; each list is bounded by one student's own records.
    """
    today = as_date(as_of)
    sups = (links.join(supervisor.select("supervisor_id", "name", "email"), "supervisor_id", "left")
            .groupBy("student_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("role"), F.col("supervisor_id"), F.col("name"), F.col("email"),
                F.col("assigned_date")))).alias("supervisors")))
    ms = (milestones.groupBy("student_id")
          .agg(F.array_sort(F.collect_list(F.struct(
              "milestone_id", "id", "expected_date", "actual_date",
              F.col("status").alias("stored_status"),
              derive.status_dates(F.col("expected_date"), F.col("actual_date"), today)
              .alias("status")))).alias("milestones")))
    reviews = (ppm.groupBy("student_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   "ppm_year", "ppm_cycle", "ppm_id", "result", "verify_status", "verify_date")))
                   .alias("reviews")))
    current = current_predictions(predictions, *_PREDICTION_FIELDS).select(
        "student_id", F.struct("risk_score", "risk_label", "key_risk_factors", "model", "stage",
                               "predicted_at").alias("risk"))
    profile_cols = [c for c in student.columns if c != "student_id"]
    return (student.join(F.broadcast(program.select("program_id", "program_short_desc",
                                                    "faculty_description")), "program_id", "left")
            .select("student_id", F.struct(*profile_cols, "program_short_desc",
                                           "faculty_description").alias("profile"))
            .join(sups, "student_id", "left").join(ms, "student_id", "left")
            .join(reviews, "student_id", "left").join(current, "student_id", "left")
            .select("student_id", "profile",
                    F.coalesce("supervisors", F.array().cast(sups.schema["supervisors"].dataType))
                    .alias("supervisors"),
                    F.coalesce("milestones", F.array().cast(ms.schema["milestones"].dataType))
                    .alias("milestones"),
                    F.coalesce("reviews", F.array().cast(reviews.schema["reviews"].dataType))
                    .alias("reviews"),
                    "risk"))


def stage_feature_exprs() -> dict[str, Column]:
    """The 28 model-input columns beyond student_id, with defaults, as expressions over
    stage inputs that carry the profile and the first outcome's final_status."""
    return {
        "age_at_enrollment": F.coalesce(whole_years(F.col("date_of_birth"), F.col("enrollment_date")).cast("double"),
                                        F.lit(25.0)),
        "entry_gpa": F.coalesce(F.col("entry_gpa").cast("double"), F.lit(0.0)),
        "weekly_work_hours": F.coalesce(F.col("weekly_work_hours").cast("double"), F.lit(0.0)),
        "family_support": F.coalesce(F.col("family_support").cast("double"), F.lit(3.0)),
        "gender": F.coalesce(F.col("gender"), F.lit("Unknown")),
        "is_part_time": F.when(F.col("study_method") == "Part-time", 1.0).otherwise(0.0),
        "has_external_work": F.col("has_external_work").cast("double"),
        "in_research_group": F.col("in_research_group").cast("double"),
        "is_cross_discipline": F.col("is_cross_discipline").cast("double"),
        "is_phd": F.when(F.col("degree_type") == "PhD", 1.0).otherwise(0.0),
        "region": F.when(F.col("country_id") == 1, "Domestic").when(F.col("country_id").isNotNull(), "International")
        .otherwise("Unknown"),
        "discipline_group": F.coalesce(F.col("discipline_id").cast("string"), F.lit("Unknown")),
        "funding": F.coalesce(F.col("funding_id").cast("string"), F.lit("Unknown")),
        "marital_status": F.coalesce(F.col("marital_status"), F.lit("Single")),
        "months_enrolled": F.col("months_enrolled"),
        "rpd_delay_days": F.col("rpd_delay_days"),
        "rpd_completed": F.col("rpd_completed"),
        "publication_days": F.col("publication_days"),
        "seminar_delay_days": F.col("seminar_delay_days"),
        "seminar_completed": F.col("seminar_completed"),
        "ppm_us_count": F.col("ppm_us_count").cast("bigint"),
        "ppm_total": F.col("ppm_total").cast("bigint"),
        "ppm_us_rate": F.when(F.col("ppm_total") > 0, F.col("ppm_us_count") / F.col("ppm_total")).otherwise(0.0),
        "pubs_accepted": F.col("pubs_accepted"),
        "pubs_submitted": F.col("pubs_submitted"),
        "pubs_required": F.col("pubs_required"),
        "pub_deficit": F.col("pub_deficit"),
        "dropped_out": F.col("final_status") == "Dropped Out",
    }


def stage_input_rows(student: DataFrame, milestones: DataFrame, ppm: DataFrame, publications: DataFrame,
                     outcomes: DataFrame, as_of: str) -> DataFrame:
    """One row per student: stage inputs, profile and the first outcome's final status."""
    inputs = risk.stage_inputs(student, milestones, ppm, publications, as_of, carry=True)
    return inputs.join(first_outcomes(outcomes, "final_status"), "student_id", "left")


def stage_features(student: DataFrame, milestones: DataFrame, ppm: DataFrame,
                   publications: DataFrame, outcomes: DataFrame, as_of: str) -> DataFrame:
    """The 29-column per-student input of the staged risk model, defaults filled."""
    rows = stage_input_rows(student, milestones, ppm, publications, outcomes, as_of)
    return rows.select("student_id", *[e.alias(n) for n, e in stage_feature_exprs().items()])


def clustering_features(student: DataFrame, milestones: DataFrame, ppm: DataFrame,
                        outcomes: DataFrame, examiner_reports: DataFrame) -> DataFrame:
    """Flat clustering export: profile, three done-milestone delays, standing, examiner mean, outcome labels.

    Milestones are pivoted once (not joined three times); a delay stays null
    until the milestone is done, and the examiner mean until a report is in.
    """
    def done_delay(mid: int) -> Column:
        return F.min(F.when(F.col("milestone_id") == mid,
                            F.struct("id", days_between(F.col("actual_date"), F.col("expected_date"))
                                     .alias("d")))).alias(f"m{mid}")

    delays = (milestones.where(F.col("milestone_id").isin(1, 3, 4)).groupBy("student_id")
              .agg(done_delay(1), done_delay(3), done_delay(4)))
    standing = derive.ppm_standing(ppm)
    outcome = first_outcomes(outcomes, "final_status", "is_delayed")
    return (student.join(delays, "student_id", "left").join(standing, "student_id", "left")
            .join(outcome, "student_id", "left").join(derive.examiner_scores(examiner_reports), "student_id", "left")
            .select("student_id", "degree_type", "study_method", "gender", "country_id",
                    "discipline_id", "funding_id", "entry_gpa", "weekly_work_hours",
                    "family_support", "is_cross_discipline", "in_research_group",
                    F.col("m1.d").alias("rpd_delay_days"), F.col("m3.d").alias("publication_delay_days"),
                    F.col("m4.d").alias("seminar_delay_days"),
                    F.coalesce("us_count", F.lit(0)).alias("ppm_us_count"),
                    F.coalesce("total_reviews", F.lit(0)).alias("ppm_total"),
                    F.col("standing").alias("ppm_status"),
                    "examiner_score_avg", "final_status", "is_delayed"))
