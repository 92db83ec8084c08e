"""Selecting students: row scope, mailing audiences, searches and criteria filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import as_date
from cohortlens.functions.keys import current_predictions, first_outcomes
from cohortlens.functions.text import contains_folded, contains_lower, substring_pairs
from cohortlens.operators import derive
from cohortlens.operators.views import with_program

ADMIN_ROLES = ("Admin", "Both")


def admin_ids(supervisor: DataFrame, bound: int = 10_000) -> list[int] | None:
    """Ids of administrator accounts (any activity), collected only when at most ``bound``."""
    rows = supervisor.where(F.col("role").isin(*ADMIN_ROLES)).select("supervisor_id").limit(bound + 1).collect()
    return None if len(rows) > bound else [r[0] for r in rows]


def scope_to_user(supervisor: DataFrame, links: DataFrame, student: DataFrame) -> DataFrame:
    """(supervisor_id, student_id) pairs each staff account may see.

    Administrators see everyone. They are a handful of office accounts, so
    their ids are checked against a bound, collected, and each student row is
    expanded with them; above the bound the pairs come from a join instead.
    """
    students = student.select("student_id")
    ids = admin_ids(supervisor)
    if ids is not None:
        seen_by_admin = students.select(
            F.explode(F.array(*[F.lit(i) for i in ids]).cast("array<bigint>")).alias("supervisor_id"), "student_id")
    else:
        admins = supervisor.where(F.col("role").isin(*ADMIN_ROLES)).select("supervisor_id")
        seen_by_admin = students.crossJoin(admins)
    linked = (links.where(F.col("role").isin("Main", "Co")).select("supervisor_id", "student_id")
              .join(supervisor.where(~F.col("role").isin(*ADMIN_ROLES)).select("supervisor_id"),
                    "supervisor_id", "left_semi")
              .join(students, "student_id", "left_semi")
              .distinct())
    # admin pairs are unique by construction and never overlap the non-admin links,
    # so only the links are de-duplicated (no shuffle of the admin x student pairs)
    return seen_by_admin.select("supervisor_id", "student_id").unionByName(linked)


def audience_segments(student: DataFrame, milestones: DataFrame, predictions: DataFrame,
                      ppm: DataFrame, as_of: str) -> DataFrame:
    """Distinct (segment, student_id) for the eight named mailing audiences."""
    today = as_date(as_of)
    e = F.col("expected_date")
    open_row = F.col("actual_date").isNull()
    mid = F.col("milestone_id")
    def in_window(d: int) -> Column:
        return e.between(today, F.date_add(today, d))
    segs = F.array_compact(F.array(
        F.when(open_row & (mid == 1) & in_window(7), F.lit("rpd_due_7d")),
        F.when(open_row & (mid == 1) & in_window(30), F.lit("rpd_due_30d")),
        F.when(open_row & (mid == 1) & (e < today), F.lit("rpd_overdue")),
        F.when(open_row & (mid == 3) & in_window(30), F.lit("pub_due_30d"))))
    from_milestones = milestones.select("student_id", F.explode(segs).alias("segment"))
    current = current_predictions(predictions, "risk_label")
    from_risk = current.where(F.col("risk_label").isin("High", "Medium")).select(
        "student_id", F.when(F.col("risk_label") == "High", "high_risk")
        .otherwise("medium_risk").alias("segment"))
    from_ppm = (ppm.where(F.col("result") == "US").select("student_id").distinct()
                .select("student_id", F.lit("ppm_unsatisfactory").alias("segment")))
    reachable = student.where(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "student_id", F.lit("all_active").alias("segment"))
    return (from_milestones.unionByName(from_risk).unionByName(from_ppm)
            .join(student.select("student_id"), "student_id", "left_semi")
            .unionByName(reachable).distinct().select("segment", "student_id"))


def search_students(student: DataFrame, outcomes: DataFrame, links: DataFrame,
                    supervisor: DataFrame, term: str) -> DataFrame:
    """Students whose name or ID number contains ``term`` (case and accents ignored)."""
    matched = student.where(contains_folded(F.col("student_name"), term)
                            | contains_folded(F.col("student_id_number"), term))
    sup_list = (links.join(supervisor.select("supervisor_id", "name"), "supervisor_id")
                .groupBy("student_id")
                .agg(F.array_join(F.array_sort(F.collect_list(
                    F.format_string("%s (%s)", F.col("name"), F.col("role")))), ", ")
                    .alias("supervisors")))
    outcome = first_outcomes(outcomes, "final_status")
    return (matched.select("student_id", "student_name", "student_id_number", "degree_type")
            .join(outcome, "student_id", "left").join(sup_list, "student_id", "left")
            .select("student_id", "student_name", "student_id_number", "degree_type",
                    "final_status",
                    F.coalesce("supervisors", F.lit("Not assigned")).alias("supervisors")))


def students_by_supervisor(supervisor: DataFrame, links: DataFrame, student: DataFrame,
                           outcomes: DataFrame, term: str) -> DataFrame:
    """Links from supervisors whose name contains ``term`` to their students."""
    sups = supervisor.where(contains_folded(F.col("name"), term)).select(
        "supervisor_id", F.col("name").alias("supervisor_name"))
    outcome = first_outcomes(outcomes, "final_status")
    return (links.join(sups, "supervisor_id")
            .join(student.select("student_id", "student_name", "enrollment_date"), "student_id")
            .join(outcome, "student_id", "left")
            .select(F.col("id").alias("link_id"), "supervisor_id", "supervisor_name", "student_id",
                    "student_name", "role", "enrollment_date", "final_status"))


def list_students(student: DataFrame, program: DataFrame, outcomes: DataFrame,
                  degree_type: str | None = None, final_status: str | None = None) -> DataFrame:
    """Students with programme and outcome, optionally filtered, newest enrolment first."""
    outcome = first_outcomes(outcomes, "final_status")
    rows = with_program(student, program).join(outcome, "student_id", "left")
    if degree_type is not None:
        rows = rows.where(F.col("degree_type") == degree_type)
    if final_status is not None:
        rows = rows.where(F.col("final_status") == final_status)
    return (rows.select("student_id", "student_name", "student_id_number", "degree_type",
                        "study_method", "enrollment_date", "program_short_desc", "final_status")
            .orderBy(F.col("enrollment_date").desc(), "student_id"))


FILTER_KEYS = ("risk_label", "is_part_time", "degree_type", "has_external_work",
               "is_cross_discipline", "supervisor_name", "months_enrolled_min",
               "months_enrolled_max", "ppm_unsatisfactory", "rpd_overdue", "rpd_due_30d",
               "pub_deficit")


def filter_students(student: DataFrame, predictions: DataFrame, milestones: DataFrame,
                    ppm: DataFrame, links: DataFrame, supervisor: DataFrame,
                    publications: DataFrame, criteria: dict, as_of: str,
                    limit: int = 100) -> DataFrame:
    """AND of the given criteria; distinct students by name, first ``limit``.

    Joins are added only for the criteria that need them. The four flag
    criteria are ignored when false; an empty or unknown criteria set is an error.
    """
    given = {k: v for k, v in criteria.items() if k in FILTER_KEYS and v is not None}
    given = {k: v for k, v in given.items()
             if k not in ("ppm_unsatisfactory", "rpd_overdue", "rpd_due_30d", "pub_deficit") or v}
    if not given:
        raise ValueError(f"no usable filter criteria; known keys: {', '.join(FILTER_KEYS)}")
    today = as_date(as_of)
    current = current_predictions(predictions, "risk_label", "risk_score")
    rows = student.join(current, "student_id", "left")
    if "risk_label" in given:
        rows = rows.where(F.col("risk_label") == given["risk_label"])
    if "is_part_time" in given:
        rows = rows.where((F.col("study_method") == "Part-time") == F.lit(bool(given["is_part_time"])))
    if "degree_type" in given:
        wanted = "Master" if given["degree_type"] in ("Master", "Masters") else given["degree_type"]
        rows = rows.where(F.col("degree_type") == wanted)
    for flag in ("has_external_work", "is_cross_discipline"):
        if flag in given:
            rows = rows.where(F.col(flag) == F.lit(bool(given[flag])))
    if "months_enrolled_min" in given or "months_enrolled_max" in given:
        tenure = derive.student_tenure(student, as_of).select("student_id", "months_enrolled")
        rows = rows.join(tenure, "student_id")
        if "months_enrolled_min" in given:
            rows = rows.where(F.col("months_enrolled") >= int(given["months_enrolled_min"]))
        if "months_enrolled_max" in given:
            rows = rows.where(F.col("months_enrolled") <= int(given["months_enrolled_max"]))
    if "supervisor_name" in given:
        named = (links.join(supervisor.where(contains_folded(F.col("name"), given["supervisor_name"]))
                            .select("supervisor_id"), "supervisor_id", "left_semi")
                 .select("student_id"))
        rows = rows.join(named, "student_id", "left_semi")
    if given.get("ppm_unsatisfactory"):
        rows = rows.join(ppm.where(F.col("result") == "US").select("student_id"), "student_id", "left_semi")
    open_ms = milestones.where(F.col("actual_date").isNull())
    if given.get("rpd_overdue"):
        rows = rows.join(open_ms.where((F.col("milestone_id") == 1) & (F.col("expected_date") < today))
                         .select("student_id"), "student_id", "left_semi")
    if given.get("rpd_due_30d"):
        rows = rows.join(open_ms.where((F.col("milestone_id") == 1) & F.col("expected_date")
                                       .between(today, F.date_add(today, 30))).select("student_id"),
                         "student_id", "left_semi")
    if given.get("pub_deficit"):
        accepted = (publications.groupBy("student_id")
                    .agg(F.count_if(F.col("status").isin("Accepted", "Published")).alias("acc")))
        rows = (rows.join(accepted, "student_id", "left")
                .where(F.coalesce("acc", F.lit(0)) < F.when(F.col("degree_type") == "PhD", 2).otherwise(1))
                .drop("acc"))
    return (rows.select("student_id", "student_name", "student_id_number", "degree_type",
                        "study_method", F.coalesce("risk_label", F.lit("N/A")).alias("risk_label"),
                        "risk_score")
            .distinct().orderBy("student_name", "student_id").limit(limit))


def cross_filter(wide: DataFrame, faculty: str | None = None, degree_type: str | None = None,
                 study_method: str | None = None, risk_label: str | None = None,
                 enrollment_year: int | None = None, supervisor_id: int | None = None) -> DataFrame:
    """Rows of the analytics cohort passing every given equality filter."""
    rows = wide
    for col, value in (("faculty", faculty), ("degree_type", degree_type),
                       ("study_method", study_method), ("risk_label", risk_label),
                       ("enrollment_year", enrollment_year), ("supervisor_id", supervisor_id)):
        if value is not None:
            rows = rows.where(F.col(col) == F.lit(value))
    return rows.select("student_id", "supervisor_id", "faculty", "degree_type", "study_method",
                       "risk_label", "enrollment_year")


def directory_search(roster: DataFrame, supervisor: DataFrame, program: DataFrame, q: str) -> DataFrame:
    """Directory hits over students (name, ID, main supervisor) and supervisors (name, staff ID, faculty)."""
    students = roster.where(contains_lower(F.col("student_name"), q)
                            | contains_lower(F.col("student_id_number"), q)
                            | contains_lower(F.col("main_supervisor_name"), q)).select(
        F.lit("student").alias("kind"), F.col("student_id").alias("id"))
    faculties = program.select("faculty_id", "faculty_description").distinct()
    by_faculty = (supervisor.join(F.broadcast(faculties), "faculty_id")
                  .where(contains_lower(F.col("faculty_description"), q)).select("supervisor_id"))
    direct = supervisor.where(contains_lower(F.col("name"), q)
                              | contains_lower(F.col("staff_id"), q)).select("supervisor_id")
    sups = direct.unionByName(by_faculty).select(F.lit("supervisor").alias("kind"),
                                                 F.col("supervisor_id").alias("id"))
    return students.unionByName(sups).distinct()


def resolve_recipients(terms: DataFrame, student: DataFrame, supervisor: DataFrame) -> DataFrame:
    """For each (term_id, kind, term), the first person whose name or ID contains the term.

    ``kind`` is 'student' or 'supervisor'; matching ignores case and accents
    and the lowest id wins. Of the people who share a name only the first is
    looked at, and terms are not compared with every name (:func:`substring_pairs`).
    """
    people = (student.select(F.lit("student").alias("kind"), F.col("student_id").alias("person_id"),
                             F.col("student_name").alias("name"),
                             F.col("student_id_number").alias("code"), F.col("email"))
              .unionByName(supervisor.select(F.lit("supervisor").alias("kind"),
                                             F.col("supervisor_id").alias("person_id"), "name",
                                             F.col("staff_id").alias("code"), "email")))
    person = F.struct("person_id", "name", "code", "email")
    named = (people.select("kind", person.alias("p"), F.explode(F.array("name", "code")).alias("_text"))
             .groupBy("kind", "_text").agg(F.min("p").alias("p")))
    best = (named.join(substring_pairs(named.select("_text"), terms.select("term")).hint("merge"), "_text")
            .groupBy("kind", F.col("_term").alias("term")).agg(F.min("p").alias("p")))
    first = terms.join(best, ["kind", "term"]).groupBy("term_id").agg(F.min("p").alias("p"))
    return (terms.join(first, "term_id", "left")
            .select("term_id", "kind", "term", F.col("p.person_id").alias("person_id"),
                    F.col("p.name").alias("name"), F.col("p.code").alias("code"),
                    F.col("p.email").alias("email"),
                    F.col("p.person_id").isNotNull().alias("resolved")))


def reminder_context(requests: DataFrame, student: DataFrame, milestones: DataFrame,
                     as_of: str) -> DataFrame:
    """For each (request_id, student_term, milestone_term): the first matching student
    (lowest student_id) and, among that student's milestones whose name contains the
    milestone term, the lowest row id; with the due date and an overdue or due-today note.

    The first milestone row is found for each name of a student and of a milestone, then for
    each student term, so no request is paired with every student it matches."""
    today = as_date(as_of)
    ms = milestones.select("id", "student_id", "milestone_id", "expected_date", "actual_date", "status",
                           derive.milestone_name(F.col("milestone_id")).alias("milestone_name"))
    row = F.struct("student_id", "id", "student_name", "email", "milestone_id", "milestone_name",
                   "expected_date", "actual_date", "status")
    named = (student.select("student_id", "student_name", "student_id_number", "email").join(ms, "student_id")
             .select("milestone_name", row.alias("m"), F.explode(F.array("student_name", "student_id_number")).alias("_text"))
             .groupBy("_text", "milestone_name").agg(F.min("m").alias("m")))
    texts = student.select(F.explode(F.array("student_name", "student_id_number")))
    best = (named.join(substring_pairs(texts, requests.select("student_term")).hint("merge"), "_text")
            .groupBy(F.col("_term").alias("student_term"), "milestone_name").agg(F.min("m").alias("m")))
    first = (requests.join(best, "student_term")
             .where(contains_folded_col(F.col("milestone_name"), F.col("milestone_term")))
             .groupBy("request_id").agg(F.min("m").alias("m")))
    e = F.col("m.expected_date")
    note = (F.when(F.col("m.actual_date").isNotNull(), F.lit(None))
            .when(e < today, F.format_string("overdue by %d days", F.datediff(today, e)))
            .when(e == today, F.lit("due today")))
    return (requests.join(first, "request_id", "left")
            .select("request_id", "student_term", "milestone_term",
                    F.col("m.student_id").alias("student_id"), F.col("m.student_name").alias("student_name"),
                    F.col("m.email").alias("email"), F.col("m.id").alias("milestone_row_id"),
                    F.col("m.milestone_name").alias("milestone_name"),
                    e.alias("expected_date"), note.alias("note")))


def contains_folded_col(col: Column, term: Column) -> Column:
    return F.collate(col, "UNICODE_CI_AI").contains(F.collate(term, "UNICODE_CI_AI"))
