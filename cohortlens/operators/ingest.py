"""Roster ingest: merge two registry extracts, normalise them and unpivot milestone dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import as_date
from cohortlens.operators import derive

# Wide date columns of the registry extract, by milestone: (expected, actual[, earliest start]).
MILESTONE_DATE_COLUMNS = {
    1: ("RPD_MAXDate", "RPD_ActualDate", None),
    3: ("PublicationRequirement_MAXDate", "PublicationRequirement_paper1_ActualDay", None),
    4: ("ThesisSem_MAXDate", "ThesisSem_ActualDate", "ThesisSem_StartDate"),
}


def _blank_to_null(c: Column) -> Column:
    t = F.trim(c.cast("string"))
    return F.when(t != "", t)


def merge_extracts(first: DataFrame, second: DataFrame, key: str = "Student_ID") -> tuple[DataFrame, DataFrame]:
    """Full join of two extracts on the trimmed key; the second wins shared columns.

    Rows with an empty key are dropped. Keys repeated within an extract and
    keys present in only one extract become rejects (key, reason) and are
    left out of the merge.
    """
    a = first.withColumn(key, _blank_to_null(F.col(key))).where(F.col(key).isNotNull())
    b = second.withColumn(key, _blank_to_null(F.col(key))).where(F.col(key).isNotNull())

    def repeated(df: DataFrame, label: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select(key, F.lit(f"repeated_in_{label}").alias("reason")))

    rejects = (repeated(a, "first").unionByName(repeated(b, "second"))
               .unionByName(a.select(key).distinct().join(b.select(key), key, "left_anti")
                            .withColumn("reason", F.lit("missing_from_second")))
               .unionByName(b.select(key).distinct().join(a.select(key), key, "left_anti")
                            .withColumn("reason", F.lit("missing_from_first"))))
    bad = rejects.select(key).distinct()
    a, b = a.join(bad, key, "left_anti"), b.join(bad, key, "left_anti")
    shared = [c for c in a.columns if c in b.columns and c != key]
    merged = a.alias("a").join(b.alias("b"), key).select(
        key, *[F.col(f"a.{c}") for c in a.columns if c not in shared and c != key],
        *[F.coalesce(F.col(f"b.{c}"), F.col(f"a.{c}")).alias(c) for c in shared],
        *[F.col(f"b.{c}") for c in b.columns if c not in shared and c != key])
    return merged, rejects


def address_from_name(name: Column, student_id: Column, domain: str) -> Column:
    """first.last@domain from a name (lower case, letters only per part), or the lower-cased
    ID for one-word names."""
    parts = F.split(F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\s]", "")), r"\s+")
    local = F.when(F.size(parts) >= 2, F.concat_ws(".", F.element_at(parts, 1), F.element_at(parts, -1))) \
        .otherwise(F.lower(F.trim(student_id)))
    return F.concat(local, F.lit(f"@{domain}"))


def normalise_roster(merged: DataFrame, program: DataFrame, domain: str = "student.univ.example") -> DataFrame:
    """Student rows from the merged extract: trimmed text, campus (default 1), programme id
    and degree from the short name (default the first programme, PhD), study mode
    (default Full-time) and a derived address."""
    prog = program.select(F.col("program_short_desc").alias("_p"), F.col("program_id").alias("_pid"),
                          F.when(F.upper(F.col("program_short_desc")).startswith("PHD"), "PhD")
                          .otherwise("Master").alias("_deg"))
    mode = F.lower(F.regexp_replace(F.trim(F.col("Study_Method")), r"[\s_-]+", "-"))
    rows = merged.join(F.broadcast(prog), F.upper(F.trim(F.col("Prog_short_Des"))) == F.upper(F.col("_p")), "left")
    first_program = program.agg(F.min("program_id")).first()[0]
    return rows.select(
        F.trim(F.col("Student_ID")).alias("student_id_number"),
        F.regexp_replace(F.trim(F.col("Name")), r"\s+", " ").alias("student_name"),
        address_from_name(F.col("Name"), F.col("Student_ID"), domain).alias("email"),
        F.coalesce(F.expr("try_cast(trim(CAMPUS_ID) AS BIGINT)"), F.lit(1)).cast("bigint").alias("campus_id"),
        _blank_to_null(F.col("Campus")).alias("campus_code"),
        F.coalesce(F.col("_pid"), F.lit(first_program)).cast("bigint").alias("program_id"),
        F.coalesce(F.col("_deg"), F.lit("PhD")).alias("degree_type"),
        F.when(mode == "part-time", "Part-time").otherwise("Full-time").alias("study_method"),
        F.to_date(_blank_to_null(F.col("Admission_Date"))).alias("enrollment_date"),
        *[F.to_date(_blank_to_null(F.col(c))).alias(c) for cols in MILESTONE_DATE_COLUMNS.values()
          for c in cols if c])


def unpivot_milestones(students: DataFrame, as_of: str) -> DataFrame:
    """Three milestone rows per student from the wide dates; actual dates after ``as_of``
    become null and the status follows the ingest rule."""
    today = as_date(as_of)
    rows = F.array(*[F.struct(F.lit(mid).cast("bigint").alias("milestone_id"),
                              (F.col(start) if start else F.lit(None).cast("date")).alias("earliest_start_date"),
                              F.col(exp).alias("expected_date"), F.col(act).alias("actual_date"))
                     for mid, (exp, act, start) in MILESTONE_DATE_COLUMNS.items()])
    flat = students.select("student_id_number", F.inline(rows))
    return flat.select("student_id_number", "milestone_id", "earliest_start_date", "expected_date",
                       F.when(F.col("actual_date") <= today, F.col("actual_date")).alias("actual_date"),
                       derive.status_ingest(F.col("expected_date"), F.col("actual_date"), today).alias("status"))


def default_main_links(students: DataFrame, program: DataFrame, supervisor: DataFrame, as_of: str,
                       defaults: DataFrame | None = None) -> DataFrame:
    """A Main supervisor link, dated ``as_of``, for each ingested student: the faculty's default
    supervisor from ``defaults`` (faculty_id, supervisor_id), or else the faculty's active
    supervisor with the lowest id. Students of a faculty without one get no link."""
    if defaults is None:
        defaults = (supervisor.where(F.col("is_active") & (F.col("role") != "Admin"))
                    .groupBy("faculty_id").agg(F.min("supervisor_id").alias("supervisor_id")))
    faculty = program.select("program_id", "faculty_id")
    return (students.join(F.broadcast(faculty), "program_id").join(defaults, "faculty_id")
            .select("student_id_number", "supervisor_id", F.lit("Main").alias("role"),
                    F.lit(as_of).cast("date").alias("assigned_date")))
