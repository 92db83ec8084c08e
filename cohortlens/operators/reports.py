"""Cohort reports: counts, rates, distributions, crosstabs and top lists.

Aggregations run partial-then-final, so a hot key is combined inside each
task before anything is shuffled. Small result sets (one row per faculty,
label or milestone) are zero-filled from fixed spines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import as_date, days_between, utc_date, whole_months
from cohortlens.functions.keys import current_predictions, first_outcomes, global_rank
from cohortlens.operators import derive
from cohortlens.operators.views import effectively_overdue, with_program

RISK_LABELS = ("High", "Medium", "Low")
FINAL_STATUSES = ("Graduated On-time", "Graduated Delayed", "Dropped Out", "Ongoing")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


def _half_up(x: Column, digits: int = 1) -> Column:
    return F.round(x, digits)


def dashboard_summary(student: DataFrame, outcomes: DataFrame, milestones: DataFrame,
                      ppm: DataFrame, as_of: str) -> DataFrame:
    """Home-page counters in one row, each a conditional aggregate over one scan."""
    today = as_date(as_of)
    students = student.select("student_id")
    total = students.agg(F.count(F.lit(1)).alias("total_students"))
    outc = (outcomes.join(students, "student_id", "left_semi")
            .agg(_count_if(F.col("final_status") == "Graduated On-time").alias("graduated_on_time"),
                 _count_if(F.col("final_status") == "Graduated Delayed").alias("graduated_delayed"),
                 _count_if(F.col("final_status") == "Dropped Out").alias("dropped_out"),
                 _count_if(F.col("final_status") == "Ongoing").alias("ongoing")))
    e, s = F.col("expected_date"), F.col("status")
    per_student = (milestones.groupBy("student_id").agg(
        F.bool_or(effectively_overdue(s, e, today)).alias("o"),
        F.bool_or((s == "Pending") & e.between(today, F.date_add(today, 7))).alias("d7"),
        F.bool_or((s == "Pending") & e.between(today, F.date_add(today, 30))).alias("d30")))
    ms = per_student.agg(_count_if(F.col("o")).alias("overdue_students"),
                         _count_if(F.col("d7")).alias("due_7_students"),
                         _count_if(F.col("d30")).alias("due_30_students"))
    at_risk = derive.ppm_standing(ppm).agg(_count_if(F.col("standing") == "AT RISK")
                                           .alias("at_risk_students"))
    return total.crossJoin(outc).crossJoin(ms).crossJoin(at_risk)


def analytics_summary(student: DataFrame, outcomes: DataFrame, milestones: DataFrame,
                      ppm: DataFrame, as_of: str) -> DataFrame:
    """The cohort at a glance as (metric, value) rows: students in all and by degree and final
    status, and how many are overdue, due soon, at risk or terminated."""
    counters = dashboard_summary(student, outcomes, milestones, ppm, as_of)
    single = {"students": "total_students", "overdue_students": "overdue_students",
              "due_30_students": "due_30_students", "at_risk_students": "at_risk_students"}
    fixed = counters.select(F.explode(F.create_map(*[x for m, c in single.items() for x in (F.lit(m), F.col(c))]))
                            .alias("metric", "value"))
    terminated = derive.ppm_standing(ppm).agg(_count_if(F.col("standing") == "TERMINATED").alias("value"))
    known = outcomes.join(student.select("student_id"), "student_id", "left_semi")
    parts = [(df.where(F.col(c).isNotNull()).groupBy(F.concat(F.lit(kind), F.col(c)).alias("metric"))
              .agg(F.count(F.lit(1)).alias("value")))
             for df, c, kind in ((student, "degree_type", "degree:"), (known, "final_status", "status:"))]
    return (fixed.unionByName(terminated.select(F.lit("terminated_students").alias("metric"), "value"))
            .unionByName(parts[0]).unionByName(parts[1]))


def facet_values(student: DataFrame, program: DataFrame) -> DataFrame:
    """The faculties and enrolment years that occur among students with a known programme."""
    known = student.select("program_id", F.year("enrollment_date").cast("string").alias("enrollment_year")).join(
        F.broadcast(program.select("program_id", F.col("faculty_description").alias("faculty"))), "program_id")
    return (known.select(F.explode(F.create_map(F.lit("faculty"), F.col("faculty"), F.lit("enrollment_year"),
                                                F.col("enrollment_year"))).alias("facet", "value"))
            .where("value is not null").distinct().orderBy("facet", "value"))


def reminder_response(email_log: DataFrame, milestones: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Per milestone and urgency: reminders that have had ``days`` to work, how many came after
    the milestone was completed, and how many were followed by completion in that time."""
    sent = utc_date(F.col("sent_at"))
    reminders = (email_log.where((F.col("trigger_type") == "Auto") & (F.col("recipient_type") == "Student")
                                 & F.col("milestone_id").isNotNull() & (F.date_add(sent, days) <= as_date(as_of)))
                 .select("log_id", "student_id", "milestone_id", "urgency_level", sent.alias("d")).dropDuplicates(["log_id"]))
    done = milestones.groupBy("student_id", "milestone_id").agg(F.min("actual_date").alias("done"))
    return (reminders.join(done, ["student_id", "milestone_id"]).groupBy("milestone_id", "urgency_level")
            .agg(F.count(F.lit(1)).alias("reminders"), _count_if(F.col("done") < F.col("d")).alias("already_done"),
                 _count_if(F.col("done").between(F.col("d"), F.date_add("d", days))).alias("completed_30d"))
            .withColumn("response_rate", F.try_divide(F.col("completed_30d"), F.col("reminders") - F.col("already_done"))))


def supervisor_load(supervisor: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct students per supervisor, zeros kept, with the cap and at-limit flag."""
    counts = (links.select("supervisor_id", "student_id").distinct().groupBy("supervisor_id")
              .agg(F.count(F.lit(1)).alias("student_count")))
    n = F.coalesce(F.col("student_count"), F.lit(0))
    return (supervisor.join(counts, "supervisor_id", "left")
            .select("supervisor_id", "name", "role", "is_active", n.alias("student_count"),
                    "max_students",
                    F.coalesce(F.col("max_students").isNotNull() & (n >= F.col("max_students")),
                               F.lit(False)).alias("at_limit")))


def _student_outcomes(student: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each student's first outcome with its time to degree in months."""
    first = first_outcomes(outcomes, "final_status", "is_delayed", "actual_end_date")
    return (first.join(student.select("student_id", "enrollment_date"), "student_id")
            .select("student_id", "final_status", "is_delayed",
                    F.when(F.col("actual_end_date").isNotNull(),
                           whole_months(F.col("enrollment_date"), F.col("actual_end_date")))
                    .alias("time_to_degree_months")))


def faculty_outcomes(student: DataFrame, program: DataFrame, outcomes: DataFrame) -> DataFrame:
    rows = (with_program(student.select("student_id", "program_id", "enrollment_date"), program)
            .join(_student_outcomes(student, outcomes), "student_id", "left"))
    fs = F.col("final_status")
    return (rows.groupBy("faculty_id", "faculty_description")
            .agg(F.count(F.lit(1)).alias("students"),
                 _count_if(fs == "Graduated On-time").alias("on_time"),
                 _count_if(fs == "Graduated Delayed").alias("delayed"),
                 _count_if(fs == "Dropped Out").alias("dropped_out"),
                 _count_if(fs == "Ongoing").alias("ongoing"),
                 _half_up(F.avg("time_to_degree_months")).alias("avg_months"))
            .withColumn("delay_rate", _half_up(100.0 * F.col("delayed") / F.col("students")))
            .select("faculty_id", "faculty_description", "students", "on_time", "delayed",
                    "dropped_out", "ongoing", "avg_months", "delay_rate"))


def _delay_by(student: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    rows = (student.where(F.col(key).isNotNull()).select("student_id", key)
            .join(_student_outcomes(student, outcomes), "student_id", "left"))
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("students"),
                 _count_if(F.col("is_delayed")).alias("delayed"),
                 _half_up(F.avg("time_to_degree_months")).alias("avg_months"))
            .select(key, "students", "delayed",
                    _half_up(100.0 * F.col("delayed") / F.col("students")).alias("delay_rate"),
                    "avg_months"))


def discipline_outcomes(student: DataFrame, outcomes: DataFrame) -> DataFrame:
    return _delay_by(student, outcomes, "discipline_id")


def funding_outcomes(student: DataFrame, outcomes: DataFrame) -> DataFrame:
    return _delay_by(student, outcomes, "funding_id")


def milestone_completion(milestones: DataFrame) -> DataFrame:
    s = F.col("status")
    both = F.col("actual_date").isNotNull() & F.col("expected_date").isNotNull()
    delay = F.when(both, days_between(F.col("actual_date"), F.col("expected_date")))
    return (milestones.groupBy("milestone_id")
            .agg(F.count(F.lit(1)).alias("total"), _count_if(s == "Completed").alias("completed"),
                 _count_if(s == "Pending").alias("pending"), _count_if(s == "Overdue").alias("overdue"),
                 F.avg(delay).alias("_d"))
            .select("milestone_id", "total", "completed", "pending", "overdue",
                    _half_up(100.0 * F.col("completed") / F.col("total")).alias("completion_pct"),
                    _half_up(F.coalesce("_d", F.lit(0.0))).alias("avg_delay_days")))


def milestone_timeliness(milestones: DataFrame, as_of: str) -> DataFrame:
    today = as_date(as_of)
    e, a = F.col("expected_date"), F.col("actual_date")
    return (milestones.groupBy("milestone_id")
            .agg(_count_if(a.isNotNull() & e.isNotNull() & (a <= e)).alias("on_time"),
                 _count_if(a.isNotNull() & e.isNotNull() & (a > e)).alias("late"),
                 _count_if(a.isNull() & (e >= today)).alias("pending"),
                 _count_if(a.isNull() & (e < today)).alias("overdue")))


def rpd_status_counts(milestones: DataFrame, as_of: str) -> DataFrame:
    today = as_date(as_of)
    bucket = derive.status_timeliness(F.col("expected_date"), F.col("actual_date"), today)
    return (milestones.where(F.col("milestone_id") == derive.RPD)
            .groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count")))


def milestone_effective_counts(milestones: DataFrame, student: DataFrame, program: DataFrame,
                               as_of: str) -> DataFrame:
    today = as_date(as_of)
    cohort = with_program(student.select("student_id", "program_id"), program).select("student_id")
    eff = derive.status_effective(F.col("status"), F.col("expected_date"), today)
    return (milestones.join(cohort, "student_id", "left_semi").groupBy("milestone_id")
            .agg(_count_if(eff == "Completed").alias("completed"),
                 _count_if(eff == "Pending").alias("pending"),
                 _count_if(eff == "Overdue").alias("overdue")))


def publication_counts(publications: DataFrame) -> DataFrame:
    s = F.col("status")
    bucket = (F.when(s.isin("Accepted", "Published"), "Accepted / Published")
              .when(s.isin("Under Review", "Submitted"), "Under Review")
              .when(s == "Rejected", "Rejected").otherwise(s))
    return publications.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))


def ppm_result_counts(ppm: DataFrame) -> DataFrame:
    return ppm.groupBy("result").agg(F.count(F.lit(1)).alias("count"))


def _label_spine(spark) -> DataFrame:
    return spark.createDataFrame([(lbl, i + 1) for i, lbl in enumerate(RISK_LABELS)],
                                 "risk_label string, position int")


def risk_distribution(predictions: DataFrame) -> DataFrame:
    """Current predictions per label, zero-filled, ordered High, Medium, Low."""
    counts = (current_predictions(predictions, "risk_label")
              .groupBy("risk_label").agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy())
    return (_label_spine(predictions.sparkSession).join(counts, "risk_label", "left")
            .select("risk_label", "position", F.coalesce("count", F.lit(0)).alias("count"))
            .withColumn("pct", F.coalesce(_half_up(100.0 * F.col("count") / F.nullif(total, F.lit(0))),
                                          F.lit(0.0)))
            .orderBy("position"))


def stage_distribution(predictions: DataFrame) -> DataFrame:
    return (current_predictions(predictions, "model", "stage").groupBy("model", "stage")
            .agg(F.count(F.lit(1)).alias("count")))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("final_status").agg(F.count(F.lit(1)).alias("count"))


def enrollment_by_month(student: DataFrame) -> DataFrame:
    return (student.groupBy(F.date_format("enrollment_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("count")))


def enrollment_by_year(student: DataFrame, degree_type: str | None = None) -> DataFrame:
    """Students per enrolment year matching the filter, zero-filled over every year."""
    match = F.lit(True) if degree_type is None else (F.col("degree_type") == degree_type)
    return (student.groupBy(F.year("enrollment_date").alias("year"))
            .agg(_count_if(match).alias("count")))


def headcount_by_dimension(student: DataFrame, program: DataFrame) -> DataFrame:
    """Students per faculty, discipline, funding and country in one aggregation pass."""
    rows = student.join(F.broadcast(program.select("program_id", "faculty_description")),
                        "program_id", "left")
    pairs = F.array(
        F.struct(F.lit("faculty").alias("dimension"), F.col("faculty_description").alias("value")),
        *[F.struct(F.lit(dim).alias("dimension"), F.col(col).cast("string").alias("value"))
          for dim, col in (("discipline", "discipline_id"), ("funding", "funding_id"),
                           ("country", "country_id"))])
    return (rows.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("students"))
            .orderBy("dimension", F.col("students").desc(), "value"))


def risk_by_faculty(student: DataFrame, program: DataFrame, predictions: DataFrame) -> DataFrame:
    current = current_predictions(predictions, "risk_label")
    label = F.coalesce(F.col("risk_label"), F.lit("Low"))
    return (with_program(student.select("student_id", "program_id"), program)
            .join(current, "student_id", "left")
            .groupBy("faculty_description")
            .agg(_count_if(label == "High").alias("high"), _count_if(label == "Medium").alias("medium"),
                 _count_if(label == "Low").alias("low")))


def cohort_kpis(student: DataFrame, program: DataFrame, predictions: DataFrame,
                milestones: DataFrame, as_of: str) -> DataFrame:
    cohort = with_program(student, program).select("student_id")
    current = current_predictions(predictions, "risk_label", "risk_score")
    rows = derive.with_milestone_delays(cohort, milestones, as_of, keep=["rpd_delay_days"]) \
        .join(current, "student_id", "left")
    agg = rows.agg(F.count(F.lit(1)).alias("total"),
                   _count_if(F.col("risk_label") == "High").alias("high"),
                   F.avg(F.col("risk_score").cast("double")).alias("_avg"),
                   _count_if(F.col("rpd_delay_days") > 0).alias("_late"))
    total = F.col("total")
    return agg.select(
        "total", "high",
        F.when(total > 0, _half_up(100.0 * F.col("high") / total)).otherwise(0.0).alias("high_pct"),
        F.when(total > 0, F.coalesce(_half_up(F.col("_avg")), F.lit(0.0))).otherwise(0.0).alias("avg_score"),
        F.when(total > 0, F.round(100.0 * F.col("_late") / total, 0)).otherwise(0).cast("int")
        .alias("overdue_pct"))


def ppm_open_slots(ppm: DataFrame) -> DataFrame:
    return (ppm.groupBy("student_id", "ppm_year")
            .agg(F.count(F.lit(1)).alias("cycles_used"), F.bool_or(F.col("ppm_cycle") == 1).alias("_has1"))
            .select("student_id", "ppm_year", "cycles_used", (F.col("cycles_used") >= 2).alias("full"),
                    F.when(F.col("cycles_used") >= 2, F.lit(None))
                    .when(F.col("_has1"), F.lit(2)).otherwise(F.lit(1)).cast("int").alias("next_cycle")))


def scoped_summary(supervisor: DataFrame, links: DataFrame, student: DataFrame,
                   predictions: DataFrame, milestones: DataFrame, as_of: str) -> DataFrame:
    """Per staff account, counts over the students it may see, zeros kept.

    Admin accounts see everyone, so their row is the one global aggregate
    attached to each admin instead of a product of admins and students.
    """
    today = as_date(as_of)
    e, s = F.col("expected_date"), F.col("status")
    ms_flags = (milestones.groupBy("student_id")
                .agg(F.bool_or(effectively_overdue(s, e, today)).alias("overdue"),
                     F.bool_or((s == "Pending") & e.between(today, F.date_add(today, 30))).alias("due_30")))
    flags = (student.select("student_id")
             .join(current_predictions(predictions, "risk_label"), "student_id", "left")
             .join(ms_flags, "student_id", "left"))

    def counts(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("total"), _count_if(F.col("risk_label") == "High").alias("high"),
            _count_if(F.col("risk_label") == "Medium").alias("medium"),
            _count_if(F.col("risk_label") == "Low").alias("low"),
            _count_if(F.col("overdue")).alias("overdue"), _count_if(F.col("due_30")).alias("due_30"))

    is_admin = F.col("role").isin("Admin", "Both")
    staff = supervisor.where(~is_admin).select("supervisor_id")
    visible = (links.where(F.col("role").isin("Main", "Co")).select("supervisor_id", "student_id")
               .join(staff, "supervisor_id", "left_semi").distinct())
    per_staff = counts(visible.join(flags, "student_id"), ["supervisor_id"])
    everyone = counts(flags.withColumn("_k", F.lit(1)), ["_k"]).drop("_k")
    admins = supervisor.where(is_admin).select("supervisor_id").crossJoin(F.broadcast(everyone))
    cols = ["total", "high", "medium", "low", "overdue", "due_30"]
    merged = per_staff.unionByName(admins)
    return (supervisor.select("supervisor_id").join(merged, "supervisor_id", "left")
            .select("supervisor_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]))


def demographic_shares(student: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               F.coalesce(F.col(d), F.lit("Unknown")).alias("value"))
                      for d in ("degree_type", "study_method", "gender")])
    counts = (student.select(F.inline(pairs)).groupBy("dimension", "value")
              .agg(F.count(F.lit(1)).alias("count")))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("dimension")))


def _ranked_top(df: DataFrame, order: list, n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_risk_factors(predictions: DataFrame, n: int = 10) -> DataFrame:
    counts = (current_predictions(predictions, "key_risk_factors")
              .select(F.explode("key_risk_factors").alias("factor"))
              .groupBy("factor").agg(F.count(F.lit(1)).alias("count")))
    return _ranked_top(counts, [F.col("count").desc(), F.col("factor")], n).select("rank", "factor", "count")


def top_countries(student: DataFrame, n: int = 8) -> DataFrame:
    counts = (student.groupBy(F.coalesce(F.col("country_id").cast("string"), F.lit("Unknown"))
                              .alias("country")).agg(F.count(F.lit(1)).alias("students")))
    return _ranked_top(counts, [F.col("students").desc(), F.col("country")], n).select(
        "rank", "country", "students")


def recent_emails(email_log: DataFrame, student: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` newest distinct log entries with the student's name.

    Repeated log rows are exact copies, so the newest distinct entries are the
    distinct prefix of the newest raw rows: take a top-k of raw rows (no full
    shuffle), de-duplicate that handful, and widen k only if copies crowded it.
    """
    order = [F.col("sent_at").desc(), F.col("log_id").desc()]
    entries = email_log.join(student.select("student_id", "student_name"), "student_id")
    k = max(limit * 2, limit + 16)
    while True:
        head = entries.orderBy(*order).limit(k).dropDuplicates(["log_id"])
        found = head.count()
        if found >= limit or k >= entries.count():
            break
        k *= 4
    return (_ranked_top(head, order, limit)
            .select("rank", "log_id", "student_id", "student_name", "recipient_type",
                    "recipient_email", "subject", "trigger_type", "urgency_level", "sent_at"))


def risk_watchlist(predictions: DataFrame, student: DataFrame, label: str = "High") -> DataFrame:
    """Students currently carrying ``label``, highest score first, with their first reason."""
    rows = (current_predictions(predictions, "risk_label", "risk_score", "key_risk_factors")
            .where(F.col("risk_label") == label)
            .join(student.select("student_id", "student_name"), "student_id")
            .select("student_id", "student_name", "risk_score",
                    F.try_element_at("key_risk_factors", F.lit(1)).alias("top_factor")))
    return global_rank(rows, [F.col("risk_score").desc(), F.col("student_id")]).select(
        "rank", "student_id", "student_name", "risk_score", "top_factor")


def risk_delay_series(student: DataFrame, milestones: DataFrame, predictions: DataFrame,
                      as_of: str) -> DataFrame:
    current = current_predictions(predictions, "risk_label", "risk_score")
    named = student.select("student_id", "student_name").join(current, "student_id")
    return (derive.with_milestone_delays(named, milestones, as_of, keep=["rpd_delay_days"])
            .select("student_id", "risk_label", "rpd_delay_days",
                    F.coalesce("risk_score", F.lit(0).cast("decimal(5,2)")).alias("risk_score"),
                    "student_name"))


def delay_quantiles_approx(milestones: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delay quartiles and 90th percentile per milestone (bounded-memory sketch)."""
    delay = days_between(F.col("actual_date"), F.col("expected_date"))
    q = F.percentile_approx(delay, [0.25, 0.5, 0.75, 0.9], accuracy)
    return (milestones.where(F.col("actual_date").isNotNull() & F.col("expected_date").isNotNull())
            .groupBy("milestone_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("milestone_id", "n", *[F.col("_q")[i].cast("int").alias(n)
                                           for i, n in enumerate(("p25", "p50", "p75", "p90"))]))


def distinct_recipients_approx(email_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct messages and approximate (HyperLogLog++) distinct recipients per month.

    Log entries are de-duplicated first (copies share their log_id), so the
    monthly aggregation counts rows and keeps one sketch per month rather
    than one per (month, message).
    """
    month = F.date_format(utc_date(F.col("sent_at")), "yyyy-MM")
    entries = email_log.select("log_id", "recipient_email", month.alias("month")).dropDuplicates(["log_id"])
    return (entries.groupBy("month")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("recipient_email", rsd).alias("recipients")))


def run_summary(predictions: DataFrame) -> DataFrame:
    """Per scoring run (model, UTC day): counts by label and stage and score statistics."""
    rows = predictions.dropDuplicates(["prediction_id"])
    score = F.col("risk_score").cast("double")
    return (rows.groupBy("model", utc_date(F.col("predicted_at")).alias("run_date"))
            .agg(F.count(F.lit(1)).alias("predictions"),
                 *[_count_if(F.col("risk_label") == lbl).alias(lbl.lower()) for lbl in RISK_LABELS],
                 *[_count_if(F.col("stage") == s).alias(f"stage{s}") for s in (1, 2, 3)],
                 F.avg(score).alias("score_mean"), F.stddev_pop(score).alias("score_std"),
                 F.min(score).alias("score_min"), F.max(score).alias("score_max")))


def nest_series(rows: DataFrame, chart: str, category: str, value: str,
                series: str | None = None) -> DataFrame:
    """Nest an aggregate into one chart row: sorted categories with their values,
    one series per ``series`` value (a single series named 'value' otherwise)."""
    s = F.col(series).cast("string") if series else F.lit("value")
    per_series = (rows.groupBy(s.alias("series"))
                  .agg(F.array_sort(F.collect_list(F.struct(
                      F.col(category).cast("string").alias("category"),
                      F.col(value).cast("double").alias("value")))).alias("points")))
    return (per_series.groupBy().agg(F.array_sort(F.collect_list(F.struct("series", "points")))
                                     .alias("series"))
            .select(F.lit(chart).alias("chart"), "series"))


def flatten_series(nested: DataFrame) -> DataFrame:
    """Back from chart rows to (chart, series, category, value) rows."""
    return (nested.select("chart", F.explode("series").alias("s"))
            .select("chart", F.col("s.series").alias("series"), F.explode("s.points").alias("p"))
            .select("chart", "series", F.col("p.category").alias("category"),
                    F.col("p.value").alias("value")))


def run_history(summaries: DataFrame, limit: int = 20) -> DataFrame:
    """Newest scoring runs with their metrics as columns; missing counts read 0 and missing
    score statistics stay null."""
    counts = ["predictions", "high", "medium", "low", "stage1", "stage2", "stage3"]
    return (summaries.select("model", "run_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                    for c in counts],
                             "score_mean", "score_std", "score_min", "score_max")
            .orderBy(F.col("run_date").desc(), F.col("model")).limit(limit))
