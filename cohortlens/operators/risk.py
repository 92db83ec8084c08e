"""Risk scoring: the weighted score, its reasons, stage routing and stage rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.derive import ppm_standing, with_milestone_delays

# Weights of the eight normalised features in the 0-100 score, in summing order.
SCORE_WEIGHTS = {
    "rpd_delay_norm": 0.28, "ppm_us_rate": 0.22, "work_hours_norm": 0.12, "is_part_time": 0.10,
    "is_cross_discipline": 0.08, "not_in_research_group": 0.08, "is_phd": 0.06,
    "low_family_support": 0.06,
}
SCORE_FEATURES = list(SCORE_WEIGHTS)
LABEL_SCORES = {"High": 80, "Medium": 50, "Low": 15}
NO_RISK_REASON = "No major risk indicators detected"


def _flag(cond: Column) -> Column:
    return F.when(cond, 1.0).otherwise(0.0)


def _int_text(c: Column) -> Column:
    return c.cast("bigint").cast("string")


def score_features(student: DataFrame, milestones: DataFrame, ppm: DataFrame, as_of: str) -> DataFrame:
    """Per-student inputs of the weighted score, as doubles."""
    standing = ppm_standing(ppm).select("student_id", "us_count", "total_reviews")
    base = student.select("student_id", "study_method", "degree_type", "is_cross_discipline",
                          "in_research_group", "weekly_work_hours", "family_support")
    return (with_milestone_delays(base, milestones, as_of, keep=["rpd_delay_days"])
            .join(standing, "student_id", "left")
            .select("student_id",
                    F.col("rpd_delay_days").cast("double").alias("rpd_delay_days"),
                    F.coalesce(F.col("us_count"), F.lit(0)).cast("double").alias("ppm_us_count"),
                    F.coalesce(F.col("total_reviews"), F.lit(0)).cast("double").alias("ppm_total"),
                    F.col("weekly_work_hours").cast("double").alias("weekly_work_hours"),
                    _flag(F.col("study_method") == "Part-time").alias("is_part_time"),
                    _flag(F.col("is_cross_discipline")).alias("is_cross_discipline"),
                    _flag(F.col("in_research_group")).alias("in_research_group"),
                    _flag(F.col("degree_type") == "PhD").alias("is_phd"),
                    F.col("family_support").cast("double").alias("family_support")))


def _clip(c: Column, lo: float, hi: float) -> Column:
    # least/greatest skip nulls, so guard to keep a null input null
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def normalised_features(features: DataFrame) -> DataFrame:
    """The eight [0, 1] features of the weighted score from :func:`score_features`."""
    d = F.coalesce(F.col("rpd_delay_days"), F.lit(0.0))
    s = F.col("family_support")
    return features.select(
        "student_id",
        ((_clip(d, -30, 180) + 30) / 210).alias("rpd_delay_norm"),
        F.when(F.col("ppm_total") > 0, F.col("ppm_us_count") / F.col("ppm_total"))
        .otherwise(0.0).alias("ppm_us_rate"),
        (F.coalesce(_clip(F.col("weekly_work_hours"), 0, 40), F.lit(0.0)) / 40).alias("work_hours_norm"),
        F.col("is_part_time"), F.col("is_cross_discipline"),
        (1.0 - F.col("in_research_group")).alias("not_in_research_group"),
        F.col("is_phd"),
        F.when(s.isNull(), 0.5).otherwise((_clip(6 - s, 1, 5) - 1) / 4).alias("low_family_support"))


def weighted_score(normalised: DataFrame) -> DataFrame:
    """Adds risk_score = 100 x the weighted sum, rounded half to even to 2 decimals."""
    total = None
    for name, weight in SCORE_WEIGHTS.items():
        term = F.lit(weight) * F.col(name)
        total = term if total is None else total + term
    return normalised.withColumn("risk_score", F.bround(total * 100, 2))


def weighted_risk_score(student: DataFrame, milestones: DataFrame, ppm: DataFrame,
                        as_of: str) -> DataFrame:
    return weighted_score(normalised_features(score_features(student, milestones, ppm, as_of)))


def risk_factor_list(features: DataFrame) -> Column:
    """Ordered readable reasons behind the weighted score, from :func:`score_features`."""
    d, u, h, s = (F.col("rpd_delay_days"), F.col("ppm_us_count"), F.col("weekly_work_hours"),
                  F.col("family_support"))
    hours = _int_text(F.bround(h, 0))
    reasons = F.array_compact(F.array(
        F.when(d > 0, F.format_string("RPD overdue by %s days", _int_text(d)))
        .when(d < -7, F.lit("RPD completed ahead of schedule")),
        F.when(u >= 2, F.format_string("%s Unsatisfactory PPM results (termination risk)", _int_text(u)))
        .when(u == 1, F.lit("1 Unsatisfactory PPM result")),
        F.when(F.col("is_part_time") == 1.0, F.lit("Part-time student (longer programme duration)")),
        F.when(h >= 20, F.format_string("High external workload (%s hrs/week)", hours))
        .when(h > 0, F.format_string("External work (%s hrs/week)", hours)),
        F.when(F.col("is_cross_discipline") == 1.0,
               F.lit("Cross-discipline study (added academic challenge)")),
        F.when(F.col("in_research_group") == 0.0, F.lit("Not in a research group (less peer support)")),
        F.when(s <= 2, F.format_string("Low family support (score %s/5)", _int_text(s)))))
    return F.when(F.size(reasons) > 0, reasons).otherwise(F.array(F.lit(NO_RISK_REASON)))


def risk_factors(student: DataFrame, milestones: DataFrame, ppm: DataFrame, as_of: str) -> DataFrame:
    feats = score_features(student, milestones, ppm, as_of)
    return feats.select("student_id", risk_factor_list(feats).alias("key_risk_factors"))


# ---------------------------------------------------------------- staged model

def _near(x: Column) -> Column:
    x = F.coalesce(x, F.lit(0))
    return (x >= -30) & (x < 0)


def _far(x: Column) -> Column:
    x = F.coalesce(x, F.lit(0))
    return (x >= -60) & (x < -30)


# Profile columns the staged model carries alongside the stage inputs.
PROFILE_COLUMNS = ["entry_gpa", "family_support", "gender", "has_external_work", "in_research_group",
                   "is_cross_discipline", "country_id", "discipline_id", "funding_id", "marital_status",
                   "date_of_birth", "enrollment_date"]


def stage_inputs(student: DataFrame, milestones: DataFrame, ppm: DataFrame,
                 publications: DataFrame, as_of: str, carry: bool = False) -> DataFrame:
    """Per student: tenure, delays, review counts and publication standing for routing and
    rules, from one scan of the student table (``carry`` keeps the profile columns too)."""
    from cohortlens.functions.dates import as_date, whole_months
    standing = ppm_standing(ppm).select("student_id", "us_count", "total_reviews")
    pubs = (publications.groupBy("student_id")
            .agg(F.count_if(F.col("status").isin("Accepted", "Published")).alias("pubs_accepted"),
                 F.count(F.lit(1)).alias("pubs_submitted")))
    extra = [c for c in PROFILE_COLUMNS if c != "enrollment_date"] if carry else []
    base = (student.select("student_id", "degree_type", "study_method", "weekly_work_hours", "enrollment_date", *extra)
            .withColumn("months_enrolled", whole_months(F.col("enrollment_date"), as_date(as_of))))
    if not carry:
        base = base.drop("enrollment_date")
    return (with_milestone_delays(base, milestones, as_of)
            .join(standing, "student_id", "left").join(pubs, "student_id", "left")
            .withColumn("ppm_us_count", F.coalesce("us_count", F.lit(0)))
            .withColumn("ppm_total", F.coalesce("total_reviews", F.lit(0)))
            .withColumn("pubs_accepted", F.coalesce("pubs_accepted", F.lit(0)))
            .withColumn("pubs_submitted", F.coalesce("pubs_submitted", F.lit(0)))
            .withColumn("pubs_required", F.when(F.col("degree_type") == "PhD", 2).otherwise(1))
            .withColumn("pub_deficit", F.greatest(F.col("pubs_required") - F.col("pubs_accepted"), F.lit(0)))
            .drop("us_count", "total_reviews"))


def stage_of(months: Column, rpd_delay: Column, rpd_done: Column, sem_delay: Column,
             sem_done: Column, ppm_total: Column) -> Column:
    """Study stage, first match: new (1), seminar phase (3), review / RPD phase (2), else 1."""
    r, t = F.coalesce(rpd_delay, F.lit(0)), F.coalesce(sem_delay, F.lit(0))
    return (F.when(months <= 3, 1)
            .when(sem_done | ((t >= -180) & (t < 0)), 3)
            .when(ppm_total > 0, 2)
            .when(rpd_done | ((r >= -90) & (r < 0)), 2)
            .otherwise(1)).cast("int")


def stage_routing(inputs: DataFrame) -> DataFrame:
    return inputs.select("student_id", stage_expr().alias("stage"))


def _days_text(x: Column) -> Column:
    return _int_text(F.abs(F.coalesce(x, F.lit(0))))


def _work_reasons() -> list[Column]:
    h = F.col("weekly_work_hours")
    hours = _int_text(h.cast("double").cast("int"))
    return [F.when(h >= 20, F.format_string("High external workload (%s hrs/week)", hours))
            .when(h > 0, F.format_string("External work (%s hrs/week)", hours)),
            F.when(F.col("study_method") == "Part-time",
                   F.lit("Part-time student (longer programme duration)"))]


def stage2_label() -> Column:
    u = F.col("ppm_us_count")
    r_open = ~F.coalesce(F.col("rpd_completed"), F.lit(False))
    r = F.col("rpd_delay_days")
    pub_near = (F.col("pub_deficit") > 0) & _near(F.col("publication_days"))
    return (F.when(u >= 2, "High").when((u == 1) & r_open & _near(r), "High")
            .when(r_open & _near(r), "High").when(u == 1, "Medium")
            .when(r_open & _far(r), "Medium").when(pub_near, "Medium").otherwise("Low"))


def _stage2_reason_parts(label: Column) -> list[Column]:
    u, r = F.col("ppm_us_count"), F.col("rpd_delay_days")
    r_done = F.coalesce(F.col("rpd_completed"), F.lit(False))
    r_open = ~r_done
    p = F.col("publication_days")
    deficit = F.col("pub_deficit")
    label_reason = (
        F.when(u >= 2, F.format_string("%s Unsatisfactory PPM results (termination risk)", _int_text(u)))
        .when((u == 1) & r_open & _near(r),
              F.format_string("1 Unsatisfactory PPM result; RPD due in %s days", _days_text(r)))
        .when(r_open & _near(r), F.format_string("RPD due in %s days", _days_text(r)))
        .when(u == 1, F.lit("1 Unsatisfactory PPM result"))
        .when(r_open & _far(r), F.format_string("RPD due in %s days (within 60 days)", _days_text(r)))
        .when((deficit > 0) & _near(p),
              F.format_string("Publication requirement due in %s days (%s more needed)",
                              _days_text(p), _int_text(deficit))))
    rpd_reason = (
        F.when(r_done & (F.coalesce(r, F.lit(0)) < -7), F.lit("RPD completed ahead of schedule"))
        .when(r_done & (F.coalesce(r, F.lit(0)) == 0), F.lit("RPD completed on schedule"))
        .when(r_done & (r > 0), F.format_string("RPD completed %s days late", _int_text(r)))
        .when((deficit > 0) & _far(p) & (label == "Low"),
              F.format_string("Publication requirement due in %s days", _days_text(p))))
    pub_reason = (
        F.when(deficit == 0, F.lit("Publication requirement met"))
        .when(F.col("pubs_submitted") > 0,
              F.format_string("%s publication(s) submitted, %s more accepted needed",
                              _int_text(F.col("pubs_submitted")), _int_text(deficit)))
        .when(F.coalesce(p, F.lit(0)) == 0, F.lit("Publication requirement outstanding")))
    return [label_reason, rpd_reason, pub_reason, *_work_reasons()]


def _with_fallback(reasons: Column) -> Column:
    return F.when(F.size(reasons) > 0, reasons).otherwise(F.array(F.lit(NO_RISK_REASON)))


def label_score(label: Column) -> Column:
    return (F.when(label == "High", LABEL_SCORES["High"]).when(label == "Medium", LABEL_SCORES["Medium"])
            .otherwise(LABEL_SCORES["Low"])).cast("decimal(5,2)")


def stage2_exprs() -> tuple[Column, Column, Column]:
    """(label, score, reasons) of the review / proposal-defence stage rules."""
    label = stage2_label()
    reasons = F.array_compact(F.array(*_stage2_reason_parts(label)))
    return label, label_score(label), _with_fallback(reasons)


def stage3_exprs() -> tuple[Column, Column, Column]:
    """(label, score, reasons) of the thesis-seminar stage rules, built on the stage-2 rules."""
    l2 = stage2_label()
    t = F.col("seminar_delay_days")
    t_done = F.coalesce(F.col("seminar_completed"), F.lit(False))
    t_open = ~t_done
    label = (F.when(t_open & _near(t), "High").when(l2 == "High", "High")
             .when(t_open & _far(t), "Medium").when(l2 == "Medium", "Medium").otherwise("Low"))
    seminar_reason = (
        F.when(t_open & _near(t), F.format_string("Thesis seminar due in %s days", _days_text(t)))
        .when(t_open & _far(t), F.format_string("Thesis seminar due in %s days (within 60 days)",
                                                _days_text(t)))
        .when(t_done, F.lit("Thesis seminar completed")))
    reasons = F.array_compact(F.array(seminar_reason, *_stage2_reason_parts(l2)))
    return label, label_score(label), _with_fallback(reasons)


def stage2_rules(inputs: DataFrame) -> DataFrame:
    """Rule label, fixed score and reasons for the review / proposal-defence stage."""
    label, score, reasons = stage2_exprs()
    return inputs.select("student_id", label.alias("risk_label"), score.alias("risk_score"),
                         reasons.alias("key_risk_factors"))


def stage3_rules(inputs: DataFrame) -> DataFrame:
    """Stage-2 rules plus the thesis-seminar deadline windows."""
    label, score, reasons = stage3_exprs()
    return inputs.select("student_id", label.alias("risk_label"), score.alias("risk_score"),
                         reasons.alias("key_risk_factors"))


def stage_expr() -> Column:
    return stage_of(F.col("months_enrolled"), F.col("rpd_delay_days"), F.col("rpd_completed"),
                    F.col("seminar_delay_days"), F.col("seminar_completed"), F.col("ppm_total"))


def stage1_factor_list() -> Column:
    """Enrolment-profile reasons shown with stage-1 model predictions."""
    h = F.col("weekly_work_hours")
    hours = _int_text(h.cast("double").cast("int"))
    s = F.coalesce(F.col("family_support"), F.lit(3))
    g = F.coalesce(F.col("entry_gpa").cast("double"), F.lit(0.0))
    reasons = F.array_compact(F.array(
        F.when(F.col("study_method") == "Part-time", F.lit("Part-time student (longer programme duration)")),
        F.when(h >= 20, F.format_string("High external workload (%s hrs/week)", hours))
        .when(h > 0, F.format_string("External work (%s hrs/week)", hours)),
        F.when(F.col("is_cross_discipline"), F.lit("Cross-discipline study")),
        F.when(~F.col("in_research_group"), F.lit("Not in a research group")),
        F.when(s <= 2, F.format_string("Low family support (%s/5)", _int_text(s))),
        F.when((g > 0) & (g < 2.5), F.format_string("Low entry GPA (%s)",
                                                     F.format_number(g, 2)))))
    return _with_fallback(reasons)


def stage1_factors(student: DataFrame) -> DataFrame:
    return student.select("student_id", stage1_factor_list().alias("key_risk_factors"))


def probability_band(p: Column) -> Column:
    """High at p >= 0.60, Medium at >= 0.35, else Low."""
    return F.when(p >= 0.60, "High").when(p >= 0.35, "Medium").otherwise("Low")
