"""Rules and formulas on small rows built here, including edge rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.dates import whole_months, whole_years
from cohortlens.ml import evaluation
from cohortlens.ml.features import basic_features
from cohortlens.operators import drift, risk
from cohortlens.streaming.jobs import admit

D = dt.date


def test_whole_months_and_years(spark):
    rows = [(D(2024, 1, 31), D(2024, 2, 29)), (D(2024, 1, 31), D(2024, 3, 31)), (D(2024, 3, 15), D(2024, 3, 14)),
            (D(2026, 9, 13), D(2026, 4, 28)), (D(2020, 2, 29), D(2021, 2, 28)), (D(2020, 2, 29), D(2021, 3, 1))]
    df = spark.createDataFrame(rows, "s date, e date")
    got = [(r.m, r.y) for r in df.select(whole_months(F.col("s"), F.col("e")).alias("m"),
                                         whole_years(F.col("s"), F.col("e")).alias("y")).collect()]
    assert got == [(0, 0), (2, 0), (0, -1), (-4, -1), (11, 0), (12, 1)]


def test_weighted_score_worked_case(spark):
    df = spark.createDataFrame([(1, 0.0, 1.0, 0.3275, 0.0, 0.0, 0.0, 1.0, 0.5)],
                               "student_id long, " + ", ".join(f"{c} double" for c in risk.SCORE_FEATURES))
    assert risk.weighted_score(df).first()["risk_score"] == 34.93


def _stage_inputs(spark, rows):
    schema = ("student_id long, degree_type string, study_method string, weekly_work_hours decimal(4,1), "
              "months_enrolled int, rpd_delay_days int, rpd_completed boolean, publication_days int, "
              "seminar_delay_days int, seminar_completed boolean, ppm_us_count long, ppm_total long, "
              "pubs_accepted long, pubs_submitted long, pubs_required int, pub_deficit int")
    return spark.createDataFrame(rows, schema)


def test_stage2_worked_case(spark):
    delays = [-61, -60, -31, -30, -1, 0, 10]
    rows = [(i, "Master", "Full-time", None, 12, d, False, 0, 0, False, 0, 0, 1, 1, 1, 0)
            for i, d in enumerate(delays)]
    got = {r.student_id: r.risk_label for r in risk.stage2_rules(_stage_inputs(spark, rows)).collect()}
    assert [got[i] for i in range(len(delays))] == ["Low", "Medium", "Medium", "High", "High", "Low", "Low"]
    scores = {r.risk_label: float(r.risk_score) for r in risk.stage2_rules(_stage_inputs(spark, rows)).collect()}
    assert scores == {"Low": 15.0, "Medium": 50.0, "High": 80.0}


def test_stage_routing_worked_case(spark):
    rows = [(i, "PhD", "Full-time", None, 12, 0, False, 0, t, False, 0, 1, 0, 0, 2, 2)
            for i, t in enumerate([-181, -180, -1, 0])]
    got = {r.student_id: r.stage for r in risk.stage_routing(_stage_inputs(spark, rows)).collect()}
    assert [got[i] for i in range(4)] == [2, 3, 3, 2]


def test_stage3_mentions_seminar(spark):
    rows = [(1, "PhD", "Full-time", None, 40, 0, True, 0, -20, False, 0, 1, 2, 2, 2, 0),
            (2, "PhD", "Full-time", None, 40, 0, True, 0, -45, False, 0, 1, 2, 2, 2, 0)]
    got = {r.student_id: r for r in risk.stage3_rules(_stage_inputs(spark, rows)).collect()}
    assert got[1].risk_label == "High" and got[2].risk_label == "Medium"
    assert any("seminar" in x.lower() for x in got[1].key_risk_factors)


def test_rate_limit_worked_case():
    times = [0, 1, 2, 3, 4, 299, 300]
    assert admit(times) == [True, True, True, True, True, False, True]


def test_metrics_worked_case(spark):
    rows = [(True, True)] * 225 + [(True, False)] * 59 + [(False, True)] * 100 + [(False, False)] * 342
    df = spark.createDataFrame(rows, "actual boolean, predicted boolean")
    m = {r.metric: r.value for r in evaluation.binary_metrics(df, F.col("actual"), F.col("predicted")).collect()}
    assert round(m["accuracy"], 5) == 0.78099 and round(m["recall_pos"], 5) == 0.79225
    assert round(m["macro_f1"], 5) == 0.77515 and round(m["weighted_f1"], 5) == 0.78304


def test_exact_auc_against_all_pairs(spark):
    rng = random.Random(7)
    rows = [(rng.random() < 0.3, float(rng.randint(0, 20))) for _ in range(300)]
    got = evaluation.roc_auc(spark.createDataFrame(rows, "y boolean, s double"), F.col("y"), F.col("s")).first()
    pos = [s for y, s in rows if y]
    neg = [s for y, s in rows if not y]
    want = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(got.auc - want) < 1e-12 and got.n_pos == len(pos) and got.n_neg == len(neg)


def test_ks_p_value_against_enumeration():
    from itertools import combinations
    a, b = [0.1, 0.4, 0.5, 0.9], [0.2, 0.3, 0.35]
    pooled = sorted(a + b)

    def stat(x, y):
        pts = sorted(set(x + y))
        return max(abs(sum(v <= p for v in x) / len(x) - sum(v <= p for v in y) / len(y)) for p in pts)

    d = stat(a, b)
    splits = list(combinations(range(7), 4))
    extreme = 0
    for idx in splits:
        x = [pooled[i] for i in idx]
        y = [pooled[i] for i in range(7) if i not in idx]
        extreme += stat(x, y) >= d - 1e-12
    assert abs(drift.ks_two_sample_p(d, 4, 3) - extreme / len(splits)) < 1e-12


def test_dataset_drift_alert_boundary(spark):
    def verdict(k):
        rows = [(f"f{i}", "z", 0.0, 0.5, i < k) for i in range(9)]
        df = spark.createDataFrame(rows, "feature string, test string, score double, p_value double, drifted boolean")
        return drift.dataset_drift(df).first()
    assert not verdict(2).alert and verdict(3).alert
    assert not verdict(4).dataset_drift and verdict(5).dataset_drift


def test_age_bins(spark):
    df = spark.createDataFrame([(i, a, 0, 0, 1, 0, 0, 0) for i, a in enumerate([20, 21, 39, 40, None])],
                               "record_id long, age_at_enrollment int, debtor int, tuition_fees_up_to_date int, "
                               "scholarship_holder int, displaced int, educational_special_needs int, y int")
    df = df.withColumn("admission_grade", F.lit(None).cast("double")) \
        .withColumn("previous_qualification_grade", F.lit(None).cast("double"))
    got = {r.record_id: r.age_bin for r in basic_features(df).collect()}
    assert [got[i] for i in range(5)] == ["<=20", "21-24", "30-39", "40+", "missing"]


def test_render_reminders_bands_and_wording(spark):
    from cohortlens.operators import notify
    rows = [(1, 1, 30, "Normal", 30, "Student", "s@x"), (1, 1, 15, "Urgent", 15, "Student", "s@x"),
            (1, 1, 15, "Urgent", 15, "Supervisor", "t@x"), (1, 3, 7, "Critical", 7, "Student", "s@x"),
            (1, 4, 0, "Critical", -12, "Admin", "a@x")]
    outbox = spark.createDataFrame(rows, "student_id long, milestone_id long, days_before int, urgency_level string, "
                                         "days_left int, recipient_type string, recipient_email string")
    # a made-up student for the test
    student = spark.createDataFrame([(1, "  Ana  Lee ")], "student_id long, student_name string")
    got = notify.render_reminders(outbox, student, "2026-04-28").collect()
    assert [r.band for r in got] == ["upcoming", "soon", "upcoming", "urgent", "overdue"]
    assert "due in 30 days" in got[0].subject and "Research Proposal Defence" in got[0].subject
    assert "overdue" in got[4].subject and "Thesis Seminar" in got[4].subject
    assert all("  Ana  Lee " in r.body for r in got)
    assert "2026-05-28" in got[0].body and "2026-04-16" in got[4].body


def test_drift_test_conventions(spark):
    import math as m
    base = [(True, 0.0)] * 60 + [(True, 1.0)] * 40
    cur = [(False, 0.0)] * 30 + [(False, 1.0)] * 70
    three_b = [(True, v) for v in [0.0] * 50 + [0.5] * 30 + [1.0] * 20]
    three_c = [(False, v) for v in [0.0] * 20 + [0.5] * 30 + [1.0] * 50]
    df = spark.createDataFrame([(b, v, w) for (b, v), (_, w) in zip(base + cur, three_b + three_c)],
                               "is_baseline boolean, f2 double, f3 double")
    got = {r.feature: r for r in drift.feature_drift(spark, df, ["f2", "f3"]).collect()}
    p1, p2, pool = 0.6, 0.3, 0.45
    z = (p1 - p2) / m.sqrt(pool * (1 - pool) * (1 / 100 + 1 / 100))
    assert got["f2"].test == "z" and abs(got["f2"].score - z) < 1e-12
    assert abs(got["f2"].p_value - m.erfc(abs(z) / m.sqrt(2))) < 1e-12
    chi = sum((o - e) ** 2 / e for o, e in [(20, 50), (30, 30), (50, 20)])
    assert got["f3"].test == "chi2" and abs(got["f3"].score - chi) < 1e-9
    assert abs(got["f3"].p_value - m.exp(-chi / 2)) < 1e-12
