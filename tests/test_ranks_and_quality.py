"""Distributed ranks, running totals and cluster quality against brute force."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cohortlens.functions.keys import global_rank, running_total
from cohortlens.operators import reports
from cohortlens.plans.risk_refresh import clustering_quality


def test_global_rank_matches_sorted_positions(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    got = {r.id: r.rank for r in global_rank(df, [F.col("v").desc(), F.col("id")]).collect()}
    want = {i: pos + 1 for pos, (i, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == want


def test_running_total_matches_prefix_sums(spark):
    rows = [(i, i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, n long").repartition(6)
    got = {r.k: r.n_before for r in running_total(df, [F.col("k")], ["n"]).collect()}
    acc, want = 0, {}
    for k, n in rows:
        want[k] = acc
        acc += n
    assert got == want


def test_recent_emails_skips_copies(spark):
    # made-up mail-log rows for the test: the newest entries are repeated many times
    import datetime as dt
    base = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(30):
        copies = 10 if i >= 25 else 1
        rows += [(i, 1, "Student", "a@b.c", "s", "b", "Auto", "Normal", None, base + dt.timedelta(hours=i))] * copies
    log = spark.createDataFrame(rows, "log_id long, student_id long, recipient_type string, recipient_email string, "
                                      "subject string, body string, trigger_type string, urgency_level string, "
                                      "milestone_id long, sent_at timestamp")
    student = spark.createDataFrame([(1, "Ann")], "student_id long, student_name string")
    got = [r.log_id for r in reports.recent_emails(log, student, 12).orderBy("rank").collect()]
    assert got == list(range(29, 17, -1))


def test_clustering_quality_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    pts = np.vstack([rng.normal(c, 0.6, size=(25, 3)) for c in (0.0, 3.0, 6.0)])
    labels = np.repeat([0, 1, 2], 25)
    df = spark.createDataFrame([(int(c), [float(v) for v in p]) for c, p in zip(labels, pts)],
                               "cluster_id int, x array<double>")
    got = clustering_quality(df).first()
    d2 = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    sil = []
    for i in range(len(pts)):
        own = labels == labels[i]
        a = d2[i, own].sum() / (own.sum() - 1)
        b = min(d2[i, labels == c].mean() for c in set(labels) if c != labels[i])
        sil.append((b - a) / max(a, b))
    cents = {c: pts[labels == c].mean(0) for c in range(3)}
    scatter = {c: np.linalg.norm(pts[labels == c] - cents[c], axis=1).mean() for c in range(3)}
    db = np.mean([max((scatter[i] + scatter[j]) / np.linalg.norm(cents[i] - cents[j]) for j in range(3) if j != i)
                  for i in range(3)])
    inertia = sum(((pts[labels == c] - cents[c]) ** 2).sum() for c in range(3))
    overall = pts.mean(0)
    between = sum((labels == c).sum() * ((cents[c] - overall) ** 2).sum() for c in range(3))
    ch = (between / 2) / (inertia / (len(pts) - 3))
    assert math.isclose(got.silhouette, float(np.mean(sil)), rel_tol=1e-9)
    assert math.isclose(got.davies_bouldin, float(db), rel_tol=1e-9)
    assert math.isclose(got.inertia, float(inertia), rel_tol=1e-9)
    assert math.isclose(got.calinski_harabasz, float(ch), rel_tol=1e-9)
    assert got.silhouette_band == ("good" if got.silhouette >= 0.5 else "fair" if got.silhouette >= 0.25 else "poor")


def test_kmeans_tier_laws(spark):
    from pyspark.ml.functions import vector_to_array

    from cohortlens.plans import risk_refresh
    from cohortlens.sources.tables import Tables
    from conftest import data_dir
    tiers = risk_refresh.kmeans_tiers(risk_refresh.clustered_scores(Tables(spark, data_dir("sf0.01")), "2026-04-28"))
    rows = tiers.select("cluster_id", "risk_label", "risk_score", vector_to_array("features").alias("x")).collect()
    labels = {}
    for r in rows:
        labels.setdefault(r.cluster_id, set()).add(r.risk_label)
    assert all(len(v) == 1 for v in labels.values())
    means = {c: np.mean([r.risk_score for r in rows if r.cluster_id == c]) for c in labels}
    order = [labels[c].pop() for c in sorted(means, key=means.get)]
    assert order == ["Low", "Medium", "High"]
    pts = np.array([r.x for r in rows])
    ids = np.array([r.cluster_id for r in rows])
    cents = {c: pts[ids == c].mean(0) for c in labels}
    nearest = np.argmin(np.stack([((pts - cents[c]) ** 2).sum(1) for c in sorted(cents)], 1), 1)
    assert (np.array(sorted(cents))[nearest] == ids).all()
