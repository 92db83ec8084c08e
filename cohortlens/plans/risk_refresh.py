"""Risk refresh jobs: the staged model (forest for new students, rules later) and
the clustered weighted score, each upserted into the prediction store."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import DEFAULT_AS_OF
from cohortlens.ml import features as fe
from cohortlens.ml import models
from cohortlens.operators import reports, risk, views
from cohortlens.plans.training import fit_stage1_forest, forest_test_metrics, with_holdout
from cohortlens.session import materialize, run_folder
from cohortlens.sources import store
from cohortlens.sources.tables import Tables

ENCODED_COLUMNS = ["gender", "region", "discipline_group", "funding"]
OUTPUT_COLUMNS = ["student_id", "stage", "risk_score", "risk_label", "confidence", "key_risk_factors",
                  "model", "predicted_at"]


def stage1_feature_exprs(vocab: dict[str, list[str]]) -> list[Column]:
    """The fourteen forest inputs (named x_<feature>) as expressions over stage input rows,
    label-coded with the saved vocabularies."""
    f = views.stage_feature_exprs()

    def coded(name: str) -> Column:
        values = vocab[name]
        codes = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(float(i)))])
        return F.coalesce(codes[f[name].cast("string")], F.lit(float(values.index("Unknown"))))

    exprs = {"gender_enc": coded("gender"), "region_enc": coded("region"),
             "discipline_group_enc": coded("discipline_group"), "funding_enc": coded("funding"),
             "marital_status_enc": fe.marital_code(f["marital_status"])}
    return [(exprs[n] if n in exprs else f[n]).alias(f"x_{n}") for n in fe.STAGE1_FEATURES]


class StageModel:
    """The stage-1 forest with the label encoders used to code student features, and its test metrics."""

    def __init__(self, forest: RandomForestClassificationModel, vocab: dict[str, list[str]], metrics: dict[str, float]):
        self.forest, self.vocab, self.metrics = forest, vocab, metrics

    def save(self, folder: str) -> None:
        spark = SparkSession.getActiveSession()
        self.forest.save(f"{folder}/forest")
        for name, content in (("encoders", {"vocab": self.vocab, "features": fe.STAGE1_FEATURES}), ("metrics", self.metrics)):
            spark.createDataFrame([(json.dumps(content),)], "config string").coalesce(1).write.text(f"{folder}/{name}")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "StageModel | None":
        if not store.path_exists(spark, f"{folder}/forest"):
            return None
        cfg, metrics = (json.loads(spark.read.text(f"{folder}/{name}").first()[0]) for name in ("encoders", "metrics"))
        return StageModel(RandomForestClassificationModel.load(f"{folder}/forest"), cfg["vocab"], metrics)


def load_stage_model(spark: SparkSession, state_dir: str) -> StageModel | None:
    """The newest stage model saved under ``state_dir``, or None."""
    current = store.current_snapshot(spark, f"{state_dir.rstrip('/')}/models")
    return StageModel.load(spark, current) if current else None


def train_stage_model(spark: SparkSession, training: DataFrame, rows: DataFrame, seed: int = 42) -> StageModel:
    """Fit the forest on four fifths of the training extract, test it on the rest, and fit the
    label vocabularies on the students."""
    parts = with_holdout(fe.training_feature_map(training), seed).persist()
    forest = fit_stage1_forest(parts.where(F.col("part") == "train"), seed)
    metrics = forest_test_metrics(forest, parts.where(F.col("part") == "test"))
    parts.unpersist()
    f = views.stage_feature_exprs()
    categories = rows.select(*[f[c].alias(c) for c in ENCODED_COLUMNS])
    return StageModel(forest, fe.fit_label_encoder(categories, ENCODED_COLUMNS), metrics)


def score_students(rows: DataFrame, model: StageModel, predicted_at: dt.datetime) -> DataFrame:
    """Route and score every student in one projection over the stage input rows: the forest
    (a row-wise transform) for stage 1, the rule expressions for stages 2 and 3."""
    with_x = rows.select("*", *stage1_feature_exprs(model.vocab))
    assembled = VectorAssembler(inputCols=[f"x_{n}" for n in fe.STAGE1_FEATURES], outputCol="features").transform(with_x)
    scored = model.forest.transform(assembled).withColumn("_p", vector_to_array(F.col("probability"))[1])
    l2, s2, f2 = risk.stage2_exprs()
    l3, s3, f3 = risk.stage3_exprs()
    stage, p = F.col("stage"), F.col("_p")
    # the band is read from the score as stored (2 decimals), so label and score always agree
    score1 = F.bround(p * 100, 2).cast("decimal(5,2)")
    return (scored.withColumn("stage", risk.stage_expr())
            .select("student_id", "stage",
                    F.when(stage == 1, score1).when(stage == 2, s2).otherwise(s3).alias("risk_score"),
                    F.when(stage == 1, risk.probability_band(score1.cast("double") / 100)).when(stage == 2, l2)
                    .otherwise(l3).alias("risk_label"),
                    F.when(stage == 1, F.bround(F.greatest(p, 1 - p), 4)).otherwise(F.lit(1.0)).alias("confidence"),
                    F.when(stage == 1, risk.stage1_factor_list()).when(stage == 2, f2).otherwise(f3)
                    .alias("key_risk_factors"),
                    F.lit("staged").alias("model"),
                    F.lit(predicted_at.isoformat()).cast("timestamp").alias("predicted_at")))


def _as_store_rows(scored: DataFrame, first_id: int, cluster_col: str | None = None) -> DataFrame:
    """Prediction-store rows for one run. A run holds one row per student, so
    ``first_id + student_id`` is unique within the run and above every stored id;
    no ranking pass is needed."""
    return scored.select((F.lit(first_id) + F.col("student_id")).cast("bigint").alias("prediction_id"), "student_id",
                         "risk_score", "risk_label",
                         (F.col(cluster_col) if cluster_col else F.lit(None)).cast("int").alias("cluster_id"),
                         "key_risk_factors", "predicted_at", "model",
                         (F.col("stage") if "stage" in scored.columns else F.lit(None)).cast("int").alias("stage"))


def seed_store(spark: SparkSession, t: Tables, store_dir: str) -> None:
    """Starts an empty prediction store with the predictions of the record tables."""
    if store.current_snapshot(spark, store_dir) is None:
        store.upsert_predictions(spark, store_dir, t.student_risk_prediction)


def store_scores(scored: DataFrame, store_dir: str, cluster_col: str | None = None,
                 batch: tuple[str, int] | None = None) -> DataFrame:
    """Merges the scores of a run, or of a stream's numbered batch, into the store and returns the rows as stored."""
    spark = scored.sparkSession
    newest = spark.read.parquet(store.current_snapshot(spark, store_dir)).agg(F.max("prediction_id")).first()[0] or 0
    rows = _as_store_rows(scored, newest, cluster_col)
    store.upsert_predictions(spark, store_dir, rows, batch)
    return rows


def risk_refresh_staged(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                        state_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Score every student with the staged model and upsert the predictions.

    The forest is trained on the training extract, or loaded from ``state_dir``
    when that extract is absent; model, encoders and run configuration are
    saved; a run summary row is appended to the run-summary log.
    """
    t = Tables(spark, tables_dir)
    state = state_dir or run_folder(spark, "risk_refresh_staged")
    rows = views.stage_input_rows(t.student, t.student_milestone, t.ppm_record, t.student_publication,
                                  t.graduation_outcome, as_of).persist()
    have_training = store.path_exists(spark, f"{tables_dir.rstrip('/')}/dropout_training.parquet")
    model = train_stage_model(spark, t.dropout_training, rows, seed) if have_training else \
        load_stage_model(spark, state)
    if model is None:
        raise FileNotFoundError("no training extract and no saved stage model")
    if have_training:
        saved = f"{state}/models/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
        model.save(saved)
        store.set_pointer(spark, f"{state}/models", saved)
    run_at = dt.datetime.now(dt.timezone.utc)
    scored = score_students(rows, model, run_at)
    run = f"{state}/runs/{run_at:%Y%m%dT%H%M%S%f}"
    scored = store.write_snapshot(scored.select(*OUTPUT_COLUMNS), f"{run}/scored")
    rows.unpersist()
    store_dir = f"{state}/prediction_store"
    seed_store(spark, t, store_dir)
    batch = store_scores(scored, store_dir)
    reports.run_summary(batch).write.mode("append").parquet(f"{state}/run_summary")
    spark.createDataFrame([(json.dumps({"as_of": as_of, "seed": seed, "run_at": run_at.isoformat(),
                                        "trained": have_training}),)], "config string") \
        .coalesce(1).write.text(f"{run}/config")
    return scored


# ------------------------------------------------------------------ clustering

def standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    """Centre each column and divide by its population deviation (constant columns -> 0)."""
    stats = df.agg(*[F.avg(c).alias(f"{c}__m") for c in cols], *[F.stddev_pop(c).alias(f"{c}__s") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"{c}__m"] or 0.0, stats[f"{c}__s"] or 0.0
        out = out.withColumn(f"{c}__z", F.lit(0.0) if s == 0 else (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def kmeans_tiers(scored: DataFrame, starts: int = 10, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """Three k-means tiers over the standardised eight features (best of ``starts`` seeds);
    cluster ids renumbered by ascending mean score and labelled Low, Medium, High."""
    feats = risk.SCORE_FEATURES
    z = standardise(scored.select("student_id", "risk_score", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in feats]),
                    feats)
    # Each start takes dozens of passes, and every task of a pass reports to the driver: few, large partitions.
    x = models.sized_for_fit(materialize(VectorAssembler(inputCols=[f"{c}__z" for c in feats], outputCol="features")
                                         .transform(z)), rows_per_partition=200_000)
    n = x.count()
    k = min(3, n)
    best = None
    for i in range(starts):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=1e-6, initMode="k-means||").fit(x)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    model = best[1]
    assigned = model.transform(x).withColumnRenamed("prediction", "_raw")
    means = assigned.groupBy("_raw").agg(F.avg("risk_score").alias("_m")).orderBy("_m", "_raw").collect()
    labels = ["Low", "Medium", "High"] if k == 3 else (["Low", "High"] if k == 2 else ["Low"])
    remap = F.create_map(*[x for i, r in enumerate(means) for x in (F.lit(r["_raw"]), F.lit(i))])
    names = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i), F.lit(lab))])
    return (assigned.withColumn("cluster_id", remap[F.col("_raw")].cast("int"))
            .withColumn("risk_label", names[F.col("cluster_id")])
            .drop("_raw"))


def clustered_scores(t: Tables, as_of: str) -> DataFrame:
    feats = risk.score_features(t.student, t.student_milestone, t.ppm_record, as_of)
    scored = risk.weighted_score(risk.normalised_features(feats))
    reasons = feats.select("student_id", risk.risk_factor_list(feats).alias("key_risk_factors"))
    return scored.join(reasons, "student_id")


def risk_refresh_clustered(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                           state_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Weighted score, k-means tiers and reasons per student, upserted into the store;
    no rows and no write when there are no students."""
    t = Tables(spark, tables_dir)
    base = clustered_scores(t, as_of)
    if base.limit(1).count() == 0:
        return spark.createDataFrame([], "student_id bigint, risk_score decimal(5,2), risk_label string, "
                                         "cluster_id int, key_risk_factors array<string>, model string, "
                                         "predicted_at timestamp")
    tiers = kmeans_tiers(base, seed=seed)
    run_at = dt.datetime.now(dt.timezone.utc)
    state = state_dir or run_folder(spark, "risk_refresh_clustered")
    out = (tiers.join(base.select("student_id", "key_risk_factors"), "student_id")
           .select("student_id", F.col("risk_score").cast("decimal(5,2)").alias("risk_score"), "risk_label",
                   "cluster_id", "key_risk_factors", F.lit("kmeans").alias("model"),
                   F.lit(run_at.isoformat()).cast("timestamp").alias("predicted_at")))
    out = store.write_snapshot(out, f"{state}/runs/{run_at:%Y%m%dT%H%M%S%f}/scored")
    store_dir = f"{state}/prediction_store"
    seed_store(spark, t, store_dir)
    store_scores(out, store_dir, "cluster_id")
    return out


def cluster_quality(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    """Silhouette (squared Euclidean), Davies-Bouldin, Calinski-Harabasz and inertia of the tiers.

    Every measure is exact and computed from per-cluster aggregates (size,
    centroid, mean squared norm), never from pairs of points.
    """
    t = Tables(spark, tables_dir)
    tiers = kmeans_tiers(clustered_scores(t, as_of), seed=seed)
    return clustering_quality(tiers.select("cluster_id", vector_to_array("features").alias("x")))


def clustering_quality(points: DataFrame) -> DataFrame:
    """Quality measures of a labelled point set (cluster_id, x array<double>).

    Per-cluster size, centroid and mean squared norm are aggregated first;
    each point is then compared with the few centroids through literal
    expressions, so the mean squared distance to all points of a cluster is
    |x|^2 - 2 x.mu + mean|y|^2 and no pair of points is ever formed.
    """
    import math
    spark = points.sparkSession
    dim = points.select(F.size("x")).first()[0]
    sq = F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v * v)
    per = (points.groupBy("cluster_id")
           .agg(F.count(F.lit(1)).alias("n"), F.avg(sq).alias("msq"),
                *[F.avg(F.col("x")[i]).alias(f"c{i}") for i in range(dim)])).collect()
    cents = {r["cluster_id"]: ([r[f"c{i}"] for i in range(dim)], r["n"], r["msq"]) for r in per}
    ids = sorted(cents)
    k, n_all = len(ids), sum(v[1] for v in cents.values())

    def dot(mu):
        return sum((F.col("x")[i] * F.lit(m) for i, m in enumerate(mu)), F.lit(0.0))

    xsq = F.col("_xsq")
    mean_d2 = {c: xsq - 2 * dot(cents[c][0]) + F.lit(cents[c][2]) for c in ids}
    to_cent = {c: F.sqrt(F.greatest(xsq - 2 * dot(cents[c][0]) + F.lit(sum(m * m for m in cents[c][0])),
                                    F.lit(0.0))) for c in ids}

    def pick(exprs):
        out = F.lit(None).cast("double")
        for c in ids:
            out = F.when(F.col("cluster_id") == c, exprs[c]).otherwise(out)
        return out

    a = pick({c: mean_d2[c] * F.lit(cents[c][1] / max(cents[c][1] - 1, 1)) for c in ids})
    b = F.lit(None).cast("double")
    for c in ids:
        other = F.least(*[mean_d2[o] for o in ids if o != c]) if k > 1 else F.lit(0.0)
        b = F.when(F.col("cluster_id") == c, other).otherwise(b)
    size = pick({c: F.lit(float(cents[c][1])) for c in ids})
    d_own = pick(to_cent)
    per_point = points.withColumn("_xsq", sq).select(
        a.alias("a"), b.alias("b"), size.alias("size"), d_own.alias("d"), "cluster_id")
    sil_expr = F.when(F.col("size") <= 1, 0.0).otherwise(
        F.coalesce((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b")), F.lit(0.0)))
    agg = per_point.agg(F.avg(sil_expr).alias("silhouette"), F.sum(F.col("d") * F.col("d")).alias("inertia")).first()
    scatter = {r["cluster_id"]: r["s"] for r in per_point.groupBy("cluster_id").agg(F.avg("d").alias("s")).collect()}
    mu = {c: cents[c][0] for c in ids}
    overall = [sum(mu[c][i] * cents[c][1] for c in ids) / n_all for i in range(dim)]
    db = 0.0
    for i in ids:
        worst = 0.0
        for j in ids:
            if i != j:
                dist = math.dist(mu[i], mu[j])
                worst = max(worst, (scatter[i] + scatter[j]) / dist if dist > 0 else 0.0)
        db += worst
    db = db / k if k > 1 else 0.0
    between = sum(cents[c][1] * sum((mu[c][i] - overall[i]) ** 2 for i in range(dim)) for c in ids)
    inertia = agg["inertia"] or 0.0
    ch = (between / (k - 1)) / (inertia / (n_all - k)) if k > 1 and n_all > k and inertia > 0 else 0.0
    sil = agg["silhouette"] if k > 1 else 0.0
    sil_band = "good" if sil >= 0.5 else ("fair" if sil >= 0.25 else "poor")
    db_band = "good" if db <= 0.5 else ("fair" if db <= 1.0 else "poor")
    return spark.createDataFrame([(float(sil), float(db), float(ch), float(inertia), sil_band, db_band)],
                                 "silhouette double, davies_bouldin double, calinski_harabasz double, "
                                 "inertia double, silhouette_band string, db_band string")
