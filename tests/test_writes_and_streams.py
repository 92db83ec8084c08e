"""Write paths are idempotent and streams equal their batch twins."""

import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.functions.dates import utc_date
from cohortlens.plans import notifications
from cohortlens.sources import store
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Tables
from cohortlens.streaming import jobs
from conftest import data_dir
from helpers import normalise


def _split_into_files(spark, df, order_col, parts, folder):
    """Write a table as several files in ``order_col`` order, one per arrival batch."""
    ordered = df.orderBy(order_col).withColumn("_slot", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_slot") == i).drop("_slot").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_daily_run_is_empty_on_same_day_rerun(spark):
    folder = data_dir("sf0.01")
    log_dir = tempfile.mkdtemp(prefix="mail-log-")
    os.rmdir(log_dir)
    first = notifications.daily_reminder_run(spark, folder, log_dir=log_dir)
    assert first.count() > 0
    assert first.where(F.col("milestone_id").isNull() & ~F.upper("subject").contains("PPM")).count() == 0
    again = notifications.daily_reminder_run(spark, folder, log_dir=log_dir)
    assert again.count() == 0


def test_prediction_upsert_laws(spark):
    preds = Tables(spark, data_dir("odd")).student_risk_prediction.select(*store.PREDICTION_COLUMNS)
    whole = store.merge_predictions(None, preds)
    days = [r[0] for r in preds.select(utc_date(F.col("predicted_at"))).distinct().orderBy(1).collect()]
    acc = None
    for d in days:
        batch = preds.where(utc_date(F.col("predicted_at")) == d)
        acc = store.merge_predictions(acc, batch)
        acc = spark.createDataFrame(acc.collect(), acc.schema)
    cols = whole.columns
    assert normalise([r.asDict() for r in whole.collect()], cols) == normalise([r.asDict() for r in acc.collect()], cols)
    assert whole.count() == preds.select("student_id").distinct().count()


def test_streams_equal_batch_twins(spark):
    folder = data_dir("sf0.01")
    log = Tables(spark, folder).email_log
    src = _split_into_files(spark, log, "log_id", 4, tempfile.mkdtemp(prefix="mail-src-") + "/email_log")
    state = tempfile.mkdtemp(prefix="stream-state-")

    volume = jobs.email_volume_stream(spark, src, f"{state}/volume", files_per_batch=1)
    batch = (log.select(utc_date(F.col("sent_at")).alias("sent_date"), "urgency_level", "recipient_type",
                        "log_id", "student_id")
             .groupBy("sent_date", "urgency_level", "recipient_type")
             .agg(F.count_distinct("log_id").alias("messages"), F.count_distinct("student_id").alias("students")))
    assert sorted(map(tuple, volume.collect())) == sorted(map(tuple, batch.select(*volume.columns).collect()))

    limited = jobs.rate_limit_stream(spark, src, f"{state}/rate", files_per_batch=1)
    twin = jobs.rate_limit_batch(log)
    assert (sorted((r.log_id, r.admitted) for r in limited.collect())
            == sorted((r.log_id, r.admitted) for r in twin.collect()))

    dedup = jobs.reminder_dedup_stream(spark, src, f"{state}/dedup", files_per_batch=1)
    keys = ["student_id", "milestone_id", "urgency_level", "sent_date"]
    want = (log.where((F.col("trigger_type") == "Auto") & F.col("milestone_id").isNotNull())
            .withColumn("sent_date", utc_date(F.col("sent_at"))).groupBy(*keys)
            .agg(F.min(F.struct("sent_at", "log_id")).alias("b")).select(F.col("b.log_id").alias("log_id"), *keys))
    assert sorted(map(tuple, dedup.select("log_id", *keys).collect())) == sorted(map(tuple, want.collect()))


def test_rate_limit_of_a_mailbox_that_never_rests(spark):
    # Made-up mail every 50 s for 40 days, and one mailbox with few messages; the last files bring old rows.
    busy = spark.range(40 * 1728).select(
        F.col("id").alias("log_id"), F.lit("busy@example.org").alias("recipient_email"), (F.col("id") * 50).alias("s"))
    calm = spark.range(100_000, 100_200).select(
        F.col("id").alias("log_id"), F.lit("calm@example.org").alias("recipient_email"), ((F.col("id") - 100_000) * 9_999).alias("s"))
    log = spark.createDataFrame([], SCHEMAS["email_log"]).unionByName(
        busy.union(calm).select("log_id", "recipient_email", F.lit("Manual").alias("trigger_type"),
                                F.timestamp_seconds(F.col("s") + 1_700_000_000).alias("sent_at")), allowMissingColumns=True)
    late = F.col("log_id") % 30_000 == 7
    src = tempfile.mkdtemp(prefix="mail-src-") + "/email_log"
    for part in (~late & (F.col("log_id") < 60_000), ~late & (F.col("log_id") >= 60_000), late):
        log.where(part).coalesce(1).write.mode("append").parquet(src)
    limited = jobs.rate_limit_stream(spark, src, tempfile.mkdtemp(prefix="stream-state-"), files_per_batch=1)
    assert (sorted((r.log_id, r.admitted) for r in limited.collect())
            == sorted((r.log_id, r.admitted) for r in jobs.rate_limit_batch(log).collect()))


def test_rate_limit_reads_no_mail_before_the_saved_state(spark):
    # Made-up mail around midnight: the state carried over the night decides, though old mail is gone.
    midnight = 1_700_006_400
    def mail(folder, first, seconds):
        rows = [(first + i, "a@example.org", "Manual", midnight + s) for i, s in enumerate(seconds)]
        log = spark.createDataFrame(rows, "log_id long, recipient_email string, trigger_type string, s long")
        (spark.createDataFrame([], SCHEMAS["email_log"])
         .unionByName(log.withColumn("sent_at", F.timestamp_seconds("s")).drop("s"), allowMissingColumns=True)
         .coalesce(1).write.mode("append").parquet(folder))

    src, state = tempfile.mkdtemp(prefix="mail-src-") + "/email_log", tempfile.mkdtemp(prefix="stream-state-")
    mail(src, 1, [-90_000, -200, -150, -100, -50, -10])
    jobs.rate_limit_stream(spark, src, state)
    carried = spark.read.parquet(f"{state}/carried").where("size(recent) = 5").collect()
    assert [r.recent for r in carried] == [[midnight + s + 0.0 for s in (-200, -150, -100, -50, -10)]]
    mail(src, 10, [50, 120])
    out = {r.log_id: r.admitted for r in jobs.rate_limit_stream(spark, src, state).collect()}
    assert out == {i: True for i in range(1, 7)} | {10: False, 11: True}
    decided = spark.read.parquet(f"{state}/admissions").where("epoch = 1")
    assert {r.log_id for r in decided.collect()} == {10, 11}
    # A late message takes the place of one after midnight.
    mail(src, 20, [-160])
    out = {r.log_id: r.admitted for r in jobs.rate_limit_stream(spark, src, state).collect()}
    log = spark.read.parquet(src)
    assert out == {r.log_id: r.admitted for r in jobs.rate_limit_batch(log).collect()}


def test_stream_resumes_from_checkpoint(spark):
    folder = data_dir("sf0.01")
    log = Tables(spark, folder).email_log
    src = tempfile.mkdtemp(prefix="mail-src-") + "/email_log"
    ordered = log.orderBy("log_id")
    n = log.count()
    head = spark.createDataFrame(ordered.limit(n // 2).collect(), log.schema)
    head.coalesce(1).write.mode("append").parquet(src)
    state = tempfile.mkdtemp(prefix="stream-state-")
    jobs.email_volume_stream(spark, src, state)
    log.join(head.select("log_id"), "log_id", "left_anti").coalesce(1).write.mode("append").parquet(src)
    resumed = jobs.email_volume_stream(spark, src, state)
    total = resumed.agg(F.sum("messages")).first()[0]
    want = (log.select(utc_date(F.col("sent_at")).alias("d"), "urgency_level", "recipient_type", "log_id")
            .distinct().count())
    assert total == want


def test_csv_export_quotes_only_what_needs_it(spark):
    import csv
    import glob
    # made-up display rows for the test
    rows = [("Lee, Ann", "X1", None), ('Say "hi"', " X2 ", "12.5"), ("Two\nlines", "X3", "")]
    df = spark.createDataFrame(rows, "name string, id_number string, score string")
    out = tempfile.mkdtemp(prefix="csv-") + "/export"
    store.export_csv(df, {"name": "Name", "id_number": "ID", "score": "Score"}, out, ["name"])
    files = glob.glob(f"{out}/*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.startswith("Name,ID,Score\n")
    assert '"Lee, Ann",X1,\n' in text and '"Say ""hi""", X2 ,12.5\n' in text and '"Two\nlines",X3,' in text
    parsed = list(csv.reader(open(files[0], encoding="utf-8", newline="")))
    assert parsed[1:] == [["Lee, Ann", "X1", ""], ['Say "hi"', " X2 ", "12.5"], ["Two\nlines", "X3", ""]]


def test_scoring_stream_equals_batch_scoring(spark):
    import datetime as dt

    from cohortlens.operators import views
    from cohortlens.plans import risk_refresh
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    state = tempfile.mkdtemp(prefix="scoring-")
    assert jobs.scoring_stream(spark, folder, f"{folder}/student.parquet", state, f"{state}/none").count() == 0
    rows = views.stage_input_rows(t.student, t.student_milestone, t.ppm_record, t.student_publication,
                                  t.graduation_outcome, "2026-04-28")
    model = risk_refresh.train_stage_model(spark, t.dropout_training, rows)
    model.save(f"{state}/models/m1")
    store.set_pointer(spark, f"{state}/models", f"{state}/models/m1")
    batch = risk_refresh.score_students(rows, model, dt.datetime(2026, 4, 28, tzinfo=dt.timezone.utc))
    src = _split_into_files(spark, t.student, "student_id", 3, tempfile.mkdtemp(prefix="students-") + "/student")
    streamed = jobs.scoring_stream(spark, folder, src, state, f"{state}/stream", files_per_batch=1)
    cols = [c for c in streamed.columns if c != "predicted_at"]
    assert normalise([r.asDict() for r in streamed.collect()], cols) == \
        normalise([r.asDict() for r in batch.collect()], cols)

    # The store has the new scores, and a batch that comes again changes nothing.
    shelf = f"{state}/prediction_store"
    current = store.current_snapshot(spark, shelf)
    stored = {r.student_id: r for r in spark.read.parquet(current).collect()}
    scores = {r.student_id: r for r in streamed.collect()}
    assert all((stored[i].risk_score, stored[i].predicted_at) == (r.risk_score, r.predicted_at) for i, r in scores.items())
    assert store.applied_batches(spark, shelf) == {f"{state}/stream": 2}
    again = streamed.limit(1).withColumn("risk_score", F.lit(1).cast("decimal(5,2)"))
    risk_refresh.store_scores(again, shelf, batch=(f"{state}/stream", 2))
    assert store.current_snapshot(spark, shelf) == current

    # After a restart only a new student is scored; all others keep their rows.
    extra = t.student.limit(1).withColumn("student_id", F.lit(10**9).cast("long"))
    extra.coalesce(1).write.mode("append").parquet(src)
    jobs.scoring_stream(spark, folder, src, state, f"{state}/stream", files_per_batch=1)
    later = {r.student_id: r for r in spark.read.parquet(store.current_snapshot(spark, shelf)).collect()}
    assert {i: r for i, r in later.items() if i != 10**9} == stored and 10**9 in later


def test_drift_check_lifecycle(spark):
    from cohortlens.plans import monitoring
    folder = data_dir("sf0.01")
    state = tempfile.mkdtemp(prefix="drift-")
    assert monitoring.drift_check(spark, folder, state_dir=state).count() == 0
    first = monitoring.drift_check(spark, folder, state_dir=state).first()
    assert first.total_features == 9 and len(first.feature_details) == 9
    assert [d.feature for d in first.feature_details] == sorted(d.feature for d in first.feature_details)
    assert first.alert == (first.drift_share > 0.30) and first.dataset_drift == (first.drift_share >= 0.5)
    assert monitoring.drift_check(spark, folder, state_dir=state, force=True).count() == 0
    monitoring.reset_baseline(spark, f"{state}/baseline")
    assert monitoring.drift_check(spark, folder, state_dir=state).count() == 0
    history = monitoring.drift_history(spark, f"{state}/drift_reports")
    assert history.count() == 1 and history.first().feature_details["risk_score"].stattest in ("ks", "wasserstein")


def test_staged_labels_agree_with_score_bands(spark):
    from cohortlens.plans import risk_refresh
    state = tempfile.mkdtemp(prefix="staged-")
    out = risk_refresh.risk_refresh_staged(spark, data_dir("sf0.001"), state_dir=state)
    saved = risk_refresh.load_stage_model(spark, state).metrics
    assert set(saved) == {"test_accuracy", "test_roc_auc", "test_macro_f1"} and all(0 <= v <= 1 for v in saved.values())
    rows = out.collect()
    assert len(rows) == Tables(spark, data_dir("sf0.001")).student.count()
    assert len({r.predicted_at for r in rows}) == 1
    for r in rows:
        if r.stage == 1:
            s = float(r.risk_score)
            band = "High" if s >= 60 else "Medium" if s >= 35 else "Low"
            assert r.risk_label == band and 0.5 <= r.confidence <= 1.0
        else:
            assert r.confidence == 1.0 and float(r.risk_score) == {"High": 80, "Medium": 50, "Low": 15}[r.risk_label]
        assert r.key_risk_factors and r.model == "staged"
