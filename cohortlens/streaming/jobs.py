"""Streaming jobs: reminder de-duplication, per-recipient rate limiting, daily mail
volume, chat screening and scoring of newly arriving students.

Each micro-batch is written by ``foreachBatch`` into a folder named after its
epoch with overwrite, so a batch replayed after a failure replaces its own
output instead of duplicating it; the checkpoint records which epochs are
committed. The current result is a reduction over those folders.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens import DEFAULT_AS_OF
from cohortlens.functions.dates import utc_date
from cohortlens.operators import screening, views
from cohortlens.session import materialize, run_folder
from cohortlens.sources import store
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import Tables, table_path


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a table as a stream with the table's declared schema.

    ``source`` is a folder whose Parquet files arrive over time, or a single
    Parquet file, which is watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if store.is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _epoch_writer(out_dir: str, partition_by: str | None = None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(f"{out_dir}/epoch={epoch_id}")
    return write


def _read_epochs(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    if not store.path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out_dir)


# ------------------------------------------------------------ reminder dedup

def reminder_dedup_stream(spark: SparkSession, source: str, state_dir: str, lateness: str = "10 days",
                          files_per_batch: int | None = None) -> DataFrame:
    """At most one automatic reminder per (student, milestone, urgency, UTC day).

    A watermarked aggregation keeps, per key and day window, the earliest row
    by (sent_at, log_id); the watermark bounds the state and drops rows later
    than ``lateness`` (at least a day). Updated keys are written per epoch and
    the result keeps each key's earliest candidate.
    """
    rows = (read_stream(spark, source, "email_log", files_per_batch)
            .where((F.col("trigger_type") == "Auto") & F.col("milestone_id").isNotNull())
            .withWatermark("sent_at", lateness)
            .groupBy(F.window("sent_at", "1 day").alias("day"), "student_id", "milestone_id", "urgency_level")
            .agg(F.min(F.struct("sent_at", "log_id")).alias("first"))
            .select(F.col("first.log_id").alias("log_id"), "student_id", "milestone_id", "urgency_level",
                    utc_date(F.col("day.start")).alias("sent_date"), F.col("first.sent_at").alias("sent_at")))
    _run(rows.writeStream.outputMode("update").foreachBatch(_epoch_writer(f"{state_dir}/changes")),
         f"{state_dir}/checkpoint")
    changes = _read_epochs(spark, f"{state_dir}/changes",
                           "log_id bigint, student_id bigint, milestone_id bigint, urgency_level string, "
                           "sent_date date, sent_at timestamp, epoch int")
    keys = ["student_id", "milestone_id", "urgency_level", "sent_date"]
    best = changes.groupBy(*keys).agg(F.min(F.struct("sent_at", "log_id")).alias("b"))
    return best.select(F.col("b.log_id").alias("log_id"), *keys, F.col("b.sent_at").alias("sent_at")) \
        .select("log_id", "student_id", "milestone_id", "urgency_level", "sent_date", "sent_at")


def stream_reminder_dedup(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return reminder_dedup_stream(spark, table_path(tables_dir, "email_log"),
                                 state_dir or run_folder(spark, "stream_reminder_dedup"))


# ------------------------------------------------------------ daily volume

def email_volume_stream(spark: SparkSession, source: str, state_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Daily mail volume by urgency and recipient type, late rows included.

    Each batch lands its distinct (day, urgency, type, log_id, student_id)
    rows in a day-partitioned log; the days a batch touched are then
    recounted from that log (partition-pruned) and their counts replaced, so
    repeats and late arrivals never double count.
    """
    landed, counts = f"{state_dir}/distinct_rows", f"{state_dir}/daily_counts"

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = (batch.select(utc_date(F.col("sent_at")).alias("sent_date"), "urgency_level", "recipient_type",
                             "log_id", "student_id").distinct())
        (store.by_day_for_write(rows).write.mode("overwrite").partitionBy("sent_date")
         .parquet(f"{landed}/epoch={epoch_id}"))
        days = [r["sent_date"] for r in rows.select("sent_date").distinct().collect()]
        if not days:
            return
        all_rows = spark.read.parquet(landed).where(F.col("sent_date").isin(days))
        recount = (all_rows.groupBy("sent_date", "urgency_level", "recipient_type")
                   .agg(F.count_distinct("log_id").alias("messages"),
                        F.count_distinct("student_id").alias("students")))
        (store.by_day_for_write(recount, key_col="urgency_level").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("sent_date").parquet(counts))

    _run(read_stream(spark, source, "email_log", files_per_batch).writeStream.foreachBatch(per_batch),
         f"{state_dir}/checkpoint")
    return (_read_epochs(spark, counts, "urgency_level string, recipient_type string, messages bigint, "
                                        "students bigint, sent_date date")
            .select("sent_date", "urgency_level", "recipient_type", "messages", "students"))


def stream_email_volume(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return email_volume_stream(spark, table_path(tables_dir, "email_log"),
                               state_dir or run_folder(spark, "stream_email_volume"))


# ------------------------------------------------------------ rate limiting

RATE_LIMIT = 5
RATE_WINDOW_S = 300.0


def admit(times: list[float], limit: int = RATE_LIMIT, window: float = RATE_WINDOW_S,
          recent: list[float] | None = None) -> list[bool]:
    """The admission rule over one recipient's rows sorted by (time, id): admit when fewer
    than ``limit`` admitted rows lie less than ``window`` seconds earlier.

    ``recent`` has the times of rows admitted before, oldest first.
    """
    admitted = list(recent or [])
    out = []
    for t in times:
        admitted = [s for s in admitted if t - s < window]
        out.append(len(admitted) < limit)
        if out[-1]:
            admitted.append(t)
    return out


def _decide(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["t", "log_id"], kind="mergesort")
    pdf["admitted"] = admit(pdf["t"].tolist())
    return pdf


def _stretches(rows: DataFrame) -> DataFrame:
    """``rows`` (recipient_email, t and more) numbered by ``stretch``, with its n rows.

    Nothing carries across a gap of at least the window between two
    consecutive rows of a recipient, and such a gap can only fall between the
    last row of one non-empty window-sized time bucket and the first row of
    the next. Stretches are therefore found from per-(recipient, bucket)
    aggregates, one small row per bucket, and joined back to the rows by key.
    """
    rows = rows.withColumn("bucket", F.floor(F.col("t") / RATE_WINDOW_S))
    buckets = rows.groupBy("recipient_email", "bucket").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("recipient_email").orderBy("bucket")
    starts = F.when(F.lag("last_t").over(w).isNull()
                    | (F.col("first_t") - F.lag("last_t").over(w) >= RATE_WINDOW_S), 1).otherwise(0)
    numbered = (buckets.withColumn("start", starts)
                .withColumn("stretch", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    whole = Window.partitionBy("recipient_email", "stretch")
    found = numbered.select(F.col("recipient_email").alias("_recipient"), F.col("bucket").alias("_bucket"), "stretch",
                            F.sum("n").over(whole).alias("n"))
    return rows.join(found, F.col("recipient_email").eqNullSafe(F.col("_recipient"))
                     & (F.col("bucket") == F.col("_bucket"))).drop("_recipient", "_bucket", "bucket")


_DECISION = "log_id bigint, recipient_email string, sent_at timestamp, admitted boolean"


def rate_limit_batch(email_log: DataFrame) -> DataFrame:
    """Batch twin: each manual log entry with its admission decision. Each stretch is decided by one
    pandas group, in time order; one with no more rows than the limit is admitted without."""
    rows = (email_log.where(F.col("trigger_type") == "Manual").dropDuplicates(["log_id"])
            .select("log_id", "recipient_email", "sent_at", (F.unix_micros("sent_at") / 1e6).alias("t")))
    stretches = _stretches(rows)
    few = stretches.where(F.col("n") <= RATE_LIMIT).select("log_id", "recipient_email", "sent_at", F.lit(True).alias("admitted"))
    return (stretches.where(F.col("n") > RATE_LIMIT).groupBy("recipient_email", "stretch")
            .applyInPandas(lambda pdf: _decide(pdf)[["log_id", "recipient_email", "sent_at", "admitted"]], _DECISION)
            .unionByName(few))


def _newest(rows: DataFrame, keys: list[str], *values: str) -> DataFrame:
    """The values that the latest epoch, and the latest round in it, gave each key."""
    return (rows.groupBy(*keys).agg(F.max(F.struct("epoch", "round", *values)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values]))


#: Days of one recipient's mail that are decided in one go.
BLOCK_DAYS = 30


def _block(days_before: int = 0) -> Column:
    return F.floor((F.unix_date("sent_date") - days_before) / BLOCK_DAYS)


def _decide_days(landed: DataFrame, days: DataFrame, carried: DataFrame) -> DataFrame:
    """Decides all landed mail of ``days`` (recipient_email, sent_date).

    A day starts from the times carried into it (recipient_email, sent_date, recent), or from those of
    the day before if that is decided along with it.
    """
    low, high = days.agg(F.min("sent_date"), F.max("sent_date")).first()
    rows = (landed.where(F.col("sent_date").between(low, high)).join(days, ["recipient_email", "sent_date"], "left_semi")
            .groupBy("log_id").agg(F.min(F.struct("epoch", "recipient_email", "sent_at", "sent_date")).alias("r"))
            .select("log_id", "r.recipient_email", "r.sent_at", "r.sent_date", _block().alias("block"))
            .join(carried, ["recipient_email", "sent_date"], "left")
            .withColumn("recent", F.coalesce("recent", F.array().cast("array<double>"))))
    most = rows.groupBy("recipient_email", "block").agg((F.count(F.lit(1)) + F.max(F.size("recent"))).alias("most"))
    rows = rows.join(most, ["recipient_email", "block"])
    columns = ["log_id", "recipient_email", "sent_at", "admitted", "sent_date"]

    def decide(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["t", "log_id"], kind="mergesort")
        done, admitted, last = [], [], None
        for day, mail in pdf.groupby("day", sort=True):
            recent = admitted if last == day - 1 else list(mail["recent"].iloc[0])
            times = mail["t"].tolist()
            allowed = admit(times, recent=recent)
            admitted = (recent + [t for t, ok in zip(times, allowed) if ok])[-RATE_LIMIT:]
            done, last = done + allowed, day
        pdf["admitted"] = done
        return pdf[columns]

    many = (rows.where(F.col("most") > RATE_LIMIT)
            .withColumns({"t": F.unix_micros("sent_at") / 1e6, "day": F.unix_date("sent_date")})
            .groupBy("recipient_email", "block").applyInPandas(decide, f"{_DECISION}, sent_date date"))
    return (rows.where(F.col("most") <= RATE_LIMIT).withColumn("admitted", F.lit(True)).select(*columns).unionByName(many))


def rate_limit_stream(spark: SparkSession, source: str, state_dir: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Per-recipient admission of manual mail as rows arrive, in any order and however late.

    The state carried from day to day is, for each recipient, the times of the last mail admitted in
    the five minutes before midnight, five at most. A batch lands its rows and decides the
    days it touched, each from the state saved for it, so no older mail is read again. Where that
    changes what is carried into the next day, that day follows in another round; this
    ends as soon as the state is the same as before. The result is that of the batch rule.

    Landed rows, decisions and states are written by epoch and round. A batch that is run
    again after a failure writes the same files.
    """
    landed, admissions, states = (f"{state_dir}/{name}" for name in ("landed", "admissions", "carried"))
    state_schema = "recipient_email string, sent_date date, recent array<double>, epoch int, round int"
    decided_schema = f"{_DECISION}, sent_date date"

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("log_id", F.coalesce("recipient_email", F.lit("")).alias("recipient_email"), "sent_at",
                            utc_date(F.col("sent_at")).alias("sent_date"))
        (rows.repartitionByRange(max(1, spark.sparkContext.defaultParallelism), "sent_date", "recipient_email", "log_id")
         .sortWithinPartitions("sent_date", "recipient_email")
         .write.mode("overwrite").parquet(f"{landed}/epoch={epoch_id}"))
        mail = spark.read.parquet(landed).where(F.col("epoch") <= epoch_id)
        days = materialize(mail.where(F.col("epoch") == epoch_id).select("recipient_email", "sent_date").distinct())
        turn = 0
        while not days.isEmpty():
            # A batch that is run again must not see what its first run saved.
            before = _read_epochs(spark, states, state_schema).where(
                (F.col("epoch") < epoch_id) | (F.col("epoch") == epoch_id) & (F.col("round") < turn))
            known = _newest(before, ["recipient_email", "sent_date"], "recent")
            place = f"epoch={epoch_id}/round={turn}"
            _decide_days(mail, days, known).write.mode("overwrite").parquet(f"{admissions}/{place}")
            decided = spark.read.schema(decided_schema).parquet(f"{admissions}/{place}")
            time, midnight = F.unix_micros("sent_at") / 1e6, (F.unix_date("sent_date") + 1) * 86400.0
            late = F.when(F.col("admitted") & (midnight - time < RATE_WINDOW_S), time)
            left = (decided.groupBy("recipient_email", F.date_add("sent_date", 1).alias("sent_date"))
                    .agg(F.slice(F.reverse(F.array_sort(F.collect_list(late))), 1, RATE_LIMIT).alias("recent"))
                    .withColumn("recent", F.reverse("recent")))
            changed = (left.join(known.withColumnRenamed("recent", "_old"), ["recipient_email", "sent_date"], "left")
                       .where(F.col("recent") != F.coalesce("_old", F.array().cast("array<double>"))).drop("_old"))
            changed.write.mode("overwrite").parquet(f"{states}/{place}")
            changed = spark.read.schema("recipient_email string, sent_date date").parquet(f"{states}/{place}")
            # Days decided along with the day before have started from the new state already.
            along = days.where(_block() == _block(1))
            # The longer a change goes on, the more days are decided again in one round.
            turn += 1
            on = changed.join(along, ["recipient_email", "sent_date"], "left_anti").select(
                "recipient_email", F.explode(F.sequence("sent_date", F.date_add("sent_date", 2**turn - 1))).alias("sent_date"))
            days = materialize(mail.select("recipient_email", "sent_date")
                               .join(on, ["recipient_email", "sent_date"], "left_semi").distinct())

    _run(read_stream(spark, source, "email_log", files_per_batch)
         .where((F.col("trigger_type") == "Manual") & F.col("sent_at").isNotNull())
         .writeStream.foreachBatch(per_batch), f"{state_dir}/landed-checkpoint")
    out = _read_epochs(spark, admissions, f"{decided_schema}, epoch int, round int")
    return _newest(out, ["log_id"], "recipient_email", "sent_at", "admitted")


def stream_rate_limit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return rate_limit_stream(spark, table_path(tables_dir, "email_log"),
                             state_dir or run_folder(spark, "stream_rate_limit"))


# ------------------------------------------------------------ chat screening

def chat_screening_stream(spark: SparkSession, source: str, state_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Screen user chat messages as they arrive; blocked ones are recorded with the reason."""
    msgs = read_stream(spark, source, "chat_history", files_per_batch).where(F.col("role") == "user")
    blocked = (screening.screen_obfuscated_text(msgs, "message").where("blocked")
               .select("chat_id", "supervisor_id", "session_id", "created_at", "reason"))
    _run(blocked.writeStream.outputMode("append").format("parquet").option("path", f"{state_dir}/blocked"),
         f"{state_dir}/checkpoint")
    return _read_epochs(spark, f"{state_dir}/blocked", "chat_id bigint, supervisor_id bigint, session_id string, "
                                                       "created_at timestamp, reason string")


def stream_chat_screening(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return chat_screening_stream(spark, table_path(tables_dir, "chat_history"),
                                 state_dir or run_folder(spark, "stream_chat_screening"))


# ------------------------------------------------------------ new students

def scoring_stream(spark: SparkSession, tables_dir: str, source: str, model_state_dir: str, state_dir: str,
                   as_of: str = DEFAULT_AS_OF, files_per_batch: int | None = None) -> DataFrame:
    """Score newly arriving students with the saved stage model (never refitted).

    Each micro-batch of students is joined with the other tables as they
    stand, routed and scored exactly as the batch refresh scores them, written per epoch and
    merged into the prediction store of ``model_state_dir``, where all other students keep
    their rows. A batch that the store already holds is neither scored nor merged again. The
    result keeps each student's newest score. Without a saved model the stream writes nothing.
    """
    from cohortlens.plans.risk_refresh import (OUTPUT_COLUMNS, load_stage_model, score_students, seed_store,
                                               store_scores)
    model = load_stage_model(spark, model_state_dir)
    schema = ("student_id bigint, stage int, risk_score decimal(5,2), risk_label string, confidence double, "
              "key_risk_factors array<string>, model string, predicted_at timestamp")
    if model is None:
        return spark.createDataFrame([], schema)
    t = Tables(spark, tables_dir)
    store_dir = f"{model_state_dir.rstrip('/')}/prediction_store"
    seed_store(spark, t, store_dir)

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        if store.applied_batches(spark, store_dir).get(state_dir, -1) >= epoch_id:
            return
        students = batch.dropDuplicates(["student_id"])
        ids = students.select("student_id")
        ms = t.student_milestone.join(ids, "student_id", "left_semi")
        ppm = t.ppm_record.join(ids, "student_id", "left_semi")
        pubs = t.student_publication.join(ids, "student_id", "left_semi")
        outs = t.graduation_outcome.join(ids, "student_id", "left_semi")
        rows = views.stage_input_rows(students, ms, ppm, pubs, outs, as_of)
        scored = score_students(rows, model, dt.datetime.now(dt.timezone.utc))
        folder = f"{state_dir}/scored/epoch={epoch_id}"
        scored.select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(folder)
        store_scores(spark.read.parquet(folder), store_dir, batch=(state_dir, epoch_id))

    _run(read_stream(spark, source, "student", files_per_batch).writeStream.foreachBatch(per_batch),
         f"{state_dir}/checkpoint")
    scored = _read_epochs(spark, f"{state_dir}/scored", schema + ", epoch int")
    rest = [c for c in OUTPUT_COLUMNS if c != "student_id"]
    latest = scored.groupBy("student_id").agg(F.max(F.struct("epoch", *rest)).alias("r"))
    return latest.select("student_id", *[F.col(f"r.{c}").alias(c) for c in rest])


def new_student_scoring_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Fit and save the stage model once, then score the student table read as a stream."""
    from cohortlens.plans.risk_refresh import train_stage_model
    state = state_dir or run_folder(spark, "new_student_scoring_stream")
    t = Tables(spark, tables_dir)
    rows = views.stage_input_rows(t.student, t.student_milestone, t.ppm_record, t.student_publication,
                                  t.graduation_outcome, as_of)
    model = train_stage_model(spark, t.dropout_training, rows)
    saved = f"{state}/models/initial"
    model.save(saved)
    store.set_pointer(spark, f"{state}/models", saved)
    return scoring_stream(spark, tables_dir, table_path(tables_dir, "student"), state, f"{state}/stream", as_of)


# Reference SQL (DuckDB, tables registered as views under their names) stating the final
# results of the streams above, which equal these batch aggregates.

STREAM_EMAIL_VOLUME_SQL = """
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS sent_date, urgency_level, recipient_type,
       count(DISTINCT log_id) AS messages, count(DISTINCT student_id) AS students
FROM email_log GROUP BY 1, 2, 3
"""

STREAM_REMINDER_DEDUP_SQL = """
SELECT arg_min(log_id, (sent_at, log_id)) AS log_id, student_id, milestone_id, urgency_level,
       CAST(timezone('UTC', sent_at) AS DATE) AS sent_date, min(sent_at) AS sent_at
FROM email_log WHERE trigger_type = 'Auto' AND milestone_id IS NOT NULL
GROUP BY student_id, milestone_id, urgency_level, CAST(timezone('UTC', sent_at) AS DATE)
"""
