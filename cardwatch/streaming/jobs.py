"""Streaming jobs wired end to end: a message source in, tables or JSON
alert records out, each with its own checkpoint.

Every ``run_*`` function starts its query, runs it until the source holds
nothing more (``processAllAvailable``), stops it and returns the progress
reports; started again with the same checkpoint it resumes where it left
off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timeparse import iso_instant
from cardwatch.operators import analytics, records, signals, upsert, velocity
from cardwatch.operators.alert_queries import alert_rollup
from cardwatch.schemas import ALERT_FEED, ALERT_FIELDS, TRANSACTION_FEED, VALID_TRANSACTION_FIELDS
from cardwatch.sources import alert_store
from cardwatch.streaming import latency, stateful
from cardwatch.streaming import velocity as sv
from cardwatch.session import ship_package
from cardwatch.streaming.source import EARLIEST, file_messages


#: What a window function sees of each message, besides card and window.
WINDOW_FIELDS = [f for f in VALID_TRANSACTION_FIELDS if f != "card_id"]


def transaction_messages(spark: SparkSession, topic_dir: str, starting=EARLIEST, files_per_trigger: int | None = 1,
                         noted: str | None = None):
    sv.configure(spark)
    return file_messages(spark, topic_dir, TRANSACTION_FEED, starting, files_per_trigger, noted)


# ------------------------------------------------------------- source

def run_source_copy(spark, topic_dir, out_dir, checkpoint, starting=EARLIEST):
    """Copy the stream's messages (text, partition, offset, arrival) to a
    Parquet folder; the consumed positions are tracked in the checkpoint."""
    msgs = transaction_messages(spark, topic_dir, starting, noted=f"{checkpoint}-start")
    q = (msgs.select("kafka_value", "kafka_partition", "kafka_offset", "kafka_timestamp")
         .writeStream.format("parquet").option("checkpointLocation", checkpoint).start(out_dir))
    return sv.drain(q)


# ------------------------------------------------------------- velocity

def run_velocity(spark, topic_dir, out_dir, checkpoint, starting=EARLIEST, files_per_trigger=1, rejects_dir=None, late_dir=None, **params):
    """The main job: velocity alerts appended as JSON records to ``out_dir``, rejected
    messages with their reasons to ``rejects_dir``, and how many rows each micro-batch
    dropped as late to ``late_dir``."""
    messages = transaction_messages(spark, topic_dir, starting, files_per_trigger, f"{checkpoint}-start")
    alerts = sv.velocity_stream(messages, **params)
    progress = sv.drain(sv.start_json_sink(alerts, out_dir, checkpoint), late_dir)
    if rejects_dir:
        run_rejects(spark, topic_dir, rejects_dir, f"{checkpoint}-rejects", starting, f"{checkpoint}-start")
    return progress


def run_rejects(spark, topic_dir, rejects_dir, checkpoint, starting=EARLIEST, noted=None):
    """Set rejected messages aside with their text and reasons, each once."""
    messages = transaction_messages(spark, topic_dir, starting, None, noted)
    bad = records.transaction_rejects(records.decode_transactions(messages))
    return sv.drain(bad.writeStream.format("parquet").option("checkpointLocation", checkpoint).start(rejects_dir))


def run_window_function(spark, topic_dir, fn, out_dir, checkpoint, starting=EARLIEST, files_per_trigger=1, size_s=60, slide_s=10, min_rows=1,
                        rejects_dir=None, late_dir=None):
    """Call ``fn`` once for each card and window with all of its accepted messages, as
    soon as the watermark has reached the window's end, and append the alerts that it
    returns as JSON records (see ``signals.custom_window_function``). Open windows are
    kept in the checkpoint, so none is lost or handed over twice by a restart."""
    messages = transaction_messages(spark, topic_dir, starting, files_per_trigger, f"{checkpoint}-start")
    alerts = signals.custom_window_function(sv.accepted_with_watermark(messages), fn, size_s, slide_s, min_rows, WINDOW_FIELDS)
    progress = sv.drain(sv.start_json_sink(alerts, out_dir, checkpoint), late_dir)
    if rejects_dir:
        run_rejects(spark, topic_dir, rejects_dir, f"{checkpoint}-rejects", starting, f"{checkpoint}-start")
    return progress


def run_watermark(spark, topic_dir, out_dir, checkpoint):
    """Greatest accepted event time, the watermark 5 s behind it and the
    number of accepted messages, kept as a one-row table (complete mode)."""
    tx = sv.accepted_with_watermark(transaction_messages(spark, topic_dir))
    agg = tx.agg(F.max("event_time").alias("max_event_time"), F.count(F.lit(1)).alias("accepted_rows"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    q = (agg.writeStream.outputMode("complete").foreachBatch(store)
         .option("checkpointLocation", checkpoint).start())
    return sv.drain(q)


def read_watermark(spark, out_dir) -> DataFrame:
    if not alert_store.path_exists(spark, out_dir):
        return spark.createDataFrame([(None, None, 0)], "max_event_time timestamp, watermark timestamp, accepted_rows bigint")
    t = spark.read.parquet(out_dir)
    return t.select("max_event_time", (F.col("max_event_time") - F.expr("INTERVAL 5 SECONDS")).alias("watermark"),
                    F.coalesce("accepted_rows", F.lit(0)).cast("long").alias("accepted_rows"))


def run_late_rows(spark, topic_dir, out_dir, checkpoint, size_s=60, slide_s=10, delay_s=5):
    """Which accepted transactions the velocity job drops as late, batch by
    batch: a row is dropped from each of its windows whose end is at or
    before the watermark that the previous micro-batch ran with (the greatest
    event time of the batches before that one, minus the delay). The watermark is carried from batch to
    batch in a small table keyed by batch id, so a retried batch recomputes
    the same answer."""
    tx = records.accepted_transactions(transaction_messages(spark, topic_dir))
    marks = f"{out_dir}/_watermarks"
    rows_dir = f"{out_dir}/rows"
    per_window = size_s // slide_s

    def step(batch: DataFrame, batch_id: int) -> None:
        prior = None
        if alert_store.path_exists(spark, marks):
            prev = spark.read.parquet(marks).where(F.col("batch_id") < batch_id - 1)
            prior = prev.agg(F.max("max_event_time")).first()[0]
        wm = None if prior is None else F.lit(prior) - F.expr(f"INTERVAL {delay_s} SECONDS")
        batch = batch.persist()
        top = batch.agg(F.max("event_time")).first()[0]
        if top is not None or prior is not None:
            spark.createDataFrame([(batch_id, top)], "batch_id bigint, max_event_time timestamp") \
                .write.mode("overwrite").parquet(f"{marks}/b={batch_id}")
        if wm is not None:
            w = F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds")
            closed = (batch.select("transaction_id", "card_id", "event_time", "kafka_partition", "kafka_offset",
                                   w.end.alias("_end"))
                      .where(F.col("_end") <= wm)
                      .groupBy("transaction_id", "card_id", "event_time", "kafka_partition", "kafka_offset")
                      .agg(F.count(F.lit(1)).alias("windows_dropped")))
            (closed.withColumn("batch_id", F.lit(batch_id)).withColumn("watermark", wm)
             .withColumn("fully_late", F.col("windows_dropped") == per_window)
             .write.mode("overwrite").parquet(f"{rows_dir}/b={batch_id}"))
        batch.unpersist()

    q = tx.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).start()
    return sv.drain(q)


# ------------------------------------------------------------- per-card state

def _signal_streams(spark, topic_dir, starting=EARLIEST, files_per_trigger=1):
    ship_package(spark)
    tx = sv.accepted_with_watermark(transaction_messages(spark, topic_dir, starting, files_per_trigger))
    return tx


def run_card_signals(spark, topic_dir, out_dir, checkpoint, files_per_trigger=1):
    """Amount-deviation and geography alerts from one per-card stateful
    operator, with late rows, appended to a Parquet folder (``kind`` tells
    alerts from late rows)."""
    tx = _signal_streams(spark, topic_dir, files_per_trigger=files_per_trigger)
    out = stateful.card_signal_stream(tx)
    q = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append").start(out_dir)
    return sv.drain(q)


def read_card_signals(spark, out_dir, signal_type=None) -> DataFrame:
    alerts = stateful.alerts_from_output(spark.read.parquet(out_dir))
    return alerts if signal_type is None else alerts.where(F.col("signal_type") == signal_type)


def run_all_signals(spark, topic_dir, out_dir, checkpoint, files_per_trigger=1):
    """All three signals from one read of the stream, appended as JSON
    records to one folder."""
    tx = _signal_streams(spark, topic_dir, files_per_trigger=files_per_trigger)
    v = velocity.velocity_alerts(tx, detected_at=F.current_timestamp())
    s = stateful.alerts_from_output(stateful.card_signal_stream(tx))
    return sv.drain(sv.start_json_sink(v.unionByName(s), out_dir, checkpoint))


# ------------------------------------------------------------- landing

def run_transaction_ingest(spark, topic_dir, history_dir, quarantine_dir, checkpoint):
    """Land accepted messages in a history table partitioned by event date
    and rejected ones, with raw text and reasons, in a quarantine table.
    Both are file sinks, whose commit logs keep each message exactly once
    across restarts."""
    msgs = transaction_messages(spark, topic_dir, files_per_trigger=None)
    decoded = records.decode_transactions(msgs)
    ok = records.validate_transactions(decoded).drop("kafka_timestamp").withColumn("event_date", F.to_date("event_time"))
    bad = records.transaction_rejects(decoded)
    q1 = (ok.writeStream.format("parquet").partitionBy("event_date")
          .option("checkpointLocation", f"{checkpoint}/history").start(history_dir))
    q2 = (bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
          .start(quarantine_dir))
    return sv.drain(q1) + sv.drain(q2)


def run_throughput(spark, topic_dir, store, checkpoint, bucket_s=60, files_per_trigger=None):
    """Messages and valid transactions per arrival-time bucket, kept in ``store``.

    Partitions of a topic are not read in step, so a bucket is never final: each
    micro-batch writes the table anew with all buckets, one small row per minute, as
    the version of its batch. Versions that this run made are removed when two newer
    ones are there."""
    msgs = transaction_messages(spark, topic_dir, files_per_trigger=files_per_trigger)
    checked = records.with_reasons(records.decode_transactions(msgs)).withColumn("_ok", F.size("reasons") == 0)
    counts = (checked.groupBy(F.window("kafka_timestamp", f"{bucket_s} seconds").alias("w"))
              .agg(F.count(F.lit(1)).alias("message_count"), F.count_if("_ok").alias("valid_count")))
    out = counts.select(F.col("w.start").alias("bucket_start"), "message_count", "valid_count",
                        (F.col("valid_count") / F.lit(float(bucket_s))).alias("per_second"))
    made = []

    def step(batch: DataFrame, batch_id: int) -> None:
        # coalesce would run the whole aggregation, with all of its state, in one task
        batch.repartition(1).write.mode("overwrite").parquet(alert_store.version_path(store, batch_id))
        made.append(batch_id)
        if len(made) > 2:
            alert_store.remove_version(spark, store, made.pop(0))

    return sv.drain(out.writeStream.outputMode("complete").foreachBatch(step).option("checkpointLocation", checkpoint).start())


def read_throughput(spark, store) -> DataFrame:
    schema = "bucket_start timestamp, message_count bigint, valid_count bigint, per_second double"
    v = alert_store.current_version(spark, store)
    return spark.createDataFrame([], schema) if v is None else spark.read.schema(schema).parquet(alert_store.version_path(store, v))


def run_profile_check(spark, topic_dir, history: DataFrame, out_dir, checkpoint, files_per_trigger=None):
    """Flag streamed transactions against card profiles learned from landed history:
    a stream-static join, no watermark. The profiles are written beside the checkpoint
    when the job first starts; every micro-batch and restart reads that table."""
    learned = f"{checkpoint}-profiles"
    if not alert_store.path_exists(spark, f"{learned}/_SUCCESS"):
        analytics.card_profiles(history).write.mode("overwrite").parquet(learned)
    tx = records.accepted_transactions(transaction_messages(spark, topic_dir, files_per_trigger=files_per_trigger))
    flagged = analytics.flag_against_profiles(tx, spark.read.parquet(learned))
    out = flagged.select("kafka_partition", "kafka_offset", "transaction_id", "card_id", "event_time", "amount",
                         "country", "amount_flag", "country_flag")
    q = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).start(out_dir)
    return sv.drain(q)


# ------------------------------------------------------------- latency

def run_detection_latency(spark, topic_dir, sketch_dir, checkpoint, files_per_trigger=1):
    """Sketch how long each signal takes from a transaction's arrival to its alert.

    A replay runs faster than the topic filled up, so time is read from the messages:
    an alert leaves when the latest message of its micro-batch arrived. Arrival times
    travel with the windows' and cards' state. Each micro-batch writes a sketch under
    its own number, so one that is retried counts once."""
    ship_package(spark)
    messages = transaction_messages(spark, topic_dir, files_per_trigger=files_per_trigger)
    tx = records.accepted_transactions(messages).withWatermark("event_time", sv.WATERMARK_DELAY)
    fast = (velocity.windowed(tx).agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("event_time", "transaction_id", "kafka_timestamp")).alias("last"))
            .where(F.col("n") > velocity.THRESHOLD).select(F.lit("velocity").alias("signal_type"), F.col("last.kafka_timestamp").alias("arrived")))
    cards = stateful.card_signal_stream(tx).where("kind = 'alert'").select("signal_type", F.timestamp_micros("arrived_us").alias("arrived"))
    clock = messages.select(F.lit(None).cast("string").alias("signal_type"), F.col("kafka_timestamp").alias("arrived"))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        now = batch.where("signal_type is null").agg(F.max("arrived")).first()[0]
        alerts = batch.where("signal_type is not null")
        # without new messages, time has stood still since the last of them
        last = latency.read_clock(spark, sketch_dir, batch_id)
        now = max((t for t in (now, last) if t is not None), default=None)
        latency.write(alerts.select("signal_type", (F.unix_micros(F.lit(now)) - F.unix_micros("arrived")).alias("micros")), now, sketch_dir, batch_id)
        batch.unpersist()

    q = fast.union(cards).union(clock).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).start()
    return sv.drain(q)


# ------------------------------------------------------------- alert ingestion

def run_alert_ingest(spark, topic_dir, store, checkpoint, seed: DataFrame | None = None,
                     rollup_store: str | None = None, rejects_dir: str | None = None, files_per_trigger=1):
    """Upsert the alert stream into the versioned alert table.

    Each micro-batch turns the current version into the next one, which notes
    the query and batch that made it; a retried batch finds its note and does
    nothing, or rewrites its own unfinished version. With ``rollup_store``, the dashboard rollup
    is kept current in the same step: only buckets touched by the batch
    (old and new detection times) are recomputed from the new table version.
    """
    sv.configure(spark)
    alert_store.initialise(spark, store, seed)
    if rollup_store:
        current = alert_store.current_version(spark, store)
        if alert_store.current_version(spark, rollup_store) != current:
            alert_rollup(alert_store.read_current(spark, store)).write.mode("overwrite").parquet(
                alert_store.version_path(rollup_store, current))
    msgs = file_messages(spark, topic_dir, ALERT_FEED, EARLIEST, files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if alert_store.is_applied(spark, store, query_id, batch_id):
            return
        target = alert_store.current_version(spark, store) + 1
        batch = batch.persist()
        if rejects_dir:
            upsert.set_aside(batch).write.mode("overwrite").parquet(f"{rejects_dir}/b={batch_id}")
        before = alert_store.read_versioned(spark, store, target - 1)
        after = upsert.apply_alert_messages(before, batch, history=True)
        alert_store.note_batch(spark, store, target, query_id, batch_id)
        alert_store.write_version(after, store, target, keep_extra=True)
        if rollup_store:
            _refresh_rollup(spark, rollup_store, target, before, alert_store.read_versioned(spark, store, target), batch)
        batch.unpersist()

    q = msgs.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).start()
    return sv.drain(q)


def _bucket(col):
    return F.window(iso_instant(col), "60 seconds").start


def _refresh_rollup(spark, rollup_store, target, before, after, batch):
    touched_ids = upsert.applicable(records.parse_alert_messages(batch)).select("alert_id").distinct()
    old_b = before.join(touched_ids, "alert_id", "left_semi").select(_bucket("detected_at").alias("bucket_start"))
    new_b = after.join(touched_ids, "alert_id", "left_semi").select(_bucket("detected_at").alias("bucket_start"))
    buckets = old_b.unionByName(new_b).where(F.col("bucket_start").isNotNull()).distinct()
    fresh = alert_rollup(after.withColumn("bucket_start", _bucket("detected_at"))
                         .join(buckets, "bucket_start", "left_semi").drop("bucket_start"))
    prev = spark.read.parquet(alert_store.version_path(rollup_store, target - 1))
    kept = prev.join(buckets, "bucket_start", "left_anti")
    kept.unionByName(fresh).write.mode("overwrite").parquet(alert_store.version_path(rollup_store, target))


def read_rollup(spark, rollup_store) -> DataFrame:
    v = alert_store.current_version(spark, rollup_store)
    return spark.read.parquet(alert_store.version_path(rollup_store, v))


def read_alert_table(spark, store) -> DataFrame:
    return alert_store.read_current(spark, store).select(*ALERT_FIELDS)
