"""Streaming jobs: sessionized hits, daily host metrics and cumulative tables.

Each ``run_*`` function starts a query over a streaming source and, with
``available_now=True``, processes everything available and stops; run again
later, it resumes from its checkpoint.  With ``available_now=False`` it keeps
running on a processing-time trigger and the caller owns the query.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimweave.operators.datelists import cumulate_dates
from dimweave.plans.activity import (HOST_KEYS, USER_DEVICE_KEYS, host_activity, host_days, latest_load_time,
                                     monthly_arrays, typed_events, user_device_activity)
from dimweave.plans.hits import (MESSAGE_KEYS, accepted_hits, apply_corrections, decode, dropped_hits, mark_late,
                                 session_corrections, sessionize_hits_batch_job)
from dimweave.sources.pieces import PieceStore
from dimweave.session import default_target, use_utc
from dimweave.sources.schemas import HOSTS_CUMULATED, RAW_HITS, SESSIONS, USER_DEVICES_CUMULATED
from dimweave.sources.storage import VersionedTable, write_version
from dimweave.sources.tables import read_input
from dimweave.streaming.sources import table_stream

SESSION_GAP = "5 minutes"
WATERMARK_DELAY = "15 seconds"
DAILY_LATENESS = "4 days"
TRIGGER_INTERVAL = "10 seconds"
UNIQUE_MESSAGES = f"{RAW_HITS}, late boolean"
# A hit beyond every real one; its own session never closes.
END_OF_TOPIC = '{"event_time": "9000-01-01T00:00:00.000Z"}'
# A replay stops and resumes this many times less one.
REPLAY_SLICES = 4


def _start(writer, available_now: bool, interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _append_unseen(spark: SparkSession, sink: str) -> Callable[[DataFrame, int], None]:
    """Append a batch's messages that the table at ``sink`` lacks, each marked as ``late`` or not.

    Only stored messages within the batch's offsets are read.  A batch that is
    run again finds its own messages stored and adds nothing.  The latest event
    time of each batch is kept beside the table, for the watermark of the next.
    """
    spark.createDataFrame([], UNIQUE_MESSAGES).write.mode("append").parquet(sink)
    latest_schema = "batch long, latest timestamp"
    spark.createDataFrame([], latest_schema).write.mode("append").parquet(f"{sink}_latest")

    def write(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
        if first is None:
            return
        before = spark.read.schema(latest_schema).parquet(f"{sink}_latest").where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0]
        marked = mark_late(decode(batch.dropDuplicates(MESSAGE_KEYS)), before)
        stored = spark.read.schema(UNIQUE_MESSAGES).parquet(sink).where(F.col("kafka_offset").between(first, last))
        (marked.select(*MESSAGE_KEYS, "kafka_ts", "value", "late")
         .join(stored.select(*MESSAGE_KEYS), MESSAGE_KEYS, "left_anti").write.mode("append").parquet(sink))
        (decode(batch).agg(F.lit(batch_id).cast("long").alias("batch"), F.max("event_timestamp").alias("latest"))
         .write.mode("append").parquet(f"{sink}_latest"))
    return write


def session_stream(messages: DataFrame, gap: str = SESSION_GAP, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Closed sessions per (ip, host) of a stream of unique messages, emitted once
    the watermark (``delay`` behind the latest hit time) passes their end.  A hit
    is dropped as late only when its session would already have ended."""
    hits = accepted_hits(decode(messages)).withWatermark("event_timestamp", delay)
    sessions = (hits.groupBy("ip", "host", F.session_window("event_timestamp", gap))
                .agg(F.count("url").alias("num_events")))
    return sessions.select("ip", "host", F.col("session_window.start").alias("session_start"),
                           F.col("session_window.end").alias("session_end"), "num_events")


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators discarded as late, over its recent progress."""
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for progress in query.recentProgress for op in progress.get("stateOperators", []))


def run_message_dedupe(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True
                       ) -> StreamingQuery:
    """Append the unique messages of a topic to a Parquet table, however late a copy or a new message comes."""
    writer = (messages.writeStream.foreachBatch(_append_unseen(messages.sparkSession, sink))
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def run_sessionizer(messages: DataFrame, sink: str | Callable[[DataFrame, int], None], checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append closed sessions of a stream of unique messages to a Parquet table, or hand
    each micro-batch of them to a writer such as ``sinks.jdbc_append``."""
    writer = session_stream(messages).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format("parquet").option("path", sink)
    return _start(writer, available_now)


def run_session_pipeline(spark: SparkSession, messages: DataFrame, root: str, available_now: bool = True
                         ) -> tuple[StreamingQuery, StreamingQuery]:
    """Two chained queries under ``root``: topic -> ``unique_messages`` table ->
    ``sessions`` table, each with its own checkpoint.

    Removing redelivered copies in a query of its own keeps the session query's
    watermark rule intact: a dedupe operator would drop every hit older than the
    watermark, even one whose session is still open.  That query also marks late
    hits, which stay in the table as a record but reach no session.
    """
    first = run_message_dedupe(messages, f"{root}/unique_messages", f"{root}/_checkpoints/unique", available_now)
    return first, _run_sessions(spark, root, available_now)


def _run_sessions(spark: SparkSession, root: str, available_now: bool = True) -> StreamingQuery:
    unique = spark.readStream.schema(UNIQUE_MESSAGES).parquet(f"{root}/unique_messages").where("NOT late").drop("late")
    return run_sessionizer(unique, f"{root}/sessions", f"{root}/_checkpoints/sessions", available_now)


def hits_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Hits that the pipeline under ``root`` dropped as late, per host and hour."""
    return dropped_hits(decode(spark.read.schema(UNIQUE_MESSAGES).parquet(f"{root}/unique_messages").where("late")).withColumn("late", F.lit(True)))


def replay_topic(messages: DataFrame, root: str, sessions: bool = True, slices: int = REPLAY_SLICES) -> None:
    """Run stored messages through the session pipeline in the order they arrived.

    Each slice of arrival time ends the stream, and the next resumes it.  Without
    ``sessions`` only unique messages and late hits are recorded.  At the end a marker
    beyond every session closes those still open.
    """
    spark, landing = messages.sparkSession, f"{root}/landing"
    at = F.col("kafka_ts").cast("double")
    low, high = messages.agg(F.min(at), F.max(at)).first()
    messages.limit(0).write.parquet(landing)
    bounds = [] if low is None else [low + (high - low) * i / slices for i in range(slices)] + [float("inf")]
    for start, stop in zip(bounds, bounds[1:]):
        messages.where((at >= start) & (at < stop)).write.mode("append").parquet(landing)
        run_message_dedupe(table_stream(spark, landing, "raw_hits"), f"{root}/unique_messages", f"{root}/_checkpoints/unique")
        if sessions:
            _run_sessions(spark, root)
    if not bounds:
        spark.createDataFrame([], UNIQUE_MESSAGES).write.parquet(f"{root}/unique_messages")
    if sessions:
        end = spark.range(0, 1, 1, 1).select(F.lit(-1).alias("kafka_partition"), F.lit(0).cast("long").alias("kafka_offset"),
                                 F.lit(None).cast("timestamp").alias("kafka_ts"), F.lit(END_OF_TOPIC).alias("value"), F.lit(False).alias("late"))
        end.write.mode("append").parquet(f"{root}/unique_messages")
        _run_sessions(spark, root)


def daily_host_stream(events: DataFrame, lateness: str = DAILY_LATENESS) -> DataFrame:
    """Hits and distinct visitors per host and UTC day, emitted once the day is
    closed (the watermark, ``lateness`` behind the latest time, passed its end).

    Distinct visitors come from two chained aggregations: one row per
    (host, day, user) first, then per (host, day).
    """
    typed = typed_events(events).where(F.col("event_ts").isNotNull())
    per_user = (typed.withWatermark("event_ts", lateness).where(F.col("host").isNotNull())
                .groupBy("host", F.window("event_ts", "1 day").alias("day"), "user_id")
                .agg(F.count("*").alias("n")))
    per_day = (per_user.groupBy("host", F.window(F.window_time("day"), "1 day").alias("day"))
               .agg(F.sum("n").alias("hits"), F.count("user_id").alias("unique_visitors")))
    return per_day.select("host", F.to_date(F.col("day.start")).alias("event_date"),
                          F.col("hits").cast("bigint"), F.col("unique_visitors").cast("bigint"))


def run_daily_host_metrics(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True
                           ) -> StreamingQuery:
    """Append closed (host, day) metrics to a Parquet table."""
    writer = (daily_host_stream(events).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def _merge_writer(table: VersionedTable, merge: Callable[[DataFrame, DataFrame], DataFrame | None]
                  ) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        merged = merge(table.read(), batch)
        if merged is not None:
            table.commit(merged, f"batch {batch_id}")
    return write


def run_date_list_stream(spark: SparkSession, events: DataFrame, table_root: str, checkpoint: str,
                         per_device: bool = True, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of web events into the user-device (or host)
    date-list table.  Merging is a set union, so a replayed batch changes nothing."""
    keys, list_col, schema, project = (
        (USER_DEVICE_KEYS, "device_activity_datelist", USER_DEVICES_CUMULATED, user_device_activity)
        if per_device else (HOST_KEYS, "host_activity_datelist", HOSTS_CUMULATED, host_activity))
    table = VersionedTable(spark, table_root, schema)

    def merge(state: DataFrame, batch: DataFrame) -> DataFrame | None:
        activity = project(typed_events(batch).where(F.col("event_date").isNotNull()))
        loaded_at = latest_load_time(activity)
        return None if loaded_at is None else cumulate_dates(state, activity, keys, list_col, loaded_at)

    writer = (events.writeStream.foreachBatch(_merge_writer(table, merge))
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def run_monthly_stream(spark: SparkSession, daily_rows: DataFrame, table_root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Add each batch of emitted (host, day) rows to the table of monthly arrays as a piece
    of its own; a replayed batch replaces its piece."""
    store = PieceStore(spark, table_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        step = f"batch-{batch_id}"
        store.publish(store.stage(host_days(), batch, F.lit(step), [step]))
        store.compact(host_days())

    return _start(daily_rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def monthly_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The monthly arrays that ``run_monthly_stream`` keeps under ``table_root``."""
    return monthly_arrays(PieceStore(spark, table_root).read(host_days()))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _date_list_job(spark: SparkSession, data_dir: str, job: str, per_device: bool, target: str | None):
    use_utc(spark)
    root = target or default_target(spark, job, data_dir)
    # A pattern reads the table whether it is one file or a folder of part files.
    events = table_stream(spark, f"{data_dir}/web_events.parque[t]", "web_events")
    run_date_list_stream(spark, events, f"{root}/table", f"{root}/checkpoint", per_device=per_device)
    schema = USER_DEVICES_CUMULATED if per_device else HOSTS_CUMULATED
    return VersionedTable(spark, f"{root}/table", schema).read()


def user_devices_cumulated_stream_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep the user-device date lists current from web events read as a stream."""
    return _date_list_job(spark, data_dir, "user_devices_cumulated_stream", True, target)


def hosts_cumulated_stream_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep the host date lists current from web events read as a stream."""
    return _date_list_job(spark, data_dir, "hosts_cumulated_stream", False, target)


def _replayed(spark: SparkSession, data_dir: str, job: str, target: str | None, sessions: bool = True) -> str:
    """Folder of a new replay of the stored topic."""
    use_utc(spark)
    root = f"{target or default_target(spark, job, data_dir)}/{uuid.uuid4().hex[:12]}"
    replay_topic(read_input(spark, data_dir, "raw_hits"), root, sessions)
    return root


def sessionize_hits_stream_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Sessions of the stored topic read as a stream, stopped and resumed on the way."""
    return spark.read.schema(SESSIONS).parquet(f"{_replayed(spark, data_dir, 'sessionize_hits_stream', target)}/sessions")


def late_hits_dropped_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Hits that the session stream drops as late, per host and hour, as its own run recorded them."""
    return hits_dropped(spark, _replayed(spark, data_dir, "late_hits_dropped", target, sessions=False))


def sessions_late_repair_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Correct the streamed sessions by all stored messages; returns the corrections.

    The corrected table is written as a new version next to the streamed one, which stays readable.
    """
    root = target or default_target(spark, "sessions_late_repair", data_dir)
    stored = sessionize_hits_stream_job(spark, data_dir, f"{root}/stream")
    found = write_version(spark, f"{root}/corrections", session_corrections(stored, sessionize_hits_batch_job(spark, data_dir)))
    write_version(spark, f"{root}/sessions", apply_corrections(stored, found))
    return found
