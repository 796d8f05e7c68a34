"""Web hits from a message topic: decoding, rejects, sessions and host statistics.

Each message carries a JSON record ``{ip, event_time, referrer, host, url,
geodata}``.  A message is accepted when it is a JSON object whose
``event_time`` is ISO 8601 UTC with exactly three fraction digits; anything
else goes to the reject table with its reason.  Redelivered copies share
(partition, offset) and count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.functions.dates import hit_timestamp
from dimweave.functions.metrics import rounded_mean
from dimweave.operators.ordered import running_max_before
from dimweave.operators.sessions import DEFAULT_BUCKET_SECONDS, sessionize
from dimweave.session import default_target, use_utc
from dimweave.sources.storage import write_version
from dimweave.sources.tables import read_input

# The record layout of a topic message: six text fields.
HIT_RECORD = "ip string, event_time string, referrer string, host string, url string, geodata string"
_HIT_FIELDS = HIT_RECORD.replace(" string", ": string")
MESSAGE_KEYS = ["kafka_partition", "kafka_offset"]
HIT_COLUMNS = ["kafka_partition", "kafka_offset", "ip", "event_time", "referrer", "host", "url", "geodata",
               "event_timestamp"]
SESSION_GAP_SECONDS = 300
WATERMARK_DELAY_SECONDS = 15
ARRIVAL_CHUNK_SECONDS = 1
DOMAIN_PATTERN = "%.brightlane.test"
COMPARED_HOSTS = ("alma.brightlane.test", "alma.test", "kofi.brightlane.test")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Each distinct message with its decoded fields, timestamp and reject reason
    (NULL when accepted)."""
    return decode(messages.dropDuplicates(MESSAGE_KEYS))


def decode(unique: DataFrame) -> DataFrame:
    """Decode messages that are already free of redelivered copies."""
    # Read as the first of two array elements, so that anything after the object, a
    # closing bracket included, makes the text invalid.  The second holds a hash of
    # the message, which the message itself cannot hold.
    check = F.xxhash64("value").cast("string")
    records = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit(',{"ip":"'), check, F.lit('"}]')),
                          f"array<struct<{_HIT_FIELDS}>>", {"allowSingleQuotes": "false"})
    # Exploding arrays of one element keeps Spark from repeating the parse in every later use of the fields.
    parsed = unique.select(*MESSAGE_KEYS, "kafka_ts", "value", F.explode(F.array(records)).alias("_records"))
    whole = (F.size("_records") == 2) & (F.col("_records")[1]["ip"] == check) & F.json_object_keys("value").isNotNull()
    record = F.when(whole, F.col("_records")[0])
    decoded = parsed.select(*MESSAGE_KEYS, "kafka_ts", "value", F.explode(F.array(record)).alias("r"))
    with_ts = decoded.select("*", F.explode(F.array(hit_timestamp(F.col("r.event_time")))).alias("event_timestamp"))
    return with_ts.withColumn("reason", F.when(F.col("r").isNull(), F.lit("bad_json"))
                              .when(F.col("event_timestamp").isNull(), F.lit("bad_time")))


def accepted_hits(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(
        *MESSAGE_KEYS, *[F.col(f"r.{c}").alias(c) for c in ("ip", "event_time", "referrer", "host", "url",
                                                           "geodata")],
        "event_timestamp")


def rejected_hits(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(*MESSAGE_KEYS, "value", "reason")


def hit_host_daily_metrics(hits: DataFrame) -> DataFrame:
    """Accepted hits and distinct client addresses per host and UTC day."""
    return (hits.where(F.col("host").isNotNull())
            .groupBy("host", F.to_date("event_timestamp").alias("event_date"))
            .agg(F.count("*").alias("hits"), F.count_distinct("ip").alias("unique_ips")))


def sessionize_hits(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per (ip, host): a session ends ``gap_seconds`` after its last hit;
    ``num_events`` counts hits with a URL."""
    return sessionize(hits, ["ip", "host"], "event_timestamp", gap_seconds, count_col="url")


def session_page_flow(hits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Entries (``from_page`` NULL), moves and exits (``to_page`` NULL) within sessions, counted per host and pages.

    A page is a URL without its query.  Hits are ordered inside short time buckets of
    each (ip, host) first; a bucket is shorter than the gap, so it never spans two
    sessions.  Only each bucket's first and last page then meet the key's other buckets,
    which keeps the work of a very busy address spread out.
    """
    if bucket_seconds > gap_seconds:
        raise ValueError("a time bucket must not be longer than the session gap")
    key, gap = ["ip", "host"], gap_seconds * 1_000_000
    order = ["t", *MESSAGE_KEYS]
    rows = hits.select(*key, *MESSAGE_KEYS, F.unix_micros("event_timestamp").alias("t"), F.substring_index("url", "?", 1).alias("page"))
    rows = rows.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)))
    in_bucket = Window.partitionBy(*key, "bucket").orderBy(*order)
    moves = (rows.where("page IS NOT NULL").withColumn("from_page", F.lag("page").over(in_bucket)).where("from_page IS NOT NULL")
             .select("host", "from_page", F.col("page").alias("to_page")))

    at = F.when(F.col("page").isNotNull(), F.struct(*order))
    buckets = rows.groupBy(*key, "bucket").agg(F.min("t").alias("start"), F.max("t").alias("last"),
                                               F.min_by("page", at).alias("first_page"), F.max_by("page", at).alias("last_page"))
    per_key = Window.partitionBy(*key).orderBy("bucket")
    numbered = (buckets.withColumn("new", F.coalesce(F.col("start") - F.lag("last").over(per_key) > gap, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("new").over(per_key)))
    # Pages are never missing in what is left, so each bucket's neighbour is the next one with a page.
    in_session = Window.partitionBy(*key, "session").orderBy("bucket")
    paged = numbered.where("first_page IS NOT NULL").select(
        "*", F.lag("last_page").over(in_session).alias("came_from"), F.lead("bucket").over(in_session).isNull().alias("ends"))
    step = "struct(host, came_from AS from_page, first_page AS to_page)"
    between = paged.selectExpr(f"inline(IF(ends, array({step}, struct(host, last_page AS from_page, CAST(NULL AS STRING) AS to_page)), array({step})))")
    return moves.unionByName(between).groupBy("host", "from_page", "to_page").agg(F.count("*").alias("transitions"))


def avg_events_per_session(sessions: DataFrame, host_pattern: str = DOMAIN_PATTERN) -> DataFrame:
    """Exact mean of ``num_events`` over sessions whose host matches the pattern,
    rounded half away from zero to 2 places; one row, NULL if none match."""
    counted = sessions.where(F.col("host").like(host_pattern))
    return counted.agg(rounded_mean(F.sum("num_events"), F.count("*")).alias("avg_events_per_session"))


def host_session_stats(sessions: DataFrame, hosts=COMPARED_HOSTS) -> DataFrame:
    """Session count and size statistics per listed host, largest mean first."""
    stats = sessions.where(F.col("host").isin(list(hosts))).groupBy("host").agg(
        F.count("*").alias("total_sessions"),
        rounded_mean(F.sum("num_events"), F.count("*")).alias("avg_events_per_session"),
        F.max("num_events").alias("max_events_in_session"),
        F.min("num_events").alias("min_events_in_session"))
    return stats.orderBy(F.col("avg_events_per_session").desc(), F.col("host").asc())


def daily_session_stats(sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per host and UTC day a session started: sessions, hits with a URL, and
    the mean time from first to last hit in seconds."""
    span = F.unix_micros("session_end") - F.unix_micros("session_start") - F.lit(gap_seconds * 1_000_000)
    return (sessions.groupBy("host", F.to_date("session_start").alias("session_date"))
            .agg(F.count("*").alias("sessions"), F.sum("num_events").alias("events"),
                 (F.avg(span) / F.lit(1_000_000)).alias("avg_duration_seconds")))


def mark_late(decoded: DataFrame, latest_before: dt.datetime | None = None, gap_seconds: int = SESSION_GAP_SECONDS,
              delay_seconds: int = WATERMARK_DELAY_SECONDS) -> DataFrame:
    """``decoded`` with ``late``: whether a streaming sessionizer discards the hit as too late.

    Messages are taken in arrival order (arrival time, partition, offset).  The
    watermark a hit meets is the latest hit time among the messages that
    arrived before it (``latest_before`` among those of earlier batches), minus
    ``delay_seconds``; a hit is late when its session, ``gap_seconds`` long, would
    already have ended by then.  Where batches are cut makes no difference.
    """
    arrival_chunk = [F.floor(F.unix_seconds("kafka_ts") / F.lit(ARRIVAL_CHUNK_SECONDS))]
    seen = running_max_before(decoded, "event_timestamp", "_latest_before", order=["kafka_ts", *MESSAGE_KEYS], chunk=arrival_chunk)
    watermark = F.greatest("_latest_before", F.lit(latest_before).cast("timestamp")) - F.make_interval(secs=F.lit(delay_seconds))
    too_late = F.col("event_timestamp") + F.make_interval(secs=F.lit(gap_seconds)) <= watermark
    return seen.withColumn("late", F.coalesce(too_late, F.lit(False))).drop("_latest_before")


def dropped_hits(marked: DataFrame) -> DataFrame:
    """Late hits per host and hour of their event time."""
    return (marked.where("late").groupBy(F.col("r.host").alias("host"), F.date_trunc("hour", "event_timestamp").alias("event_hour"))
            .agg(F.count("*").alias("dropped_hits")))


def session_corrections(stored: DataFrame, right: DataFrame) -> DataFrame:
    """What to insert, delete and update in ``stored`` sessions to make them equal to ``right``."""
    keys, values = ["ip", "host", "session_start"], ["session_end", "num_events"]
    t = stored.select(F.struct(*stored.columns).alias("t"))
    s = right.select(F.struct(*stored.columns).alias("s"))
    both = t.join(s, [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys], "full")
    differs = ~F.struct(*[F.col(f"t.{v}") for v in values]).eqNullSafe(F.struct(*[F.col(f"s.{v}") for v in values]))
    action = F.when(F.col("t").isNull(), "insert").when(F.col("s").isNull(), "delete").when(differs, "update")
    return both.select(action.alias("action"), F.coalesce("s", "t").alias("v")).where("action IS NOT NULL").select("action", "v.*")


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """The sessions table with ``corrections`` carried out."""
    same = [stored[k].eqNullSafe(corrections[k]) for k in ("ip", "host", "session_start")]
    return stored.join(corrections, same, "left_anti").unionByName(corrections.where("action <> 'delete'").drop("action"))


# ---------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------

def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return decode_messages(read_input(spark, data_dir, "raw_hits"))


def parse_hits_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Decode the topic into typed hits; write rejects to their own table."""
    root = target or default_target(spark, "parse_hits", data_dir)
    decoded = write_version(spark, f"{root}/decoded", _decoded(spark, data_dir))
    write_version(spark, f"{root}/rejects", rejected_hits(decoded))
    return write_version(spark, f"{root}/hits", accepted_hits(decoded))


def hit_rejects_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Messages that cannot be decoded, with the reason, written to the reject table."""
    root = target or default_target(spark, "hit_rejects", data_dir)
    return write_version(spark, root, rejected_hits(_decoded(spark, data_dir)))


def hit_host_daily_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted hits and distinct client addresses per host and day."""
    return hit_host_daily_metrics(accepted_hits(_decoded(spark, data_dir)))


def sessionize_hits_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per (ip, host) of the decoded hits, with no hit dropped as late."""
    return sessionize_hits(accepted_hits(_decoded(spark, data_dir)))


def avg_events_per_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hits per session over the hosts under the domain pattern."""
    return avg_events_per_session(sessionize_hits_batch_job(spark, data_dir))


def host_session_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and size statistics of the compared hosts."""
    return host_session_stats(sessionize_hits_batch_job(spark, data_dir))


def session_page_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where visitors of each host enter, go next and leave."""
    return session_page_flow(accepted_hits(_decoded(spark, data_dir)))


def daily_session_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, hits and mean session length per host and day."""
    return daily_session_stats(sessionize_hits_batch_job(spark, data_dir))
