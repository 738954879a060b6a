"""Streaming jobs. Each ``start_*`` function starts a query and returns it; each
``*_result`` function reads the current result from where the query stores it.

Inputs are streaming DataFrames, typically ``spark.readStream.schema(...).parquet(dir)``
over a folder where new files land in arrival order. Every query keeps its progress
in its own checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitemart.operators.sessions import sessionize
from kitemart.plans.quality.builders import EVENT_KEY, event_reasons
from kitemart.sources.tables import AD_LOG, USER_EVENTS
from kitemart.streaming.batchlog import BatchLog

EVENT_SCHEMA = "user_id bigint, event_type string, timestamp timestamp_ntz, event_data string, received_at timestamp_ntz"
DAY = 86_400


def event_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(USER_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def ad_stream(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema(AD_LOG).parquet(folder)


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def within_delay(max_delay_days: int) -> Column:
    """Rows that arrived at most ``max_delay_days`` after they happened."""
    return F.col("received_at") <= F.col("timestamp") + F.expr(f"INTERVAL {max_delay_days} DAYS")


def _run(stream: DataFrame, handler, checkpoint: str, name: str):
    return (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .foreachBatch(handler).trigger(availableNow=True).start())


# ---------------------------------------------------------------- dedup

STORED_EVENTS = EVENT_SCHEMA + ", event_day date"
MEMBERS = "event_date date, event_type string, user_id bigint"


def _in_values(col: str, values: list) -> Column:
    """``col`` is one of ``values`` (NULL included when listed), for partition pruning."""
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(*known) if known else F.lit(False)
    return cond | F.col(col).isNull() if None in values else cond


def _touched(df: DataFrame, col: str) -> list:
    """Distinct values of a day or week column in one batch: bounded by its time span."""
    return [r[0] for r in df.select(col).distinct().collect()]


def _new_events(log: BatchLog, batch: DataFrame) -> DataFrame:
    """Events of ``batch`` not stored by an earlier committed batch, first arrival each.

    The store is partitioned by event day, and only the days present in the batch are
    read back, so the check does not grow with the whole history.
    """
    firsts = (batch.groupBy(*EVENT_KEY).agg(F.min("received_at").alias("received_at"))
              .withColumn("event_day", F.to_date("timestamp")))
    firsts = firsts.checkpoint(eager=True)
    days = _touched(firsts, "event_day")
    seen = log.read("events", STORED_EVENTS).filter(_in_values("event_day", days))
    seen = seen.select(*EVENT_KEY, "event_day")
    return firsts.join(seen, _null_safe(firsts, seen, EVENT_KEY + ["event_day"]), "left_anti")


def _write_events(events: DataFrame, path: str) -> None:
    events.write.partitionBy("event_day").parquet(path)


def start_event_dedup(stream: DataFrame, store: str, checkpoint: str):
    """Append every distinct event once, at its first arrival, to the store."""
    spark = stream.sparkSession
    log = BatchLog(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in log.commits():
            return
        part = log.new_part(batch_id)
        _write_events(_new_events(log, batch), log.path(part, "events"))
        log.commit(batch_id, part)

    return _run(stream, handle, checkpoint, "event_dedup")


def event_dedup_result(spark: SparkSession, store: str) -> DataFrame:
    return BatchLog(spark, store).read("events", STORED_EVENTS).drop("event_day")


# ---------------------------------------------------------------- daily counts

DAILY = ["event_date", "event_type"]


def start_daily_event_counts(stream: DataFrame, store: str, checkpoint: str,
                             max_delay_days: int = 14):
    """Daily distinct events and users per type, from rows within the delay bound."""
    spark = stream.sparkSession
    log = BatchLog(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in log.commits():
            return
        kept = batch.filter(F.col("timestamp").isNotNull() & within_delay(max_delay_days))
        fresh = _new_events(log, kept).checkpoint(eager=True)
        dated = fresh.withColumn("event_date", F.col("event_day"))
        members = dated.filter(F.col("user_id").isNotNull()).select(*DAILY, "user_id").distinct()
        days = _touched(dated, "event_date")
        known = log.read("members", MEMBERS).filter(_in_values("event_date", days))
        members = members.join(known, _null_safe(members, known, DAILY + ["user_id"]), "left_anti")
        members = members.checkpoint(eager=True)
        events = dated.groupBy(*DAILY).agg(F.count(F.lit(1)).alias("events"))
        users = members.groupBy(*DAILY).agg(F.count(F.lit(1)).alias("users"))
        delta = events.join(users, _null_safe(events, users, DAILY), "left").select(
            events["event_date"], events["event_type"], "events",
            F.coalesce("users", F.lit(0)).alias("users"))
        part = log.new_part(batch_id)
        _write_events(fresh, log.path(part, "events"))
        members.write.partitionBy("event_date").parquet(log.path(part, "members"))
        delta.write.parquet(log.path(part, "counts"))
        log.commit(batch_id, part)

    return _run(stream, handle, checkpoint, "daily_event_counts")


def daily_event_counts_result(spark: SparkSession, store: str) -> DataFrame:
    counts = BatchLog(spark, store).read(
        "counts", "event_date date, event_type string, events bigint, users bigint")
    return counts.groupBy(*DAILY).agg(F.sum("events").cast("long").alias("events"),
                                      F.sum("users").cast("long").alias("users"))


# ---------------------------------------------------------------- weekly ad counts

WEEKLY = ["week_start", "ads_id", "device_type"]


def start_weekly_ads_counts(facebook: DataFrame, instagram: DataFrame, store: str,
                            checkpoint: str):
    """Weekly exposures and distinct devices per ad and device type over both logs."""
    spark = facebook.sparkSession
    log = BatchLog(spark, store)
    ads = facebook.unionByName(instagram)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in log.commits():
            return
        rows = batch.filter(F.col("timestamp").isNotNull()).withColumn(
            "week_start", F.trunc(F.to_date("timestamp"), "week"))
        devices = rows.filter(F.col("device_id").isNotNull()).select(*WEEKLY, "device_id").distinct()
        devices = devices.checkpoint(eager=True)
        weeks = _touched(devices, "week_start")
        known = log.read("devices", "week_start date, ads_id string, device_type string, device_id string")
        known = known.filter(_in_values("week_start", weeks))
        devices = devices.join(known, _null_safe(devices, known, WEEKLY + ["device_id"]), "left_anti")
        devices = devices.checkpoint(eager=True)
        exposures = rows.groupBy(*WEEKLY).agg(F.count(F.lit(1)).alias("exposures"))
        new_devices = devices.groupBy(*WEEKLY).agg(F.count(F.lit(1)).alias("devices"))
        delta = exposures.join(new_devices, _null_safe(exposures, new_devices, WEEKLY), "left").select(
            *[exposures[c] for c in WEEKLY], "exposures", F.coalesce("devices", F.lit(0)).alias("devices"))
        part = log.new_part(batch_id)
        devices.write.partitionBy("week_start").parquet(log.path(part, "devices"))
        delta.write.parquet(log.path(part, "counts"))
        log.commit(batch_id, part)

    return _run(ads, handle, checkpoint, "weekly_ads_counts")


def weekly_ads_counts_result(spark: SparkSession, store: str) -> DataFrame:
    counts = BatchLog(spark, store).read(
        "counts", "week_start date, ads_id string, device_type string, exposures bigint, devices bigint")
    return counts.groupBy(*WEEKLY).agg(F.sum("exposures").cast("long").alias("exposures"),
                                       F.sum("devices").cast("long").alias("devices"))


# ---------------------------------------------------------------- pass-through sinks

def start_dim_ads(facebook: DataFrame, instagram: DataFrame, output: str, checkpoint: str):
    """Append both ad logs, row for row, to the ad dimension (exactly-once file sink)."""
    ads = facebook.unionByName(instagram).select("ads_id", "device_type", "device_id", "timestamp")
    return (ads.writeStream.queryName("dim_ads").format("parquet")
            .option("checkpointLocation", checkpoint).option("path", output)
            .outputMode("append").trigger(availableNow=True).start())


def start_event_quarantine(stream: DataFrame, users: DataFrame, clean: str, quarantine: str,
                           checkpoint: str):
    """Route each arriving event to the clean table or, with its reason, to quarantine.

    Two queries over the same stream, each with the exactly-once file sink and its own
    checkpoint; together they hold every input row once.
    """
    reasons = event_reasons(stream, users)
    good = (reasons.filter(F.col("reason").isNull()).drop("reason").writeStream
            .queryName("events_clean").format("parquet").option("path", clean)
            .option("checkpointLocation", f"{checkpoint}/clean").trigger(availableNow=True).start())
    bad = (reasons.filter(F.col("reason").isNotNull()).writeStream
           .queryName("events_quarantine").format("parquet").option("path", quarantine)
           .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    return good, bad


# ---------------------------------------------------------------- sessions

SESSION_SCHEMA = ("user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
                  "events bigint, logins bigint, conversions bigint")
ROW_SCHEMA = "user_id bigint, event_type string, timestamp timestamp_ntz"


def _sessions(numbered: DataFrame) -> DataFrame:
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "login").alias("logins"),
        F.count_if(F.col("event_type") == "conversion").alias("conversions"))


def start_user_sessions(stream: DataFrame, store: str, checkpoint: str, gap_seconds: int = 1800,
                        max_delay_days: int = 14):
    """Sessionize arriving events; emit each session once no row within the delay bound
    can change it, whether or not its user appears again. Rows beyond the delay bound are
    left out.

    Input arrives in received_at order, so a row still to come has received_at at least
    the latest seen and a timestamp at most ``max_delay_days`` before it: sessions that
    end, plus the gap, before that point are final. Each batch stores the rows of all
    sessions still open, which the next batch takes over, so its work is bounded by the
    delay and not by the whole history.
    """
    spark = stream.sparkSession
    log = BatchLog(spark, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = log.records()
        if any(r["batch_id"] == batch_id for r in records):
            return
        rows = batch.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()
                            & within_delay(max_delay_days)).select("user_id", "event_type", "timestamp")
        horizon = None
        if records:
            horizon = records[-1]["mark"]
            rows = rows.unionByName(log.read_part(records[-1]["part"], "open", ROW_SCHEMA))
        latest = batch.agg(F.max("received_at")).first()[0]
        if latest is not None:
            reached = (latest - dt.timedelta(days=max_delay_days)).isoformat(sep=" ", timespec="microseconds")
            horizon = max(horizon or reached, reached)
        numbered = sessionize(rows, "user_id", "timestamp", gap_seconds).checkpoint(eager=True)
        end = F.col("session_end") + F.expr(f"INTERVAL {gap_seconds} SECONDS")
        final = _sessions(numbered).filter(end < F.lit(horizon).cast("timestamp_ntz")).checkpoint(eager=True)
        part = log.new_part(batch_id)
        final.drop("session_no").write.parquet(log.path(part, "sessions"))
        still_open = numbered.join(final.select("user_id", "session_no"), ["user_id", "session_no"], "left_anti")
        still_open.select("user_id", "event_type", "timestamp").write.parquet(log.path(part, "open"))
        log.commit(batch_id, part, horizon)

    return _run(stream, handle, checkpoint, "user_sessions")


def user_sessions_result(spark: SparkSession, store: str, ended: bool = False,
                         gap_seconds: int = 1800) -> DataFrame:
    """The final sessions, numbered per user in time order.

    With ``ended`` the input counts as complete and the open sessions are added. Nothing
    is stored, so the stream can go on afterwards.
    """
    log = BatchLog(spark, store)
    sessions = log.read("sessions", SESSION_SCHEMA)
    records = log.records()
    if ended and records:
        rows = log.read_part(records[-1]["part"], "open", ROW_SCHEMA)
        sessions = sessions.unionByName(
            _sessions(sessionize(rows, "user_id", "timestamp", gap_seconds)).drop("session_no"))
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("session_start"))
    return sessions.select("user_id", number.cast("long").alias("session_no"), "session_start",
                           "session_end", "events", "logins", "conversions")
