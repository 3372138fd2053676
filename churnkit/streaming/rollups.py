"""Daily rollups kept current while the raw tables arrive as streams.

The single-table rollups reuse the batch operators unchanged: on a streaming
DataFrame, ``dropDuplicates`` on the event id becomes a stateful de-duplication
that remembers ids across micro-batches, and the daily ``groupBy`` becomes a
stateful aggregation whose changed keys are emitted in update mode.  Nothing is
bounded by a watermark, so a row however late updates its own day; the state
store is checkpointed with the offsets, so a restart resumes without counting a
row twice.  A stream keeps the number of state partitions that the session's
``spark.sql.shuffle.partitions`` names at its first start.

The abusers rollup reads two streams, which arrive in either order.  Participations and
reported players are stored, and each batch recounts the matches that it touches by the
batch operator's rule: no pairs of participants, and no player's rows in one state partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.rollups import (
    ROLLUP_BY_NAME,
    as_daily_table,
    daily_logins,
    daily_payments,
    daily_pings,
    daily_reports,
    daily_sessions,
    daily_shop,
    shared_with_reported,
)
from churnkit.params import DATA_RANGE, TECHNICAL_END_REASONS, Period
from churnkit.sources.warehouse import RAW_SCHEMAS
from churnkit.streaming.sinks import ChangelogSink

DAILY_KEYS = ("log_dt", "user_id")

STREAM_SOURCES = {
    "payments": "payment_txns",
    "reports": "complaints",
    "logins": "client_sessions",
    "pings": "ping_samples",
    "sessions": "match_players",
    "shop": "shop_purchases",
}


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int = 1,
                file_glob: str | None = None) -> DataFrame:
    """A raw table's files as a stream, taken in arrival (file) order."""
    schema = RAW_SCHEMAS[table]
    reader = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")  # else files a week older than those already read are passed over
    )
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source_dir)
    declared = spark.createDataFrame([], schema).columns
    # Files may sit in arrival folders at any depth; their names never become columns.
    return stream.select(*declared)


def streaming_rollup(name: str, stream: DataFrame, days: Period = DATA_RANGE) -> DataFrame:
    """The update-mode daily aggregate of one single-table rollup over a raw stream."""
    if name == "payments":
        daily = daily_payments(stream, days)
    elif name == "reports":
        daily = daily_reports(stream.dropDuplicates(["complaint_id"]), days)
    elif name == "logins":
        daily = daily_logins(stream, days)
    elif name == "pings":
        daily = daily_pings(stream, days)
    elif name == "sessions":
        daily = daily_sessions(stream, days)
    elif name == "shop":
        daily = daily_shop(stream, days)
    else:
        raise KeyError(name)
    return as_daily_table(daily, ROLLUP_BY_NAME[name])


def run_rollup_stream(spark: SparkSession, name: str, source_dir: str, state_dir: str, days: Period = DATA_RANGE,
                      file_glob: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Consume everything available in ``source_dir`` and return the current daily table.

    ``state_dir`` keeps the stream's checkpoint and its changelog; calling again
    with the same ``state_dir`` resumes from the saved progress.
    """
    rollup = ROLLUP_BY_NAME[name]
    stream = read_stream(spark, source_dir, STREAM_SOURCES[name], max_files_per_trigger, file_glob)
    sink = ChangelogSink(spark, f"{state_dir}/changes", rollup.schema, keys=DAILY_KEYS)
    query = (
        streaming_rollup(name, stream, days).writeStream.outputMode("update")
        .foreachBatch(sink.write)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return sink.latest(DAILY_KEYS)


PARTICIPATIONS = "match_id bigint, user_id bigint, log_dt date"


class SharedMatches:
    """Matches shared with reported players, kept from stored participations and reported players.

    A batch recounts only the matches that it touches: those with new participants, and those
    of players who are reported for the first time.  What is counted once stays counted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.participations = ChangelogSink(spark, f"{root}/participations", PARTICIPATIONS)
        self.reported = ChangelogSink(spark, f"{root}/reported", "user_id bigint")
        self.counted = ChangelogSink(spark, f"{root}/changes", PARTICIPATIONS)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback for rows of match_id, user_id and log_dt; a reported player has no match_id."""
        self.participations.write(batch.where("match_id IS NOT NULL").distinct(), batch_id)
        self.reported.write(batch.where("match_id IS NULL").select("user_id").distinct(), batch_id)
        part = self.participations.rows()
        reported = self.reported.rows().groupBy("user_id").agg(F.min("_batch").alias("since"))
        first_reported = reported.where(F.col("since") == batch_id)
        touched = (part.where(F.col("_batch") == batch_id).select("match_id")
                   .union(part.join(first_reported, "user_id", "left_semi").select("match_id")).distinct())
        own = part.join(touched, "match_id", "left_semi").select("match_id", "user_id", "log_dt").distinct()
        self.counted.write(shared_with_reported(own, own.join(reported, "user_id", "left_semi")), batch_id)

    def daily(self, days: Period) -> DataFrame:
        rows = self.counted.rows().filter((F.col("log_dt") >= F.lit(days.start)) & (F.col("log_dt") < F.lit(days.end)))
        shared = rows.select("match_id", "user_id", "log_dt").distinct()
        return shared.groupBy("log_dt", "user_id").agg(F.count(F.lit(1)).cast("int").alias("sess_with_abusers_amt"))


def run_abusers_stream(spark: SparkSession, matches_dir: str, complaints_dir: str, state_dir: str,
                       days: Period = DATA_RANGE, matches_glob: str | None = None,
                       complaints_glob: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Consume both streams and return the current daily abusers table."""
    matches = read_stream(spark, matches_dir, "match_players", max_files_per_trigger, matches_glob)
    complaints = read_stream(spark, complaints_dir, "complaints", max_files_per_trigger, complaints_glob)
    reported = complaints.filter(F.col("reporter_id") != F.col("reported_id"))
    rows = matches.select("match_id", "user_id", F.to_date("start_ts").alias("log_dt")).union(
        reported.select(F.lit(None).cast("bigint"), "reported_id", F.lit(None).cast("date")))
    shared = SharedMatches(spark, state_dir)
    query = (
        rows.writeStream
        .foreachBatch(shared.write)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return as_daily_table(shared.daily(days), ROLLUP_BY_NAME["abusers"])


def late_cutoff_logins(stream: DataFrame, cutoff: str = "2 days", days: Period = DATA_RANGE,
                       technical: tuple[str, ...] = TECHNICAL_END_REASONS) -> DataFrame:
    """Daily logins over a stream, dropping sessions that arrive after the event-time watermark.

    A session that arrived (``ingest_ts``) more than ``cutoff`` after its login is
    left out too, so lateness doesn't depend on how many files a batch takes.
    The watermark trails the latest login time seen by ``cutoff``; a session whose
    login time is older than the watermark when it arrives is left out, and the
    per-day state is evicted once the day is past it, so state stays bounded.
    Days are UTC days of the session time zone's reading of the wall-clock times,
    so the session time zone should be UTC.
    """
    rows = (
        stream.filter((F.col("login_ts") >= F.lit(days.start).cast("timestamp_ntz"))
                      & (F.col("login_ts") < F.lit(days.end).cast("timestamp_ntz")))
        .filter(F.coalesce(F.col("ingest_ts") <= F.col("login_ts") + F.expr(f"INTERVAL '{cutoff}'"), F.lit(True)))
        .withColumn("_event", F.col("login_ts").cast("timestamp"))
        .withWatermark("_event", cutoff)
        .dropDuplicatesWithinWatermark(["session_id"])
    )
    technical_flag = F.coalesce(F.col("end_reason").isin(*technical), F.lit(False))
    daily = rows.groupBy(F.window("_event", "1 day").alias("_day"), "user_id").agg(
        F.count_if(technical_flag).cast("int").alias("disconnect_amt"),
        F.count(F.lit(1)).cast("int").alias("session_amt"),
    )
    return daily.select(F.to_date(F.col("_day.start")).alias("log_dt"),
                        F.col("user_id").cast("string").alias("user_id"), "disconnect_amt", "session_amt")


def run_late_cutoff_logins(spark: SparkSession, source_dir: str, state_dir: str, cutoff: str = "2 days",
                           days: Period = DATA_RANGE, file_glob: str | None = None,
                           max_files_per_trigger: int = 1) -> DataFrame:
    stream = read_stream(spark, source_dir, "client_sessions", max_files_per_trigger, file_glob)
    sink = ChangelogSink(spark, f"{state_dir}/changes", ROLLUP_BY_NAME["logins"].schema, keys=DAILY_KEYS)
    query = (
        late_cutoff_logins(stream, cutoff, days).writeStream.outputMode("update")
        .foreachBatch(sink.write)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return sink.latest(DAILY_KEYS)
