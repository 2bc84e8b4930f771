"""Structured Streaming jobs over arriving raw mail and gateway verdicts.

Sources are folders that receive Parquet files (a landing zone). Every job keeps
its progress in a checkpoint folder, so a stopped job restarts where it left off.

* Scores, alerts and rejects are appended once per message, see
  :mod:`mailrisk.operators.arrival_log`. Replays are found there, not in streaming
  state, so there is no limit on how late a first delivery or a replay may come.
* Hourly and daily summaries keep one compact row per message the same way, then
  compute the days anew that a batch touched, however old they are.
* Sender bursts rest on the pace of each domain. A late message also changes the pace of
  the eight days after it, so those are computed anew too.
* Gateway scores and missed phish are aggregates in streaming state; each batch upserts
  the messages it changed.

Each ``start_*`` function starts a query and returns it; ``run_available``
processes what has landed and stops. ``files_per_batch`` bounds how many files a
micro-batch reads (default: all that have landed).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailrisk import config, schemas
from mailrisk.config import DetectionConfig
from mailrisk.functions import columns as C
from mailrisk.operators import ingest, pace, scoring
from mailrisk.operators.arrival_log import BATCH, DAY, append_new, overwrite_folders, read_log
from mailrisk.operators.upsert import merge_batch, read_keyed_table
from mailrisk.plans.analysis import scored_messages
from mailrisk.plans.labels import label_order

SCORES = ("message_id long, file_name string, mailbox string, received_at timestamp, ingested_at timestamp, "
          "score int, risk_level string, fired array<string>")
REJECTS = "message_id long, file_path string, mailbox string, received_at timestamp, ingested_at timestamp"
SUMMARISED = "message_id long, mailbox string, sender_domain string, received_at timestamp, score int"
SENT = "message_id long, sender_domain string, received_at timestamp"
PACE = f"sender_domain string, received_at timestamp, recent long, earlier long, {DAY} int"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_landing(spark: SparkSession, landing: str, schema=schemas.RAW_MAIL,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``landing``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run_available(query: StreamingQuery) -> None:
    """Waits until a query started with an available-now trigger has finished."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
           mode: str = "append") -> StreamingQuery:
    return (stream.writeStream.outputMode(mode).foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _scored(raw: DataFrame, cfg: DetectionConfig) -> DataFrame:
    return scored_messages(ingest.ingest(raw), cfg).withColumn(
        "fired", F.transform("triggered_rules", lambda r: r["name"]))


def _rejected(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("content").isNull())


def start_score_arrivals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         cfg: DetectionConfig = config.DEFAULT_CONFIG, rejects: str | None = None,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Appends one analysis per readable message to ``table``, one row per unreadable one to ``rejects``.

    ``rejects`` defaults to a table beside ``table`` whose name ends in ``_rejects``.
    """
    def write(raw: DataFrame, batch: int) -> None:
        append_new(raw.sparkSession, _scored(raw, cfg), table, SCORES, batch)
        append_new(raw.sparkSession, _rejected(raw), rejects or f"{table}_rejects", REJECTS, batch)
    return _start(read_landing(spark, landing, files_per_batch=files_per_batch), write, checkpoint)


def high_risk_messages(scored: DataFrame, threshold: int = config.HIGH_RISK_SCORE) -> DataFrame:
    """The alert of each message that scores ``threshold`` or more; of unequal copies the highest counts.

    Copies are collapsed first. A filter right on the scores would be moved below them, and
    evaluate the rules of every message several times more.
    """
    fields = scored.sparkSession.createDataFrame([], SCORES).columns
    highest = scored.select(*fields).groupBy("message_id").agg(F.max_by(F.struct(*fields), "score").alias("row"))
    return highest.select("row.*").where(F.col("score") >= threshold)


def start_high_risk_alerts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           cfg: DetectionConfig = config.DEFAULT_CONFIG,
                           threshold: int = config.HIGH_RISK_SCORE,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Appends one alert per message scoring ``threshold`` or more."""
    def write(raw: DataFrame, batch: int) -> None:
        append_new(raw.sparkSession, high_risk_messages(_scored(raw, cfg), threshold), table, SCORES, batch)
    return _start(read_landing(spark, landing, files_per_batch=files_per_batch), write, checkpoint)


def start_rejects_quarantine(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Appends each unreadable message (null content) once to a quarantine table."""
    def write(raw: DataFrame, batch: int) -> None:
        append_new(raw.sparkSession, _rejected(raw), table, REJECTS, batch)
    return _start(read_landing(spark, landing, files_per_batch=files_per_batch), write, checkpoint)


def _start_summary(spark: SparkSession, landing: str, table: str, checkpoint: str, cfg: DetectionConfig,
                   summarise: Callable[[DataFrame], DataFrame], files_per_batch: int | None) -> StreamingQuery:
    """Keeps ``summarise`` of all messages current in ``table``, one folder per day of arrival.

    The messages lie beside it, in a table whose name ends in ``_messages``. A day's
    folder is derived from them, so a batch that failed half-way mends it when repeated.
    """
    def write(raw: DataFrame, batch: int) -> None:
        session, messages = raw.sparkSession, f"{table}_messages"
        days = append_new(session, _scored(raw, cfg), messages, SUMMARISED, batch)
        touched = read_log(session, messages, SUMMARISED).where(F.col(DAY).isin(days) & (F.col(BATCH) <= batch))
        overwrite_folders(summarise(touched), table, DAY)
    return _start(read_landing(spark, landing, files_per_batch=files_per_batch), write, checkpoint)


def _volume():
    return (F.count(F.lit(1)).alias("messages"),
            F.sum((F.col("score") >= config.HIGH_RISK_SCORE).cast("long")).alias("high_risk"))


def start_hourly_sender_counts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                               cfg: DetectionConfig = config.DEFAULT_CONFIG,
                               files_per_batch: int | None = None) -> StreamingQuery:
    """Keeps hourly (by arrival time) message and high-risk counts per sender domain current."""
    def hourly(messages: DataFrame) -> DataFrame:
        return messages.groupBy(DAY, C.utc_hour(F.col("received_at")).alias("hour"), "sender_domain").agg(*_volume())
    return _start_summary(spark, landing, table, checkpoint, cfg, hourly, files_per_batch)


def start_mailbox_daily_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                               cfg: DetectionConfig = config.DEFAULT_CONFIG,
                               files_per_batch: int | None = None) -> StreamingQuery:
    """Keeps a risk summary per mailbox and UTC day of arrival current."""
    def daily(messages: DataFrame) -> DataFrame:
        return messages.groupBy(DAY, "mailbox", C.utc_day(F.col("received_at")).alias("day")).agg(
            *_volume(), F.max("score").alias("max_score"))
    return _start_summary(spark, landing, table, checkpoint, cfg, daily, files_per_batch)


def start_sender_bursts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Keeps current how much each sender domain writes; see :func:`read_sender_bursts`.

    The messages lie in a table beside ``table`` whose name ends in ``_messages``.
    """
    def write(raw: DataFrame, batch: int) -> None:
        session, messages = raw.sparkSession, f"{table}_messages"
        days = append_new(session, ingest.ingest(raw), messages, SENT, batch)
        changed = {day + later for day in days for later in range(pace.HISTORY_DAYS + 1)}
        needed = {day - back for day in changed for back in range(pace.HISTORY_DAYS + 1)}
        known = read_log(session, messages, SENT).where(F.col(DAY).isin(needed) & (F.col(BATCH) <= batch))
        day = F.unix_date(C.utc_day(F.col("received_at")))
        # Every time of a day is stored, not only surging ones, so a corrected day always replaces its folder.
        overwrite_folders(pace.sending_pace(known).withColumn(DAY, day).where(F.col(DAY).isin(changed)), table, DAY)
    return _start(read_landing(spark, landing, files_per_batch=files_per_batch), write, checkpoint)


def read_sender_bursts(spark: SparkSession, table: str) -> DataFrame:
    """Bursts of mail per sender domain, as far as mail has arrived."""
    return pace.bursts(spark.read.schema(PACE).parquet(table))


def start_gateway_rescore(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          cfg: DetectionConfig = config.DEFAULT_CONFIG,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Keeps one current score per message from gateway verdicts as they arrive.

    A message may be scanned again at any time, so its sums and the rows already
    counted never expire. They live in RocksDB state, on the executors' disks.
    """
    s = read_landing(spark, landing, schemas.GATEWAY_VERDICTS, files_per_batch)
    w = scoring.resolve_weights(s.dropDuplicates(), cfg)
    sums = w.groupBy("message_id").agg(
        F.count(F.lit(1)).cast("int").alias("total_rules"),
        F.sum(F.col("triggered").cast("int")).cast("int").alias("triggered_rules_count"),
        F.sum(F.when(F.col("triggered"), F.col("weight_used")).otherwise(0)).cast("int").alias("fired_weight"),
        F.sum("weight_used").cast("int").alias("total_weight"))

    def write(changed: DataFrame, batch: int) -> None:
        score = C.bounded_score(F.col("fired_weight"), F.col("total_weight"))
        rows = changed.select("message_id", "total_rules", "triggered_rules_count", score.alias("score")) \
            .withColumn("risk_level", C.risk_level(F.col("score")))
        merge_batch(rows, table, batch)

    return _start_keeping_all(spark, sums, write, checkpoint)


def start_missed_phish(spark: SparkSession, scores: str, labels: str, table: str, checkpoint: str,
                       threshold: int = config.HIGH_RISK_SCORE, files_per_batch: int | None = None) -> StreamingQuery:
    """Follows the labels of messages that score below ``threshold``; see :func:`read_missed_phish`.

    ``scores`` is the table that :func:`start_score_arrivals` appends to, so mail is scored
    once for both jobs. Analyst labels arrive in the folder ``labels``. Either may come
    first, at any distance, so the state of a message never expires.
    """
    low = read_landing(spark, scores, SCORES, files_per_batch).where(F.col("score") < threshold)
    mail = low.select("message_id", F.struct("mailbox", "score", "risk_level", "fired").alias("mail"))
    given = read_landing(spark, labels, schemas.ANALYST_LABELS, files_per_batch).select(
        "message_id", label_order().alias("current"))
    # Replays change no minimum.
    both = mail.unionByName(given, allowMissingColumns=True).groupBy("message_id").agg(
        F.min("mail").alias("mail"), F.min("current").alias("current"))

    def write(changed: DataFrame, batch: int) -> None:
        known = changed.where(F.col("mail").isNotNull() & F.col("current").isNotNull())
        merge_batch(known.select("message_id", "mail.*", "current.label", "current.analyst", "current.labeled_at"),
                    table, batch)

    return _start_keeping_all(spark, both, write, checkpoint)


def read_missed_phish(spark: SparkSession, table: str) -> DataFrame:
    """Messages whose current label is 'phish' although they scored low; relabelled ones are gone."""
    return read_keyed_table(spark, table).where(F.col("label") == "phish").drop("label")


def _start_keeping_all(spark: SparkSession, aggregates: DataFrame, write: Callable[[DataFrame, int], None],
                       checkpoint: str) -> StreamingQuery:
    """Starts a query whose state never expires and therefore lies in RocksDB, on the executors' disks."""
    # A query takes its state store from the session when it starts.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return _start(aggregates, write, checkpoint, "update")
    finally:
        spark.conf.set(STATE_STORE, before)
