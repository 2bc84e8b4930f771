"""Append-only Parquet tables that take every message once, however late or often it arrives.

A table is partitioned by the UTC day of the message's arrival time and by the
micro-batch that wrote the row. Copies of a message carry the same arrival time,
so a batch looks for earlier copies only in the days that it touches itself. No
row is too late: an old message reads an old day.

A batch writes only its own folders. A repeated batch replaces what its first
attempt wrote and nothing else, so a crash at any point loses no rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import columns as C
from mailrisk.operators.upsert import path_exists

# Days since 1970-01-01 of the arrival time (0 also holds rows without one).
DAY = "arrival_day"
BATCH = "arrival_batch"


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of a table; no rows if no batch has written to it yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], f"{schema}, {DAY} int, {BATCH} long")
    return spark.read.schema(f"{schema}, {DAY} int, {BATCH} long").parquet(table)


def overwrite_folders(rows: DataFrame, table: str, *folders: str) -> None:
    """Writes ``rows``, replacing only the partitions that they fall in."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders).parquet(table))


def append_new(spark: SparkSession, rows: DataFrame, table: str, schema: str, batch: int,
               time: str = "received_at", key: str = "message_id") -> list[int]:
    """Adds the rows whose key no earlier batch has written; returns the days of ``rows``.

    ``schema`` names the stored columns. Of copies within ``rows`` any one is kept.
    """
    day = F.coalesce(F.unix_date(C.utc_day(F.col(time))), F.lit(0)).alias(DAY)
    fields = spark.createDataFrame([], schema).columns
    kept = rows.select(*fields, day).dropDuplicates([key]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One value for each day folder that this batch writes.
        days = [r[0] for r in kept.select(DAY).distinct().collect()]
        before = read_log(spark, table, schema).where(F.col(DAY).isin(days) & (F.col(BATCH) < batch)) \
            .select(F.col(key).alias("seen"))
        new = kept.join(before, F.col(key).eqNullSafe(F.col("seen")), "left_anti")
        overwrite_folders(new.withColumn(BATCH, F.lit(batch).cast("long")), table, DAY, BATCH)
        return days
    finally:
        kept.unpersist()
