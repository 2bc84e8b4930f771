"""Keyed upserts into a Parquet table without a table format.

Each batch of changed rows goes to a folder of its own, ``batch=N``. Readers take
the row of the highest batch for each key. A merge therefore costs what its own
rows cost, whatever the table holds, and a repeated merge replaces only its own
folder: a crash at any point loses nothing. ``compact`` writes the current rows
to a new table when many batches have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_batch(updates: DataFrame, table: str, batch: int) -> None:
    """Stores ``updates``, which replace rows of lower batches with the same key.

    Keys must be unique within ``updates``.
    """
    updates.write.mode("overwrite").parquet(f"{table}/batch={batch}")


def read_keyed_table(spark: SparkSession, table: str, keys=("message_id",)) -> DataFrame:
    """The latest row of each key (null keys match null keys)."""
    stored = spark.read.parquet(table)
    columns = [c for c in stored.columns if c != "batch"]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return latest.select("row.*")


def compact(spark: SparkSession, table: str, into: str, keys=("message_id",)) -> None:
    """Writes the current rows of ``table`` to the new table ``into``, under the number of its last batch.

    Later batches can go on in ``into``. ``table`` is left as it is.
    """
    last = spark.read.parquet(table).agg(F.max("batch")).first()[0]
    merge_batch(read_keyed_table(spark, table, keys), into, last or 0)
