"""Dealing documents to shards of equal size, with linked documents together.

Balanced label propagation: documents start in a shard given by their id's hash.
In each round every link group names the shard where most of its documents are,
and the group moves there if the shard has room; where more want to move than
fit, a share of the groups, chosen by hash, goes. Afterwards documents are
numbered by shard and group, and the numbers are cut into equal ranges. Row
counts thus differ by one at most, and a cut parts at most one group.

Moves and numbers come from counts per group and bucket, never from one sorted
task; groups larger than a bucket are spread over several. Documents with equal
texts are linked; null counts as an empty text. Null ids and repeated rows are
dealt like any other row, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrisk.llm.tables import stored
from mailrisk.sources.tables import read_table

ROUNDS = 3
SLACK = 1.05          # of an equal share, that a shard may hold while groups move
BUCKET_ROWS = 20_000  # that one task numbers


def _propagated(nodes: DataFrame, shards: int, rows: int) -> DataFrame:
    """``(link, label)``: the shard of each group of two or more documents."""
    singles = nodes.join(nodes.groupBy("link").agg(F.count(F.lit(1)).alias("n")), "link")
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    votes = singles.groupBy("link", start.alias("label")).agg(F.count(F.lit(1)).alias("here"), F.first("n").alias("n"))
    # One row per group and shard where it has documents: at most ``shards`` rows, however large the group.
    held = stored(votes, "shard-votes")
    for _ in range(ROUNDS):
        filled = held.groupBy("label").agg(F.sum("here").alias("filled"))
        best = held.where("n > 1").groupBy("link").agg(F.max_by("label", F.struct("here", -F.col("label"))).alias("wanted"))
        moving = held.join(best, "link", "left").withColumn("wanted", F.coalesce("wanted", "label"))
        asked = moving.where("wanted != label").groupBy("wanted").agg(F.sum("here").alias("asked"))
        left = moving.where("wanted != label").groupBy("label").agg(F.sum("here").alias("leaving"))
        room = filled.join(left, "label", "left").withColumnRenamed("label", "wanted").join(asked, "wanted").select(
            "wanted", (F.greatest(F.lit(0.0), SLACK * rows / shards - F.col("filled") + F.coalesce("leaving", F.lit(0)))
                       / F.col("asked")).alias("share"))
        draw = F.pmod(F.xxhash64("link", F.lit(7)), F.lit(1 << 20)) / (1 << 20)
        goes = (F.col("wanted") != F.col("label")) & (draw < F.col("share"))
        held = stored(moving.join(room, "wanted", "left").groupBy(
            "link", F.when(goes, F.col("wanted")).otherwise(F.col("label")).alias("label")).agg(
            F.sum("here").alias("here"), F.first("n").alias("n")), "shard-votes")
    return held.where("n > 1").groupBy("link").agg(
        F.max_by("label", F.struct("here", -F.col("label"))).alias("label"), F.first("n").alias("n"))


def deal(nodes: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot`` to rows with ``doc_id`` and ``link``; slots count from 0 in each shard."""
    rows = nodes.count()
    groups = _propagated(nodes, shards, rows)
    own = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    parts = F.ceil(F.coalesce("n", F.lit(1)) / BUCKET_ROWS).cast("int")
    buckets = 1 + rows // (BUCKET_ROWS * shards // 4 + 1)
    big = F.when(parts > 1, F.col("link"))
    placed = stored(nodes.join(groups, "link", "left").select(
        *nodes.columns, F.coalesce("label", own).alias("label"), F.pmod(F.xxhash64("link"), F.lit(buckets)).alias("bucket"),
        F.coalesce(big, F.lit(0)).alias("large"), F.pmod(F.xxhash64("doc_id"), parts).alias("part")), "shard-labels")
    key = ["label", "bucket", "large", "part"]
    counts = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("size"))
    before = counts.select(*key, (F.sum("size").over(Window.orderBy(*key)) - F.col("size")).alias("before"))
    number = F.row_number().over(Window.partitionBy(*key).orderBy("link", "doc_id")) - 1 + F.col("before")
    numbered = placed.join(before, key).withColumn("number", number)
    shard = F.floor(((F.col("number") + 1) * shards - 1) / F.lit(max(rows, 1)))
    return numbered.withColumn("shard", shard.cast("int")).select(
        *nodes.columns, "shard", (F.col("number") - F.floor(F.col("shard") * F.lit(rows) / shards)).cast("long").alias("slot"))


def text_nodes(docs: DataFrame) -> DataFrame:
    """One row per document with its size, checksum and a ``link`` that equal texts share."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.crc32(text)).alias("link"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    nodes = stored(text_nodes(read_table(spark, data_dir, "documents")), "shard-nodes")
    return deal(nodes, 16).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                  F.lit(None).cast("int").alias("grown_shard"))
