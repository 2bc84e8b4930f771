"""How much a sender domain writes compared with its habit, and its bursts.

For each time at which a domain sent mail, ``recent`` counts its messages of the last
24 hours and ``earlier`` those of the seven days before. Both are differences of running
totals. The totals add up within an hour of a domain first, then over its hours, so one
task never holds all mail of a busy domain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
RECENT = 24 * HOUR
HISTORY_DAYS = 8      # that the counts of a message look back
LEAST_RECENT = 4      # messages of a burst
TIMES_USUAL = 3       # a burst exceeds the usual daily number so many times


def sending_pace(messages: DataFrame) -> DataFrame:
    """``(sender_domain, received_at, recent, earlier)`` for each distinct time in ``messages``.

    A message without a time or a domain has no pace.
    """
    at = F.unix_micros("received_at")
    sent = messages.where("received_at is not null and sender_domain != ''") \
        .groupBy("sender_domain", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    point = lambda name, back, n: F.struct(F.lit(name).alias("point"), (F.col("at") - back).alias("time"), n.alias("n"))
    none = F.lit(0).cast("long")
    points = sent.select("sender_domain", "at", F.inline(F.array(
        point("now", 0, F.col("n")), point("day", RECENT, none), point("start", HISTORY_DAYS * RECENT, none)))) \
        .withColumn("hour", F.floor(F.col("time") / HOUR))
    hours = points.groupBy("sender_domain", "hour").agg(F.sum("n").alias("n"))
    before = hours.select("sender_domain", "hour", (F.sum("n").over(
        Window.partitionBy("sender_domain").orderBy("hour")) - F.col("n")).alias("before"))
    # The default frame of an ordered window includes all rows of the same time.
    within = F.sum("n").over(Window.partitionBy("sender_domain", "hour").orderBy("time"))
    totals = points.withColumn("within", within).join(before, ["sender_domain", "hour"]) \
        .groupBy("sender_domain", "at").pivot("point", ["now", "day", "start"]).agg(F.first(F.col("before") + F.col("within")))
    return totals.select("sender_domain", F.timestamp_micros("at").alias("received_at"),
                         (F.col("now") - F.col("day")).alias("recent"), (F.col("day") - F.col("start")).alias("earlier"))


def bursts(pace: DataFrame) -> DataFrame:
    """Spans in which a domain wrote far more than usual, with no pause of more than a day.

    ``peak`` is the highest number of messages within 24 hours.
    """
    usual_week = F.col("earlier") * TIMES_USUAL
    surging = pace.where((F.col("recent") >= LEAST_RECENT) & (F.col("recent") * (HISTORY_DAYS - 1) > usual_week))
    at = F.unix_micros("received_at")
    # Surging messages of one hour are always in one burst, so only hours need an order.
    hours = surging.groupBy("sender_domain", F.floor(at / HOUR).alias("hour")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.max("recent").alias("peak"))
    order = Window.partitionBy("sender_domain").orderBy("hour")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > RECENT, F.lit(True))
    return hours.withColumn("begins", begins.cast("int")).withColumn("burst", F.sum("begins").over(order)) \
        .groupBy("sender_domain", "burst").agg(
            F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
            F.max("peak").alias("peak")).drop("burst")
