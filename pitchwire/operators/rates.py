"""Activity rates and per-source volumes of the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions.records import list_len
from pitchwire.operators.ticks import TICK_MILLIS, tick_number, tick_start_of, utc_day
from pitchwire.operators.windows import running_total
from pitchwire.sources.messages import with_decoded


def _postings(topic: str):
    """Weight of a decoded message for one topic: the post plus its comments."""
    hit = F.col("decodes") & F.coalesce(F.array_contains(F.col("rec.topics"), F.lit(topic)), F.lit(False))
    return F.when(hit, 1 + list_len(F.col("rec.comments"))).otherwise(0)


def topic_heat(messages: DataFrame, topic: str) -> DataFrame:
    """``(topic, postings, millis, rate)`` in one pass over raw messages.

    Time counts every message, rejected ones included, so idle ticks lower the
    rate: ``millis = 2000 * (last tick - first tick + 1)``.
    """
    decoded = with_decoded(messages)
    agg = decoded.agg(
        F.sum(_postings(topic)).cast("bigint").alias("postings"),
        F.min(tick_number(F.col("ts"))).alias("first_tick"),
        F.max(tick_number(F.col("ts"))).alias("last_tick"),
    )
    millis = F.coalesce((F.col("last_tick") - F.col("first_tick") + 1) * F.lit(TICK_MILLIS), F.lit(0)).cast("bigint")
    return agg.select(
        F.lit(topic).alias("topic"),
        F.coalesce(F.col("postings"), F.lit(0)).cast("bigint").alias("postings"),
        millis.alias("millis"),
    ).withColumn("rate", F.try_divide(F.col("postings").cast("double"), F.col("millis").cast("double")))


def topic_heat_series(spark: SparkSession, messages: DataFrame, topic: str, block: int = 65536) -> DataFrame:
    """Cumulative heat after every tick from the first to the last, idle ticks
    included. Ticks come from a distributed range; the running sum is blocked
    so no single task holds the whole series."""
    decoded = with_decoded(messages).select(tick_number(F.col("ts")).alias("tick"), _postings(topic).alias("p"))
    per_tick = decoded.groupBy("tick").agg(F.sum("p").cast("bigint").alias("p"))
    bounds = per_tick.agg(F.min("tick").alias("lo"), F.max("tick").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "tick_start timestamp, postings bigint, millis bigint, rate double")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    ticks = spark.range(lo, hi + 1).withColumnRenamed("id", "tick")
    dense = ticks.join(per_tick, "tick", "left").select("tick", F.coalesce(F.col("p"), F.lit(0)).alias("p"))
    totals = running_total(dense.withColumn("_all", F.lit(0)), ["_all"], "tick", "p", out="postings", block=block)
    millis = ((F.col("tick") - F.lit(lo) + 1) * F.lit(TICK_MILLIS)).cast("bigint")
    return totals.select(
        tick_start_of(F.col("tick")).alias("tick_start"),
        "postings",
        millis.alias("millis"),
    ).withColumn("rate", F.col("postings") / F.col("millis"))


def postings_by_source(decoded: DataFrame) -> DataFrame:
    day = utc_day(F.col("ts"))
    return decoded.groupBy(F.col("src"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("type") == "post", 1).otherwise(0)).cast("bigint").alias("posts"),
        F.sum(1 + list_len(F.col("comments"))).cast("bigint").alias("texts"),
    )


def texts_by_type(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.char_length("body")), F.lit(0)).cast("bigint").alias("chars"),
        F.sum(F.when(F.col("body").isNull() | (F.col("body") == ""), 1).otherwise(0)).cast("bigint").alias("empty_bodies"),
    )
