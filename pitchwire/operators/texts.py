"""Stream texts: extraction, cleaning, tokens, hashed term frequencies and
word counts.

A text is a message body (``pos`` 0) or the i-th embedded comment body
(``pos`` i, from 1); its key is ``(msg_partition, msg_offset, pos)``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions import hashing, text
from pitchwire.operators.ticks import tick_start

TEXT_KEY = ["msg_partition", "msg_offset", "pos"]


def all_texts(decoded: DataFrame, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """One row per message body and per embedded comment body, in one pass over
    the decoded messages. Null bodies become ""; titles are not texts."""
    comment_bodies = F.transform(
        F.coalesce(F.col("comments"), F.array().cast("array<struct<id:string,body:string,type:string>>")),
        lambda c: F.coalesce(c["body"], F.lit("")),
    )
    bodies = F.concat(F.array(F.coalesce(F.col("body"), F.lit(""))), comment_bodies)
    return decoded.select(*keep, F.posexplode(bodies).alias("pos", "text")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def rule_lookup(spark: SparkSession, rules: DataFrame | None) -> Column | None:
    """The rule dictionary ``(raw, replacement)`` as a constant for
    :func:`text.translate_slang`, for batch and streamed texts alike; None for no
    rules. It travels with the plan, so it must fit in the memory of a task."""
    size = 0 if rules is None else rules.count()
    if size == 0:
        return None
    placed = rules.select("raw", "replacement", text.rule_place(F.col("raw"), F.lit(size)).alias("place"))
    places: list[dict[str, str]] = [{} for _ in range(size)]
    for row in placed.collect():
        places[row["place"]][row["raw"]] = row["replacement"]
    return F.from_json(F.lit(json.dumps(places)), "array<map<string,string>>")


def clean_texts(texts: DataFrame, rules: DataFrame | None, keys: list[str] | None = None) -> DataFrame:
    """``keys`` plus ``clean``: every text through the full cleaning chain."""
    keys = keys or TEXT_KEY
    return texts.select(*keys, text.normalize(F.col("text"), rule_lookup(texts.sparkSession, rules)).alias("clean"))


def tokens(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per token of each cleaned text, with its 0-based position."""
    keys = keys or TEXT_KEY
    return clean.select(*keys, F.posexplode(text.split_tokens(F.col("clean"))).alias("idx", "token")).withColumn(
        "idx", F.col("idx").cast("int")
    )


def word_lookup(words: DataFrame) -> Column | None:
    """The words ``(word)`` as a constant for :func:`text.is_listed`."""
    return rule_lookup(words.sparkSession, words.select(F.col("word").alias("raw"), F.lit("").alias("replacement")))


def bucket_array(clean: Column, width: int = hashing.DEFAULT_WIDTH, left_out: Column | None = None) -> Column:
    """The bucket of each token, without those in the lookup ``left_out``."""
    tokens = text.split_tokens(clean)
    kept = tokens if left_out is None else F.filter(tokens, lambda t: ~text.is_listed(t, left_out))
    return F.transform(kept, lambda t: hashing.bucket(t, width))


def hashed_tf(clean: DataFrame, keys: list[str] | None = None, width: int = hashing.DEFAULT_WIDTH) -> DataFrame:
    """One row per text and bucket holding at least one of its tokens, with the
    token count ``tf``. Partial aggregation counts a text's tokens before the
    shuffle, so the shuffle carries about one row per output row."""
    keys = keys or TEXT_KEY
    tokens = clean.select(*keys, F.explode(text.split_tokens(F.col("clean"))).alias("_t"))
    buckets = tokens.select(*keys, hashing.bucket(F.col("_t"), width).alias("bucket"))
    return buckets.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("tf"))


def token_frequencies(clean: DataFrame) -> DataFrame:
    """``(token, n, texts)`` over all cleaned texts, empty tokens included.
    Tokens are first counted per text, then per token; partial aggregation
    absorbs hot tokens before each shuffle."""
    keys = [c for c in TEXT_KEY if c in clean.columns] or ["_row"]
    source = clean if keys != ["_row"] else clean.withColumn("_row", F.monotonically_increasing_id())
    per_text = source.select(*keys, F.explode(text.split_tokens(F.col("clean"))).alias("token")).groupBy(
        *keys, "token"
    ).agg(F.count(F.lit(1)).alias("k"))
    return per_text.groupBy("token").agg(F.sum("k").cast("bigint").alias("n"), F.count(F.lit(1)).alias("texts"))


def content_frequencies(clean: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(token, n)`` without empty tokens and without listed stop words."""
    words = clean.select(F.explode(text.split_tokens(F.col("clean"))).alias("token")).where(F.col("token") != "")
    freq = words.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    return freq.join(stop_words, freq["token"] == stop_words["word"], "left_anti").select("token", "n")


def raw_words(messages: DataFrame) -> DataFrame:
    """``(tick_start, word)`` for every word of every non-null raw value."""
    return messages.where(F.col("value").isNotNull()).select(
        tick_start(F.col("ts")).alias("tick_start"), F.explode(text.split_tokens(F.col("value"))).alias("word")
    )


def word_count(messages: DataFrame) -> DataFrame:
    """Raw words per two-second tick of message time, without decoding."""
    return raw_words(messages).groupBy("tick_start", "word").agg(F.count(F.lit(1)).alias("n"))
