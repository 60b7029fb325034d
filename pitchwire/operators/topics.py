"""Topic trends over decoded messages.

A mention is one element of a message's ``topics`` list: re-sent posts count
again, a topic listed twice counts twice, null lists and null elements add
nothing, comments add nothing, and topics compare exactly (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchwire.functions.records import list_len
from pitchwire.operators.ticks import tick_number, tick_start_of, utc_day
from pitchwire.operators.windows import running_total


def mentions(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per topic mention."""
    return decoded.select(*keep, F.explode("topics").alias("topic")).where(F.col("topic").isNotNull())


def topic_counts(decoded: DataFrame) -> DataFrame:
    """``(topic, n)``; partial aggregation keeps a hot topic off one task."""
    return mentions(decoded).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))


def ranked(counts: DataFrame, k: int, count_col: str = "n") -> DataFrame:
    """The ``k`` highest counts, ties broken by topic in code-point order, with a
    1-based rank. Spark plans this as a per-partition top-k then a merge."""
    top = counts.orderBy(F.desc(count_col), F.asc("topic")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(count_col), F.asc("topic"))).cast("int")
    return top.select(rank.alias("rank"), "topic", count_col)


def counts_per_tick(decoded: DataFrame) -> DataFrame:
    """``(tick_start, topic, n)`` for every 2-second tick of message time."""
    ticked = mentions(decoded, keep=("ts",)).select(tick_number(F.col("ts")).alias("tick"), "topic")
    return ticked.groupBy("tick", "topic").agg(F.count(F.lit(1)).alias("n"))


def running_totals(decoded: DataFrame) -> DataFrame:
    """For every tick in which a topic occurs, its cumulative count so far."""
    per_tick = counts_per_tick(decoded)
    totals = running_total(per_tick, ["topic"], "tick", "n", out="total")
    return totals.select(tick_start_of(F.col("tick")).alias("tick_start"), "topic", "n", "total")


def seeds_frame(spark: SparkSession, seeds: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(seeds, "topic string, start bigint")


def seeded_totals(counts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Counts that start from given totals; seeded topics appear even at 0."""
    joined = counts.join(seeds, "topic", "full_outer")
    return joined.select(
        "topic", (F.coalesce(F.col("start"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("n")
    )


def latest_posts(decoded: DataFrame) -> DataFrame:
    """Per post id, its latest published version (by ts, then partition, then
    offset). ``max_by`` aggregates partially, so a hot id is merged map-side."""
    posts = decoded.where((F.col("type") == "post") & F.col("id").isNotNull())
    order = F.struct("ts", "msg_partition", "msg_offset")
    return posts.groupBy("id").agg(F.max_by("topics", order).alias("topics"))


def distinct_post_topic_counts(decoded: DataFrame) -> DataFrame:
    return topic_counts(latest_posts(decoded))


SKETCHES = 64


def approx_top_topics(decoded: DataFrame, k: int = 100, tracked: int = 3_000) -> DataFrame:
    """Top topics in bounded memory, the same rows for the same mentions.

    Topics are dealt to 64 frequent-items sketches by their hash, so that sketches of
    tasks merge side by side. Which rare topics a sketch still holds depends on the
    order of its input, so they only propose candidates. Those are counted exactly, and
    only topics that no sketch can have missed are ranked: those with at least
    ``6 / tracked`` of their sketch's mentions, by default 0.2%."""
    mentioned = mentions(decoded).withColumn("sketch", F.pmod(F.xxhash64("topic"), F.lit(SKETCHES)))
    tops = mentioned.groupBy("sketch").agg(F.expr(f"approx_top_k(topic, {tracked}, {tracked})").alias("top"), F.count(F.lit(1)).alias("all"))
    candidates = tops.select("all", F.inline("top")).select(F.col("item").alias("topic"), "all")
    counts = mentioned.join(F.broadcast(candidates), "topic").groupBy("topic", "all").agg(F.count(F.lit(1)).alias("n_est"))  # at most SKETCHES * tracked candidates
    return ranked(counts.where(F.col("n_est") * tracked >= F.col("all") * 6).select("topic", "n_est"), k, "n_est")


def breakouts(decoded: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """For each day the ``k`` topics that rise most above their own mean of the
    ``days`` calendar days before, days without mentions counting 0: ``(day, rank,
    topic, n, prior, rise)``. A topic's window holds one row per day at most."""
    daily = mentions(decoded, keep=("ts",)).groupBy("topic", utc_day(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("topic").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    risen = daily.withColumn("prior", F.coalesce(F.sum("n").over(before), F.lit(0)))
    above = F.col("n") * days - F.col("prior")  # in whole numbers, so that equal rises tie
    best = F.row_number().over(Window.partitionBy("day").orderBy(above.desc(), "topic"))
    return risen.where(above > 0).withColumn("rank", best.cast("int")).where(F.col("rank") <= k).select(
        "day", "rank", "topic", "n", "prior", (F.col("n") - F.col("prior") / days).alias("rise")
    )


def peaks(decoded: DataFrame, minutes: int = 60) -> DataFrame:
    """The busiest ``minutes`` of every topic, wherever they begin: ``(topic,
    peak_start, postings, rate)``, a message adding itself and its comments.

    The best window begins at a message. Postings are first summed per instant and
    dealt to spans of one window's length; one that begins in a span ends in the next at
    the latest, so each span gets the next one's postings too. A topic that fills the
    stream is thus spread over as many groups as it has spans."""
    length = minutes * 60_000_000
    posted = decoded.select(
        F.unix_micros("ts").alias("at"), (1 + list_len(F.col("comments"))).alias("n"), F.explode(F.array_distinct("topics")).alias("topic")
    ).where(F.col("topic").isNotNull())
    instants = posted.groupBy("topic", "at").agg(F.sum("n").alias("n"))
    span = F.floor(F.col("at") / length)
    dealt = instants.select("topic", "at", "n", F.posexplode(F.array(span, span - 1)).alias("before", "span"))
    within = Window.partitionBy("topic", "span").orderBy("at").rangeBetween(0, length - 1)
    begun = dealt.withColumn("postings", F.sum("n").over(within)).where("before = 0")
    best = begun.groupBy("topic").agg(F.max(F.struct("postings", (-F.col("at")).alias("early"))).alias("b"))
    return best.select(
        "topic", F.timestamp_micros(-F.col("b.early")).alias("peak_start"), "b.postings", (F.col("b.postings") / F.lit(minutes * 60_000.0)).alias("rate")
    )


def related(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each topic the ``k`` that share most posts with it, measured against the
    posts that have either: ``(topic, rank, related, together, similarity)``. ``posts``
    holds one row per post. Pairs are made inside a post's own list and counted before
    they are shuffled."""
    lists = posts.select(F.array_sort(F.array_distinct(F.filter("topics", lambda t: t.isNotNull()))).alias("topics"))
    single = lists.select(F.explode("topics").alias("topic")).groupBy("topic").agg(F.count(F.lit(1)).alias("posts"))
    first = lists.select("topics", F.explode("topics").alias("a"))
    pairs = first.select("a", F.explode(F.filter("topics", lambda t: t > F.col("a"))).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    counted = pairs.join(single.select(F.col("topic").alias("a"), F.col("posts").alias("n_a")), "a").join(
        single.select(F.col("topic").alias("b"), F.col("posts").alias("n_b")), "b"
    ).withColumn("similarity", F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together")))
    ends = F.inline(F.array(*[F.struct(F.col(x).alias("topic"), F.col(y).alias("related")) for x, y in ("ab", "ba")]))
    order = Window.partitionBy("topic").orderBy(F.desc("similarity"), F.desc("together"), "related")
    both = counted.select(ends, "together", "similarity").withColumn("rank", F.row_number().over(order).cast("int"))
    return both.where(F.col("rank") <= k).select("topic", "rank", "related", "together", "similarity")


def keywords(posts: DataFrame, words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set a topic's posts apart from all others: ``(topic, rank,
    word, posts, score)``. ``posts`` is ``(id, topics)``, ``words`` the distinct ``(id,
    word)``. The score is the likelihood ratio of the two-by-two table of posts that have
    the topic and use the word; only words that the topic's posts use more count."""
    topics = posts.select("id", F.explode(F.array_distinct("topics")).alias("topic")).where(F.col("topic").isNotNull())
    total = posts.count()
    per_topic = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("of_topic"))
    per_word = words.groupBy("word").agg(F.count(F.lit(1)).alias("of_word"))
    both = topics.join(words, "id").groupBy("topic", "word").agg(F.count(F.lit(1)).alias("posts"))
    table = both.join(per_word, "word").join(per_topic, "topic").where(F.col("posts") * (total - F.col("of_topic")) > (F.col("of_word") - F.col("posts")) * F.col("of_topic"))

    def cell(count: F.Column, row: F.Column, column: F.Column) -> F.Column:
        return F.when(count > 0, count * F.ln(count * F.lit(float(total)) / (row * column))).otherwise(0.0)

    n, t, w = F.col("posts"), F.col("of_topic"), F.col("of_word")
    score = 2 * (cell(n, t, w) + cell(t - n, t, total - w) + cell(w - n, total - t, w) + cell(total - t - w + n, total - t, total - w))
    order = Window.partitionBy("topic").orderBy(F.desc("score"), "word")
    return table.withColumn("score", score).withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "topic", "rank", "word", "posts", "score"
    )


def duplicate_posts(decoded: DataFrame) -> DataFrame:
    """Post ids published more than once, with how often and over what time."""
    posts = decoded.where((F.col("type") == "post") & F.col("id").isNotNull())
    agg = posts.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(list_len(F.col("comments"))).alias("max_comments"),
    )
    return agg.where(F.col("copies") >= 2)
