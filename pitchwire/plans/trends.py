"""Topic trends and heat: streamed jobs and their batch counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.operators import rates, texts, topics
from pitchwire.operators.ticks import tick_start_of
from pitchwire.plans.messages import DECODED_MESSAGES_SQL, decoded, messages, rule_table, stop_word_list
from pitchwire.session import work_folder
from pitchwire.sources.messages import decoded_messages
from pitchwire.sources.tables import read_table, table_path
from pitchwire.streaming import jobs, live, replay, runner

DEFAULT_SEEDS = [("worldfinal", 0), ("matchday", 0), ("nosuchtopic", 0)]


def trending_topics(spark: SparkSession, folder: str, files_per_batch: int | None = None, work: str | None = None,
                    trigger: dict | None = None, mode: str = "complete") -> DataFrame:
    """Final snapshot of the streamed running topic counts (``mode="update"``
    keeps only changed topics per batch)."""
    run = jobs.StreamRun(work or work_folder(spark, "trending_topics"))
    return jobs.run_trending(spark, table_path(folder, "feed_messages"), run, trigger, mode, files_per_batch)


def trending_topics_resume(spark: SparkSession, folder: str, slices: int = 2, stop_seconds: float = 60,
                           work: str | None = None) -> DataFrame:
    """Trending totals of a stream that is stopped after each of ``slices`` portions
    of the messages, or after ``stop_seconds``, and restarted from its checkpoint."""
    run = jobs.StreamRun(work or work_folder(spark, "trending_topics_resume"))
    return jobs.run_trending_in_parts(replay.time_slices(messages(spark, folder), slices), run, stop_seconds)


def trending_topics_carryover(spark: SparkSession, folder: str, cut: str = "2026-06-25T00:00:00Z",
                              work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Topic totals of an earlier period, carried on by a stream of the messages
    from ``cut`` on: per topic its initial total, what the stream added, and both."""
    run = jobs.StreamRun(work or work_folder(spark, "trending_topics_carryover"))
    start = F.to_timestamp(F.lit(cut))
    before = decoded_messages(messages(spark, folder).where(F.col("ts") < start))
    stream = replay.file_stream(spark, table_path(folder, "feed_messages")).where(F.col("ts") >= start)
    return jobs.run_carried_topics(stream, topics.topic_counts(before).withColumnRenamed("n", "initial"), run, trigger)


def trending_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The same counts as one batch aggregate."""
    return topics.topic_counts(decoded(spark, folder))


def trending_top_ten(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most mentioned topics, ties by topic, ranked 1 to 10."""
    return topics.ranked(trending_counts(spark, folder), k)


def topic_counts_per_tick(spark: SparkSession, folder: str) -> DataFrame:
    """Topic mentions per 2-second tick of message time."""
    per_tick = topics.counts_per_tick(decoded(spark, folder))
    return per_tick.select(tick_start_of(F.col("tick")).alias("tick_start"), "topic", "n")


def running_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic's cumulative mentions after every tick in which it occurs."""
    return topics.running_totals(decoded(spark, folder))


def seeded_topic_totals(spark: SparkSession, folder: str, seeds: list[tuple[str, int]] | None = None) -> DataFrame:
    """Topic totals that start from given values; seeded topics appear even at 0."""
    seeds_df = topics.seeds_frame(spark, seeds if seeds is not None else DEFAULT_SEEDS)
    return topics.seeded_totals(trending_counts(spark, folder), seeds_df)


def trending_topics_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Topic counts with each post id counted once, by its latest published version."""
    return topics.distinct_post_topic_counts(decoded(spark, folder))


def trending_topics_approx(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Top topics, found in bounded memory by sketches."""
    return topics.approx_top_topics(decoded(spark, folder), k)


def breakout_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Per day the ten topics that rise most above their own level of the week before."""
    return topics.breakouts(decoded(spark, folder))


def topic_peaks(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """The busiest hour of every topic, wherever it begins."""
    return topics.peaks(decoded(spark, folder), minutes)


def related_topics(spark: SparkSession, folder: str) -> DataFrame:
    """For each topic the ten most closely tied to it, by the posts that have both."""
    return topics.related(topics.latest_posts(decoded(spark, folder)))


def topic_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set the archived posts of each topic apart from all others."""
    archive = read_table(spark, folder, "post_archive")
    words = texts.tokens(texts.clean_texts(texts.all_texts(archive, keep=("id",)), rule_table(spark, folder), keys=["id"]), keys=["id"])
    used = words.where("token <> ''").select("id", F.col("token").alias("word")).join(stop_word_list(spark, folder), "word", "left_anti").distinct()
    return topics.keywords(archive.select("id", "topics"), used)


def trending_topics_live(spark: SparkSession, folder: str, servers: str | None = None, subscribe: tuple[str, ...] = ("feed",),
                         seconds: float | None = None, work: str | None = None) -> DataFrame:
    """Topic totals that follow a message topic in batches of two seconds, highest
    first. With ``servers``, the topics named in ``subscribe`` are read from that broker
    from their first record on; without, the captured table's files are followed.
    Stops after ``seconds``, or once everything that has arrived is counted; a later
    run on the same ``work`` folder goes on from there."""
    stream = replay.kafka_stream(spark, servers, list(subscribe)) if servers else replay.file_stream(spark, table_path(folder, "feed_messages"))
    work = work or work_folder(spark, "trending_topics_live")
    runner.run_for(live.follow_ranked_topics(stream, work), seconds)
    return live.current_snapshot(spark, work, jobs.TRENDING_SCHEMA).orderBy(F.desc("n"), "topic")


def topic_heat(spark: SparkSession, folder: str, topic: str = "worldfinal", files_per_batch: int | None = None,
               work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Streamed heat of one topic: postings per millisecond of stream time."""
    run = jobs.StreamRun(work or work_folder(spark, "topic_heat"))
    return jobs.run_topic_heat(spark, table_path(folder, "feed_messages"), run, topic, trigger, files_per_batch)


def topic_heat_batch(spark: SparkSession, folder: str, topic: str = "worldfinal") -> DataFrame:
    """Heat of one topic as one batch aggregate."""
    return rates.topic_heat(messages(spark, folder), topic)


def topic_heat_series(spark: SparkSession, folder: str, topic: str = "worldfinal") -> DataFrame:
    """Cumulative heat of one topic after every tick, idle ticks included."""
    return rates.topic_heat_series(spark, messages(spark, folder), topic)


def word_count(spark: SparkSession, folder: str, slices: int = 4, delay: str = "10 minutes",
               work: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Streamed raw word counts per 2-second tick, state bounded by a watermark."""
    run = jobs.StreamRun(work or work_folder(spark, "word_count"))
    return jobs.run_word_count(replay.time_slices(messages(spark, folder), slices), run, delay, trigger)


# --- results stated in DuckDB SQL, over the captured tables as views of their
# table names; the tests compare each job with its statement ---

TOPIC_MENTION_COUNTS_SQL = DECODED_MESSAGES_SQL + "SELECT topic, count(*) AS n FROM mentions WHERE topic IS NOT NULL GROUP BY topic"

TOP_TEN_TOPICS_SQL = f"""
        SELECT CAST(row_number() OVER (ORDER BY n DESC, topic) AS INTEGER) AS rank, topic, n
        FROM ({TOPIC_MENTION_COUNTS_SQL}) ORDER BY n DESC, topic LIMIT 10
    """

TOPIC_TICK_COUNTS_SQL = DECODED_MESSAGES_SQL + """
        SELECT make_timestamptz(CAST(floor(epoch_us(ts) / 2000000) * 2000000 AS BIGINT)) AS tick_start, topic,
               count(*) AS n
        FROM mentions WHERE topic IS NOT NULL GROUP BY ALL
    """

TOPIC_RUNNING_TOTALS_SQL = DECODED_MESSAGES_SQL + """
        SELECT tick_start, topic, n, CAST(sum(n) OVER (PARTITION BY topic ORDER BY tick_start) AS BIGINT) AS total
        FROM (SELECT make_timestamptz(CAST(floor(epoch_us(ts) / 2000000) * 2000000 AS BIGINT)) AS tick_start, topic,
                     count(*) AS n
              FROM mentions WHERE topic IS NOT NULL GROUP BY ALL)
    """

SEEDED_TOPIC_COUNTS_SQL = f"""
        SELECT coalesce(c.topic, s.topic) AS topic, CAST(coalesce(s.start, 0) + coalesce(c.n, 0) AS BIGINT) AS n
        FROM ({TOPIC_MENTION_COUNTS_SQL}) c
        FULL OUTER JOIN (VALUES ('worldfinal', 0), ('matchday', 0), ('nosuchtopic', 0)) s(topic, start)
          ON c.topic = s.topic
    """

LATEST_POST_TOPIC_COUNTS_SQL = DECODED_MESSAGES_SQL + """
        SELECT topic, count(*) AS n FROM (
          SELECT unnest(topics) AS topic FROM (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_partition DESC, msg_offset DESC) AS rn
            FROM decoded WHERE type = 'post' AND id IS NOT NULL) WHERE rn = 1)
        WHERE topic IS NOT NULL GROUP BY topic
    """

# Per UTC day, the ten topics with the greatest rise above a seventh of their
# mentions on the seven days before.
BREAKOUT_TOPICS_SQL = DECODED_MESSAGES_SQL + """,
daily AS (
  SELECT topic, CAST(m.ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
  FROM mentions m WHERE topic IS NOT NULL GROUP BY ALL
), risen AS (
  SELECT a.day, a.topic, a.n, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS prior
  FROM daily a LEFT JOIN daily b ON b.topic = a.topic AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * n - prior DESC, topic) AS INTEGER) AS rank,
       topic, n, prior, n - prior / 7 AS rise
FROM risen WHERE 7 * n > prior QUALIFY rank <= 10
"""

# The most postings of each topic in any 60 minutes, and where they first begin.
TOPIC_PEAKS_SQL = DECODED_MESSAGES_SQL + """,
posted AS (
  SELECT epoch_us(ts) AS micros, coalesce(n_comments, 0) + 1 AS n, unnest(list_distinct(topics)) AS topic FROM decoded
), windows AS (
  SELECT topic, micros, sum(n) OVER (PARTITION BY topic ORDER BY micros RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS postings FROM posted
)
SELECT topic, make_timestamptz(arg_max(micros, (postings, -micros))) AS peak_start, CAST(max(postings) AS BIGINT) AS postings,
       max(postings) / 3600000.0 AS rate
FROM windows WHERE topic IS NOT NULL GROUP BY topic
"""

# Topics by the share of posts that have both among those that have either.
RELATED_TOPICS_SQL = DECODED_MESSAGES_SQL + """,
kept AS (
  SELECT DISTINCT id, unnest(topics) AS topic FROM (
    SELECT * FROM decoded WHERE type = 'post' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, msg_partition DESC, msg_offset DESC) = 1)
), sizes AS (
  SELECT topic, count(*) AS n FROM kept WHERE topic IS NOT NULL GROUP BY topic
), pairs AS (
  SELECT a.topic, b.topic AS related, count(*) AS together FROM kept a JOIN kept b ON a.id = b.id AND a.topic <> b.topic GROUP BY ALL
), scored AS (
  SELECT p.*, together / (s.n + r.n - together) AS similarity
  FROM pairs p JOIN sizes s ON s.topic = p.topic JOIN sizes r ON r.topic = p.related
)
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY similarity DESC, together DESC, related) AS INTEGER) AS rank,
       related, together, similarity
FROM scored QUALIFY rank <= 10
"""
