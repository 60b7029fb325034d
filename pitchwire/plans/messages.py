"""Jobs over the decoded message stream read as a batch table: decoding and
rejects, record views, volumes, texts, cleaning, tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions.records import field_or_default, list_len
from pitchwire.operators import rates, texts, topics
from pitchwire.sources import wordlists
from pitchwire.sources.messages import decoded_messages, rejected_messages
from pitchwire.sources.tables import read_table

RECORD_FIELDS = ("id", "src", "title", "body", "type")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw message stream as a batch table."""
    return read_table(spark, folder, "feed_messages")


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that decode, as typed post records."""
    return decoded_messages(messages(spark, folder))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that decodes, as a typed post record."""
    return decoded(spark, folder).select(
        "msg_partition", "msg_offset", "ts", "id", "src", "title", "body", "type", "topics", "comments"
    )


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be decoded, with position, time and raw value."""
    return rejected_messages(messages(spark, folder))


def field_equals(spark: SparkSession, folder: str, field: str = "type", value: str = "post",
                 default: str | None = "post") -> DataFrame:
    """Decoded records whose ``field`` (or ``default`` when null) equals ``value``."""
    if field not in RECORD_FIELDS:
        raise ValueError(f"unknown field {field}")
    rows = decoded(spark, folder)
    return rows.where(field_or_default(F.col(field), default) == F.lit(value)).select("msg_partition", "msg_offset", "id")


def text_by_post(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded message keyed by its id, with its body and topic count."""
    return decoded(spark, folder).select(
        "msg_partition", "msg_offset", F.col("id").alias("key"), "body", list_len(F.col("topics")).alias("n_topics")
    )


def posts_by_topic(spark: SparkSession, folder: str, topic: str = "matchday") -> DataFrame:
    """Decoded messages carrying a topic, with their comment count and how often it is listed."""
    rows = decoded(spark, folder).where(F.array_contains("topics", F.lit(topic)))
    return rows.select(
        "msg_partition", "msg_offset", "id",
        list_len(F.col("comments")).alias("n_comments"),
        F.size(F.filter("topics", lambda t: t == F.lit(topic))).cast("int").alias("times"),
    )


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids published more than once, with copies, time span and largest comment list."""
    return topics.duplicate_posts(decoded(spark, folder))


def postings_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, posts and texts per source and UTC day."""
    return rates.postings_by_source(decoded(spark, folder))


def message_texts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages per type with their body volume in characters and empty bodies."""
    return rates.texts_by_type(decoded(spark, folder))


# --- rules and word lists ---------------------------------------------------

def rule_table(spark: SparkSession, folder: str) -> DataFrame:
    """The slang dictionary used for cleaning, one replacement per raw token."""
    return wordlists.rule_table(read_table(spark, folder, "slang_rules"))


def rule_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rule lines that are not rules."""
    return wordlists.rule_rejects(read_table(spark, folder, "slang_rules"))


def stop_word_list(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct words of the stop-word list."""
    return wordlists.word_list(read_table(spark, folder, "stop_words"))


# --- texts ------------------------------------------------------------------

def all_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Message bodies and embedded comment bodies, one row each."""
    return texts.all_texts(decoded(spark, folder))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every stream text cleaned with the rule dictionary, as the classifier sees it."""
    return texts.clean_texts(all_texts(spark, folder), rule_table(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every cleaned stream text with their positions."""
    return texts.tokens(normalize_text(spark, folder))


def hashed_tf(spark: SparkSession, folder: str, width: int = 1000) -> DataFrame:
    """Term-frequency vectors of cleaned stream texts in hash buckets."""
    return texts.hashed_tf(normalize_text(spark, folder), width=width)


def cleaned_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every cleaned token, and how many texts contain it."""
    return texts.token_frequencies(normalize_text(spark, folder))


def content_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned token frequencies without empty tokens and stop words."""
    return texts.content_frequencies(normalize_text(spark, folder), stop_word_list(spark, folder))


def word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tick raw word counts computed as one batch aggregate."""
    return texts.word_count(messages(spark, folder))


# --- results stated in DuckDB SQL, over the captured tables as views of their
# table names; the tests compare each job with its statement ---

# Stream messages that decode (one JSON object whose topics and comments, when
# present and not null, are a list and a list of objects), and their topic mentions.
DECODED_MESSAGES_SQL = """
WITH raw AS (
  SELECT msg_partition, msg_offset, ts,
         CASE WHEN value IS NOT NULL AND value <> '' AND json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM feed_messages
), decoded AS (
  SELECT msg_partition, msg_offset, ts, j,
         json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.src') AS src,
         json_extract_string(j, '$.body') AS body, json_extract_string(j, '$.type') AS type,
         CASE WHEN json_type(j, '$.topics') = 'ARRAY'
              THEN CAST(json_extract_string(j, '$.topics[*]') AS VARCHAR[]) END AS topics,
         CASE WHEN json_type(j, '$.comments') = 'ARRAY'
              THEN CAST(json_array_length(j, '$.comments') AS INTEGER) END AS n_comments
  FROM raw
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND coalesce(json_type(j, '$.topics') IN ('ARRAY', 'NULL'), true)
    AND coalesce(json_type(j, '$.comments') IN ('ARRAY', 'NULL'), true)
    AND coalesce(json_type(j, '$.comments') <> 'ARRAY'
                 OR list_bool_and(list_transform(json_extract(j, '$.comments[*]'), lambda c: json_type(c) = 'OBJECT')), true)
), mentions AS (
  SELECT msg_partition, msg_offset, ts, unnest(topics) AS topic FROM decoded
)
"""

REJECTED_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
        SELECT f.msg_partition, f.msg_offset, f.ts, f.value FROM feed_messages f
        ANTI JOIN decoded d ON d.msg_partition = f.msg_partition AND d.msg_offset = f.msg_offset
    """

TOPIC_POSTS_SQL = DECODED_MESSAGES_SQL + """
        SELECT msg_partition, msg_offset, id, coalesce(n_comments, 0) AS n_comments,
               CAST(len(list_filter(topics, lambda t: t = 'matchday')) AS INTEGER) AS times
        FROM decoded WHERE list_contains(topics, 'matchday')
    """

REPUBLISHED_POSTS_SQL = DECODED_MESSAGES_SQL + """
        SELECT id, count(*) AS copies, min(ts) AS first_ts, max(ts) AS last_ts,
               CAST(max(coalesce(n_comments, 0)) AS INTEGER) AS max_comments
        FROM decoded WHERE type = 'post' AND id IS NOT NULL GROUP BY id HAVING count(*) >= 2
    """

SOURCE_DAY_VOLUMES_SQL = DECODED_MESSAGES_SQL + """
        SELECT src, CAST(ts AS DATE) AS day, count(*) AS messages,
               CAST(sum(CASE WHEN type = 'post' THEN 1 ELSE 0 END) AS BIGINT) AS posts,
               CAST(sum(1 + coalesce(n_comments, 0)) AS BIGINT) AS texts
        FROM decoded GROUP BY ALL
    """

TYPE_TEXT_VOLUMES_SQL = DECODED_MESSAGES_SQL + """
        SELECT type, count(*) AS messages, CAST(coalesce(sum(length(body)), 0) AS BIGINT) AS chars,
               CAST(sum(CASE WHEN body IS NULL OR body = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_bodies
        FROM decoded GROUP BY type
    """

STOP_WORDS_SQL = """
        SELECT DISTINCT regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS word
        FROM stop_words WHERE regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') <> ''
    """

ALL_TEXTS_SQL = DECODED_MESSAGES_SQL + """
SELECT msg_partition, msg_offset, 0 AS pos, coalesce(body, '') AS text FROM decoded
UNION ALL
SELECT msg_partition, msg_offset, CAST(i AS INTEGER) AS pos,
       coalesce(json_extract_string(j, '$.comments[' || CAST(i - 1 AS VARCHAR) || '].body'), '') AS text
FROM decoded, range(1, CAST(coalesce(n_comments, 0) AS BIGINT) + 1) t(i)
"""

POST_TYPED_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
SELECT msg_partition, msg_offset, id FROM decoded WHERE coalesce(type, 'post') = 'post'
"""

KEYED_MESSAGES_SQL = DECODED_MESSAGES_SQL + """
SELECT msg_partition, msg_offset, id AS key, body, CAST(coalesce(len(topics), 0) AS INTEGER) AS n_topics FROM decoded
"""

# Rule lines split at "=" after dropping one trailing carriage return and the
# trailing "=" characters (the trailing empty pieces).
_RULE_PIECES_SQL = """
SELECT line_no, line, string_split(rtrim(regexp_replace(line, '\\r$', ''), '='), '=') AS pieces FROM slang_rules
"""

RULE_DICTIONARY_SQL = f"""
SELECT pieces[1] AS raw, arg_max(pieces[2], line_no) AS replacement
FROM ({_RULE_PIECES_SQL}) WHERE len(pieces) >= 2 GROUP BY pieces[1]
"""

BAD_RULE_LINES_SQL = f"""
SELECT line_no, line FROM ({_RULE_PIECES_SQL}) WHERE len(pieces) < 2
"""
