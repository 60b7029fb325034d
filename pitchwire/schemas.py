"""Fixed schemas of the captured tables and of the shared post model.

Schemas are declared up front and never inferred, so a dirty file cannot change
the shape of a job's output.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


COMMENT = _struct(("id", S), ("body", S), ("type", S))
COMMENTS = T.ArrayType(COMMENT)
TOPICS = T.ArrayType(S)

# The post model as published on the message stream.
MESSAGE = _struct(
    ("id", S), ("src", S), ("title", S), ("body", S),
    ("comments", COMMENTS), ("topics", TOPICS), ("type", S),
)

POST_STATE = _struct(("newest_post_id", S), ("last_fetched_post_id", S))
COMMENT_STATE = _struct(("newest_scraped_post_id", S), ("last_scraped_post_id", S))

TABLES = {
    "feed_messages": _struct(("msg_partition", I), ("msg_offset", L), ("ts", TS), ("value", S)),
    "forum_comments": _struct(
        ("name", S), ("link_id", S), ("parent_id", S), ("forum", S), ("body", S),
        ("created_utc", TS), ("fetched_at", TS), ("feed_page", L),
    ),
    "forum_listings": _struct(("page_id", L), ("forum", S), ("fetched_at", TS), ("payload", S)),
    "forum_threads": _struct(("fetch_id", L), ("link_id", S), ("fetched_at", TS), ("payload", S)),
    "statuses": _struct(
        ("status_id", L), ("user_handle", S), ("created_at", TS), ("text", S), ("lang", S),
        ("retweet_count", L), ("hashtags", T.ArrayType(_struct(("text", S)))), ("via", S),
        ("fetched_at", TS),
    ),
    "reposts": _struct(
        ("repost_id", L), ("original_id", L), ("created_at", TS), ("text", S), ("lang", S),
        ("fetched_at", TS),
    ),
    "labeled_lines": _struct(("line_no", L), ("line", S)),
    "post_archive": _struct(
        ("id", S), ("src", S), ("title", S), ("body", S), ("comments", COMMENTS),
        ("topics", TOPICS), ("type", S), ("stored_at", TS),
    ),
    "ingest_cursors": _struct(
        ("write_seq", L), ("src", S), ("written_at", TS),
        ("post_state", POST_STATE), ("comment_state", COMMENT_STATE),
    ),
    "slang_rules": _struct(("line_no", L), ("line", S)),
    "stop_words": _struct(("line_no", L), ("line", S)),
}
