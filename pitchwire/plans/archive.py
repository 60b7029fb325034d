"""Archive jobs: lookups, flattening, cursors, publishing and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions.records import day_start, native_id, status_id, year_before
from pitchwire.operators import archive, cursors, forum, microblog
from pitchwire.plans.forum import LATEST_FEED_COMMENTS_SQL, LISTED_POST_IDS_SQL, LISTED_POSTS_SQL
from pitchwire.plans.messages import DECODED_MESSAGES_SQL, decoded, messages
from pitchwire.plans.microblog import LATEST_STATUS_ROWS_SQL, STATUS_POSTS_SQL
from pitchwire.plans.store import ArchiveStore
from pitchwire.session import work_folder
from pitchwire.sources import payloads
from pitchwire.sources.messages import RECORD_FIELDS, with_decoded
from pitchwire.sources.tables import read_table


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """The captured post archive, one document per post id."""
    return read_table(spark, folder, "post_archive")


def all_posts(spark: SparkSession, folder: str, also_comments: bool = False) -> DataFrame:
    """Full scan of the archive; comments as stored, or [] unless asked for."""
    posts = archive.with_comments(stored(spark, folder), also_comments)
    return posts.select("id", "src", "title", "body", "topics", "type", "comments")


def post_by_id(spark: SparkSession, folder: str, post_id: str | None = None, also_comments: bool = True) -> DataFrame:
    """Zero or one post; by default the post with the most comments."""
    posts = stored(spark, folder)
    if post_id is None:
        hit = posts.join(archive.posts_with_most_comments(posts), "id", "left_semi")
    else:
        hit = posts.where(F.col("id") == F.lit(post_id))
    return archive.with_comments(hit, also_comments).select(*archive.POST_COLUMNS)


def posts_by_ids(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Stored posts among ``ids`` (default: every listed post id)."""
    if ids is None:
        wanted = forum.listing_posts(read_table(spark, folder, "forum_listings")).select("id")
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "id string")
    hit = archive.posts_by_ids(stored(spark, folder), wanted)
    return hit.select("id", "src", F.size("comments").cast("bigint").alias("n_comments"))


def posts_by_sources(spark: SparkSession, folder: str, srcs: list[str] | None = ("forum",)) -> DataFrame:
    """Archived posts whose source is listed; a null or empty list selects every post."""
    return archive.posts_by_sources(stored(spark, folder), list(srcs) if srcs else srcs).select("id", "src")


def uncommented_posts(spark: SparkSession, folder: str, srcs: list[str] | None = ("microblog",)) -> DataFrame:
    """Archived posts of the listed sources whose comment list is empty."""
    return archive.uncommented(stored(spark, folder), list(srcs) if srcs else srcs)


def archive_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The embedded comments flattened to one row per list element, with its position."""
    return archive.flatten_comments(stored(spark, folder))


def comment_by_id(spark: SparkSession, folder: str, comment_id: str | None = None) -> DataFrame:
    """Every stored occurrence of one comment id; by default the first comment
    of the post with the most comments."""
    flat = archive_comments(spark, folder)
    if comment_id is None:
        first = post_by_id(spark, folder).select(F.try_element_at("comments", F.lit(1))["id"].alias("id"))
        return flat.join(first, "id", "left_semi").select("post_id", "position", "id", "body", "type")
    return flat.where(F.col("id") == F.lit(comment_id))


def comments_by_ids(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Stored comment list elements whose id is in the set (default: every
    feed comment id)."""
    if ids is None:
        wanted = forum.feed_comments(read_table(spark, folder, "forum_comments")).select("id")
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "id string")
    return archive_comments(spark, folder).join(wanted, "id", "left_semi").select("post_id", "position", "id", "body")


def post_comment_text(spark: SparkSession, folder: str, separator: str = " ") -> DataFrame:
    """All non-null comment bodies of each commented post joined in stored order."""
    return archive.comment_text(stored(spark, folder), separator)


def current_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """The current cursor of each source from the append-only cursor log."""
    return cursors.current(read_table(spark, folder, "ingest_cursors"))


def cursor_by_source(spark: SparkSession, folder: str, src: str = "forum") -> DataFrame:
    """The current cursor of one source, flattened; no row for an unknown source."""
    return cursors.flat(current_cursors(spark, folder).where(F.col("src") == F.lit(src)))


# --- publishing -------------------------------------------------------------

encode_posts = archive.encode_posts


def publish_messages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Encode every stored post as a stream message and write the messages to
    an outbox folder; a rerun publishes nothing twice."""
    store = ArchiveStore(spark, folder, work or work_folder(spark, "publish_messages"))
    store.publish(everything=True)
    return store._read(store.outbox_dir, "id string, version bigint, value string, run string").select("id", "value")


def republish_missing(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stored posts that never reached the message stream, or not with all their
    comments, and how many comments are missing. Each is sent again, as a message in
    the outbox folder; running it again on the same work folder sends nothing twice."""
    store = ArchiveStore(spark, folder, work or work_folder(spark, "republish_missing"))
    gaps = store.stage(archive.unpublished(stored(spark, folder), decoded(spark, folder)), "gaps")
    store.publish_posts(gaps.select("id"))
    return gaps


def refresh_archive(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every post of the captured archive with its texts and those of its comments as
    they were last captured, so that later edits and deletions arrive. Changed posts are
    stored as a further edition and published once; running it again on the same work
    folder changes and sends nothing."""
    store = ArchiveStore(spark, folder, work or work_folder(spark, "refresh_archive"))
    pages, threads = read_table(spark, folder, "forum_listings"), read_table(spark, folder, "forum_threads")
    comments = forum.latest_comment_texts(read_table(spark, folder, "forum_comments"), threads)
    posts = store.stage(archive.refreshed(store.base(), forum.latest_post_texts(pages, threads), comments), "refreshed")
    store.append_editions(posts.where("changed"))
    store.publish()
    return posts.select("id", "title", "body", "comments", "changed")


def archive_from_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The post archive rebuilt from the message stream alone, written as the table
    ``rebuilt`` of a staging folder. Beside it, ``unlisted`` keeps bare comments that
    no post lists and ``rejected`` the messages that can't be decoded. Messages are
    decoded once for all three."""
    store = ArchiveStore(spark, folder, work or work_folder(spark, "archive_from_stream"))
    read = store.stage(with_decoded(messages(spark, folder)).withColumn("value", F.expr("CASE WHEN NOT decodes THEN value END")), "decoded")
    records = read.where("decodes").select(*archive.MESSAGE_ORDER, *[F.col(f"rec.{f}").alias(f) for f in RECORD_FIELDS])
    store.stage(read.where("NOT decodes").select(*archive.MESSAGE_ORDER, "value"), "rejected")
    store.stage(archive.unlisted_comments(records), "unlisted")
    return store.stage(archive.posts_of_messages(records), "rebuilt")


# --- appends ----------------------------------------------------------------

def _incoming_posts(spark: SparkSession, folder: str) -> DataFrame:
    listed = forum.listing_posts(read_table(spark, folder, "forum_listings")).select(
        "id", F.lit("forum").alias("src"), "title", "body", F.array("topic").alias("topics")
    )
    latest = microblog.latest_statuses(read_table(spark, folder, "statuses"))
    statuses = microblog.status_posts(latest).where(F.col("lang") == "en").select("id", "src", "title", "body", "topics")
    return listed.unionByName(statuses)


def backfill_posts(spark: SparkSession, folder: str, as_of: str = "2027-06-25T00:00:00Z", start: str = "10/06/2026", work: str | None = None) -> DataFrame:
    """Listed forum posts of the year up to ``as_of`` and English statuses from the
    date ``start`` up to then, bounds included, with whether the archive had them. The
    others are stored, and all are published; running it again on the same work folder
    does neither twice."""
    end = F.lit(as_of).cast("timestamp")
    listed = forum.listing_posts(read_table(spark, folder, "forum_listings")).where(F.col("created").between(year_before(end), end))
    statuses = microblog.status_posts(microblog.latest_statuses(read_table(spark, folder, "statuses")))
    english = statuses.where((F.col("lang") == "en") & F.col("created_at").between(day_start(start), end))
    posts = listed.select("id", F.lit("forum").alias("src"), "title", "body", F.array("topic").alias("topics"), F.col("created").alias("created_at")).unionByName(
        english.select("id", "src", "title", "body", "topics", "created_at")
    )
    store = ArchiveStore(spark, folder, work or work_folder(spark, "backfill_posts"))
    held = store.base().select("id", F.lit(True).alias("stored"))
    found = store.stage(posts.join(held, "id", "left").withColumn("stored", F.coalesce("stored", F.lit(False))), "backfill")
    store.append_posts(found.select("id", "src", "title", "body", "topics"))
    store.publish_posts(found.select("id"))
    return found


def comment_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored or new post with the native id by which its source lists comments,
    and when comments were last fetched: a thread of a forum post, or a repost of a
    status. Captures are reduced to one row per post before they are joined."""
    base = stored(spark, folder).select("id", "src")
    posts = base.unionByName(new_posts(spark, folder)).where(F.col("src").isin("forum", "microblog")).withColumn("native_id", native_id(F.col("id")))
    posts = posts.withColumn("status_id", F.when(F.col("src") == "microblog", status_id(F.col("native_id"))))
    threads = payloads.with_thread(read_table(spark, folder, "forum_threads")).where("valid")
    captures = threads.select(F.lit("forum").alias("src"), native_id(F.col("link_id")).alias("key"), "fetched_at").unionByName(
        read_table(spark, folder, "reposts").select(F.lit("microblog").alias("src"), F.col("original_id").cast("string").alias("key"), "fetched_at")
    )
    last = captures.groupBy("src", "key").agg(F.max("fetched_at").alias("last_fetched"))
    key = F.when(F.col("src") == "forum", F.col("native_id")).otherwise(F.col("status_id").cast("string"))
    return posts.withColumn("key", key).join(last, ["src", "key"], "left").select("id", "src", "native_id", "status_id", "last_fetched")


def new_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Captured posts (listed forum posts, English statuses) not yet stored."""
    return _incoming_posts(spark, folder).join(stored(spark, folder), "id", "left_anti").select("id", "src")


def new_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Feed comments whose id no stored comment list holds."""
    feed = forum.feed_comments(read_table(spark, folder, "forum_comments"))
    return feed.join(archive.comment_ids(stored(spark, folder)), "id", "left_anti").select("id", "post_id")


def id_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Comment ids fetched from the feed minus every stored comment id, as a set."""
    fetched = read_table(spark, folder, "forum_comments").select(F.concat(F.lit("forum_"), "name").alias("id"))
    kept = archive.flatten_comments(stored(spark, folder)).select("id")
    return fetched.subtract(kept)


def append_posts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The archive after appending the new posts; rerunning on the same work
    folder appends nothing."""
    store = ArchiveStore(spark, folder, work or work_folder(spark, "append_posts"))
    store.append_posts(_incoming_posts(spark, folder))
    return store.summary()


def append_comments(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Grow the stored comment lists with the new feed comments; comments of
    unknown posts go to the orphan output. One row per grown post."""
    store = ArchiveStore(spark, folder, work or work_folder(spark, "append_comments"))
    before = store.base().select("id", F.size("comments").cast("bigint").alias("before"))
    feed = forum.feed_comments(read_table(spark, folder, "forum_comments"))
    store.append_comments(feed)
    added = store.added_comments().groupBy(F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("added"))
    return before.join(added, "id").select(
        "id", "before", F.col("added").cast("bigint"), (F.col("before") + F.col("added")).cast("bigint").alias("after")
    )


# --- results stated in DuckDB SQL, over the captured tables as views of their
# table names; the tests compare each job with its statement ---

# Every comment id held in a stored list.
STORED_COMMENT_IDS_SQL = """SELECT DISTINCT unnest(list_transform(comments, lambda c: c.id)) AS id FROM post_archive"""

CURRENT_CURSORS_SQL = """
SELECT src, write_seq, written_at, post_state, comment_state FROM (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY written_at DESC, write_seq DESC) AS rn
  FROM ingest_cursors) WHERE rn = 1
"""

FORUM_CURSOR_SQL = f"""
        SELECT src, post_state.newest_post_id AS newest_post_id,
               post_state.last_fetched_post_id AS last_fetched_post_id,
               comment_state.newest_scraped_post_id AS newest_scraped_post_id,
               comment_state.last_scraped_post_id AS last_scraped_post_id
        FROM ({CURRENT_CURSORS_SQL}) WHERE src = 'forum'
    """

UNSTORED_COMMENT_IDS_SQL = f"""
        SELECT DISTINCT 'forum_' || name AS id FROM forum_comments
        EXCEPT SELECT id FROM ({STORED_COMMENT_IDS_SQL})
    """

NEW_FEED_COMMENTS_SQL = f"""
        SELECT id, post_id FROM ({LATEST_FEED_COMMENTS_SQL}) f
        WHERE id NOT IN (SELECT id FROM ({STORED_COMMENT_IDS_SQL}) WHERE id IS NOT NULL)
    """

STORED_FEED_COMMENTS_SQL = f"""
        SELECT id AS post_id, CAST(i - 1 AS INTEGER) AS position, comments[i].id AS id, comments[i].body AS body
        FROM post_archive, range(1, len(comments) + 1) t(i)
        WHERE comments[i].id IN (SELECT id FROM ({LATEST_FEED_COMMENTS_SQL}))
    """

STORED_LISTED_POSTS_SQL = f"""
        SELECT id, src, CAST(len(comments) AS BIGINT) AS n_comments FROM post_archive
        WHERE id IN (SELECT id FROM ({LISTED_POST_IDS_SQL}))
    """

UNSTORED_POSTS_SQL = f"""
        SELECT id, 'forum' AS src FROM ({LISTED_POST_IDS_SQL})
        WHERE id NOT IN (SELECT id FROM post_archive)
        UNION ALL
        SELECT 'microblog_' || CAST(status_id AS VARCHAR) AS id, 'microblog' AS src FROM ({LATEST_STATUS_ROWS_SQL})
        WHERE lang = 'en' AND 'microblog_' || CAST(status_id AS VARCHAR) NOT IN (SELECT id FROM post_archive)
    """

FORUM_POSTS_SQL = "SELECT id, src FROM post_archive WHERE src IN ('forum')"

UNCOMMENTED_MICROBLOG_POSTS_SQL = "SELECT id, src FROM post_archive WHERE src IN ('microblog') AND len(comments) = 0"

FLAT_COMMENTS_SQL = """
        SELECT id AS post_id, CAST(i - 1 AS INTEGER) AS position, comments[i].id AS id,
               comments[i].body AS body, comments[i].type AS type
        FROM post_archive, range(1, len(comments) + 1) t(i)
    """

JOINED_COMMENT_TEXT_SQL = """
        SELECT id AS post_id,
               array_to_string(list_transform(list_filter(comments, lambda c: c.body IS NOT NULL), lambda c: c.body), ' ') AS text,
               CAST(len(list_filter(comments, lambda c: c.body IS NOT NULL)) AS BIGINT) AS n
        FROM post_archive WHERE len(comments) > 0
    """

POSTS_WITHOUT_COMMENTS_SQL = """
        SELECT id, src, title, body, topics, type,
               CAST([] AS STRUCT(id VARCHAR, body VARCHAR, type VARCHAR)[]) AS comments
        FROM post_archive
    """

# Posts of the stream, comments merged over all messages of a post: in the order
# in which they were first listed, with the text that they were last given.
POSTS_OF_STREAM_SQL = DECODED_MESSAGES_SQL + """,
posts AS (
  SELECT *, row_number() OVER (ORDER BY ts, msg_partition, msg_offset) AS message FROM decoded
  WHERE type = 'post' AND id IS NOT NULL
), listed AS (
  SELECT id, message, k, json_extract(j, '$.comments[' || CAST(k AS VARCHAR) || ']') AS c
  FROM posts, range(0, CAST(coalesce(json_array_length(j, '$.comments'), 0) AS BIGINT)) t(k)
), merged AS (
  SELECT id, json_extract_string(c, '$.id') AS comment, min((message, k)) AS first,
         arg_max({'body': json_extract_string(c, '$.body'), 'type': json_extract_string(c, '$.type')}, (message, k)) AS last
  FROM listed WHERE json_extract_string(c, '$.id') IS NOT NULL GROUP BY ALL
), lists AS (
  SELECT id, list({'id': comment, 'body': last.body, 'type': last.type} ORDER BY first) AS comments FROM merged GROUP BY id
)
SELECT p.id, json_extract_string(j, '$.src') AS src, coalesce(json_extract_string(j, '$.title'), '') AS title,
       coalesce(p.body, '') AS body, coalesce(p.topics, []) AS topics,
       coalesce(l.comments, CAST([] AS STRUCT(id VARCHAR, body VARCHAR, type VARCHAR)[])) AS comments
FROM (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY message DESC) = 1) p
LEFT JOIN lists l USING (id)
"""

# Stored posts that no message carries, or whose stored comments no message carries.
UNPUBLISHED_POSTS_SQL = DECODED_MESSAGES_SQL + """,
sent AS (
  SELECT id FROM decoded WHERE id IS NOT NULL
  UNION SELECT unnest(CAST(json_extract_string(j, '$.comments[*].id') AS VARCHAR[])) FROM decoded
), gaps AS (
  SELECT id, id IN (SELECT id FROM decoded WHERE id IS NOT NULL) AS published,
         (SELECT count(DISTINCT c.id) FROM (SELECT unnest(comments) AS c)
          WHERE c.id IS NOT NULL AND c.id NOT IN (SELECT id FROM sent WHERE id IS NOT NULL)) AS missing
  FROM post_archive
)
SELECT * FROM gaps WHERE NOT published OR missing > 0
"""

# Listed posts of one calendar year and English statuses since a date.
BACKFILLED_POSTS_SQL = f"""
SELECT *, id IN (SELECT id FROM post_archive) AS stored FROM (
  SELECT id, 'forum' AS src, title, body, [topic] AS topics, created AS created_at FROM ({LISTED_POSTS_SQL})
  WHERE created BETWEEN TIMESTAMPTZ '2026-06-25 00:00:00+00' AND TIMESTAMPTZ '2027-06-25 00:00:00+00'
  UNION ALL
  SELECT id, src, title, body, topics, created_at FROM ({STATUS_POSTS_SQL})
  WHERE created_at BETWEEN TIMESTAMPTZ '2026-06-10 00:00:00+00' AND TIMESTAMPTZ '2027-06-25 00:00:00+00'
    AND id IN (SELECT 'microblog_' || CAST(status_id AS VARCHAR) FROM ({LATEST_STATUS_ROWS_SQL}) WHERE lang = 'en'))
"""

# Known posts with their native ids and the last capture of their comments.
COMMENT_FETCH_PLAN_SQL = f"""
WITH posts AS (
  SELECT id, src, regexp_extract(id, '[^_]*$') AS native_id
  FROM (SELECT id, src FROM post_archive UNION ALL ({UNSTORED_POSTS_SQL})) WHERE src IN ('forum', 'microblog')
), plan AS (
  SELECT *, CASE WHEN src = 'microblog' AND regexp_full_match(native_id, '[0-9]+') THEN TRY_CAST(native_id AS BIGINT) END AS status_id FROM posts
)
SELECT p.id, src, native_id, p.status_id, coalesce(t.at, r.at) AS last_fetched FROM plan p
LEFT JOIN (
  SELECT regexp_extract(link_id, '[^_]*$') AS link, max(fetched_at) AS at FROM forum_threads
  WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'ARRAY' GROUP BY ALL) t ON src = 'forum' AND link = native_id
LEFT JOIN (SELECT original_id, max(fetched_at) AS at FROM reposts GROUP BY ALL) r ON r.original_id = p.status_id
"""
