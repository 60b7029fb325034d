"""Forum jobs: listing, thread and comment-feed views, and the ingest job
that merges them into the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions.records import namespace_id
from pitchwire.operators import archive, conversations, forum
from pitchwire.plans.store import ArchiveStore
from pitchwire.session import work_folder
from pitchwire.sources import payloads
from pitchwire.sources.tables import read_table


def listings(spark: SparkSession, folder: str) -> DataFrame:
    """Captured listing pages."""
    return read_table(spark, folder, "forum_listings")


def threads(spark: SparkSession, folder: str) -> DataFrame:
    """Captured thread payloads."""
    return read_table(spark, folder, "forum_threads")


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """Captured comment-feed entries, one per comment seen in a poll."""
    return read_table(spark, folder, "forum_comments")


def listing_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the listing pages, one per id, the latest capture winning."""
    return forum.listing_posts(listings(spark, folder))


def listing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages whose payload is not valid JSON."""
    return payloads.listing_rejects(listings(spark, folder))


def thread_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Thread fetches whose payload is not a JSON array."""
    return payloads.thread_rejects(threads(spark, folder))


def listing_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """How far the listing backfill has reached per forum: last after token, pages, posts."""
    return forum.listing_cursor(listings(spark, folder))


def path_equals(spark: SparkSession, folder: str, path: str = "subreddit", value: str = "keepers") -> DataFrame:
    """Listing children whose value at a dotted path inside their data equals a string."""
    return forum.path_equals(listings(spark, folder), path, value)


def thread_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The post at the head of each captured thread, the latest fetch winning."""
    return forum.thread_posts(threads(spark, folder))


def comment_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured reply tree flattened to comments in pre-order, at any depth."""
    return forum.comment_tree(threads(spark, folder))


def thread_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Size, depth and root count of every captured reply tree."""
    t = threads(spark, folder)
    return forum.thread_shape(t, forum.comment_tree(t))


def feed_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct feed comments with their parent post, the latest capture winning."""
    return forum.feed_comments(feed(spark, folder))


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Whole conversations rebuilt from the comment feed: where each comment's
    thread starts, how deep it sits and how many replies it set off."""
    threads = conversations.threads(conversations.reply_parents(feed(spark, folder)))
    return threads.select(
        namespace_id("forum", F.col("name")).alias("id"), namespace_id("forum", F.col("root")).alias("root_id"), "depth", "replies"
    )


def comments_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Comment activity per post: distinct comments, captures, time span, deletions."""
    return forum.comments_per_post(feed(spark, folder))


def incomplete_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Listed posts that report more comments than were captured in the comment feed,
    in reply trees and in the archive together, so that they can be fetched again."""
    tree = forum.comment_tree(threads(spark, folder)).select(namespace_id("forum", F.col("link_id")).alias("post_id"), "id")
    stored = archive.flatten_comments(read_table(spark, folder, "post_archive")).select("post_id", "id")
    known = feed_comments(spark, folder).select("post_id", "id").unionByName(tree).unionByName(stored)
    return forum.missing_comments(listings(spark, folder), known)


def comment_latency(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """How quickly each forum answers: per forum and UTC day of the comment,
    the number of distinct comments on listed posts and the median and 95th
    percentile of seconds from the post's creation to the comment's. The
    percentiles come from a bounded-memory approximate aggregate."""
    from pitchwire.operators.ticks import utc_day

    copy = F.struct("link_id", "forum", "created_utc")
    latest = feed(spark, folder).groupBy("name").agg(
        F.max_by(copy, F.struct("fetched_at", "body", "created_utc", "link_id")).alias("c")
    ).select(F.concat(F.lit("forum_"), "c.link_id").alias("id"), "c.forum", "c.created_utc")
    posts = listing_posts(spark, folder).select("id", "created")
    timed = latest.join(posts, "id").where(F.col("created_utc").isNotNull() & F.col("created").isNotNull())
    delay = ((F.unix_micros("created_utc") - F.unix_micros("created")) / F.lit(1_000_000.0)).alias("delay")
    per_day = timed.select("forum", utc_day(F.col("created_utc")).alias("day"), delay)
    return per_day.groupBy("forum", "day").agg(
        F.count(F.lit(1)).alias("comments"),
        F.percentile_approx("delay", 0.5, accuracy).alias("median_seconds"),
        F.percentile_approx("delay", 0.95, accuracy).alias("p95_seconds"),
    )


def nest_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Listed posts in the post model with their feed comments attached."""
    posts = listing_posts(spark, folder).select(
        "id", F.lit("forum").alias("src"), "title", "body", F.array("topic").alias("topics"), F.lit("post").alias("type")
    )
    nested = archive.nest(posts, feed_comments(spark, folder))
    return nested.select("id", "src", "title", "body", "topics", "type", "comments")


def resolve_parents(spark: SparkSession, folder: str) -> DataFrame:
    """For each post that feed comments point to: archive, listing, thread or missing."""
    return forum.resolve_parents(
        feed_comments(spark, folder), read_table(spark, folder, "post_archive").select("id"),
        listing_posts(spark, folder).select("id"), thread_posts(spark, folder).select("id"),
    )


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Feed comments whose post is found nowhere."""
    missing = resolve_parents(spark, folder).where(F.col("resolution") == "missing").select("post_id")
    return feed_comments(spark, folder).join(missing, "post_id", "left_semi").select(
        "id", "post_id", "body", "created_utc", "fetched_at"
    )


def forum_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Merge captured listings, threads and comment feeds into the archive.

    New posts are listed posts not stored, then thread heads neither stored
    nor listed that some captured comment points to. Comments from the feed
    and from reply trees are added once each, to a stored or new post; the
    rest are orphans. Undecodable payloads are quarantined, each new or
    changed post is published once and the forum cursor advances. Running it
    again on the same work folder changes nothing.
    """
    store = ArchiveStore(spark, folder, work or work_folder(spark, "forum_ingest"))
    fetched, comments_feed = threads(spark, folder), feed(spark, folder)

    def kept(payload_rows: DataFrame) -> DataFrame:
        return payload_rows.withColumn("payload", F.when(~F.col("valid"), F.col("payload")))

    # each payload is read once; only reply trees go back to it
    pages = store.stage(kept(payloads.with_listing(listings(spark, folder))), "pages")
    heads_read = store.stage(kept(payloads.with_thread(fetched)), "threads")
    store.quarantine(payloads.listing_rejects(pages).select(
        F.lit("forum_listings").alias("source"), F.col("page_id").alias("key"), "payload"))
    store.quarantine(payloads.thread_rejects(heads_read).select(
        F.lit("forum_threads").alias("source"), F.col("fetch_id").alias("key"), "payload"))

    listed = store.stage(forum.listing_posts(pages), "listed")
    heads = forum.thread_posts(heads_read)
    from_feed = forum.feed_comments(comments_feed)
    tree = forum.comment_tree(fetched).select(
        "id", F.concat(F.lit("forum_"), "link_id").alias("post_id"), "body",
        F.lit(None).cast("timestamp").alias("created_utc"), F.lit(None).cast("timestamp").alias("fetched_at"),
        "fetch_id", "seq",
    ).where("id IS NOT NULL")
    # one row per comment id: the feed copy first, else the latest tree copy
    tree_only = tree.join(from_feed.select("id"), "id", "left_anti")
    tree_first = tree_only.groupBy("id").agg(
        F.max_by(F.struct("post_id", "body", "created_utc", "fetched_at"), F.struct("fetch_id", "seq")).alias("t")
    ).select("id", "t.*")
    comments = store.stage(
        from_feed.select("id", "post_id", "body", "created_utc", "fetched_at").unionByName(tree_first), "comments"
    )

    listed_posts = listed.select("id", F.lit("forum").alias("src"), "title", "body", F.array("topic").alias("topics"))
    pointed = comments.select(F.col("post_id").alias("id")).distinct()
    head_posts = (
        heads.join(listed.select("id"), "id", "left_anti").join(pointed, "id", "left_semi")
        .select("id", F.lit("forum").alias("src"), "title", "body", F.array("topic").alias("topics"))
    )
    store.append_posts(listed_posts.unionByName(head_posts))
    store.append_comments(comments)
    store.publish()

    # cursor: the newest listed post, and the page token where the backfill stopped
    newest = listed.orderBy(F.desc("created"), F.desc("id")).select("id").first()
    valid_pages = payloads.with_listing(pages).where("valid")
    after = valid_pages.agg(F.max_by("page.after", F.struct("fetched_at", "page_id")).alias("after")).first()
    store.advance_cursor(
        "forum", newest["id"] if newest else None,
        ("forum_" + after["after"]) if after and after["after"] else None,
    )
    return store.summary(body_default="")


# --- results stated in DuckDB SQL, over the captured tables as views of their
# table names; the tests compare each job with its statement ---

LATEST_FEED_COMMENTS_SQL = """
SELECT 'forum_' || name AS id, 'forum_' || link_id AS post_id, body, created_utc, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY name
      ORDER BY fetched_at DESC, body DESC NULLS LAST, created_utc DESC NULLS LAST, link_id DESC) AS rn
  FROM forum_comments) WHERE rn = 1
"""

# Listed post ids: children of the pages whose payload is valid JSON.
LISTED_POST_IDS_SQL = """
SELECT DISTINCT 'forum_' || name AS id FROM (
  SELECT unnest(CAST(json_extract_string(payload, '$.data.children[*].data.name') AS VARCHAR[])) AS name
  FROM forum_listings WHERE json_valid(payload)) WHERE name IS NOT NULL
"""

COMMENT_ACTIVITY_SQL = """
        SELECT link_id,
               count(DISTINCT name) AS comments,
               count(*) AS captures,
               min(created_utc) AS first_created,
               max(created_utc) AS last_created,
               count(DISTINCT CASE WHEN body IN ('[deleted]', '[removed]') THEN name END) AS deleted
        FROM forum_comments GROUP BY link_id
    """

LISTING_PROGRESS_SQL = """
        SELECT forum, arg_max_null(json_extract_string(payload, '$.data.after'), (fetched_at, page_id)) AS after,
               count(*) AS pages,
               CAST(sum(coalesce(json_array_length(payload, '$.data.children'), 0)) AS BIGINT) AS posts
        FROM forum_listings WHERE json_valid(payload) GROUP BY forum
    """

# One post per listed id from the pages whose payload is valid JSON; the copy
# from the latest fetch wins, ties to the higher page id.
LISTED_POSTS_SQL = """
WITH pages AS (
  SELECT page_id, fetched_at, payload FROM forum_listings WHERE json_valid(payload)
), kids AS (
  SELECT page_id, fetched_at, k.i - 1 AS child,
         json_extract(payload, '$.data.children[' || CAST(k.i - 1 AS VARCHAR) || '].data') AS d
  FROM pages, range(1, CAST(coalesce(json_array_length(payload, '$.data.children'), 0) AS BIGINT) + 1) k(i)
)
SELECT id, title, body, topic, created, page_id FROM (
  SELECT 'forum_' || json_extract_string(d, '$.name') AS id,
         coalesce(json_extract_string(d, '$.title'), '') AS title,
         coalesce(json_extract_string(d, '$.selftext'), '') AS body,
         json_extract_string(d, '$.subreddit') AS topic,
         to_timestamp(CAST(json_extract_string(d, '$.created') AS DOUBLE)) AS created,
         page_id,
         row_number() OVER (PARTITION BY json_extract_string(d, '$.name')
                            ORDER BY fetched_at DESC, page_id DESC, child DESC) AS rn
  FROM kids WHERE json_extract_string(d, '$.name') IS NOT NULL)
WHERE rn = 1
"""

# The post at the head of each valid thread payload (a JSON array); the latest
# fetch wins, ties to the higher fetch id.
THREAD_HEADS_SQL = """
SELECT id, title, body, topic, fetch_id FROM (
  SELECT 'forum_' || json_extract_string(payload, '$[0].data.children[0].data.name') AS id,
         json_extract_string(payload, '$[0].data.children[0].data.title') AS title,
         coalesce(json_extract_string(payload, '$[0].data.children[0].data.selftext'), '') AS body,
         json_extract_string(payload, '$[0].data.children[0].data.subreddit') AS topic,
         fetch_id,
         row_number() OVER (PARTITION BY json_extract_string(payload, '$[0].data.children[0].data.name')
                            ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM forum_threads
  WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'ARRAY'
    AND json_extract_string(payload, '$[0].data.children[0].data.name') IS NOT NULL)
WHERE rn = 1
"""

# Listed posts in the post model with their feed comments nested in arrival
# order (created time, nulls last, then fetch time, then id).
NESTED_LISTED_POSTS_SQL = f"""
SELECT p.id, 'forum' AS src, p.title, p.body, [p.topic] AS topics, 'post' AS type,
       coalesce(c.comments, CAST([] AS STRUCT(id VARCHAR, body VARCHAR, type VARCHAR)[])) AS comments
FROM ({LISTED_POSTS_SQL}) p
LEFT JOIN (
  SELECT post_id,
         list({{'id': id, 'body': body, 'type': 'comment'}} ORDER BY created_utc NULLS LAST, fetched_at, id) AS comments
  FROM ({LATEST_FEED_COMMENTS_SQL}) GROUP BY post_id
) c ON c.post_id = p.id
"""

# Where each commented post comes from: archive, listing, thread or missing.
PARENT_SOURCES_SQL = f"""
SELECT f.post_id,
       CASE WHEN f.post_id IN (SELECT id FROM post_archive) THEN 'archive'
            WHEN f.post_id IN (SELECT id FROM ({LISTED_POSTS_SQL})) THEN 'listing'
            WHEN f.post_id IN (SELECT id FROM ({THREAD_HEADS_SQL})) THEN 'thread'
            ELSE 'missing' END AS resolution,
       count(*) AS comments
FROM ({LATEST_FEED_COMMENTS_SQL}) f GROUP BY f.post_id
"""

# Feed comments whose post is found nowhere.
ORPHAN_COMMENTS_SQL = f"""
SELECT f.* FROM ({LATEST_FEED_COMMENTS_SQL}) f
WHERE f.post_id IN (SELECT post_id FROM ({PARENT_SOURCES_SQL}) WHERE resolution = 'missing')
"""

# Conversations of feed comments, walked down from their starts; comments that no
# start leads to hang on a circle of parents.
REPLY_THREADS_SQL = """
WITH RECURSIVE latest AS (
  SELECT name, parent_id FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, parent_id) AS rn FROM forum_comments)
  WHERE rn = 1
), reached AS (
  SELECT name, [name] AS path FROM latest WHERE parent_id NOT IN (SELECT name FROM latest)
  UNION ALL
  SELECT l.name, list_append(r.path, l.name) FROM latest l JOIN reached r ON l.parent_id = r.name
), below AS (
  SELECT unnest(path) AS name, count(*) - 1 AS replies FROM reached GROUP BY 1
)
SELECT 'forum_' || name AS id, 'forum_' || r.path[1] AS root_id, CAST(len(r.path) AS INTEGER) AS depth, replies
FROM latest LEFT JOIN reached r USING (name) LEFT JOIN below USING (name)
"""
