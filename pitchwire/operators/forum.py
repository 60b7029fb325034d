"""Forum feed normalization: listings, threads and comment feeds mapped to
the shared post/comment model. Ids are namespaced ``forum_<native id>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchwire.functions.records import list_len, namespace_id
from pitchwire.sources import payloads

DELETED = ["[deleted]", "[removed]"]


def listing_posts(pages: DataFrame) -> DataFrame:
    """One post per listed id; the copy from the page with the latest fetch
    (ties to the higher page id) wins."""
    children = payloads.listing_children(pages).where(F.col("name").isNotNull())
    post = F.struct(
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("selftext", F.lit("")).alias("body"),
        F.col("subreddit").alias("topic"),
        F.timestamp_seconds(F.col("created").try_cast("double")).alias("created"),
        "page_id",
    )
    latest = children.groupBy(namespace_id("forum", F.col("name")).alias("id")).agg(
        F.max_by(post, F.struct("fetched_at", "page_id", "child")).alias("p")
    )
    return latest.select("id", "p.*")


def listing_cursor(pages: DataFrame) -> DataFrame:
    """Per forum: the ``after`` token of its latest valid page, pages and posts seen."""
    valid = payloads.with_listing(pages).where("valid")
    return valid.groupBy("forum").agg(
        F.max_by(F.col("page.after"), F.struct("fetched_at", "page_id")).alias("after"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(list_len(F.col("page.children"))).cast("bigint").alias("posts"),
    )


def path_equals(pages: DataFrame, path: str, value: str) -> DataFrame:
    """Children whose value at a dotted ``path`` inside ``data`` is a JSON
    string equal to ``value``; missing or null steps never match."""
    return payloads.listing_values(pages, path).where(F.col("value") == F.lit(value)).select("page_id", "child", "name")


def thread_posts(threads: DataFrame) -> DataFrame:
    """The post at the head of each valid thread payload; a thread fetched
    more than once keeps its latest fetch (ties to the higher fetch id)."""
    t = payloads.with_thread(threads).where("valid")
    rows = t.select(
        "fetch_id", "fetched_at", "head.name", "head.title",
        F.coalesce("head.selftext", F.lit("")).alias("body"), F.col("head.subreddit").alias("topic"),
    ).where(F.col("name").isNotNull())
    latest = rows.groupBy(namespace_id("forum", F.col("name")).alias("id")).agg(
        F.max_by(F.struct("title", "body", "topic", "fetch_id"), F.struct("fetched_at", "fetch_id")).alias("p")
    )
    return latest.select("id", "p.*")


_TREE_SQL = """
WITH RECURSIVE nodes(fetch_id, link_id, path, node) AS (
  SELECT fetch_id, link_id, array(CAST(r.pos AS INT)), r.node
  FROM (
    SELECT fetch_id, link_id,
           posexplode(try_variant_get(v, '$[1].data.children', 'array<variant>')) AS (pos, node)
    FROM {threads}
  ) r
  UNION ALL
  SELECT n.fetch_id, n.link_id, concat(n.path, array(CAST(k.pos AS INT))), k.node
  FROM nodes n
  LATERAL VIEW posexplode(try_variant_get(n.node, '$.data.replies.data.children', 'array<variant>')) k AS pos, node
)
SELECT fetch_id, link_id, path,
       try_variant_get(node, '$.data.name', 'string') AS name,
       try_variant_get(node, '$.data.body', 'string') AS body,
       try_variant_get(node, '$.data.body', 'variant') IS NOT NULL AS has_body
FROM nodes
"""


#: Path steps and characters of reply nodes that a task gathers before it hands them on.
PIECE_SIZE = 1_000_000


def _reply_walker():
    """The per-partition tree walker, built as a closure so that tasks receive
    it by value and need no installed copy of this package."""
    read, write, piece = payloads.json_reader(), payloads.text_writer(), PIECE_SIZE

    def walk(batches):
        """Per payload, the pre-order nodes of its reply tree: ``(path, name,
        body, has_body, seq)``, ``seq`` numbering the nodes with a body. The
        walk is iterative, so any depth is fine, and parses each payload once,
        so the work is linear in its size."""
        import pandas as pd

        def children(listing):
            if isinstance(listing, dict):
                kids = (listing.get("data") or {}).get("children") if isinstance(listing.get("data"), dict) else None
                if isinstance(kids, list):
                    return kids
            return []

        def empty():
            return {"fetch_id": [], "link_id": [], "path": [], "name": [], "body": [], "has_body": [], "seq": []}

        out, held = empty(), 0
        for pdf in batches:
            for fetch_id, link_id, payload in zip(pdf["fetch_id"], pdf["link_id"], pdf["payload"]):
                try:
                    doc = read(payload)
                except (TypeError, ValueError):
                    continue
                if not isinstance(doc, list):
                    continue
                roots = children(doc[1]) if len(doc) > 1 else []
                stack = [((i,), node) for i, node in reversed(list(enumerate(roots)))]
                emitted = 0
                while stack:
                    path, node = stack.pop()
                    data = node.get("data") if isinstance(node, dict) else None
                    if not isinstance(data, dict):
                        continue
                    body = write(data.get("body"))
                    out["fetch_id"].append(fetch_id)
                    out["link_id"].append(link_id)
                    out["path"].append(list(path))
                    out["name"].append(write(data["name"]) if isinstance(data.get("name"), str) else None)
                    out["body"].append(body)
                    out["has_body"].append("body" in data)
                    out["seq"].append(emitted if "body" in data else None)
                    emitted += "body" in data
                    held += len(path) + len(body or "")
                    if held > piece:
                        yield pd.DataFrame(out)
                        out, held = empty(), 0
                    kids = children(data.get("replies"))
                    stack.extend(((*path, i), kid) for i, kid in reversed(list(enumerate(kids))))
        if out["fetch_id"]:
            yield pd.DataFrame(out)

    return walk


_NODE_SCHEMA = "fetch_id bigint, link_id string, path array<int>, name string, body string, has_body boolean, seq int"


def reply_nodes(threads: DataFrame) -> DataFrame:
    """Every node of every valid reply tree with its position path. Spark
    spreads the payloads over tasks; each is walked once in Python."""
    return threads.select("fetch_id", "link_id", "payload").mapInPandas(_reply_walker(), _NODE_SCHEMA)


def reply_nodes_recursive(threads: DataFrame) -> DataFrame:
    """The same nodes from a recursive query over the variant payloads: one
    Spark iteration per tree level (a cross-check of :func:`reply_nodes` for
    trees that are not too deep for a variant)."""
    spark = threads.sparkSession
    valid = threads.select("fetch_id", "link_id", F.try_parse_json("payload").alias("v"))
    nodes = spark.sql(_TREE_SQL, threads=valid)
    order = Window.partitionBy("fetch_id", "has_body").orderBy("path")
    return nodes.withColumn("seq", F.when(F.col("has_body"), F.row_number().over(order) - 1).cast("int"))


def comment_tree(threads: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Every reply tree flattened in pre-order at any depth. A node without a
    ``body`` field emits no row, but its replies are still visited. ``seq``
    numbers the emitted nodes of one fetch in path order (pre-order), as the
    walk emits them, so no window or shuffle is needed."""
    nodes = (nodes if nodes is not None else reply_nodes(threads)).where("has_body")
    return nodes.select(
        "fetch_id", "link_id", "path", F.size("path").cast("int").alias("depth"), "seq",
        namespace_id("forum", F.col("name")).alias("id"), "body",
    )


def thread_shape(threads: DataFrame, tree: DataFrame) -> DataFrame:
    """Size and depth of every valid thread, those without comments included."""
    valid = payloads.with_thread(threads).where("valid").select("fetch_id", "link_id")
    shape = tree.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.max("depth").alias("max_depth"),
        F.sum(F.when(F.col("depth") == 1, 1).otherwise(0)).cast("bigint").alias("roots"),
    )
    joined = valid.join(shape, "fetch_id", "left")
    return joined.select(
        "fetch_id", "link_id",
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
        F.coalesce("roots", F.lit(0)).cast("bigint").alias("roots"),
    )


def feed_comments(feed: DataFrame) -> DataFrame:
    """One row per distinct comment name: the copy with the latest fetch wins
    (an edited body replaces the old one); among copies of that fetch the
    greatest body wins, null lowest (then the latest creation time and the
    greatest post id, so the pick is deterministic)."""
    copy = F.struct("body", "created_utc", "fetched_at", "link_id")
    order = F.struct("fetched_at", "body", "created_utc", "link_id")
    latest = feed.groupBy("name").agg(F.max_by(copy, order).alias("c"))
    return latest.select(
        namespace_id("forum", F.col("name")).alias("id"),
        namespace_id("forum", F.col("c.link_id")).alias("post_id"),
        "c.body", "c.created_utc", "c.fetched_at",
    )


def missing_comments(pages: DataFrame, known: DataFrame) -> DataFrame:
    """``(id, reported, known, missing)`` of the listed posts that report more comments
    than ``known (post_id, id)`` holds of them. The latest page that gives a number
    counts, ties to the greatest. Comments are reduced to one row per post and id, then
    counted with partial aggregation, so a hot thread is spread over tasks."""
    listed = payloads.listing_children(pages).where("name IS NOT NULL AND num_comments IS NOT NULL")
    reported = listed.groupBy(namespace_id("forum", F.col("name")).alias("id")).agg(
        F.max(F.struct("fetched_at", "num_comments"))["num_comments"].alias("reported")
    )
    counts = known.where("id IS NOT NULL").select(F.col("post_id"), F.col("id").alias("comment")).distinct().groupBy(
        F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    compared = reported.join(counts, "id", "left").select("id", "reported", F.coalesce("n", F.lit(0)).cast("bigint").alias("known"))
    return compared.where("known < reported").withColumn("missing", F.col("reported") - F.col("known"))


def _latest_text(text: str) -> Column:
    """The last capture of a text, ties to the greatest; null captures don't count."""
    return F.max(F.when(F.col(text).isNotNull(), F.struct("fetched_at", text)))[text].alias(text)


def latest_post_texts(pages: DataFrame, threads: DataFrame) -> DataFrame:
    """``(id, title, body)`` of every captured post, each text by itself being the last
    one that a listing page or a thread gave; null where none did."""
    heads = payloads.with_thread(threads).where("valid").select("fetched_at", "head.name", "head.title", "head.selftext")
    copies = payloads.listing_children(pages).select("fetched_at", "name", "title", "selftext").unionByName(heads)
    named = copies.where("name IS NOT NULL").withColumnRenamed("selftext", "body")
    return named.groupBy(namespace_id("forum", F.col("name")).alias("id")).agg(_latest_text("title"), _latest_text("body"))


def latest_comment_texts(feed: DataFrame, threads: DataFrame) -> DataFrame:
    """``(id, body)`` of every captured comment: the last body that the comment feed or
    a reply tree gave."""
    replies = comment_tree(threads).select("fetch_id", "id", "body").where("id IS NOT NULL AND body IS NOT NULL")
    timed = replies.join(threads.select("fetch_id", "fetched_at"), "fetch_id").select("id", "fetched_at", "body")
    copies = feed.where("body IS NOT NULL").select(namespace_id("forum", F.col("name")).alias("id"), "fetched_at", "body")
    return copies.unionByName(timed).groupBy("id").agg(_latest_text("body"))


def comments_per_post(feed: DataFrame) -> DataFrame:
    """Comment activity per post. Rows are first reduced to one per (post,
    comment name), so a hot thread's distinct count is spread over tasks,
    then merged per post with partial aggregation."""
    per_name = feed.groupBy("link_id", "name").agg(
        F.count(F.lit(1)).alias("captures"),
        F.min("created_utc").alias("first_created"),
        F.max("created_utc").alias("last_created"),
        F.max(F.col("body").isin(DELETED)).alias("deleted"),
    )
    return per_name.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum("captures").cast("bigint").alias("captures"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        F.sum(F.when(F.col("deleted"), 1).otherwise(0)).cast("bigint").alias("deleted"),
    )


def resolve_parents(comments: DataFrame, archive_ids: DataFrame, listing_ids: DataFrame,
                    thread_ids: DataFrame) -> DataFrame:
    """Where each commented post comes from: archive, listing, thread or missing."""
    wanted = comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("comments"))

    def flag(ids: DataFrame, name: str) -> DataFrame:
        return ids.select(F.col("id").alias("post_id")).distinct().withColumn(name, F.lit(True))

    joined = (
        wanted.join(flag(archive_ids, "in_archive"), "post_id", "left")
        .join(flag(listing_ids, "in_listing"), "post_id", "left")
        .join(flag(thread_ids, "in_thread"), "post_id", "left")
    )
    resolution = (
        F.when(F.col("in_archive"), "archive").when(F.col("in_listing"), "listing")
        .when(F.col("in_thread"), "thread").otherwise("missing")
    )
    return joined.select("post_id", resolution.alias("resolution"), "comments")
