"""The post archive: one document per post id with its comments embedded in
arrival order. Lookups, flattening and nesting are plain relational jobs on
the archive table; semi-joins replace per-id lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.functions.records import empty_comments, list_len

POST_COLUMNS = ["id", "src", "title", "body", "comments", "topics", "type"]


def with_comments(archive: DataFrame, also_comments: bool) -> DataFrame:
    """Posts with their comments, or with ``[]`` (never null) when not asked."""
    return archive if also_comments else archive.withColumn("comments", empty_comments())


def posts_with_most_comments(archive: DataFrame) -> DataFrame:
    """The id of the post with the longest comment list, ties to the smallest id."""
    return archive.select("id", F.size("comments").alias("_n")).orderBy(F.desc("_n"), F.asc("id")).limit(1).select("id")


def flatten_comments(archive: DataFrame) -> DataFrame:
    """One row per element of every comment list, with its 0-based position.
    Duplicates inside a list stay as separate rows."""
    return archive.select(
        F.col("id").alias("post_id"), F.posexplode("comments").alias("position", "c")
    ).select("post_id", F.col("position").cast("int"), "c.id", "c.body", "c.type")


def comment_ids(archive: DataFrame) -> DataFrame:
    """Distinct ids of every stored comment, under any post."""
    return flatten_comments(archive).select("id").where(F.col("id").isNotNull()).distinct()


def posts_by_ids(archive: DataFrame, ids: DataFrame) -> DataFrame:
    """Posts whose id is in ``ids`` (a one-column frame ``id``); repeats in the
    set give one row, unknown ids nothing."""
    return archive.join(ids.select("id"), "id", "left_semi")


def posts_by_sources(archive: DataFrame, srcs: list[str] | None) -> DataFrame:
    """Posts of the listed sources; a null or empty list selects all."""
    return archive if not srcs else archive.where(F.col("src").isin(list(srcs)))


def uncommented(archive: DataFrame, srcs: list[str] | None) -> DataFrame:
    return posts_by_sources(archive, srcs).where(F.size("comments") == 0).select("id", "src")


def comment_text(archive: DataFrame, sep: str = " ") -> DataFrame:
    """Non-null comment bodies of each commented post joined in list order."""
    bodies = F.transform(F.filter("comments", lambda c: c["body"].isNotNull()), lambda c: c["body"])
    return archive.where(F.size("comments") > 0).select(
        F.col("id").alias("post_id"), F.array_join(bodies, sep).alias("text"), F.size(bodies).cast("bigint").alias("n")
    )


def nest(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Attach ``comments (id, post_id, body, created_utc, fetched_at)`` to
    ``posts`` in arrival order: created time (nulls last), then fetch time,
    then id. ``collect_list`` merges partial lists map-side; posts without
    comments get ``[]``."""
    order = F.struct(
        F.col("created_utc").isNull().alias("k0"), F.col("created_utc").alias("k1"),
        F.col("fetched_at").alias("k2"), F.col("id").alias("k3"),
        F.struct("id", "body", F.lit("comment").alias("type")).alias("c"),
    )
    lists = comments.groupBy("post_id").agg(F.sort_array(F.collect_list(order)).alias("_l")).select(
        F.col("post_id").alias("id"), F.transform("_l", lambda x: x["c"]).alias("comments")
    )
    joined = posts.join(lists, "id", "left")
    return joined.withColumn("comments", F.coalesce(F.col("comments"), empty_comments()))


def n_comments(archive: DataFrame) -> DataFrame:
    return archive.select("id", "src", "title", "body", "topics", list_len(F.col("comments")).cast("bigint").alias("n_comments"))


def refreshed(archive: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``archive`` with every text replaced by its latest capture in ``posts (id, title,
    body)`` and ``comments (id, body)``, and ``changed``: whether that altered a post or
    one of its comments. Texts without a capture stay, as do ids, types and the order of
    the lists. Only lists with an altered comment are put together anew."""
    flat = archive.select("id", F.posexplode("comments").alias("at", "c"))
    latest = comments.select(F.col("id").alias("comment"), F.col("body").alias("new"))
    found = flat.join(latest, F.col("c.id") == F.col("comment"), "left")
    body = F.coalesce("new", "c.body")
    entry = F.when(F.col("c").isNotNull(), F.struct("c.id", body.alias("body"), "c.type"))
    lists = found.groupBy("id").agg(
        F.max(~body.eqNullSafe(F.col("c.body"))).alias("edited"), F.array_sort(F.collect_list(F.struct("at", entry.alias("c")))).alias("l")
    ).where("edited").select("id", F.transform("l", lambda e: e["c"]).alias("edited"))
    texts = posts.select("id", F.col("title").alias("new_title"), F.col("body").alias("new_body"))
    joined = archive.join(texts, "id", "left").join(lists, "id", "left")
    title, body = F.coalesce("new_title", "title"), F.coalesce("new_body", "body")
    altered = ~title.eqNullSafe(F.col("title")) | ~body.eqNullSafe(F.col("body")) | F.col("edited").isNotNull()
    new = {"title": title, "body": body, "comments": F.coalesce("edited", "comments"), "changed": altered}
    return joined.withColumns(new).select(*archive.columns, "changed")


MESSAGE_ORDER = ["ts", "msg_partition", "msg_offset"]


def posts_of_messages(decoded: DataFrame) -> DataFrame:
    """The archive that the post messages of a stream add up to, one row per id.

    Title, body, source and topics are those of the last message. Comments gather
    over all messages, so that one which carries a shorter list removes nothing: each
    comes once, at the place where it was first listed, with the text it was last
    given. Both picks aggregate before the shuffle, however often a post is sent
    again."""
    posts = decoded.where((F.col("type") == "post") & F.col("id").isNotNull())
    order = F.struct(*MESSAGE_ORDER)
    last = posts.groupBy("id").agg(F.max_by(F.struct("src", "title", "body", "topics"), order).alias("p"))
    listed = posts.select("id", order.alias("message"), F.posexplode("comments").alias("at", "c")).where("c.id IS NOT NULL")
    place = F.struct("message", "at")
    merged = listed.groupBy("id", F.col("c.id").alias("comment")).agg(
        F.min(place).alias("first"), F.max_by(F.struct("c.body", "c.type"), place).alias("last")
    )
    entry = F.struct("first", F.struct(F.col("comment").alias("id"), "last.body", "last.type").alias("c"))
    lists = merged.groupBy("id").agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["c"]).alias("comments"))
    return last.join(lists, "id", "left").select(
        "id", "p.src", F.coalesce("p.title", F.lit("")).alias("title"), F.coalesce("p.body", F.lit("")).alias("body"),
        F.coalesce("p.topics", F.array().cast("array<string>")).alias("topics"), F.coalesce("comments", empty_comments()).alias("comments"),
    )


def unlisted_comments(decoded: DataFrame) -> DataFrame:
    """Messages that are bare comments which no post message lists."""
    listed = decoded.where((F.col("type") == "post") & F.col("id").isNotNull()).select(F.explode("comments.id").alias("id"))
    return decoded.where("type = 'comment'").select(*MESSAGE_ORDER, "id", "body").join(listed, "id", "left_anti")


def unpublished(archive: DataFrame, decoded: DataFrame) -> DataFrame:
    """``(id, published, missing)`` of the stored posts that the stream lacks or has
    without some comment: whether the post itself was sent, and how many of its
    comments never were, by themselves or with any post. All ids are looked up in one
    join, posts and comments together."""
    sent = decoded.select("id", F.lit(True).alias("itself")).unionByName(
        decoded.select(F.explode("comments.id").alias("id"), F.lit(False).alias("itself"))
    ).where("id IS NOT NULL").groupBy("id").agg(F.max("itself").alias("itself"))
    held = archive.select(F.col("id").alias("post"), "id", F.lit(True).alias("post_itself")).unionByName(
        flatten_comments(archive).where("id IS NOT NULL").select(F.col("post_id").alias("post"), "id", F.lit(False).alias("post_itself")).distinct()
    )
    found = held.join(sent, "id", "left")
    published = F.max(F.col("post_itself") & F.coalesce("itself", F.lit(False)))
    missing = F.sum((~F.col("post_itself") & F.col("itself").isNull()).cast("bigint"))
    return found.groupBy(F.col("post").alias("id")).agg(published.alias("published"), missing.alias("missing")).where("NOT published OR missing > 0")


def encode_posts(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, value)``: each post as one JSON message with exactly the post
    fields, nulls written as null; title and body default to "" and type to
    "post". Comments carry no parent link."""
    comments = F.transform(
        "comments", lambda c: F.struct(c["id"].alias("id"), c["body"].alias("body"), c["type"].alias("type"))
    )
    record = F.struct(
        F.col("id"), F.col("src"),
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("body", F.lit("")).alias("body"),
        comments.alias("comments"),
        F.col("topics"),
        F.coalesce("type", F.lit("post")).alias("type"),
    )
    return posts.select("id", *keep, F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))
