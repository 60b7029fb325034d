"""Whole conversations from flat replies, each of which names only its parent.

Replies nest to any depth and one comment may draw a large share of all replies, so
threads are neither walked nor gathered. Instead every comment keeps a pointer to an
ancestor, and each pass doubles how far it reaches: a chain of a million replies takes
twenty passes. Passes are joins and sums by comment, stored in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.sources.tables import written


def reply_parents(feed: DataFrame) -> DataFrame:
    """``(name, parent)`` per comment: the parent of its latest capture, ties to the
    smallest id, if that is a captured comment, else null."""
    latest = feed.groupBy("name").agg(F.min_by("parent_id", F.struct(-F.unix_micros("fetched_at"), "parent_id")).alias("parent"))
    known = latest.select(F.col("name").alias("parent"), F.lit(True).alias("known"))
    return latest.join(known, "parent", "left").select("name", F.when(F.col("known"), F.col("parent")).alias("parent"))


def threads(parents: DataFrame) -> DataFrame:
    """``(name, root, depth, replies)`` of comments ``(name, parent)``: the start of
    each one's conversation, how deep it sits below (a start has depth 1), and how many
    comments follow from it. All three are null where parents lead into a circle.

    After each pass a comment knows ``up``, its ancestor ``2**pass`` steps above, and of
    the steps in between the top and their number; ``size`` counts the comments less
    than ``2**pass`` steps below it, with itself. A comment is done when nothing is
    that far above. Depths have no gaps, so a pass in which no comment gets done leaves
    only circles.
    """
    one = F.lit(1).cast("bigint")
    state = written(parents.select("name", F.col("parent").alias("up"), F.col("name").alias("root"), one.alias("depth"), one.alias("size")), "threads")
    open_before, still_open = None, state.where("up IS NOT NULL").count()
    while still_open and still_open != open_before:
        climbing = state.where("up IS NOT NULL")
        above = state.select(F.col("name").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"), F.col("depth").alias("further"))
        climbed = climbing.join(above, "up").select("name", F.col("next").alias("up"), F.col("top").alias("root"), (F.col("depth") + F.col("further")).alias("depth"), "size")
        below = climbing.groupBy(F.col("up").alias("name")).agg(F.sum("size").alias("more"))
        state = written(
            state.where("up IS NULL").unionByName(climbed).join(below, "name", "left")
            .select("name", "up", "root", "depth", (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")),
            "threads",
        )
        open_before, still_open = still_open, state.where("up IS NOT NULL").count()
    whole = F.col("up").isNull()
    return state.select(
        "name", F.when(whole, F.col("root")).alias("root"), F.when(whole, F.col("depth")).cast("int").alias("depth"), F.when(whole, F.col("size") - 1).alias("replies")
    )
