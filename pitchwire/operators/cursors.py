"""Collector cursors kept as an append-only log.

Each write appends a row with an increasing ``write_seq``; the current cursor
of a source is its row with the latest ``written_at`` (ties to the higher
sequence). Its structs replace earlier ones whole, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURSOR_COLUMNS = ["src", "write_seq", "written_at", "post_state", "comment_state"]


def current(log: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*CURSOR_COLUMNS), F.struct("written_at", "write_seq"))
    return log.groupBy("src").agg(latest.alias("c")).select("c.*")


def flat(cursors: DataFrame) -> DataFrame:
    return cursors.select(
        "src",
        F.col("post_state.newest_post_id").alias("newest_post_id"),
        F.col("post_state.last_fetched_post_id").alias("last_fetched_post_id"),
        F.col("comment_state.newest_scraped_post_id").alias("newest_scraped_post_id"),
        F.col("comment_state.last_scraped_post_id").alias("last_scraped_post_id"),
    )


def next_writes(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows to append for ``updates (src, written_at, post_state,
    comment_state)``, a handful of rows per ingest run: sequence numbers
    continue after the log's highest."""
    top = log.agg(F.coalesce(F.max("write_seq"), F.lit(0)).alias("top")).first()["top"]
    k = F.row_number().over(Window.orderBy("src", "written_at"))
    return updates.select(
        (F.lit(int(top)) + k).cast("bigint").alias("write_seq"),
        "src", "written_at", "post_state", "comment_state",
    )
