"""An append-only post archive on Parquet with one writer.

The captured archive table is the read-only base. Each ingest run appends
its new posts and its new comments as a folder of its own (``run=<id>``),
after an anti-join against everything already stored, so a rerun after a
failure finds its rows present and writes only what is missing, even if the
failed append left some of its files behind. What to publish follows from the
stored state as well. Posts whose texts were edited at their source are stored
again as a further edition. The current archive is the base, its last editions in
place, plus every run; nothing is ever overwritten or deleted.

Side outputs live beside it: published messages (``outbox``), comments whose
post is unknown (``orphans``), undecodable payloads (``quarantine``) and the
collectors' cursor log (``cursors``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchwire.functions.records import EMPTY_COMMENTS
from pitchwire.operators import archive, cursors
from pitchwire.sources.tables import read_table

ADDED_POSTS = "id string, src string, title string, body string, topics array<string>, type string, stored_at timestamp, run string"
ADDED_COMMENTS = ("post_id string, id string, body string, type string, created_utc timestamp, "
                  "fetched_at timestamp, stored_at timestamp, run string")
OUTBOX = "id string, version bigint, edition bigint, value string, run string"
EDITIONS = ("id string, edition bigint, src string, title string, body string, "
            f"comments {EMPTY_COMMENTS}, topics array<string>, type string, stored_at timestamp, run string")
CURSOR_LOG = ("write_seq bigint, src string, written_at timestamp, "
              "post_state struct<newest_post_id:string,last_fetched_post_id:string>, "
              "comment_state struct<newest_scraped_post_id:string,last_scraped_post_id:string>, run string")


class ArchiveStore:
    def __init__(self, spark: SparkSession, folder: str, work: str):
        self.spark = spark
        self.folder = folder
        self.work = work
        self.run = uuid.uuid4().hex[:16]
        self.posts_dir = f"{work}/archive/posts"
        self.comments_dir = f"{work}/archive/comments"
        self.editions_dir = f"{work}/archive/editions"
        self.outbox_dir = f"{work}/outbox"
        self.orphans_dir = f"{work}/orphans"
        self.quarantine_dir = f"{work}/quarantine"
        self.cursors_dir = f"{work}/cursors"

    # --- reading ------------------------------------------------------------

    def _read(self, path: str, schema: str | StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty when plans are made

    def captured(self) -> DataFrame:
        return read_table(self.spark, self.folder, "post_archive")

    def editions(self) -> DataFrame:
        """The last stored edition of each captured post that was edited."""
        stored = self._read(self.editions_dir, EDITIONS)
        last = stored.groupBy("id").agg(F.max(F.struct("edition", "run")).alias("last")).select("id", "last.*")
        return stored.join(last, ["id", "edition", "run"], "left_semi")

    def base(self) -> DataFrame:
        """The captured archive with edited posts as they are now."""
        captured, edited = self.captured(), self.editions()
        return captured.join(edited.select("id"), "id", "left_anti").select(*captured.columns).unionByName(edited.select(*captured.columns))

    def added_posts(self) -> DataFrame:
        return self._read(self.posts_dir, ADDED_POSTS)

    def added_comments(self) -> DataFrame:
        return self._read(self.comments_dir, ADDED_COMMENTS)

    def post_ids(self) -> DataFrame:
        return self.captured().select("id").unionByName(self.added_posts().select("id"))

    def comment_ids(self) -> DataFrame:
        stored = archive.flatten_comments(self.captured()).select("id")
        return stored.unionByName(self.added_comments().select("id")).where(F.col("id").isNotNull()).distinct()

    def summary(self, body_default: str | None = None) -> DataFrame:
        """``(id, src, title, body, topics, n_comments)`` of the current archive."""
        base = self.base().select("id", "src", "title", "body", "topics", F.size("comments").cast("bigint").alias("n"))
        added = self.added_posts().select("id", "src", "title", "body", "topics", F.lit(0).cast("bigint").alias("n"))
        per_post = self.added_comments().groupBy("post_id").agg(F.count(F.lit(1)).alias("k"))
        posts = base.unionByName(added).join(per_post, F.col("id") == F.col("post_id"), "left")
        body = F.col("body") if body_default is None else F.coalesce("body", F.lit(body_default))
        return posts.select(
            "id", "src", "title", body.alias("body"), "topics",
            (F.col("n") + F.coalesce("k", F.lit(0))).cast("bigint").alias("n_comments"),
        )

    def nested(self, ids: DataFrame) -> DataFrame:
        """The archived posts of ``ids`` in the post model, appended comments
        after the stored ones in rank order."""
        base = self.base().select(*archive.POST_COLUMNS).join(ids, "id", "left_semi")
        added = self.added_posts().join(ids, "id", "left_semi").select(
            "id", "src", "title", "body", F.array().cast(EMPTY_COMMENTS).alias("comments"), "topics", "type"
        )
        order = F.struct(
            "stored_at", F.col("created_utc").isNull().alias("_late"), "created_utc", "fetched_at", "id",
            F.struct("id", "body", "type").alias("c"),
        )
        wanted = self.added_comments().join(ids.withColumnRenamed("id", "post_id"), "post_id", "left_semi")
        grown = wanted.groupBy("post_id").agg(F.sort_array(F.collect_list(order)).alias("_l")).select(
            F.col("post_id").alias("id"), F.transform("_l", lambda x: x["c"]).alias("_more")
        )
        posts = base.unionByName(added).join(grown, "id", "left")
        return posts.withColumn(
            "comments", F.concat("comments", F.coalesce("_more", F.array().cast(EMPTY_COMMENTS)))
        ).drop("_more")

    # --- writing ------------------------------------------------------------

    def _append(self, rows: DataFrame, path: str) -> None:
        rows.withColumn("run", F.lit(self.run)).write.mode("append").partitionBy("run").parquet(path)

    def stage(self, rows: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result of this run once and read it back, so
        later steps neither recompute it nor depend on its lineage."""
        path = f"{self.work}/staging/run={self.run}/{name}"
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def _append_new(self, rows: DataFrame, path: str, keys: list[str]) -> None:
        """Append the rows whose ``keys`` the folder does not hold yet."""
        held = self._read(path, rows.select(*keys).schema)
        self._append(rows.join(held, keys, "left_anti"), path)

    def append_posts(self, incoming: DataFrame) -> DataFrame:
        """Append posts ``(id, src, title, body, topics)`` not stored yet; one
        row per id is expected. Returns the ids written by this run."""
        new = incoming.join(self.post_ids(), "id", "left_anti")
        self._append(
            new.select("id", "src", "title", "body", "topics", F.lit("post").alias("type"),
                       F.current_timestamp().alias("stored_at")),
            self.posts_dir,
        )
        return self.added_posts().where(F.col("run") == self.run).select("id")

    def append_comments(self, incoming: DataFrame) -> DataFrame:
        """Append comments ``(post_id, id, body, created_utc, fetched_at)``
        whose id is stored nowhere and whose post is stored; the others are
        orphans and go to the side output. One row per comment id is expected;
        appended comments follow the stored ones in arrival order."""
        fresh = incoming.join(self.comment_ids(), "id", "left_anti")
        known = self.post_ids().select(F.col("id").alias("post_id")).distinct()
        attached = fresh.join(known, "post_id", "left_semi")
        orphans = fresh.join(known, "post_id", "left_anti")
        ranked = attached.select(
            "post_id", "id", "body", F.lit("comment").alias("type"), "created_utc", "fetched_at",
            F.current_timestamp().alias("stored_at"),
        )
        self._append(ranked, self.comments_dir)
        self._append_new(orphans.select("post_id", "id", "body", "created_utc", "fetched_at"), self.orphans_dir, ["id"])
        return self.added_comments().where(F.col("run") == self.run).select("post_id", "id")

    def append_editions(self, posts: DataFrame) -> None:
        """Store captured posts whose texts were edited, as their next edition."""
        held = self.editions().select("id", F.col("edition").alias("held"))
        edition = (F.coalesce("held", F.lit(0)) + 1).cast("bigint")
        self._append(posts.join(held, "id", "left").select(
            "id", edition.alias("edition"), "src", "title", "body", "comments", "topics", "type", F.current_timestamp().alias("stored_at")
        ), self.editions_dir)

    def quarantine(self, rejects: DataFrame) -> None:
        """Keep undecodable payloads ``(source, key, payload)``, each once."""
        self._append_new(rejects, self.quarantine_dir, ["source", "key"])

    def publish(self, everything: bool = False) -> DataFrame:
        """Publish each post that was added, has grown or was edited, or every post,
        once per version (comment count) and edition. What is due follows from the archive and
        the outbox, so a run makes up for one that stopped before publishing."""
        posts = self.summary().select("id", F.col("n_comments").alias("version"))
        if not everything:
            changed = self.added_posts().select("id").union(self.added_comments().select("post_id")).union(self.editions().select("id"))
            posts = posts.join(changed.distinct(), "id", "left_semi")
        return self._send(posts)

    def publish_posts(self, ids: DataFrame) -> DataFrame:
        """Publish the archived posts of ``ids`` as :meth:`publish` does."""
        return self._send(self.summary().join(ids, "id", "left_semi").select("id", F.col("n_comments").alias("version")))

    def _send(self, posts: DataFrame) -> DataFrame:
        edition = F.coalesce("edition", F.lit(0)).cast("bigint").alias("edition")
        editions = self.editions().select("id", "edition")
        sent = self._read(self.outbox_dir, OUTBOX).select("id", "version", edition)
        due = posts.join(editions, "id", "left").select("id", "version", edition).join(sent, ["id", "version", "edition"], "left_anti")
        versioned = self.nested(due.select("id")).withColumn("version", F.size("comments").cast("bigint"))
        messages = archive.encode_posts(versioned, keep=("version",)).join(editions, "id", "left")
        self._append(messages.select("id", "version", edition, "value"), self.outbox_dir)
        return self._read(self.outbox_dir, OUTBOX).where(F.col("run") == self.run)

    def cursor_log(self) -> DataFrame:
        base = read_table(self.spark, self.folder, "ingest_cursors").withColumn("run", F.lit(None).cast("string"))
        return base.unionByName(self._read(self.cursors_dir, CURSOR_LOG))

    def advance_cursor(self, src: str, newest_post_id: str | None, last_fetched_post_id: str | None) -> None:
        """Append a cursor write for ``src`` with a new post state; the comment
        state of the current cursor is carried over whole."""
        log = self.cursor_log().drop("run")
        now = cursors.current(log).where(F.col("src") == src).select("post_state", "comment_state").first()
        held = None if now is None or now["post_state"] is None else tuple(now["post_state"])
        if held == (newest_post_id, last_fetched_post_id):
            return
        state = None if now is None or now["comment_state"] is None else tuple(now["comment_state"])
        update = self.spark.createDataFrame(
            [(src, (newest_post_id, last_fetched_post_id), state)],
            "src string, post_state struct<newest_post_id:string,last_fetched_post_id:string>, "
            "comment_state struct<newest_scraped_post_id:string,last_scraped_post_id:string>",
        ).withColumn("written_at", F.current_timestamp())
        self._append(cursors.next_writes(log, update), self.cursors_dir)
