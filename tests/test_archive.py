import os

import pytest
from pyspark.sql import functions as F

from pitchwire.operators import archive, cursors
from pitchwire.plans import archive as plans
from pitchwire.plans import forum as forum_plans
from pitchwire.session import work_folder

from conftest import rows

# Archived posts made up for the test: one comment is stored twice in a list,
# one appears under two posts, one post has a null body, one has no comments.
POST = ("id string, src string, title string, body string, "
        "comments array<struct<id:string,body:string,type:string>>, topics array<string>, type string")
STORED = [
    ("forum_t3_kickoff", "forum", "Kick-off", None, [("forum_t1_x", "early", "comment"), ("forum_t1_x", "early", "comment")], ["final"], "post"),
    ("forum_t3_rain", "forum", "Rain delay", "wet", [("forum_t1_x", "early", "comment"), ("forum_t1_z", None, "comment")], [], "post"),
    ("microblog_77", "microblog", "", "goal!", [], None, "post"),
    ("wire_9", "wire", "Line-up", "", [("wire_c", "late", "comment")], ["squad"], "post"),
]


@pytest.fixture(scope="module")
def store(spark):
    return spark.createDataFrame(STORED, POST)


def test_one_post_with_and_without_comments(store):
    hit = store.where(F.col("id") == "forum_t3_rain")
    assert [c["body"] for c in archive.with_comments(hit, True).first()["comments"]] == ["early", None]
    assert archive.with_comments(hit, False).first()["comments"] == []


def test_comments_keep_their_post_and_place(store):
    flat = [(r["id"], r["post_id"], r["position"]) for r in archive.flatten_comments(store).collect()]
    assert sorted(flat) == [
        ("forum_t1_x", "forum_t3_kickoff", 0), ("forum_t1_x", "forum_t3_kickoff", 1), ("forum_t1_x", "forum_t3_rain", 0),
        ("forum_t1_z", "forum_t3_rain", 1), ("wire_c", "wire_9", 0),
    ]


@pytest.mark.parametrize("wanted,found", [
    (["wire_9", "wire_9", "wire_10"], ["wire_9"]), ([None, "microblog_77"], ["microblog_77"]), ([], []),
])
def test_posts_of_a_set_of_ids(spark, store, wanted, found):
    ids = spark.createDataFrame([(i,) for i in wanted], "id string")
    assert [r["id"] for r in archive.posts_by_ids(store, ids).collect()] == found


@pytest.mark.parametrize("sources,n_posts,n_bare", [([], 4, 1), (["wire", "microblog"], 2, 1), (["forum"], 2, 0), (["print"], 0, 0)])
def test_posts_of_sources(store, sources, n_posts, n_bare):
    assert archive.posts_by_sources(store, sources).count() == n_posts
    assert archive.uncommented(store, sources).count() == n_bare


def test_nest_then_flatten_is_identity(spark, store):
    flat = archive.flatten_comments(store)
    comments = flat.select(
        "id", "post_id", "body", F.lit(None).cast("timestamp").alias("created_utc"),
        F.expr("timestamp'2026-06-01' + make_interval(0, 0, 0, 0, 0, 0, position)").alias("fetched_at"),
    )
    nested = archive.nest(store.drop("comments"), comments)
    assert rows(archive.flatten_comments(nested)) == rows(flat)


def test_latest_cursor_write_counts_whole(spark):
    # cursor writes made up for the test: equal times, and a later write that clears a state
    log = spark.createDataFrame(
        [(11, "microblog", 50, ("microblog_8", None), ("microblog_5", "microblog_4")),
         (12, "microblog", 50, ("microblog_9", "microblog_8"), None),
         (7, "forum", 90, None, ("forum_t3_b", "forum_t3_a")),
         (15, "forum", 40, ("forum_t3_c", "forum_t3_c"), None)],
        "write_seq long, src string, at long, post_state struct<newest_post_id:string,last_fetched_post_id:string>, "
        "comment_state struct<newest_scraped_post_id:string,last_scraped_post_id:string>",
    ).withColumn("written_at", F.timestamp_seconds("at")).drop("at")
    now = {r["src"]: (r["write_seq"], r["post_state"], r["comment_state"]) for r in cursors.current(log).collect()}
    assert now == {"microblog": (12, ("microblog_9", "microblog_8"), None), "forum": (7, None, ("forum_t3_b", "forum_t3_a"))}


@pytest.mark.parametrize("job,step", [
    (job, step) for job in (forum_plans.forum_ingest,) for step in ("append_comments", "publish", "advance_cursor")
])
def test_a_rerun_makes_up_for_a_stopped_ingest(spark, sf001, monkeypatch, job, step):
    from pitchwire.plans.store import OUTBOX, ArchiveStore

    def outcome(work):
        result = rows(job(spark, sf001, work=work))
        return result, rows(spark.read.schema(OUTBOX).parquet(f"{work}/outbox").drop("run"))

    def stop(*_, **__):
        raise KeyboardInterrupt

    work = work_folder(spark, "test_stopped")
    with monkeypatch.context() as patch:
        patch.setattr(ArchiveStore, step, stop)
        with pytest.raises(KeyboardInterrupt):
            job(spark, sf001, work=work)
    again = outcome(work)
    assert again == outcome(work_folder(spark, "test_undisturbed")) and again[1]


def test_publish_round_trip(spark, sf01):
    from pitchwire.sources.messages import decoded_messages

    msgs = plans.encode_posts(plans.stored(spark, sf01))
    back = decoded_messages(msgs.selectExpr("0 AS msg_partition", "0L AS msg_offset", "current_timestamp() AS ts", "value"),
                            keep=()).select("id", "src", "title", "body", "comments", "topics", "type")
    want = plans.stored(spark, sf01).select(
        "id", "src", F.coalesce("title", F.lit("")).alias("title"), F.coalesce("body", F.lit("")).alias("body"),
        "comments", "topics", F.coalesce("type", F.lit("post")).alias("type"))
    assert sorted(map(str, back.collect())) == sorted(map(str, want.collect()))


def test_publish_twice_sends_once(spark, sf01):
    work = work_folder(spark, "test_publish")
    first = plans.publish_messages(spark, sf01, work=work).count()
    assert plans.publish_messages(spark, sf01, work=work).count() == first == plans.stored(spark, sf01).count()


@pytest.mark.parametrize("job", [forum_plans.forum_ingest, plans.append_posts])
def test_ingest_twice_changes_nothing(spark, sf01, job):
    work = work_folder(spark, "test_ingest")
    once = rows(job(spark, sf01, work=work))
    twice = rows(job(spark, sf01, work=work))
    assert once == twice
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))
    stored_ids = {r["id"] for r in plans.stored(spark, sf01).select("id").collect()}
    assert stored_ids <= set(ids)


def test_new_comments_equal_id_difference(spark, sf01):
    assert rows(plans.new_comments(spark, sf01).select("id")) == rows(plans.id_difference(spark, sf01))
    stored_ids = plans.stored(spark, sf01).select("id")
    assert plans.new_posts(spark, sf01).join(stored_ids, "id").count() == 0


def test_orphans_resolve_nowhere(spark, sf01):
    orphans = forum_plans.orphan_comments(spark, sf01).select(F.col("post_id").alias("id"))
    for known in (plans.stored(spark, sf01), forum_plans.listing_posts(spark, sf01), forum_plans.thread_posts(spark, sf01)):
        assert orphans.join(known.select("id"), "id").count() == 0


def test_data_root_is_set():
    assert os.environ["TEST_DATA_DIR"]


def test_ingest_side_outputs_written_once(spark, sf01):
    from pitchwire.plans.store import ArchiveStore

    work = work_folder(spark, "test_side_outputs")
    forum_plans.forum_ingest(spark, sf01, work=work)
    store = ArchiveStore(spark, sf01, work)
    first = {name: spark.read.parquet(path).count()
             for name, path in [("cursors", store.cursors_dir), ("outbox", store.outbox_dir),
                                ("orphans", store.orphans_dir), ("quarantine", store.quarantine_dir)]}
    forum_plans.forum_ingest(spark, sf01, work=work)
    again = {name: spark.read.parquet(path).count()
             for name, path in [("cursors", store.cursors_dir), ("outbox", store.outbox_dir),
                                ("orphans", store.orphans_dir), ("quarantine", store.quarantine_dir)]}
    assert first == again and first["cursors"] == 1 and first["outbox"] > 0
    log = store.cursor_log()
    top = log.agg(F.max("write_seq")).first()[0]
    assert top == read_max_seq(spark, sf01) + 1
    current = {r["src"]: r for r in cursors.current(log.drop("run")).collect()}
    assert current["forum"]["write_seq"] == top


def read_max_seq(spark, folder):
    return spark.read.parquet(os.path.join(folder, "ingest_cursors.parquet")).agg(F.max("write_seq")).first()[0]


def test_backfill_stores_and_sends_each_post_once(spark, sf001):
    from pitchwire.plans.store import ArchiveStore

    work = work_folder(spark, "test_backfill")
    found = plans.backfill_posts(spark, sf001, work=work)
    assert found.where("stored").count() > 0 and found.where("NOT stored").count() > 0
    for _ in range(2):
        store = ArchiveStore(spark, sf001, work)
        assert rows(store.added_posts().select("id")) == rows(found.where("NOT stored").select("id"))
        assert rows(store._read(store.outbox_dir, "id string").select("id")) == rows(found.select("id"))
        plans.backfill_posts(spark, sf001, work=work)


def test_native_status_ids(spark):
    from pitchwire.functions.records import native_id, status_id

    ids = {"microblog_12": 12, "microblog_007": 7, "plain": None, "microblog_1a": None, "microblog_": None, "microblog_9223372036854775808": None, "microblog_5\n": None}
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    assert {r["id"]: r["n"] for r in df.select("id", status_id(native_id(df["id"])).alias("n")).collect()} == ids


def test_lookups_and_appends_equal_python(spark, sf001):
    posts = {r["id"]: r for r in plans.stored(spark, sf001).collect()}
    most = min(posts.values(), key=lambda p: (-len(p["comments"]), p["id"]))
    (found,) = plans.post_by_id(spark, sf001).collect()
    assert found["id"] == most["id"] and found["comments"] == most["comments"]
    assert [r["comments"] for r in plans.post_by_id(spark, sf001, most["id"], also_comments=False).collect()] == [[]]
    assert plans.post_by_id(spark, sf001, "nobody").count() == 0
    wanted = most["comments"][0]["id"]
    everywhere = [(p["id"], i, c["id"], c["body"], c["type"]) for p in posts.values() for i, c in enumerate(p["comments"]) if c["id"] == wanted]
    assert rows(plans.comment_by_id(spark, sf001)) == rows(plans.comment_by_id(spark, sf001, wanted)) == sorted(everywhere)

    held = {c["id"] for p in posts.values() for c in p["comments"]}
    added = {}
    for r in forum_plans.feed_comments(spark, sf001).collect():
        if r["id"] not in held and r["post_id"] in posts:
            added[r["post_id"]] = added.get(r["post_id"], 0) + 1
    sizes = {i: len(posts[i]["comments"]) for i in added}
    assert rows(plans.append_comments(spark, sf001)) == sorted((i, sizes[i], n, sizes[i] + n) for i, n in added.items())
    after = {r["id"]: r for r in plans.append_posts(spark, sf001).collect()}
    new = {r["id"] for r in plans.new_posts(spark, sf001).collect()}
    assert new and set(after) == set(posts) | new and all(after[i]["n_comments"] == (0 if i in new else len(posts[i]["comments"])) for i in after)
