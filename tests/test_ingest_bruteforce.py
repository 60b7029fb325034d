"""The ingest jobs against a plain-Python statement of their rules."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitchwire.plans import forum
from pitchwire.session import work_folder
from pitchwire.sources.tables import read_table, table_path


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def stored_state(folder):
    archive = table(folder, "post_archive")
    posts = {p["id"]: [p["src"], p["title"], p["body"], p["topics"], len(p["comments"])] for p in archive}
    comment_ids = {c["id"] for p in archive for c in p["comments"]}
    return posts, comment_ids


def loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def walk(listing, out, post):
    kids = listing.get("data", {}).get("children") if isinstance(listing, dict) and isinstance(listing.get("data"), dict) else None
    for kid in kids if isinstance(kids, list) else []:
        data = kid.get("data") if isinstance(kid, dict) else None
        if not isinstance(data, dict):
            continue
        if "body" in data and data.get("name") is not None:
            out.append(("forum_" + data["name"], post))
        walk(data.get("replies"), out, post)


def post(data):
    return ["forum", data.get("title") or "", data.get("selftext") or "", [data.get("subreddit")], 0]


def expected_forum(folder):
    posts, stored_comments = stored_state(folder)
    listed, heads, tree = {}, {}, []
    for page in sorted(table(folder, "forum_listings"), key=lambda p: (p["fetched_at"], p["page_id"])):
        doc = loads(page["payload"])
        for child in doc["data"]["children"] if isinstance(doc, dict) else []:
            if child["data"].get("name") is not None:
                listed["forum_" + child["data"]["name"]] = post(child["data"])
    for fetch in sorted(table(folder, "forum_threads"), key=lambda f: (f["fetched_at"], f["fetch_id"])):
        doc = loads(fetch["payload"])
        if not isinstance(doc, list):
            continue
        try:
            head = doc[0]["data"]["children"][0]["data"]
            heads["forum_" + head["name"]] = [*post(head)[:1], head.get("title"), *post(head)[2:]]
        except (KeyError, IndexError, TypeError):
            pass
        if len(doc) > 1:
            walk(doc[1], tree, "forum_" + fetch["link_id"])
    latest = {}
    for c in table(folder, "forum_comments"):
        key = c["name"]
        if key not in latest or (c["fetched_at"], c["body"] or "") > (latest[key]["fetched_at"], latest[key]["body"] or ""):
            latest[key] = c
    comments = {"forum_" + n: "forum_" + c["link_id"] for n, c in latest.items()}
    for cid, parent in tree:
        comments.setdefault(cid, parent)
    pointed = set(comments.values())
    posts = {i: p for i, p in heads.items() if i in pointed} | listed | posts
    for cid, parent in comments.items():
        if cid not in stored_comments and parent in posts:
            posts[parent][4] += 1
    return {i: (p[0], p[1], p[2] or "", p[3], p[4]) for i, p in posts.items()}


def expected_microblog(folder):
    posts, stored_comments = stored_state(folder)

    def rank(s):
        # smaller is better: latest fetch, higher repost count, via, known language, text, handle, creation, hashtags
        return (-s["fetched_at"].timestamp(), -(s["retweet_count"] if s["retweet_count"] is not None else -1),
                s["via"], s["lang"] is None, s["lang"] or "", s["text"], s["user_handle"], s["created_at"],
                s["hashtags"] is None, [(h["text"] is not None, h["text"] or "") for h in s["hashtags"] or []])

    best = {}
    for s in table(folder, "statuses"):
        if s["status_id"] not in best or rank(s) < rank(best[s["status_id"]]):
            best[s["status_id"]] = s
    posts = {
        f"microblog_{i}": ["microblog", "", s["text"], [h["text"] for h in s["hashtags"] or [] if h["text"] is not None], 0]
        for i, s in best.items() if s["lang"] == "en"
    } | posts
    english = {}  # the latest copy decides the post, if copies ever differ in it
    for r in sorted(table(folder, "reposts"), key=lambda r: (r["fetched_at"], r["text"], r["original_id"])):
        if r["lang"] == "en":
            english[f"microblog_{r['repost_id']}"] = f"microblog_{r['original_id']}"
    for cid, parent in english.items():
        if cid not in stored_comments and parent in posts:
            posts[parent][4] += 1
    return {i: tuple(p) for i, p in posts.items()}


def ingested(df):
    return {r["id"]: tuple(r)[1:] for r in df.select("id", "src", "title", "body", "topics", "n_comments").collect()}


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_forum_ingest(spark, data_root, sub):
    folder = os.path.join(data_root, sub)
    assert ingested(forum.forum_ingest(spark, folder, work=work_folder(spark, "t"))) == expected_forum(folder)


def test_replies_without_a_name_are_not_added(spark, sf001):
    folder = work_folder(spark, "test_nameless")
    for name in ("forum_listings", "forum_comments", "post_archive", "ingest_cursors"):
        read_table(spark, sf001, name).write.parquet(table_path(folder, name))
    # a thread made up for the test, one of its replies lacking its name
    replies = {"data": {"children": [{"data": {"body": "nameless"}}, {"data": {"name": "t1_zz", "body": "x"}}]}}
    thread = json.dumps([{"data": {"children": [{"data": {"name": "t3_zz", "subreddit": "s"}}]}}, replies])
    threads = spark.createDataFrame([(1, "t3_zz", thread)], "fetch_id long, link_id string, payload string").withColumn("fetched_at", F.current_timestamp())
    threads.write.parquet(table_path(folder, "forum_threads"))
    once = ingested(forum.forum_ingest(spark, folder, work=f"{folder}/work"))
    assert once["forum_t3_zz"] == ("forum", None, "", ["s"], 1)
    assert ingested(forum.forum_ingest(spark, folder, work=f"{folder}/work")) == once
