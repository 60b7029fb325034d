import json

import pytest
from pyspark.sql import functions as F

from pitchwire.operators import forum
from pitchwire.sources.payloads import thread_rejects

from conftest import rows


def _node(name, body=None, replies=""):
    data = {"name": name, "replies": replies}
    if body is not None:
        data["body"] = body
    return {"kind": "t1", "data": data}


def _listing(*children):
    return {"kind": "Listing", "data": {"children": list(children)}}


def test_reply_tree_preorder(spark):
    # thread payloads made up for the test
    c = _node("c", "C")
    b = _node("b", "B", _listing(c))
    a = _node("a", "A", _listing(b))
    d = _node("d", "D")
    m = {"kind": "more", "data": {"name": "m", "replies": _listing(d)}}
    head = _listing({"kind": "t3", "data": {"name": "t3_p", "title": "T", "subreddit": "s"}})
    payloads = [(1, "t3_p", json.dumps([head, _listing(a, m)])), (2, "t3_q", json.dumps([head, ""])), (3, "t3_r", "[{")]
    df = spark.createDataFrame(payloads, "fetch_id long, link_id string, payload string").selectExpr(
        "fetch_id", "link_id", "timestamp'2026-06-10 00:00:00' AS fetched_at", "payload")
    tree = forum.comment_tree(df).orderBy("fetch_id", "seq").collect()
    assert [(r["id"], r["path"], r["depth"], r["seq"]) for r in tree] == [
        ("forum_a", [0], 1, 0), ("forum_b", [0, 0], 2, 1), ("forum_c", [0, 0, 0], 3, 2), ("forum_d", [1, 0], 2, 3)]
    shape = rows(forum.thread_shape(df, forum.comment_tree(df)))
    assert shape == [(1, "t3_p", 4, 3, 1), (2, "t3_q", 0, 0, 0)]


@pytest.mark.parametrize("depth", [250, 5000])
def test_threads_of_any_depth(spark, depth):
    # threads made up for the test: one chain of replies, one with a lone surrogate, one cut short
    opening = '{"data": {"children": [{"data": {"name": "n", "body": "b", "replies": '
    chain = opening * depth + '""' + "}}]}}" * depth
    head = '{"data": {"children": [{"data": {"name": "t3_z", "title": "deep"}}]}}'
    payloads = [f"[{head}, {chain}]", '[{}, {"data": {"children": [{"data": {"name": "s", "body": "\\ud83d!"}}]}}]', f"[{head}, {chain[:-1]}]"]
    df = spark.createDataFrame(list(enumerate(payloads)), "fetch_id long, payload string").selectExpr(
        "fetch_id", "'t3_z' AS link_id", "timestamp'2026-06-10 00:00:00' AS fetched_at", "payload")
    tree = forum.comment_tree(df)
    assert tree.where("fetch_id = 0").agg({"depth": "max", "seq": "max"}).first()[:] == (depth, depth - 1)
    assert [r["body"] for r in tree.where("fetch_id = 1").collect()] == ["\ufffd!"]
    assert {r["fetch_id"] for r in thread_rejects(df).collect()} == {2}
    assert [r["title"] for r in forum.thread_posts(df).collect()] == ["deep"]


def test_feed_comments_latest_wins(spark):
    # feed entries made up for the test
    rows_in = [
        ("t1_a", "t3_p", "old", "2026-06-10 00:00:00", "2026-06-10 01:00:00"),
        ("t1_a", "t3_p", "edited", "2026-06-10 00:00:00", "2026-06-11 01:00:00"),
        ("t1_b", "t3_p", None, None, "2026-06-10 01:00:00"),
        ("t1_b", "t3_p", "zz", None, "2026-06-10 01:00:00"),
    ]
    df = spark.createDataFrame(rows_in, "name string, link_id string, body string, c string, f string").selectExpr(
        "name", "link_id", "link_id AS parent_id", "'f' AS forum", "body", "cast(c as timestamp) AS created_utc",
        "cast(f as timestamp) AS fetched_at", "1L AS feed_page")
    got = {r["id"]: r["body"] for r in forum.feed_comments(df).collect()}
    assert got == {"forum_t1_a": "edited", "forum_t1_b": "zz"}


def test_walker_equals_recursive_query(spark, sf01):
    from pitchwire.plans import forum as plans

    threads = plans.threads(spark, sf01)
    walked = forum.comment_tree(threads)
    recursive = forum.comment_tree(threads, forum.reply_nodes_recursive(threads))
    assert rows(walked) == rows(recursive)
    assert walked.count() > 0


def test_path_equals_needs_a_json_string(spark):
    # listing pages made up for the test
    page = {"data": {"children": [
        {"data": {"name": "t3_a", "subreddit": "keepers", "meta": {"flair": "x"}}},
        {"data": {"name": "t3_b", "subreddit": None, "meta": {"flair": 5}}},
        {"data": {"name": "t3_c", "meta": None}},
        {"data": {"name": "t3_d", "subreddit": "Keepers", "meta": {"flair": "5"}}},
    ]}}
    df = spark.createDataFrame([(1, "f", json.dumps(page)), (2, "f", '{"data": {"chil')],
                               "page_id long, forum string, payload string").selectExpr(
        "page_id", "forum", "timestamp'2026-06-10 00:00:00' AS fetched_at", "payload")
    assert rows(forum.path_equals(df, "subreddit", "keepers")) == [(1, 0, "t3_a")]
    assert rows(forum.path_equals(df, "meta.flair", "5")) == [(1, 3, "t3_d")]
    assert forum.path_equals(df, "meta.flair.deeper", "x").count() == 0


def test_comment_latency_against_exact_quantiles(spark, sf01):
    import pandas as pd

    from pitchwire.plans import forum as plans

    got = {(r["forum"], r["day"]): r for r in plans.comment_latency(spark, sf01).collect()}
    fc = plans.feed_comments(spark, sf01).join(
        plans.feed(spark, sf01).select(F.concat(F.lit("forum_"), "name").alias("id"), "forum").distinct(), "id")
    posts = plans.listing_posts(spark, sf01).select(F.col("id").alias("post_id"), "created")
    pdf = fc.join(posts, "post_id").where("created_utc IS NOT NULL AND created IS NOT NULL").toPandas()
    pdf["delay"] = (pdf["created_utc"] - pdf["created"]).dt.total_seconds()
    pdf["day"] = pdf["created_utc"].dt.tz_localize(None).dt.date if pdf["created_utc"].dt.tz is not None else pdf["created_utc"].dt.date
    for (forum_name, day), grp in pdf.groupby(["forum", "day"]):
        row = got[(forum_name, day)]
        assert row["comments"] == len(grp)
        values = sorted(grp["delay"])
        assert row["median_seconds"] in values and row["p95_seconds"] in values
        rank = values.index(row["median_seconds"])
        assert abs(rank - 0.5 * len(values)) <= 1 + len(values) / 1000
    assert len(got) == pdf.groupby(["forum", "day"]).ngroups


def test_listings_must_be_one_json_value(spark):
    # made-up payloads: two pages that are JSON without posts, four that are no JSON, one odd page with a post
    payloads = ["[]", '{"data": 5}', '{"data": {}} more', "{'data': {}}", "", None,
                '{"data": {"after": 1, "children": [null, {"data": {"name": "t3_a", "created": 1780000000.0}}]}}']
    pages = spark.createDataFrame([(i, "f", p) for i, p in enumerate(payloads)], "page_id long, forum string, payload string")
    pages = pages.selectExpr("page_id", "forum", "timestamp'2026-06-05 00:00:00' AS fetched_at", "payload")
    from pitchwire.operators import forum as operators
    from pitchwire.sources import payloads as source

    assert sorted(r["page_id"] for r in source.listing_rejects(pages).collect()) == [2, 3, 4, 5]
    assert [(r["id"], r["title"], r["created"].timestamp()) for r in operators.listing_posts(pages).collect()] == [("forum_t3_a", "", 1780000000.0)]


def test_path_equals_reads_exactly_one_json_value(spark):
    # payloads made up for the test: plain, followed by text, with a repeated key, of another shape
    child = '{"data": {"name": "a", "x": {"y": "v"}}}'
    payloads = [
        f'{{"data": {{"children": [{child}, {{"data": {{"x": {{"y": 1}}}}}}, 3]}}}}', f'{{"data": {{"children": [{child}]}}}} more',
        f'{{"kind": 1, "kind": 2, "data": {{"children": [{child}]}}}}', '{"data": {"children": {"a": 1}}}', "[]", None, "",
    ]
    pages = spark.createDataFrame(list(enumerate(payloads)), "page_id long, payload string")
    assert rows(forum.path_equals(pages, "x.y", "v")) == [(0, 0, "a"), (2, 0, "a")]
    assert rows(forum.path_equals(pages, "x", "v")) == rows(forum.path_equals(pages, "x.y.z", "v")) == []
