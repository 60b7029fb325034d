"""Gaps and edits of the archive, against plain Python over the captured tables."""

import json
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchwire.operators import archive, forum
from pitchwire.plans import archive as plans
from pitchwire.plans import forum as forum_plans
from pitchwire.session import work_folder
from pitchwire.sources import payloads
from pitchwire.sources.tables import table_path


def _parsed(payload, kind):
    try:
        found = json.loads(payload)
    except ValueError:
        return None
    return found if isinstance(found, kind) else None


def _replies(listing):
    """All nodes of a reply tree."""
    waiting = [listing]
    while waiting:
        at = waiting.pop()
        for child in at["data"]["children"] if isinstance(at, dict) else []:
            yield child["data"]
            waiting.append(child["data"].get("replies"))


class Captures:
    """Everything the tables of a folder say about posts and comments."""

    def __init__(self, folder):
        def table(name):
            return pd.read_parquet(table_path(folder, name)).to_dict("records")

        self.archive = table("post_archive")
        self.titles, self.bodies, self.comments, self.counts, self.known = {}, {}, {}, {}, {}
        for page in table("forum_listings"):
            for child in (_parsed(page["payload"], dict) or {"data": {"children": []}})["data"]["children"]:
                self._post(child["data"], page["fetched_at"])
                if isinstance(child["data"].get("num_comments"), int):
                    self._add(self.counts, child["data"]["name"], page["fetched_at"], child["data"]["num_comments"])
        for row in table("forum_comments"):
            self._comment(row["link_id"], row["name"], row["fetched_at"], row["body"])
        for row in table("forum_threads"):
            thread = _parsed(row["payload"], list)
            if thread:
                self._post(thread[0]["data"]["children"][0]["data"], row["fetched_at"])
                for node in _replies(thread[1]):
                    if "body" in node:
                        self._comment(row["link_id"], node["name"], row["fetched_at"], node["body"])
        for post in self.archive:
            self.known.setdefault(post["id"], set()).update(c["id"] for c in post["comments"])

    def _add(self, found, name, fetched_at, value):
        if value is not None:
            found.setdefault(f"forum_{name}", []).append((fetched_at, value))

    def _post(self, data, fetched_at):
        self._add(self.titles, data["name"], fetched_at, data.get("title"))
        self._add(self.bodies, data["name"], fetched_at, data.get("selftext"))

    def _comment(self, post, name, fetched_at, body):
        self._add(self.comments, name, fetched_at, body)
        self.known.setdefault(f"forum_{post}", set()).add(f"forum_{name}")


@pytest.fixture(scope="module")
def captures(sf001):
    return Captures(sf001)


def test_posts_with_missing_comments(spark, sf001, captures):
    expected = set()
    for post, counts in captures.counts.items():
        reported, known = max(counts)[1], len(captures.known.get(post, set()) - {None})
        if known < reported:
            expected.add((post, reported, known, reported - known))
    got = forum_plans.incomplete_threads(spark, sf001).collect()
    assert expected and {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_archive_takes_the_last_captured_texts(spark, sf001, captures):
    def last(found, key, old):
        return max(found[key])[1] if key in found else old

    expected = {}
    for post in captures.archive:
        comments = [(c["id"], last(captures.comments, c["id"], c["body"]), c["type"]) for c in post["comments"]]
        title, body = last(captures.titles, post["id"], post["title"]), last(captures.bodies, post["id"], post["body"])
        old = (post["title"], post["body"], [(c["id"], c["body"], c["type"]) for c in post["comments"]])
        expected[post["id"]] = (title, body, comments, (title, body, comments) != old)

    work = work_folder(spark, "test_refresh")
    first = plans.refresh_archive(spark, sf001, work).collect()
    assert {r["id"]: (r["title"], r["body"], [tuple(c) for c in r["comments"]], r["changed"]) for r in first} == expected
    changed = sorted(r["id"] for r in first if r["changed"])
    sent = spark.read.parquet(f"{work}/outbox")
    assert changed and sorted(json.loads(r["value"])["id"] for r in sent.collect()) == changed

    again = plans.refresh_archive(spark, sf001, work)
    assert again.where("changed").count() == 0
    assert sorted(r[:-1] for r in again.select("id", "title", "body", "comments", "changed").collect()) == sorted(r[:-1] for r in first)
    assert spark.read.parquet(f"{work}/outbox").count() == len(changed)


def test_captures_without_text_or_number(spark):
    # listing pages and stored posts made up for the test
    def page(at, *posts):
        return at, "boots", at, json.dumps({"data": {"children": [{"data": p} for p in posts]}})

    pages = spark.createDataFrame(
        [page(1, {"name": "t3_a", "title": "old", "selftext": "x", "num_comments": 3}, {"name": "t3_b", "num_comments": "7"}),
         page(2, {"name": "t3_a", "title": None, "num_comments": True}, {"name": None, "num_comments": 5}, {"name": "t3_c", "num_comments": 0}),
         page(3, {"name": "t3_a", "title": "new", "num_comments": 2.0}), (4, "boots", 4, "{")],
        "page_id long, forum string, at long, payload string").withColumn("fetched_at", F.timestamp_seconds("at"))
    known = spark.createDataFrame([("forum_t3_a", "k"), ("forum_t3_a", "k"), ("forum_t3_a", None)], "post_id string, id string")
    assert [tuple(r) for r in forum.missing_comments(pages, known).collect()] == [("forum_t3_a", 3, 1, 2)]

    threads = spark.createDataFrame([], "fetch_id long, link_id string, fetched_at timestamp, payload string")
    texts = forum.latest_post_texts(pages, threads)
    assert {tuple(r) for r in texts.collect()} == {("forum_t3_a", "new", "x"), ("forum_t3_b", None, None), ("forum_t3_c", None, None)}
    stored = spark.createDataFrame(
        [("forum_t3_a", "new", None, [("k", None, "comment"), None, ("k", "", "comment")]), ("forum_t3_b", "kept", "", []), ("forum_t3_A", "old", "x", None)],
        "id string, title string, body string, comments array<struct<id:string,body:string,type:string>>")
    edits = spark.createDataFrame([("k", ""), ("z", "unused")], "id string, body string")
    got = {r["id"]: (r["title"], r["body"], r["comments"], r["changed"]) for r in archive.refreshed(stored, texts, edits).collect()}
    assert got == {"forum_t3_a": ("new", "x", [("k", "", "comment"), None, ("k", "", "comment")], True),
                   "forum_t3_b": ("kept", "", [], False), "forum_t3_A": ("old", "x", None, False)}


def test_each_edit_is_published_once(spark, sf001):
    from pitchwire.plans.store import ArchiveStore

    store = ArchiveStore(spark, sf001, work_folder(spark, "test_editions"))
    post = store.base().where("id LIKE 'forum%'").orderBy("id").limit(1)
    original = post.first()["title"]
    for title in ("edited", original):  # back to the first text, which is an edit as well
        store.append_editions(post.withColumn("title", F.lit(title)))
        assert [json.loads(r["value"])["title"] for r in store.publish().orderBy("edition").collect()][-1] == title
        store.publish()
    assert spark.read.parquet(store.outbox_dir).count() == 2
    assert store.base().count() == store.captured().count()


def _pieces(reader, payload):
    """Lengths of what a reader hands on for one batch of 30 payloads and a null."""
    return [len(piece) for piece in reader(iter([pd.Series([*[payload] * 30, None])]))]


def test_listing_pages_are_handed_on_in_pieces():
    post = {"data": {"name": "t3_a", "selftext": "x" * (payloads.PIECE_SIZE // 4)}}
    lengths = _pieces(payloads._listing_reader(), json.dumps({"data": {"children": [post]}}))
    assert sum(lengths) == 31 and max(lengths) <= 4


def test_threads_are_handed_on_in_pieces():
    post = {"data": {"name": "t3_a", "selftext": "x" * (payloads.PIECE_SIZE // 4)}}
    lengths = _pieces(payloads._thread_reader(), json.dumps([{"data": {"children": [post]}}]))
    assert sum(lengths) == 31 and max(lengths) <= 4


def test_payloads_leave_their_column_one_by_one():
    page = json.dumps({"data": {"children": [{"data": {"name": "t3_a", "selftext": "x" * (payloads.PIECE_SIZE // 4)}}]}})
    read = payloads.payload_reader(payloads._listing_reader(), payloads._PAGE_ARROW)
    batch = pa.array([page] * 200 + [None])
    tracemalloc.start()
    lengths = [len(piece) for piece in read(iter([batch]))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(lengths) == 201 and peak < batch.nbytes / 4
