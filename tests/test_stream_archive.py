"""Jobs that compare or rebuild the archive from the message stream, and topics by day."""

import datetime as dt
import json
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from pitchwire.operators import archive, texts, topics
from pitchwire.plans import archive as plans
from pitchwire.plans import messages
from pitchwire.plans.store import ArchiveStore
from pitchwire.session import work_folder
from pitchwire.sources.messages import decoded_messages

from conftest import rows

MESSAGE = "msg_partition int, msg_offset long, ts timestamp, value string"


def stream(spark, values):
    """Messages of one partition, one a second."""
    start = dt.datetime(2026, 6, 10, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(0, i, start + dt.timedelta(seconds=i), json.dumps(v)) for i, v in enumerate(values)], MESSAGE).repartition(3)


def test_comments_keep_their_first_place_and_last_text(spark):
    # posts made up for the test
    def post(*comments, **more):
        return {"id": "p", "type": "post", "comments": [dict(zip(("id", "body"), c)) for c in comments], **more}

    sent = stream(spark, [
        post(("a", "1"), ("b", "1"), (None, "lost"), title="old", topics=["x"]), post(("c", "1"), ("a", "2"), ("a", "3")),
        {"id": "p", "type": "post", "body": "new", "src": None}, {"id": "b", "type": "comment", "body": "listed"}, {"id": "z", "type": "comment", "body": "bare"}, {"id": None, "type": "post"},
    ])
    decoded = decoded_messages(sent)
    (row,) = archive.posts_of_messages(decoded).collect()
    assert [(c["id"], c["body"]) for c in row["comments"]] == [("a", "3"), ("b", "1"), ("c", "1")]
    assert (row["src"], row["title"], row["body"], row["topics"]) == (None, "", "new", [])
    assert [r["id"] for r in archive.unlisted_comments(decoded).collect()] == ["z"]


def test_rebuilt_archive_has_each_message_somewhere(spark, sf001):
    work = work_folder(spark, "test_rebuild")
    built = plans.archive_from_stream(spark, sf001, work=work)
    assert built.count() == built.select("id").distinct().count()
    rejected = spark.read.parquet(f"{work}/staging/*/rejected")
    assert rows(rejected.select("msg_partition", "msg_offset", "ts", "value")) == rows(messages.message_rejects(spark, sf001))


def test_nothing_is_missing_once_it_is_sent(spark, sf001):
    work = work_folder(spark, "test_republish")
    gaps = plans.republish_missing(spark, sf001, work=work)
    outbox = spark.read.parquet(ArchiveStore(spark, sf001, work).outbox_dir)
    assert gaps.count() > 0 and rows(outbox.select("id")) == rows(gaps.select("id"))
    plans.republish_missing(spark, sf001, work=work)
    assert spark.read.parquet(ArchiveStore(spark, sf001, work).outbox_dir).count() == gaps.count()
    sent = outbox.select(F.lit(99).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"), F.current_timestamp().alias("ts"), "value")
    everything = decoded_messages(messages.messages(spark, sf001).unionByName(sent))
    assert archive.unpublished(plans.stored(spark, sf001), everything).isEmpty()


def test_breakouts_equal_brute_force(spark):
    rng, day = random.Random(9), dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc)
    counts = Counter((rng.choice([0, 1, 2, 5, 9, 10, 20]), f"t{rng.randrange(30)}") for _ in range(1500))
    decoded = spark.createDataFrame([(day + dt.timedelta(days=d), [t] * n) for (d, t), n in counts.items()], "ts timestamp, topics array<string>")
    expected = []
    for d in sorted({d for d, _ in counts}):
        risen = []
        for t in {t for e, t in counts if e == d}:
            prior = sum(counts[e, t] for e in range(d - 7, d))
            risen.append((prior - 7 * counts[d, t], t, counts[d, t], prior))
        expected += [(day.date() + dt.timedelta(days=d), i, t, n, p) for i, (_, t, n, p) in enumerate(sorted(r for r in risen if r[0] < 0)[:10], 1)]
    got = topics.breakouts(decoded)
    assert rows(got.drop("rise")) == expected
    assert got.where("abs(rise - (n - prior / 7)) > 1e-9").isEmpty()


def test_top_topics_do_not_depend_on_partitions(spark):
    rng = random.Random(4)
    listed = [[f"t{int(rng.paretovariate(0.6))}" for _ in range(20)] for _ in range(3000)]
    exact = Counter(t for mine in listed for t in mine)
    decoded = spark.createDataFrame([(mine,) for mine in listed], "topics array<string>")
    first = None
    for parts in (1, 3, 16):
        got = rows(topics.approx_top_topics(decoded.repartition(parts), tracked=20))
        assert got == (first or got) and all(exact[t] == n for _, t, n in got)
        first = got
    assert len(exact) > 20 * topics.SKETCHES
    assert {t for t, n in exact.items() if n > 0.3 * exact.total()} <= {t for _, t, _ in first}


def test_keywords_equal_brute_force(spark, sf001):
    from pitchwire.plans import trends

    posts = {r["id"]: (set(r["topics"]), set()) for r in plans.stored(spark, sf001).collect()}
    stored = plans.stored(spark, sf001).select("id", F.concat(F.array(F.coalesce("body", F.lit(""))), F.transform("comments", lambda c: F.coalesce(c["body"], F.lit("")))).alias("texts"))
    flat = stored.select("id", F.explode("texts").alias("text"))
    stop = {r["word"] for r in messages.stop_word_list(spark, sf001).collect()} | {""}
    for r in texts.clean_texts(flat, messages.rule_table(spark, sf001), keys=["id"]).collect():
        posts[r["id"]][1].update(set(r["clean"].split(" ")) - stop)
    total, used = len(posts), Counter(w for _, words in posts.values() for w in words)
    got = {}
    for r in trends.topic_keywords(spark, sf001).collect():
        got.setdefault(r["topic"], []).append((r["rank"], r["word"], r["posts"], round(r["score"], 6)))
    for topic in {t for mine, _ in posts.values() for t in mine}:
        size = sum(topic in mine for mine, _ in posts.values())
        scores = []
        for word, n in Counter(w for mine, words in posts.values() if topic in mine for w in words).items():
            if size < total and n / size > (used[word] - n) / (total - size):
                cells = [(n, size, used[word]), (size - n, size, total - used[word]), (used[word] - n, total - size, used[word]), (total - size - used[word] + n, total - size, total - used[word])]
                scores.append((-round(2 * sum(o * math.log(o * total / (a * b)) for o, a, b in cells if o), 6), word, n))
        assert sorted(got.get(topic, [])) == [(i, w, n, -s) for i, (s, w, n) in enumerate(sorted(scores)[:10], 1)]
