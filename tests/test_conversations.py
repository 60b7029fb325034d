"""Conversations rebuilt from flat replies, against a plain walk over all parents."""

import random

from pitchwire.operators import conversations


def walked(parents):
    """``name: (root, depth, replies)`` by following every comment's parents one by one."""
    found = {}
    for name in parents:
        path, at = [name], parents[name]
        while at is not None and at not in path[-1:] and len(path) <= len(parents):
            path.append(at)
            at = parents[at]
        found[name] = path if at is None else None
    below = dict.fromkeys(parents, 0)
    for path in found.values():
        for ancestor in (path or [])[1:]:
            below[ancestor] += 1
    return {n: (p[-1], len(p), below[n]) if p else (None, None, None) for n, p in found.items()}


def threads(spark, parents):
    df = spark.createDataFrame(list(parents.items()), "name string, parent string").repartition(4)
    return {r["name"]: (r["root"], r["depth"], r["replies"]) for r in conversations.threads(df).collect()}


def test_long_chain(spark):
    parents = {f"c{i}": f"c{i - 1}" if i else None for i in range(5000)}
    assert threads(spark, parents) == {f"c{i}": ("c0", i + 1, 4999 - i) for i in range(5000)}


def test_random_trees_circles_and_a_hot_comment(spark):
    rng = random.Random(8)
    parents = {f"n{i}": f"n{rng.randrange(max(0, i - 5), i)}" if i and rng.random() < 0.9 else None for i in range(800)}
    parents |= {f"h{i}": "n17" for i in range(3000)} | {"s": "s", "x": "y", "y": "z", "z": "x", "t": "x", "u": "t"}
    assert threads(spark, parents) == walked(parents)


def test_circles_alone_and_no_comments(spark):
    assert threads(spark, {"a": "b", "b": "a"}) == {"a": (None,) * 3, "b": (None,) * 3}
    assert conversations.threads(spark.createDataFrame([], "name string, parent string")).count() == 0


def test_parent_of_the_latest_capture(spark):
    # captures made up for the test
    feed = spark.createDataFrame(
        [("a", "post", 1), ("b", "a", 1), ("b", "c", 2), ("b", "B", 2), ("B", "post", 1), ("c", "A", 1)], "name string, parent_id string, at int"
    ).selectExpr("name", "parent_id", "timestamp_seconds(at) AS fetched_at")
    assert {r["name"]: r["parent"] for r in conversations.reply_parents(feed).collect()} == {"a": None, "b": "B", "B": None, "c": None}
