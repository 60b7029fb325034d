"""A four-tick message stream worked by hand: trending counts, heat of topic
``a`` and sentiment totals with a three-line model. Tick 1 is idle; tick 3
re-sends a post and carries one malformed line."""

import json

import pytest
from pyspark.sql import functions as F

from pitchwire.operators import rates
from pitchwire.operators import sentiment as nb
from pitchwire.session import work_folder

from conftest import in_files


def _post(pid, body, topics, comments):
    return json.dumps({"id": pid, "src": "forum", "title": "", "body": body,
                       "comments": [{"id": f"{pid}_{i}", "body": c, "type": "comment"} for i, c in enumerate(comments)],
                       "topics": topics, "type": "post"})


@pytest.fixture(scope="module")
def ticks(spark):
    # stream messages made up for the test
    p1 = _post("p1", "great", ["a", "b"], ["bad", "goal"])
    rows = [
        (0, 0, 0.5, p1),
        (0, 1, 4.1, _post("p2", "", ["a", "a", "A"], [])),
        (1, 0, 4.7, json.dumps({"id": "c9", "body": "bad", "type": "comment"})),
        (0, 2, 6.2, p1),
        (1, 1, 7.9, '{"id": "broken'),
    ]
    base = 1_780_000_000  # an even second, so ticks start on it
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, sec double, value string")
    return df.select("msg_partition", "msg_offset", F.timestamp_seconds(F.lit(base) + F.col("sec")).alias("ts"), "value")


def _source(spark, ticks, slices):
    work = work_folder(spark, "test_ticks")
    return work, in_files(ticks, f"{work}/replay", slices)


def test_heat_series_counts_idle_ticks(spark, ticks):
    series = rates.topic_heat_series(spark, ticks, "a").orderBy("tick_start").collect()
    assert [(r["postings"], r["millis"]) for r in series] == [(3, 2000), (3, 4000), (4, 6000), (7, 8000)]
