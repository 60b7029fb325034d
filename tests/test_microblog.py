from pyspark.sql import functions as F
from pitchwire.plans import trends

from conftest import rows


def _statuses(spark, data):
    return spark.createDataFrame(
        data, "status_id long, text string, lang string, retweet_count long, tags array<string>, via string, f string"
    ).select(
        "status_id", F.lit("u").alias("user_handle"), F.lit("2026-06-10 00:00:00").cast("timestamp").alias("created_at"),
        "text", "lang", "retweet_count",
        F.transform("tags", lambda t: F.struct(t.alias("text"))).alias("hashtags"), "via",
        F.col("f").cast("timestamp").alias("fetched_at"),
    )


def test_approx_top_topics_within_bound(spark, sf01):
    exact = {r["topic"]: r["n"] for r in trends.trending_counts(spark, sf01).collect()}
    total = sum(exact.values())
    approx = trends.trending_topics_approx(spark, sf01).collect()
    got = {r["topic"]: r["n_est"] for r in approx}
    assert [r["rank"] for r in approx] == list(range(1, len(approx) + 1))
    for topic, n in exact.items():
        if n > 0.01 * total:
            assert topic in got
    for topic, n in got.items():
        assert abs(n - exact.get(topic, 0)) <= 0.001 * total
    assert rows(trends.trending_topics_approx(spark, sf01)) == rows(trends.trending_topics_approx(spark, sf01))
