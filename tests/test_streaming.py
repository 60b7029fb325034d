from pitchwire.plans import messages, sentiment, trends
from pitchwire.session import work_folder

from conftest import rows


def test_streamed_trending_equals_batch(spark, sf01):
    streamed = trends.trending_topics(spark, sf01)
    assert rows(streamed) == rows(trends.trending_counts(spark, sf01))


def test_update_mode_trending_equals_batch(spark, sf01):
    streamed = trends.trending_topics(spark, sf01, mode="update")
    assert rows(streamed) == rows(trends.trending_counts(spark, sf01))


def test_resume_counts_each_message_once(spark, sf01):
    batch = rows(trends.trending_counts(spark, sf01))
    for slices, seconds in ((3, 60), (4, 0.7)):
        assert rows(trends.trending_topics_resume(spark, sf01, slices=slices, stop_seconds=seconds)) == batch


def test_initial_totals_are_added_once(spark, sf01):
    total = rows(trends.trending_counts(spark, sf01))
    work = work_folder(spark, "test_carryover")
    for cut in ("2026-06-25T00:00:00Z", "2026-06-25T00:00:00Z", "2030-01-01T00:00:00Z"):
        # the second run is a restart of the first
        got = trends.trending_topics_carryover(spark, sf01, cut, work=work if cut < "2030" else None)
        assert rows(got.select("topic", "n")) == total
        assert got.where("n <> initial + added").isEmpty()
        assert got.where("added > 0").isEmpty() == (cut > "2030")


def test_streamed_heat_equals_batch(spark, sf01):
    got = trends.topic_heat(spark, sf01).collect()[0]
    want = trends.topic_heat_batch(spark, sf01).collect()[0]
    assert (got["postings"], got["millis"]) == (want["postings"], want["millis"])
    series = trends.topic_heat_series(spark, sf01).orderBy("tick_start")
    last = series.orderBy(series.tick_start.desc()).first()
    assert (last["postings"], last["millis"]) == (want["postings"], want["millis"])


def test_streamed_word_count_equals_batch(spark, sf001):
    assert rows(trends.word_count(spark, sf001, slices=3)) == rows(messages.word_count_batch(spark, sf001))


def test_sentiment_totals_law(spark, sf01):
    totals = {r["sentiment"]: r["n"] for r in sentiment.sentiment_totals(spark, sf01).collect()}
    assert set(totals) == {"neg", "pos"}
    assert totals["neg"] + totals["pos"] == messages.all_texts(spark, sf01).count()


def test_streamed_totals_equal_batch_scores_with_same_model(spark, sf01, tmp_path):
    from pitchwire.operators import sentiment as nb

    path = str(tmp_path / "full_model")
    nb.save_model(spark, sentiment.nb_fit(spark, sf01), path, messages.rule_table(spark, sf01))
    streamed = {r["sentiment"]: r["n"] for r in sentiment.sentiment_totals(spark, sf01, model_path=path).collect()}
    batch = {r["sentiment"]: r["count"] for r in sentiment.score_texts(spark, sf01).groupBy("sentiment").count().collect()}
    assert streamed == {"neg": batch.get("neg", 0), "pos": batch.get("pos", 0)}
    signed = {r["sentiment"]: r["total"] for r in sentiment.signed_sentiment_totals(spark, sf01, model_path=path).collect()}
    assert signed == {"neg": -streamed["neg"], "pos": streamed["pos"]}


def test_streamed_jobs_on_dirty_tables(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    assert rows(trends.trending_topics(spark, odd)) == rows(trends.trending_counts(spark, odd))
    got = trends.topic_heat(spark, odd).first()
    want = trends.topic_heat_batch(spark, odd).first()
    assert (got["postings"], got["millis"]) == (want["postings"], want["millis"])
    assert rows(trends.word_count(spark, odd, slices=2)) == rows(messages.word_count_batch(spark, odd))


def test_initial_totals_survive_a_start_that_was_cut_short(spark, sf001):
    from pitchwire.operators import topics
    from pitchwire.sources.messages import decoded_messages

    work = work_folder(spark, "test_cut_short")
    before = topics.topic_counts(decoded_messages(messages.messages(spark, sf001).where("ts < '2026-06-25T00:00:00Z'")))
    # half of the initial totals, as a start that failed leaves them
    half = before.withColumnRenamed("n", "initial").limit(2).selectExpr("*", "0L AS batch", "'0' AS run")
    half.write.partitionBy("batch", "run").parquet(f"{work}/initial")
    got = trends.trending_topics_carryover(spark, sf001, work=work)
    assert rows(got.select("topic", "n")) == rows(trends.trending_counts(spark, sf001))
