"""Following a live message stream (for example ``replay.kafka_stream``) at
the two-second cadence. Each ``follow_*`` starts the job's queries on a
``processingTime`` trigger and returns them; snapshots accumulate under the
run's folder and ``current_*`` reads the newest one while the queries run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.operators import sentiment as nb
from pitchwire.operators import texts
from pitchwire.sources.messages import rejected_messages
from pitchwire.streaming import jobs, runner

INTERVAL = "2 seconds"


def _trigger(interval: str) -> dict:
    return {"processingTime": interval}


def follow_trending(stream: DataFrame, work: str, interval: str = INTERVAL, mode: str = "complete"):
    return jobs.start_trending(stream, jobs.StreamRun(work), _trigger(interval), mode)


def follow_top_topics(stream: DataFrame, work: str, k: int = 10, interval: str = INTERVAL):
    """The ``k`` most mentioned topics after every batch (a sorted, limited
    aggregate in complete mode), ties broken by topic."""
    run = jobs.StreamRun(work)
    top = jobs.trending_aggregate(stream).orderBy(F.desc("n"), F.asc("topic")).limit(k)
    return [runner.start_snapshots(top, run.snapshots, run.totals_ckpt, trigger=_trigger(interval))]


def follow_ranked_topics(stream: DataFrame, work: str, interval: str = INTERVAL):
    """All topic totals after every batch, highest first, and the quarantine of
    messages that can't be decoded."""
    run = jobs.StreamRun(work)
    ranked = jobs.trending_aggregate(stream).orderBy(F.desc("n"), F.asc("topic"))
    return [
        runner.start_snapshots(ranked, run.snapshots, run.totals_ckpt, trigger=_trigger(interval)),
        runner.start_quarantine(rejected_messages(stream), run.quarantine, run.quarantine_ckpt, _trigger(interval)),
    ]


def follow_sentiment(spark: SparkSession, stream: DataFrame, work: str, model_path: str, interval: str = INTERVAL):
    """Load the saved model once, then count stream texts by sentiment."""
    weights, meta, rules_df = nb.load_model(spark, model_path)
    scorer = nb.Scorer(weights, meta["width"])
    run = jobs.StreamRun(work)
    seeds = jobs.seed_sentiments(spark)
    totals = runner.start_snapshots(
        jobs.sentiment_aggregate(stream, scorer, texts.rule_lookup(spark, rules_df)), run.snapshots, run.totals_ckpt,
        finish=jobs.seeded(seeds), trigger=_trigger(interval),
    )
    rejects = runner.start_quarantine(rejected_messages(stream), run.quarantine, run.quarantine_ckpt, _trigger(interval))
    return [totals, rejects]


def follow_heat(stream: DataFrame, work: str, topic: str, interval: str = INTERVAL):
    run = jobs.StreamRun(work)
    return [runner.start_snapshots(jobs.heat_aggregate(stream, topic), run.snapshots, run.totals_ckpt,
                                   finish=jobs.heat_finish(topic), trigger=_trigger(interval))]


def follow_word_count(stream: DataFrame, work: str, delay: str = "10 minutes", interval: str = INTERVAL):
    run = jobs.StreamRun(work)
    return [runner.start_snapshots(jobs.words_aggregate(stream, delay), run.snapshots, run.totals_ckpt,
                                   trigger=_trigger(interval), mode="update")]


def current_snapshot(spark: SparkSession, work: str, schema: str) -> DataFrame:
    """The newest finished snapshot of totals written under ``work`` so far."""
    return runner.final_snapshot(spark, jobs.StreamRun(work).snapshots, schema)


def current_word_counts(spark: SparkSession, work: str) -> DataFrame:
    """The counts per tick and word so far: that stream writes only what changed."""
    return runner.latest_updates(spark, jobs.StreamRun(work).snapshots, ["tick_start", "word"], jobs.WORDS_SCHEMA)
