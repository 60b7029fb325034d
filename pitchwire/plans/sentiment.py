"""Sentiment jobs: labelled-line parsing, features, the Naive Bayes fit,
held-out evaluation, model persistence and scoring of stream texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.operators import sentiment as nb
from pitchwire.operators import texts, tuning
from pitchwire.plans import messages as msg_plans
from pitchwire.session import work_folder
from pitchwire.sources import labeled
from pitchwire.sources.tables import read_table, table_path, written
from pitchwire.streaming import jobs


def labeled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw labelled training lines."""
    return read_table(spark, folder, "labeled_lines")


def parse_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """Valid labelled lines as (line_no, label, text), text uncleaned."""
    return labeled.parse_labeled(labeled_lines(spark, folder))


def labeled_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled lines that cannot be read, with the reason."""
    return labeled.labeled_rejects(labeled_lines(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 60/40 assignment of every valid line to train or test."""
    return nb.assign_split(parse_labeled(spark, folder).select("line_no")).select("line_no", "in_train")


def _clean_lines(spark: SparkSession, folder: str, rules: DataFrame | None) -> DataFrame:
    return texts.clean_texts(parse_labeled(spark, folder), rules, keys=["line_no", "label"])


def labeled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed term frequencies of every valid cleaned line, with its label."""
    clean = _clean_lines(spark, folder, msg_plans.rule_table(spark, folder))
    return nb.labeled_features(clean)


def nb_fit(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Model tables fitted on every valid labelled line, saved with the hash
    kind, width and rules (below ``model_path``, or a fresh work folder) and
    returned as read back from the saved model."""
    rules = msg_plans.rule_table(spark, folder)
    model_path = model_path or work_folder(spark, "nb_fit")
    nb.save_model(spark, nb.fit(_clean_lines(spark, folder, rules)), model_path, rules)
    weights, _meta, _rules = nb.load_model(spark, model_path)
    return weights


def _split_clean(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_lines(spark, folder, msg_plans.rule_table(spark, folder))
    return nb.assign_split(clean)


def prediction_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out lines with actual label and the prediction of a model fitted on
    the training side of the split."""
    clean = _split_clean(spark, folder)
    return _predict_test(clean, nb.fit(clean.where("in_train")))


def _predict_test(clean: DataFrame, model: DataFrame) -> DataFrame:
    test = clean.where(~F.col("in_train"))
    scored = nb.Scorer(model).score(test, ["line_no", "label"])
    return scored.select("line_no", "label", "prediction")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out line counts per actual and predicted label."""
    return nb.confusion(prediction_pairs(spark, folder))


def f1_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of each actual label on the held-out lines."""
    return nb.f1_by_label(confusion_matrix(spark, folder))


def train_sentiment(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on the 60% side, save the model (weights, priors, labels, hash kind
    and width, rules, split), reload it and report F1 per label on the rest.
    Unreadable lines are written to a reject folder beside the model."""
    model_path = model_path or work_folder(spark, "sentiment_model")
    rules = msg_plans.rule_table(spark, folder)
    labeled.labeled_rejects(labeled_lines(spark, folder)).write.mode("errorifexists").parquet(f"{model_path}/rejects")
    # the cleaned, split lines are written once beside the model: fit and
    # evaluation read them back instead of recomputing or caching them
    cleaned = nb.assign_split(texts.clean_texts(parse_labeled(spark, folder), rules, keys=["line_no", "label"]))
    cleaned.write.mode("errorifexists").parquet(f"{model_path}/lines")
    clean = spark.read.parquet(f"{model_path}/lines")
    model = nb.fit(clean.where("in_train"))
    nb.save_model(spark, model, model_path, rules, split=clean.select("line_no", "in_train"))
    weights, _meta, _rules = nb.load_model(spark, model_path)
    return nb.f1_by_label(nb.confusion(_predict_test(clean, weights)))


CANDIDATES = [tuning.Candidate(b, s, d) for b in (1_000, 10_000) for s in (0.1, 1.0) for d in (False, True)]


def tune_sentiment(spark: SparkSession, folder: str, model_path: str | None = None,
                   candidates: list[tuning.Candidate] | None = None) -> DataFrame:
    """Compare models of different widths and smoothing, with and without stop words,
    by five-fold cross-validation. The best one is fitted on all valid lines and saved
    below ``model_path`` with its parameters, ready for ``score_texts``; unreadable
    lines are written to a reject folder beside it."""
    model_path, candidates = model_path or work_folder(spark, "tuned_model"), candidates or CANDIDATES
    labeled_rejects(spark, folder).write.parquet(f"{model_path}/rejects")
    rules, stop_words = msg_plans.rule_table(spark, folder), msg_plans.stop_word_list(spark, folder)
    lines = written(tuning.hashed_lines(_clean_lines(spark, folder, rules), texts.word_lookup(stop_words)), "hashed_lines")
    counts = written(tuning.token_counts(lines, sorted({c.buckets for c in candidates})), "token_counts")
    pairs = tuning.cross_validated(lines, *tuning.fold_models(counts, lines, candidates))
    report = tuning.compared(spark, pairs, candidates)
    best = report.where("best").first()
    chosen = counts.where((F.col("buckets") == best["buckets"]) & (F.col("drop_stop_words") == best["drop_stop_words"]))
    totals = chosen.groupBy("label", "bucket").agg(F.sum("count").alias("count"))
    model = nb.fit_counts(totals, lines, best["buckets"], best["smoothing"])
    nb.save_model(spark, model, model_path, rules, best["buckets"], smoothing=best["smoothing"],
                  stop_words=stop_words if best["drop_stop_words"] else None)
    return report


def _scorer_and_rules(spark: SparkSession, folder: str, model_path: str | None):
    if model_path is None:
        return nb.Scorer(nb_fit(spark, folder)), msg_plans.rule_table(spark, folder)
    return nb.load_scorer(spark, model_path)


def score_texts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every stream text labelled neg or pos. The model (fitted on all lines,
    or loaded from ``model_path``) is loaded once into the plan."""
    scorer, rules = _scorer_and_rules(spark, folder, model_path)
    clean = texts.clean_texts(msg_plans.all_texts(spark, folder), rules)
    return scorer.score(clean, texts.TEXT_KEY)


def topic_sentiment(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """neg/pos text counts per distinct topic of the text's message."""
    scorer, rules = _scorer_and_rules(spark, folder, model_path)
    decoded = msg_plans.decoded(spark, folder).where(F.size(F.array_distinct("topics")) > 0)
    with_topics = decoded.select(
        "msg_partition", "msg_offset", "body", "comments",
        F.filter(F.array_distinct("topics"), lambda t: t.isNotNull()).alias("dtopics"),
    )
    text_rows = texts.all_texts(with_topics, keep=("msg_partition", "msg_offset", "dtopics"))
    clean = texts.clean_texts(text_rows.withColumn("text", F.col("text")), rules,
                              keys=[*texts.TEXT_KEY, "dtopics"])
    scored = scorer.score(clean, [*texts.TEXT_KEY, "dtopics"])
    per_topic = scored.select(F.explode("dtopics").alias("topic"), "sentiment")
    return per_topic.groupBy("topic", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def sentiment_by_source_day(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """neg/pos text counts per message source and UTC day, scored like
    ``score_texts``: how the mood of each feed moves over the tournament."""
    from pitchwire.operators.ticks import utc_day

    scorer, rules = _scorer_and_rules(spark, folder, model_path)
    decoded = msg_plans.decoded(spark, folder).withColumn("day", utc_day(F.col("ts")))
    text_rows = texts.all_texts(decoded, keep=("msg_partition", "msg_offset", "src", "day"))
    keys = [*texts.TEXT_KEY, "src", "day"]
    scored = scorer.score(texts.clean_texts(text_rows, rules, keys=keys), keys)
    return scored.groupBy("src", "day", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def _sentiment_stream(spark: SparkSession, folder: str, model_path: str | None, files_per_batch: int | None, work: str):
    if model_path is None:
        model_path = f"{work}/model"
        train_sentiment(spark, folder, model_path)
    scorer, rules_df = nb.load_scorer(spark, model_path)
    rules = texts.rule_lookup(spark, rules_df)
    source = table_path(folder, "feed_messages")
    return jobs.run_sentiment_totals(spark, source, jobs.StreamRun(work), scorer, rules, files_per_batch=files_per_batch)


def sentiment_totals(spark: SparkSession, folder: str, model_path: str | None = None, files_per_batch: int | None = None,
                     work: str | None = None) -> DataFrame:
    """Streamed running neg/pos counts of stream texts, scored with the model
    saved by training (trained first when no ``model_path`` is given)."""
    work = work or work_folder(spark, "sentiment_totals")
    return _sentiment_stream(spark, folder, model_path, files_per_batch, work)


def signed_sentiment_totals(spark: SparkSession, folder: str, negative: list[str] | None = None,
                            model_path: str | None = None, files_per_batch: int | None = None, work: str | None = None) -> DataFrame:
    """Per-label running totals where the listed labels count negatively."""
    negative = negative if negative is not None else ["neg"]
    totals = sentiment_totals(spark, folder, model_path, files_per_batch, work)
    sign = F.when(F.col("sentiment").isin(negative), F.lit(-1)).otherwise(F.lit(1))
    return totals.select("sentiment", (sign * F.col("n")).cast("bigint").alias("total"))


# --- results stated in DuckDB SQL, over the captured tables as views of their
# table names; the tests compare each job with its statement ---

# Labelled lines split at every comma, with the label's edge white space removed
# and the reason a line is not a training example (null when it is one).
_LABELED_PARTS_SQL = """
SELECT line_no, line, label_text, text,
       CASE WHEN len(pieces) < 3 OR text = '' THEN 'fields'
            WHEN NOT regexp_full_match(coalesce(label_text, ''), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN 'label' END AS reason
FROM (
  SELECT line_no, line, pieces,
         regexp_replace(pieces[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS label_text,
         pieces[3] AS text
  FROM (SELECT line_no, line, string_split(line, ',') AS pieces FROM labeled_lines))
"""

TRAINING_EXAMPLES_SQL = f"""
SELECT line_no, CAST(label_text AS DOUBLE) AS label, text FROM ({_LABELED_PARTS_SQL}) WHERE reason IS NULL
"""

UNREADABLE_LINES_SQL = f"""
SELECT line_no, line, reason FROM ({_LABELED_PARTS_SQL}) WHERE reason IS NOT NULL
"""
