"""Multinomial Naive Bayes sentiment model as relational jobs.

Features are raw token counts in ``width`` hash buckets (no IDF, stemming or
stop words). With ``N`` training lines, ``K`` labels, ``D`` buckets and
smoothing ``lam``::

    prior(c)     = ln(rows(c) + lam) - ln(N + K*lam)
    weight(c, j) = ln(count(c, j) + lam) - ln(tokens(c) + D*lam)
    score(c)     = prior(c) + sum_j tf(j) * weight(c, j)

The prediction is the label with the highest score, ties to the lowest label.
The model is a table of ``K * D`` rows that keeps the real label values.
Scoring is row-local: each text's buckets are folded against one weight array
per label, so it needs no shuffle and works inside a streaming aggregate.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchwire.functions import hashing, text
from pitchwire.operators import texts

SEED = 11
TRAIN_SHARE = 0.6
SMOOTHING = 1.0

# A Weyl sequence over 31 bits: consecutive line numbers are spread evenly
# over [0, 1), so the train share is close to 0.6 overall and per label.
_WEYL_STEP = 1327217885
_MOD31 = 2147483648


def split_unit(line_no: Column, seed: int = SEED) -> Column:
    """A reproducible position in [0, 1) that depends only on the line number
    and the seed, never on partitioning or run."""
    base = F.pmod(line_no + F.lit(seed) * F.lit(7919), F.lit(_MOD31))
    return F.pmod(base * F.lit(_WEYL_STEP), F.lit(_MOD31)) / F.lit(float(_MOD31))


def assign_split(lines: DataFrame, share: float = TRAIN_SHARE, seed: int = SEED) -> DataFrame:
    return lines.withColumn("in_train", split_unit(F.col("line_no"), seed) < F.lit(share))


def labeled_features(clean: DataFrame, width: int = hashing.DEFAULT_WIDTH) -> DataFrame:
    """``(line_no, label, bucket, tf)`` from cleaned lines ``(line_no, label, clean)``."""
    return texts.hashed_tf(clean, keys=["line_no", "label"], width=width)


def bucket_counts(clean: DataFrame, width: int = hashing.DEFAULT_WIDTH) -> DataFrame:
    """``(label, bucket, count)``: tokens per label and bucket, straight from
    the cleaned lines. Partial aggregation leaves at most labels x width rows
    per task, so the shuffle stays small however many lines there are."""
    tokens = clean.select("label", F.explode(text.split_tokens(F.col("clean"))).alias("_t"))
    return tokens.groupBy("label", hashing.bucket(F.col("_t"), width).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count")
    )


def fit(clean: DataFrame, width: int = hashing.DEFAULT_WIDTH, smoothing: float = SMOOTHING) -> DataFrame:
    """Model table ``(label, bucket, prior, weight)`` for every label and every
    bucket 0..width-1, unseen buckets included, from cleaned training lines
    ``(line_no, label, clean)``."""
    return fit_counts(bucket_counts(clean, width), clean.select("line_no", "label"), width, smoothing)


def fit_counts(counts: DataFrame, lines: DataFrame, width: int = hashing.DEFAULT_WIDTH,
               smoothing: float = SMOOTHING) -> DataFrame:
    """The model from token counts per ``(label, bucket)`` and one row per
    training line with its label."""
    lam = F.lit(smoothing)
    class_rows = lines.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    tokens = counts.groupBy("label").agg(F.sum("count").alias("tokens"))
    every = Window.partitionBy()
    classes = class_rows.join(tokens, "label", "left").select(
        "label",
        (F.log(F.col("rows") + lam) - F.log(F.sum("rows").over(every) + F.count(F.lit(1)).over(every) * lam)).alias("prior"),
        F.coalesce(F.col("tokens"), F.lit(0)).alias("tokens"),
    )
    grid = classes.select("label", "prior", "tokens", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("bucket"))
    model = grid.join(counts, ["label", "bucket"], "left")
    weight = F.log(F.coalesce(F.col("count"), F.lit(0)) + lam) - F.log(F.col("tokens") + F.lit(width) * lam)
    return model.select("label", F.col("bucket").cast("int").alias("bucket"), "prior", weight.alias("weight"))


class Scorer:
    """Scores cleaned texts against a model table, whose weights become one constant
    array per label. They travel with the plan, so they must fit in a task's memory.
    ``left_out`` is the lookup of the stop words that the model was fitted without."""

    def __init__(self, model: DataFrame, width: int = hashing.DEFAULT_WIDTH, left_out: Column | None = None):
        self.width = width
        self.left_out = left_out
        self.weights: dict[float, list[float]] = {}
        self.priors: dict[float, float] = {}
        for row in model.collect():
            if row["label"] not in self.weights:
                self.weights[row["label"]] = [0.0] * width
            self.weights[row["label"]][row["bucket"]] = row["weight"]
            self.priors[row["label"]] = row["prior"]
        self.labels = sorted(self.weights)

    def _score(self, buckets: Column, label: float) -> Column:
        # one constant array (folded at planning), not width literal nodes
        w = F.from_json(F.lit(json.dumps([float(x) for x in self.weights[label]])), "array<double>")
        return F.aggregate(buckets, F.lit(float(self.priors[label])), lambda acc, b: acc + F.element_at(w, b + 1))

    @staticmethod
    def _argmax(scores: list[Column], labels: list[float]) -> Column:
        best = F.greatest(*scores) if len(scores) > 1 else scores[0]
        pick = F.lit(None).cast("double")
        for score, label in reversed(list(zip(scores, labels))):
            pick = F.when(score == best, F.lit(float(label))).otherwise(pick)
        return pick

    def score(self, clean: DataFrame, keys: list[str]) -> DataFrame:
        """``keys``, ``score_<label>`` per label, ``prediction`` and ``sentiment``."""
        buckets = clean.select(*keys, texts.bucket_array(F.col("clean"), self.width, self.left_out).alias("_b"))
        out = buckets.select(*keys, *[self._score(F.col("_b"), c).alias(score_name(c)) for c in self.labels])
        prediction = self._argmax([F.col(score_name(c)) for c in self.labels], self.labels)
        return out.withColumn("prediction", prediction).withColumn("sentiment", sentiment_label(F.col("prediction")))


def score_name(label: float) -> str:
    return f"score_{int(label)}" if float(label).is_integer() else f"score_{label}"


def sentiment_label(prediction: Column) -> Column:
    """0 is ``neg``; every other label is ``pos``."""
    return F.when(prediction == 0, F.lit("neg")).otherwise(F.lit("pos"))


def confusion(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def f1_by_label(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """F1 per actual label, ``2tp / (2tp + fp + fn)``, 0 when that is 0/0; for each
    value of ``keys`` by itself, where given."""
    keys = keys or []
    actual = matrix.groupBy(*keys, "label").agg(
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("label") != F.col("prediction"), F.col("n")).otherwise(0)).alias("fn"),
    )
    predicted = matrix.groupBy(*keys, F.col("prediction").alias("label")).agg(
        F.sum(F.when(F.col("label") != F.col("prediction"), F.col("n")).otherwise(0)).alias("fp")
    )
    joined = actual.join(predicted, [*keys, "label"], "left").fillna(0, ["fp"])
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return joined.select(
        *keys, "label", F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / denom).cast("double").alias("f1")
    )


# --- persistence -----------------------------------------------------------

def save_model(spark: SparkSession, model: DataFrame, path: str, rules: DataFrame | None,
               width: int = hashing.DEFAULT_WIDTH, split: DataFrame | None = None, smoothing: float = SMOOTHING,
               stop_words: DataFrame | None = None) -> None:
    """Write the model tables: weights with priors and real label values, the hash
    kind, width and smoothing, the rules used for cleaning, the train/test split, and
    the stop words that were left out."""
    model.write.mode("overwrite").parquet(f"{path}/weights")
    meta = {"hash_kind": hashing.HASH_KIND, "width": width, "smoothing": smoothing, "seed": SEED, "drop_stop_words": stop_words is not None}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")
    rule_rows = rules if rules is not None else spark.createDataFrame([], "raw string, replacement string")
    rule_rows.write.mode("overwrite").parquet(f"{path}/rules")
    if stop_words is not None:
        stop_words.write.mode("overwrite").parquet(f"{path}/stop_words")
    if split is not None:
        split.write.mode("overwrite").parquet(f"{path}/split")


def load_model(spark: SparkSession, path: str) -> tuple[DataFrame, dict, DataFrame]:
    """``(weights, meta, rules)`` of a saved model."""
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    if meta.get("hash_kind") != hashing.HASH_KIND:
        raise ValueError(f"unsupported hash kind {meta.get('hash_kind')}")
    return spark.read.parquet(f"{path}/weights"), meta, spark.read.parquet(f"{path}/rules")


def load_scorer(spark: SparkSession, path: str) -> tuple[Scorer, DataFrame]:
    """A saved model ready to score cleaned texts, and the rules to clean them with."""
    weights, meta, rules = load_model(spark, path)
    left_out = texts.word_lookup(spark.read.parquet(f"{path}/stop_words")) if meta.get("drop_stop_words") else None
    return Scorer(weights, meta["width"], left_out), rules
