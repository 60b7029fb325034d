"""Cross-validation of Naive Bayes sentiment models.

Lines are cut into folds by line number. Tokens are counted once per fold; the
model that judges a fold comes from the counts of the other folds, so all
candidates share one pass over the tokens and one over the lines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.functions import hashing, text
from pitchwire.operators import sentiment as nb

FOLDS = 5


class Candidate(NamedTuple):
    buckets: int
    smoothing: float
    drop_stop_words: bool


def hashed_lines(clean: DataFrame, stop_words: Column | None, folds: int = FOLDS) -> DataFrame:
    """``(label, fold, every, content)`` of cleaned lines: the hashes of all tokens, and
    of those that are not in the ``stop_words`` lookup."""
    tokens = text.split_tokens(F.col("clean"))
    content = tokens if stop_words is None else F.filter(tokens, lambda t: ~text.is_listed(t, stop_words))
    return clean.select(
        "label", F.pmod("line_no", F.lit(folds)).cast("int").alias("fold"),
        F.transform(tokens, hashing.string_hash).alias("every"), F.transform(content, hashing.string_hash).alias("content"),
    )


def token_counts(lines: DataFrame, widths: list[int]) -> DataFrame:
    """``(drop_stop_words, buckets, fold, label, bucket, count)``. Its size depends on the
    widths, labels and folds, not on the number of lines."""
    kinds = F.array(F.struct(F.lit(False).alias("drop_stop_words"), F.col("every").alias("hashes")),
                    F.struct(F.lit(True).alias("drop_stop_words"), F.col("content").alias("hashes")))
    tokens = lines.select("fold", "label", F.inline(kinds)).select("fold", "label", "drop_stop_words", F.explode("hashes").alias("hash"))
    wide = tokens.select("*", F.explode(F.array(*map(F.lit, widths))).alias("buckets"))
    return wide.groupBy("drop_stop_words", "buckets", "fold", "label", F.pmod("hash", "buckets").alias("bucket")).agg(F.count(F.lit(1)).alias("count"))


def fold_models(counts: DataFrame, lines: DataFrame, candidates: list[Candidate], folds: int = FOLDS) -> tuple[list[float], dict]:
    """The labels, and per candidate the priors ``[fold, label]`` and weights ``[fold,
    label, bucket]`` learned from all other folds. A label that those lack is never
    chosen, its prior being minus infinity."""
    sizes = lines.groupBy("label", "fold").agg(F.count(F.lit(1)).alias("n")).collect()
    labels = sorted({r["label"] for r in sizes})
    place = {label: i for i, label in enumerate(labels)}
    rows = np.zeros((folds, len(labels)))
    for r in sizes:
        rows[r["fold"], place[r["label"]]] = r["n"]
    rows = rows.sum(axis=0) - rows
    found = {(c.drop_stop_words, c.buckets): np.zeros((folds, len(labels), c.buckets)) for c in candidates}
    for r in counts.toLocalIterator():
        if (kind := (r["drop_stop_words"], r["buckets"])) in found:
            found[kind][r["fold"], place[r["label"]], r["bucket"]] = r["count"]
    learned = {kind: table.sum(axis=0) - table for kind, table in found.items()}
    models = {}
    for c in candidates:
        count, known = learned[c.drop_stop_words, c.buckets], rows > 0
        total = rows.sum(axis=1, keepdims=True) + known.sum(axis=1, keepdims=True) * c.smoothing
        priors = np.where(known, np.log(rows + c.smoothing) - np.log(total + (total == 0)), -np.inf)
        weights = np.log(count + c.smoothing) - np.log(count.sum(axis=2, keepdims=True) + c.buckets * c.smoothing)
        models[c] = priors, weights
    return labels, models


def cross_validated(lines: DataFrame, labels: list[float], models: dict) -> DataFrame:
    """``(candidate, label, prediction, n)``: how often each candidate, by its place in
    ``models``, gave which prediction. Tasks hand on counts, not lines."""
    shared = lines.sparkSession.sparkContext.broadcast((np.array(labels), [(c.drop_stop_words, c.buckets, *m) for c, m in models.items()]))

    def judge(batches):
        names, tables = shared.value
        for batch in batches:
            fold, label = batch["fold"].to_numpy(), batch["label"].to_numpy()
            hashes = {kind: list(batch["content" if kind else "every"]) for kind in (False, True)}
            line = {kind: np.repeat(np.arange(len(h)), [len(x) for x in h]) for kind, h in hashes.items()}
            flat = {kind: np.concatenate([np.zeros(0, "int64"), *h]).astype("int64") for kind, h in hashes.items()}
            for at, (kind, buckets, priors, weights) in enumerate(tables):
                of, bucket = line[kind], flat[kind] % buckets
                scores = priors[fold]
                for k in range(len(names)):
                    np.add.at(scores[:, k], of, weights[fold[of], k, bucket])
                best = np.where(np.isfinite(scores).any(axis=1), names[scores.argmax(axis=1)], np.nan)
                pairs = pd.DataFrame({"label": label, "prediction": best}).groupby(["label", "prediction"], dropna=False).size()
                yield pairs.rename("n").reset_index().assign(candidate=at)[["candidate", "label", "prediction", "n"]]

    seen = lines.mapInPandas(judge, "candidate int, label double, prediction double, n bigint")
    return seen.groupBy("candidate", "label", "prediction").agg(F.sum("n").alias("n"))


def compared(spark: SparkSession, pairs: DataFrame, candidates: list[Candidate]) -> DataFrame:
    """Each candidate with its F1, the plain mean over all labels, and whether it is the
    best one: ties go to fewer buckets, then more smoothing, then all words."""
    by_label: dict[int, list[float]] = {}
    for r in nb.f1_by_label(pairs, ["candidate"]).orderBy("candidate", "label").collect():
        by_label.setdefault(r["candidate"], []).append(r["f1"])
    f1 = [sum(by_label[i]) / len(by_label[i]) if i in by_label else None for i in range(len(candidates))]
    best = min(range(len(candidates)), key=lambda i: (-(f1[i] or 0.0), candidates[i].buckets, -candidates[i].smoothing, candidates[i].drop_stop_words))
    return spark.createDataFrame([(*c, f1[i], i == best) for i, c in enumerate(candidates)],
                                 "buckets int, smoothing double, drop_stop_words boolean, f1 double, best boolean")
