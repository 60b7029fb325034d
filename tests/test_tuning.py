"""Cross-validated sentiment models, against plain Python."""

import math
import random

import pytest

from pitchwire.operators import texts, tuning
from pitchwire.plans import sentiment as plans
from pitchwire.session import work_folder

CANDIDATES = [tuning.Candidate(b, s, d) for b in (7, 50) for s in (0.1, 1.0) for d in (False, True)]


def _hash(token):
    h = 0
    for c in token:
        h = (31 * h + ord(c)) & 0xFFFFFFFF
    return h - (1 << 32) if h >> 31 else h


def _f1(lines, stop, candidate):
    """The mean F1 of one candidate, each fold judged by a model of the others."""
    width, s, drop = candidate
    bags = [(n % 5, label, [_hash(t) % width for t in text.split(" ") if not (drop and t in stop)]) for n, label, text in lines]
    pairs = []
    for fold in range(5):
        train = [(label, bag) for f, label, bag in bags if f != fold]
        known = sorted({label for label, _ in train})
        model = {}
        for c in known:
            mine = [bag for label, bag in train if label == c]
            counts = [sum(bag.count(j) for bag in mine) for j in range(width)]
            prior = math.log(len(mine) + s) - math.log(len(train) + len(known) * s)
            model[c] = prior, [math.log(k + s) - math.log(sum(counts) + width * s) for k in counts]
        for f, label, bag in bags:
            if f == fold:
                scores = [(model[c][0] + sum(model[c][1][j] for j in bag), -c) for c in known]
                pairs.append((label, -max(scores)[1] if scores else None))
    f1 = []
    for c in sorted({label for label, _ in pairs}):
        hits, wrong = sum(p == (c, c) for p in pairs), sum((p[0] == c) != (p[1] == c) for p in pairs)
        f1.append(2 * hits / (2 * hits + wrong) if hits + wrong else 0.0)
    return sum(f1) / len(f1)


@pytest.mark.parametrize("case", ["two labels", "a label in one fold only", "one fold only"])
def test_f1_of_each_candidate(spark, case):
    # labelled lines made up for the test
    pick, words = random.Random(5), ["goal", "foul", "the", "a", "save", "red", "card", "win", "lost", ""]
    lines = [(n - 40, float(pick.random() < 0.6), " ".join(pick.choices(words, k=pick.randint(1, 6))) + "x") for n in range(120)]
    if case == "a label in one fold only":
        lines += [(5 * n, 3.5, "draw") for n in range(30, 33)]
    if case == "one fold only":
        lines = [line for line in lines if line[0] % 5 == 2]
    clean = spark.createDataFrame(lines, "line_no long, label double, clean string").repartition(3)
    stop = texts.word_lookup(spark.createDataFrame([("the",), ("a",)], "word string"))
    hashed = tuning.hashed_lines(clean, stop)
    counts = tuning.token_counts(hashed, [7, 50])
    report = tuning.compared(spark, tuning.cross_validated(hashed, *tuning.fold_models(counts, hashed, CANDIDATES)), CANDIDATES)
    got = {tuple(r[:3]): r["f1"] for r in report.collect()}
    assert got == {tuple(c): pytest.approx(_f1(lines, {"the", "a"}, c), abs=1e-9) for c in CANDIDATES}
    best = report.where("best").collect()
    assert len(best) == 1 and best[0]["f1"] == max(got.values())


def test_no_lines_and_equal_candidates(spark):
    none = spark.createDataFrame([], "line_no long, label double, clean string")
    hashed = tuning.hashed_lines(none, None)
    models = tuning.fold_models(tuning.token_counts(hashed, [7, 50]), hashed, CANDIDATES)
    report = tuning.compared(spark, tuning.cross_validated(hashed, *models), CANDIDATES)
    assert [tuple(r) for r in report.where("best").collect()] == [(7, 1.0, False, None, True)]
    assert report.where("f1 IS NULL").count() == len(CANDIDATES)


def test_best_model_is_saved_for_scoring(spark, sf001):
    path = work_folder(spark, "test_tuned")
    report = plans.tune_sentiment(spark, sf001, path, [tuning.Candidate(1_000, 1.0, True)])
    assert report.first()["best"]
    scorer, _ = plans.nb.load_scorer(spark, path)
    probe = spark.createDataFrame([("the great goal",), ("great goal",)], "clean string")
    stop = {r["word"] for r in spark.read.parquet(f"{path}/stop_words").collect()}
    assert "the" in stop and scorer.width == 1_000
    assert len({tuple(r[1:]) for r in scorer.score(probe, ["clean"]).collect()}) == 1
    weights, meta, _rules = plans.nb.load_model(spark, path)
    assert weights.count() == 1_000 * len(scorer.labels) and meta["smoothing"] == 1.0
