import math

import pytest
from pyspark.sql import functions as F

from pitchwire.operators import sentiment as nb
from pitchwire.operators import texts
from pitchwire.plans import sentiment as plans


def _tiny(spark):
    lines = spark.createDataFrame([(1, 1.0, "great goal"), (2, 1.0, "great happy"), (3, 0.0, "bad bad goal")],
                                  "line_no long, label double, clean string")
    return nb.fit(lines)


def test_tiny_model_scores(spark):
    model = _tiny(spark)
    probe = spark.createDataFrame([(0, "great"), (1, "bad"), (2, "goal"), (3, "")], "k int, clean string")
    got = {r["k"]: r for r in nb.Scorer(model).score(probe, ["k"]).collect()}
    want = {0: (-7.827042, -6.323961, "pos"), 1: (-6.728429, -7.422573, "neg"),
            2: (-7.133894, -6.729426, "pos"), 3: (-7.827042, -7.422573, "pos")}
    for k, (s0, s1, label) in want.items():
        assert got[k]["score_0"] == pytest.approx(s0, abs=1e-6)
        assert got[k]["score_1"] == pytest.approx(s1, abs=1e-6)
        assert got[k]["sentiment"] == label


def test_wide_model_scores(spark):
    lines = spark.createDataFrame([(1, 1.0, "great goal"), (2, 0.0, "bad goal")], "line_no long, label double, clean string")
    probe = spark.createDataFrame([(0, "great goal"), (1, "bad bad"), (2, "")], "k int, clean string")
    got = nb.Scorer(nb.fit(lines, width=250_000), width=250_000).score(probe, ["k"]).orderBy("k").collect()
    assert [r["prediction"] for r in got] == [1.0, 0.0, 0.0]
    seen, unseen = math.log(2 / 250_002), math.log(1 / 250_002)
    assert got[0]["score_1"] == pytest.approx(math.log(0.5) + 2 * seen) and got[0]["score_0"] == pytest.approx(math.log(0.5) + seen + unseen)


def test_matches_spark_ml(spark, sf01):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import SparseVector, VectorUDT

    clean = plans._split_clean(spark, sf01)
    feats = nb.labeled_features(clean)
    train_lines = clean.where("in_train")
    model = nb.fit(train_lines)
    ours = {r["line_no"]: r["prediction"] for r in plans._predict_test(clean, model).collect()}

    split = {r["line_no"]: r["in_train"] for r in clean.select("line_no", "in_train").collect()}
    per_line = {}
    for r in feats.collect():
        per_line.setdefault(r["line_no"], (r["label"], {}))[1][r["bucket"]] = float(r["tf"])
    data = [(ln, lab, SparseVector(1000, dict(sorted(v.items())))) for ln, (lab, v) in per_line.items()]
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("label", T.DoubleType()),
                           T.StructField("features", VectorUDT())])
    df = spark.createDataFrame(data, schema)
    labels = sorted({lab for _, lab, _ in data})
    indexed = df.withColumn("idx", F.when(F.col("label") == labels[0], 0.0).otherwise(1.0))
    ml = NaiveBayes(smoothing=1.0, modelType="multinomial", labelCol="idx").fit(
        indexed.where(F.col("line_no").isin([k for k, v in split.items() if v])))
    pred = ml.transform(indexed.where(F.col("line_no").isin([k for k, v in split.items() if not v])))
    theirs = {r["line_no"]: labels[int(r["prediction"])] for r in pred.collect()}
    assert ours == theirs


def test_f1_agrees_with_confusion(spark, sf01):
    matrix = {(r["label"], r["prediction"]): r["n"] for r in plans.confusion_matrix(spark, sf01).collect()}
    f1 = {r["label"]: r["f1"] for r in plans.f1_by_label(spark, sf01).collect()}
    for c in f1:
        tp = matrix.get((c, c), 0)
        fp = sum(n for (a, p), n in matrix.items() if p == c and a != c)
        fn = sum(n for (a, p), n in matrix.items() if a == c and p != c)
        d = 2 * tp + fp + fn
        assert f1[c] == pytest.approx(0.0 if d == 0 else 2 * tp / d, abs=1e-12)
        assert 0.0 <= f1[c] <= 1.0


def test_fit_from_features_equals_fit_from_lines(spark, sf01):
    clean = plans._split_clean(spark, sf01)
    feats = nb.labeled_features(clean)
    counts = feats.groupBy("label", "bucket").agg(F.sum("tf").alias("count"))
    a = {(r["label"], r["bucket"]): (round(r["prior"], 12), round(r["weight"], 12)) for r in nb.fit(clean).collect()}
    b = {(r["label"], r["bucket"]): (round(r["prior"], 12), round(r["weight"], 12))
         for r in nb.fit_counts(counts, clean.select("line_no", "label")).collect()}
    assert a == b and len(a) == 2000


def test_split_is_stable_and_near_share(spark, sf01):
    a = {r["line_no"]: r["in_train"] for r in plans.train_test_split(spark, sf01).collect()}
    b = {r["line_no"]: r["in_train"] for r in plans.train_test_split(spark, sf01).repartition(3).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.6) < 0.03


def test_saved_model_reloads(spark, sf01, tmp_path):
    path = str(tmp_path / "model")
    f1 = plans.train_sentiment(spark, sf01, model_path=path)
    assert f1.count() >= 1
    weights, meta, rules = nb.load_model(spark, path)
    assert meta["width"] == 1000 and meta["hash_kind"] == "java-string-hash"
    assert weights.count() == 1000 * weights.select("label").distinct().count()
    assert rules.count() > 0
    split = spark.read.parquet(f"{path}/split")
    assert split.count() == plans.parse_labeled(spark, sf01).count()


def test_labeled_parsing(spark):
    # made-up training lines, including a header and malformed rows
    lines = ["id,Sentiment,text", "7,1,great goal, really", "8,0", "9, 1 ,ok", "10,pos,bad", "11,1.0,", "12,0,x"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    from pitchwire.sources import labeled

    ok = {r["line_no"]: (r["label"], r["text"]) for r in labeled.parse_labeled(df).collect()}
    assert ok == {1: (1.0, "great goal"), 3: (1.0, "ok"), 6: (0.0, "x")}
    bad = {r["line_no"]: r["reason"] for r in labeled.labeled_rejects(df).collect()}
    assert bad == {0: "label", 2: "fields", 4: "label", 5: "fields"}


def test_score_totals_law(spark, sf01):
    from pitchwire.plans import messages

    scored = plans.score_texts(spark, sf01)
    assert scored.count() == texts.all_texts(messages.decoded(spark, sf01)).count()


def test_quoted_labeled_lines(spark):
    # made-up training lines with quoted text
    lines = ['7,1,"great goal, really"', '8,0,plain', '9,x,"a,b"', '10,1']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    from pitchwire.sources import labeled

    ok = {r["line_no"]: (r["label"], r["text"]) for r in labeled.parse_labeled(df, quoted=True).collect()}
    assert ok == {0: (1.0, "great goal, really"), 1: (0.0, "plain")}
    bad = {r["line_no"]: r["reason"] for r in labeled.labeled_rejects(df, quoted=True).collect()}
    assert bad == {2: "label", 3: "fields"}


def test_sentiment_by_source_day_adds_up(spark, sf01):
    from pyspark.sql import functions as F

    from pitchwire.plans import messages

    per_day = plans.sentiment_by_source_day(spark, sf01)
    by_label = {r["sentiment"]: r["n"] for r in per_day.groupBy("sentiment").agg(F.sum("n").alias("n")).collect()}
    scored = {r["sentiment"]: r["count"] for r in plans.score_texts(spark, sf01).groupBy("sentiment").count().collect()}
    assert by_label == scored
    assert sum(by_label.values()) == messages.all_texts(spark, sf01).count()


def test_topic_sentiment_counts_scored_texts(spark, sf001):
    from collections import Counter

    from pitchwire.plans import messages

    topics = {(r["msg_partition"], r["msg_offset"]): set(r["topics"] or []) - {None} for r in messages.parse_messages(spark, sf001).collect()}
    want = Counter((t, r["sentiment"]) for r in plans.score_texts(spark, sf001).collect() for t in topics[r["msg_partition"], r["msg_offset"]])
    assert {(r["topic"], r["sentiment"]): r["n"] for r in plans.topic_sentiment(spark, sf001).collect()} == want
