from pyspark.sql import functions as F

from pitchwire.functions import hashing, text
from pitchwire.operators import texts
from pitchwire.sources import wordlists

RULES = [("u", "you"), ("gr8", "great"), (":)", "happy"), ("lol", "laughing out loud"), ("you", "thou")]

CASES = [
    ("  u   are gr8 :) ", "you are great happy"),
    ("U gr8!", "u gr8"),
    ("lol #Euro2016 @bob", "laughing out loud euro2016 bob"),
    ("a - b", "a  b"),
    ("- a", " a"),
    ("goal !", "goal"),
    ("don't", "dont"),
    ("È «Bello»…", "è «bello»…"),
    ("\ta\nb\t", "a\nb"),
    ("!!!", ""),
    ("! ?", ""),
    (None, ""),
]


def test_normalize_cases(spark):
    rules = spark.createDataFrame(RULES, "raw string, replacement string")
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "k int, text string")
    out = texts.clean_texts(df, rules, keys=["k"]).orderBy("k").collect()
    assert [r["clean"] for r in out] == [want for _, want in CASES]


def test_many_rules(spark):
    rules = {f"w{i}": f"r{i}" for i in range(30_000)} | {'"quo\\ted"': "é\n😀", "": "nothing"}
    table = spark.createDataFrame(list(rules.items()), "raw string, replacement string")
    sample = [" ".join(f"w{(i * k) % 40_000}" for i in range(30)) for k in range(1, 200)] + ['a "quo\\ted" b']
    df = spark.createDataFrame(list(enumerate(sample)), "k int, text string")
    lookup = texts.rule_lookup(spark, table)
    got = {r["k"]: r["t"] for r in df.select("k", text.translate_slang(F.col("text"), lookup).alias("t")).collect()}
    assert got == {k: " ".join(rules.get(w, w) for w in t.split(" ")) for k, t in enumerate(sample)}


def test_buckets_match_string_hash(spark):
    want = {"": 0, "great": 21, "happy": 136, "goal": 259, "bad": 285, "euro2016": 272,
            "championship": 573, "è": 232, "😀": 899, "polygenelubricants": 352}
    df = spark.createDataFrame([(w,) for w in want], "w string")
    got = {r["w"]: r["b"] for r in df.select("w", hashing.bucket(F.col("w")).alias("b")).collect()}
    assert got == want


def test_split_tokens_rules(spark):
    cases = {"": [""], "a": ["a"], " a": ["", "a"], "a  b": ["a", "", "b"], "a ": ["a"], "   ": []}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["s"] for r in df.select("t", text.split_tokens(F.col("t")).alias("s")).collect()}
    assert got == cases


def test_hashed_tf_counts_against_brute_force(spark):
    sample = ["great great goal", "", "a b a c b a", "x"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sample)], "k int, clean string")
    got = sorted(tuple(r) for r in texts.hashed_tf(df, keys=["k"]).collect())
    buckets = {r["w"]: r["b"] for r in spark.createDataFrame(
        [(w,) for s in sample for w in s.split(" ")] + [("",)], "w string"
    ).select("w", hashing.bucket(F.col("w")).alias("b")).distinct().collect()}
    want = {}
    for i, s in enumerate(sample):
        for w in (s.split(" ") if s else [""]):
            want[(i, buckets[w])] = want.get((i, buckets[w]), 0) + 1
    assert got == sorted((k, b, n) for (k, b), n in want.items())


def test_rule_lines(spark):
    # made-up rule lines covering the malformed forms
    lines = ["a=b", "a=c", "x=y=z", "no sep", "", "   ", "=empty key", "ot=", "lol=laughing out loud\r", " s = t "]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    table = {r["raw"]: r["replacement"] for r in wordlists.rule_table(df).collect()}
    assert table == {"a": "c", "x": "y", "": "empty key", "lol": "laughing out loud", " s ": " t "}
    rejected = sorted(r["line_no"] for r in wordlists.rule_rejects(df).collect())
    assert rejected == [3, 4, 5, 7]


def test_cleaning_against_python_statement(spark, sf01):
    """The cleaning chain restated in plain Python over every stream text."""
    import re

    from pitchwire.plans import messages

    rules = {r["raw"]: r["replacement"] for r in messages.rule_table(spark, sf01).collect()}

    def clean(t):
        t = re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", t)
        t = re.sub(" {2,}", " ", t)
        t = " ".join(rules.get(w, w) for w in t.split(" "))
        t = re.sub(r"[!\"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]", "", t)
        return t.rstrip(" ").lower()

    got = {(r["msg_partition"], r["msg_offset"], r["pos"]): r["clean"] for r in messages.normalize_text(spark, sf01).collect()}
    want = {(r["msg_partition"], r["msg_offset"], r["pos"]): clean(r["text"]) for r in messages.all_texts(spark, sf01).collect()}
    assert got == want


def java_bucket(token, width=1000):
    """The JVM string hash over UTF-16 code units, folded to a bucket."""
    data = token.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    if h >= 2 ** 31:
        h -= 2 ** 32
    return h % width


def test_hashed_tf_against_python_statement(spark, sf01):
    from collections import Counter

    from pitchwire.plans import messages

    want = Counter()
    for r in messages.normalize_text(spark, sf01).collect():
        words = [""] if r["clean"] == "" else r["clean"].rstrip(" ").split(" ")
        for w in words:
            want[(r["msg_partition"], r["msg_offset"], r["pos"], java_bucket(w))] += 1
    got = {(r["msg_partition"], r["msg_offset"], r["pos"], r["bucket"]): r["tf"] for r in messages.hashed_tf(spark, sf01).collect()}
    assert got == dict(want)


def test_content_words_are_cleaned_words_without_stop_words(spark, sf001):
    from pitchwire.plans import messages

    stop = {r["word"] for r in messages.stop_word_list(spark, sf001).collect()}
    want = {r["token"]: r["n"] for r in messages.cleaned_word_count(spark, sf001).collect() if r["token"] and r["token"] not in stop}
    assert {r["token"]: r["n"] for r in messages.content_word_count(spark, sf001).collect()} == want


def test_tokens_are_the_cleaned_text_cut_at_spaces(spark, sf001):
    from pitchwire.plans import messages

    want = []
    for r in messages.normalize_text(spark, sf001).collect():
        words = [""] if r["clean"] == "" else r["clean"].rstrip(" ").split(" ") if r["clean"].strip(" ") else []
        want += [(r["msg_partition"], r["msg_offset"], r["pos"], i, w) for i, w in enumerate(words)]
    assert sorted(map(tuple, messages.tokenize(spark, sf001).collect())) == sorted(want)
