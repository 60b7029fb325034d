"""Language of web pages from several kinds of evidence.

The text's own likelihood under byte-trigram models is joined by Bayes' rule
with what the markup declares, what the address ends in, and what the page's host
usually writes. How far to trust the last three is counted from the corpus: each
page adds its text's probabilities to its host, its domain and the whole, and a
host with few pages leans on its domain, a domain on the whole.

Edge cases: a page without text is decided by the other evidence; without an
address it belongs to the host ``""``; repeated rows are judged one by one; without
labelled texts every language is null; an empty table of pages gives no rows; texts
and pages of any length are read whole; other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchwire.llm.corpus import slices, stored

BUCKETS = 1 << 16
#: Trigrams that count at most: neighbours depend on each other, so more add little.
TRIGRAMS = 60
#: Pages' worth of belief that a host takes over from its domain, and a domain from the whole.
SMOOTHING = 5.0
_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;", re.S | re.I)


def trigrams(text: str) -> np.ndarray:
    data = np.frombuffer(f"  {' '.join(text.lower().split())} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((data[:-2] * 31 + data[1:-1]) * 961 + data[2:] * 7) % BUCKETS


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if language not in seen:
                seen[language] = np.zeros(BUCKETS, np.int64)
            seen[language] += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
    for language, counts in seen.items():
        buckets = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(buckets), pa.string()), pa.array(buckets), pa.array(counts[buckets])], ["lang", "bucket", "n"])


def text_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities of each trigram bucket, counted over
    all documents with a known ``lang``. What reaches the driver is one number per
    language and bucket, however many documents there are."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(F.col("lang").cast("string"), "text")
    counts = known.mapInArrow(_count_trigrams, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = counts.column("lang").to_pylist()
    languages = sorted(set(names))
    at = {language: i for i, language in enumerate(languages)}
    tables = np.full((len(languages), BUCKETS), 0.05)
    tables[[at[n] for n in names], counts.column("bucket").to_numpy()] += counts.column("n").to_numpy()
    return languages, np.log(tables / tables.sum(axis=1, keepdims=True)).astype(np.float32)


def _reader(shared):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value
        for batch in batches:
            pages = batch.column("html").to_pylist()
            for start, stop in slices([len(p) for p in pages], 1 << 22):
                found = []
                for page in pages[start:stop]:
                    grams = trigrams(_MARKUP.sub(" ", page))
                    found.append((tables[:, grams].mean(axis=1) * min(len(grams) - 1, TRIGRAMS)).astype(float) if len(grams) > 1 else np.zeros(len(tables)))
                yield pa.RecordBatch.from_arrays([batch.column("page").slice(start, stop - start), pa.array(found, pa.list_(pa.float64()))], ["page", "text"])

    return read


def _normal(logs: Column) -> Column:
    """Probabilities of an array of log weights."""
    powers = F.transform(F.array(logs), lambda x: F.transform(x, lambda v: F.exp(v - F.array_max(x))))[0]
    return F.transform(F.array(powers), lambda p: F.transform(p, lambda v: v / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))[0]


def _totals(pages: DataFrame, keys: list[str], n: int) -> DataFrame:
    return pages.groupBy(*keys).agg(F.array(*[F.sum(F.col("belief")[i]) for i in range(n)]).alias("seen"))


def _leaning(seen: str, wider: str) -> Column:
    """Shares of ``seen`` counts, smoothed towards the ``wider`` shares."""
    total = F.aggregate(seen, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(seen, wider, lambda s, w: (s + SMOOTHING * w) / (total + SMOOTHING))


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id, url, lang, probability``, and what text and markup say alone
    (``text_lang``, ``declared``). ``docs`` has the labelled texts."""
    languages, tables = text_models(docs)
    n, spark = len(languages), pages.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    facts = F.struct(
        "page_id", "url", host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        declared.alias("declared"),
    )
    if not languages:
        unknown = F.lit(None).cast("string")
        return pages.select("page_id", "url", unknown.alias("lang"), F.lit(None).cast("double").alias("probability"), unknown.alias("text_lang"), declared.alias("declared"))
    rows = pages.select(facts.alias("page"), F.coalesce("html", F.lit("")).alias("html"))
    read = rows.mapInArrow(_reader(spark.sparkContext.broadcast(tables)), f"page {rows.schema['page'].dataType.simpleString()}, text array<double>")
    known = stored(read.select("page.*", "text", _normal(F.col("text")).alias("belief")), "page-evidence")

    whole = _totals(known, [], n).select(F.transform("seen", lambda s: (s + 1) / (F.aggregate("seen", F.lit(0.0), lambda a, b: a + b) + n)).alias("whole"))
    domains = _totals(known, ["domain"], n).join(F.broadcast(whole)).select("domain", _leaning("seen", "whole").alias("wider"))
    hosts = _totals(known, ["host", "domain"], n).join(domains, "domain").select("host", _leaning("seen", "wider").alias("prior")).checkpoint()

    def likelihood(column: str) -> DataFrame:
        """Of each value, its probability given a language."""
        values = _totals(known, [column], n)
        all_values = values.agg(F.array(*[F.sum(F.col("seen")[i]) for i in range(n)]).alias("all"), F.count("*").alias("kinds"))
        share = F.zip_with("seen", "all", lambda s, a: F.log((s + 1) / (a + F.col("kinds"))))
        return values.join(F.broadcast(all_values)).select(column, share.alias(f"{column}_log")).checkpoint()

    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    joined = known.join(hosts, "host").join(likelihood("declared"), "declared").join(likelihood("suffix"), "suffix")
    evidence = add(add("text", F.transform("prior", lambda p: F.log(p))), add("declared_log", "suffix_log"))
    names = F.array(*map(F.lit, languages))
    best = lambda p: names[(F.array_position(p, F.array_max(p)) - 1).cast("int")]
    return joined.withColumn("posterior", _normal(evidence)).select(
        "page_id", "url", best(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("probability"), best(F.col("belief")).alias("text_lang"), "declared"
    )
