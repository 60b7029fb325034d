"""Secrets in texts: passwords, keys and tokens that must not be trained on.

Three patterns find what can be told by its form: a value assigned to a word such
as ``password``, an access key id, a long hexadecimal string. What has no such
form is found by being random. Each further string of key-like characters is read
in the smallest encoding that it fits, and tested for being drawn evenly from that
alphabet: a chi-squared test of the character counts, a runs test of the upper
against the lower half of the alphabet, and the correlation of neighbours. Words,
names and paths fail. How much failure is needed is set by controlling the false
discovery rate over all strings of the corpus that share an encoding and a length
class, so that at most ``MISSED`` of those set aside as ordinary are random; long
strings, which tests tell apart easily, don't decide about short ones.

Edge cases: a null or empty text has no spans; a string of digits alone, or of
letters of one case, is a number or a word and isn't tested, nor is one too short
for its alphabet; rows that repeat a ``doc_id`` are reported one by one; an empty
table gives no rows; columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.llm.corpus import stored, text_of

KINDS = ("assign", "access", "hex", "random")
#: Letters of the key words match in either case, ASCII only.
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Alphabets of the usual encodings, smallest first.
ENCODINGS = {
    "hex": _DIGITS + "abcdef", "upper hex": _DIGITS + "ABCDEF", "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER, "upper base36": _DIGITS + _UPPER, "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/", "url base64": _UPPER + _LOWER + _DIGITS + "-_",
}
_KEY_LIKE = re.compile(r"([A-Za-z0-9+/_-]{20,})={0,2}")
_ORDINARY = re.compile(r"[0-9]+|[A-Z]+|[a-z]+")
#: A string is tested if a random one would hold so many pairs of equal characters.
LEAST_PAIRS = 3
#: Share of random strings among those set aside as ordinary, at most.
MISSED = 0.05
#: Probabilities are counted in steps of a tenth power over this number.
STEPS = 4


def _tables() -> list[tuple[int, np.ndarray]]:
    tables = []
    for alphabet in ENCODINGS.values():
        table = np.full(128, -1)
        table[np.frombuffer(alphabet.encode(), np.uint8)] = np.arange(len(alphabet))
        tables.append((len(alphabet), table))
    return tables


def randomness(string: str, tables: list[tuple[int, np.ndarray]]) -> tuple[int, float] | None:
    """``(encoding, probability)`` that a random string looks as uneven as this one."""
    codes, n = np.frombuffer(string.encode(), np.uint8), len(string)
    for encoding, (size, table) in enumerate(tables):
        values = table[codes]
        if values.min() >= 0:
            break
    else:
        return None
    if n * (n - 1) < 2 * LEAST_PAIRS * size:
        return None
    free = size - 1
    uneven = (np.bincount(values, minlength=size) ** 2).sum() * size / n - n
    score = ((uneven / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))  # chi-squared to normal
    runs = np.count_nonzero(np.diff(values >= size // 2))
    apart = values - (size - 1) / 2
    neighbours = (apart[1:] * apart[:-1]).sum() / ((size * size - 1) / 12 * math.sqrt(n - 1))
    tests = (
        math.erfc(score / math.sqrt(2)) / 2,
        math.erfc(abs(2 * runs - (n - 1)) / math.sqrt(2 * (n - 1))),
        math.erfc(abs(neighbours) / math.sqrt(2)),
    )
    return encoding, min(1.0, len(tests) * min(tests))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the patterns find, in order."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    spans += [(m.start(), kind, m.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = _tables()
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    string = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("stratum", pa.int32()), ("step", pa.int32())])
    for batch in batches:
        known, strings = [], []
        for text in batch.column("text").to_pylist():
            spans = known_spans(text)
            starts, reach, tested = [s[0] for s in spans], list(accumulate((s[2] for s in spans), max)), []
            for match in _KEY_LIKE.finditer(text):
                start, end = match.span()
                before = bisect_left(starts, end)
                if before and reach[before - 1] > start or _ORDINARY.fullmatch(match[1]):
                    continue
                found = randomness(match[1], tables)
                if found:
                    encoding, chance = found
                    step = int(-STEPS * math.log10(max(chance, 1e-15)))
                    tested.append({"start": start, "end": end, "stratum": encoding + len(tables) * (end - start).bit_length(), "step": step})
            known.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            strings.append(tested)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, pa.list_(span)), pa.array(strings, pa.list_(string))], ["doc_id", "known", "strings"])


def ordinary_from(counts: dict[int, dict[int, int]]) -> dict[int, int]:
    """Per stratum, the first step of probability from which strings are ordinary,
    by the Benjamini-Hochberg procedure over ``counts[stratum][step]`` strings."""
    limits = {}
    for stratum, steps in counts.items():
        total, rejected, limit = sum(steps.values()), 0, max(steps) + 1
        for step in sorted(steps, reverse=True):
            rejected += steps[step]
            if 10 ** (-step / STEPS) <= MISSED * rejected / total:
                limit = step
        limits[stratum] = limit
    return limits


def secrets(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``known`` (spans of the patterns) and ``spans`` (all),
    each a list of ``(start, kind, end)`` in code points, ``kind`` a place in ``KINDS``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(
        docs.select("doc_id", text_of("text").alias("text")).mapInArrow(
            _scan, f"doc_id {kind}, known array<struct<start:long,kind:int,end:long>>, strings array<struct<start:long,end:long,stratum:int,step:int>>"
        ),
        "secrets",
    )
    counts = defaultdict(dict)
    # at most one row per encoding, power of two of length and step of probability
    for row in scanned.select(F.inline("strings")).groupBy("stratum", "step").count().collect():
        counts[row["stratum"]][row["step"]] = row["count"]
    limits = F.create_map(*[F.lit(v) for pair in ordinary_from(counts).items() for v in pair]) if counts else F.lit(None).cast("map<int,int>")
    random = F.filter("strings", lambda s: s["step"] < F.element_at(limits, s["stratum"]))
    added = F.transform(random, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), s["end"].alias("end")))
    return scanned.select("doc_id", "known", F.array_sort(F.concat("known", added)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern and all spans as text,
    ``kind:start:end`` joined by commas, those of the patterns hashed."""

    def written(spans: str) -> F.Column:
        names = F.array(*[F.lit(k) for k in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> F.Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return secrets(docs).select("doc_id", number(0), number(1), number(2), F.sha2(written("known"), 256).alias("base_sha256"), written("spans").alias("spans"))
