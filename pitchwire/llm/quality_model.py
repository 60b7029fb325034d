"""Text quality by a small convolutional network over bytes, in numpy.

A filter is a table of weights for each byte at each of its positions, so its
response is a sum of lookups. Filters slide over overlapping chunks that cover
the whole document; each chunk keeps the strongest response of every filter, and
the mean over the chunks decides the document's probability of being good.

Edge cases: null and empty texts are scored by the bias and a chunk of zero
bytes; rows without a label are scored but never learnt from; with labels of one
class only, or none, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.llm.corpus import slices, text_of

WIDTH, FILTERS, CHUNK = 5, 12, 512
#: Labelled documents of each class to learn from, and chunks taken from each.
SAMPLE, SAMPLE_CHUNKS = 600, 8


@dataclass
class Network:
    filters: np.ndarray  # (position, byte, filter)
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and where it lies."""
        n = chunks.shape[1] - WIDTH + 1
        response = self.filters[0][chunks[:, :n]]
        for i in range(1, WIDTH):
            response += self.filters[i][chunks[:, i : i + n]]
        return response.max(axis=1), response.argmax(axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        chunks, owner = chunked(texts)
        parts = [self.pooled(chunks[i : i + 256])[0] for i in range(0, len(chunks), 256)]
        features = np.tanh(np.concatenate(parts) + self.bias)
        means = np.add.reduceat(features, np.searchsorted(owner, np.arange(len(texts)))) / np.bincount(owner)[:, None]
        return 1 / (1 + np.exp(-(means @ self.weights + self.offset)))


def chunked(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of ``CHUNK`` bytes that overlap by a filter's width, the last one
    filled up with zeros, and the text that each belongs to."""
    data = [t.encode("utf-8", "replace") for t in texts]
    step = CHUNK - WIDTH + 1
    counts = [max(1, -(-(len(d) - WIDTH + 1) // step)) for d in data]
    chunks = np.zeros((sum(counts), CHUNK), np.uint8)
    at = 0
    for d, n in zip(data, counts):
        padded = np.frombuffer(d.ljust(n * step + WIDTH - 1, b"\0"), np.uint8)
        chunks[at : at + n] = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]
        at += n
    return chunks, np.repeat(np.arange(len(texts)), counts)


def train(chunks: np.ndarray, labels: np.ndarray, rounds: int = 12, rate: float = 0.02) -> Network:
    """Fit the network on labelled chunks by Adam. A pooled response depends on
    the bytes below its maximum only, so only those weights move."""
    rng = np.random.default_rng(1)
    net = Network(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.5, FILTERS).astype(np.float32), 0.0
    )
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    params = [net.filters, net.bias, net.weights]
    first, second, t = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(rounds):
        order = rng.permutation(len(chunks))
        for low in range(0, len(order), 64):
            batch = order[low : low + 64]
            x, y = chunks[batch], labels[batch]
            top, place = net.pooled(x)
            hidden = np.tanh(top + net.bias)
            error = (1 / (1 + np.exp(-(hidden @ net.weights + net.offset))) - y) * balance[batch] / len(batch)
            back = error[:, None] * net.weights * (1 - hidden**2)
            slope = np.zeros_like(net.filters)
            for i in range(WIDTH):
                np.add.at(slope[i], (np.take_along_axis(x, place + i, axis=1), np.arange(FILTERS)), back)
            t += 1
            for p, g, m, v in zip(params, (slope, back.sum(axis=0), hidden.T @ error), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= (rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)).astype(np.float32)
            net.offset -= rate * float(error.sum())
    return net


def sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(quality, part)``: chunks spread evenly over at most ``SAMPLE`` labelled
    documents of each class, chosen by a hash of their id."""
    usable = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    few = [usable.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for q in (0, 1)]
    n = F.least(F.lit(SAMPLE_CHUNKS), F.ceil(F.length("text") / CHUNK) + 1).cast("int")
    start = lambda i: (F.greatest(F.length("text") - CHUNK, F.lit(0)) * i / F.greatest(n - 1, F.lit(1))).cast("int") + 1
    return (
        docs.select("doc_id", text_of("text").alias("text"))
        .join(F.broadcast(few[0].union(few[1])), "doc_id")
        .select("quality", F.explode(F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.substring("text", start(i), F.lit(CHUNK)))).alias("part"))
    )


def fitted(docs: DataFrame, labels: DataFrame) -> Network | None:
    rows = sample(docs, labels).toPandas().sort_values(["quality", "part"])
    if rows["quality"].nunique() < 2:
        return None
    pieces = [chunked([part])[0][0] for part in rows["part"]]
    return train(np.array(pieces), rows["quality"].to_numpy(np.float32))


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in slices([len(t) for t in texts]):
                found = net.scores(texts[start:stop]) if net else np.full(stop - start, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start), pa.array(found, pa.float64())], ["doc_id", "score"])

    return score


def quality_scores(docs: DataFrame, network: Network | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(network)
    return docs.select("doc_id", text_of("text").alias("text")).mapInArrow(_scorer(shared), f"doc_id {kind}, score double")
