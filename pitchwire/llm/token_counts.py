"""Token counts under a unigram vocabulary, without tokenising every word.

The distinct words of many texts are taken in sorted order, which walks their
trie depth first. The best score of every prefix is kept on the way, so a prefix
that words share is scored once, and the token count at a word's end is stored.
A document's count is then the sum over its words.

Pieces come from a SentencePiece file. Their log probabilities follow Zipf's law
by rank, as the file of a merge vocabulary holds ranks only. A character without
a piece costs one token for each of its UTF-8 bytes.

Edge cases: null reads as empty text, which has no tokens; repeated rows are
counted one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.llm.corpus import slices, text_of

WORD_START = "▁"
#: Words whose counts a task remembers at a time.
REMEMBERED = 1_000_000


def unigram_scores(model: bytes) -> dict[str, float]:
    """Log probability of each ordinary piece of a SentencePiece model."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(len(pieces)) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    plain.sort(key=lambda i: -pieces.get_score(i))
    total = sum(1 / (rank + 10) for rank in range(len(plain)))
    return {pieces.id_to_piece(i): -math.log((rank + 10) * total) for rank, i in enumerate(plain)}


def terminal_counts(words: list[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens on the best path of each word."""
    longest, worst = max(map(len, scores)), min(scores.values()) - 10
    best, tokens, done, found = [0.0], [0], "", {}
    for word in sorted(words):
        shared = len(commonprefix((done, word)))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            top, count = best[end - 1] + size * worst, tokens[end - 1] + size
            for start in range(max(0, end - longest), end):
                if (score := scores.get(word[start:end])) is not None and (score := score + best[start]) > top:
                    top, count = score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        found[word], done = tokens[-1], word
    return found


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, known = shared.value, {}
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in slices([len(t) for t in texts], 1 << 22):
                words = [[WORD_START + w for w in t.split()] for t in texts[start:stop]]
                if len(known) > REMEMBERED:
                    known = {}
                known |= terminal_counts(list({w for own in words for w in own} - known.keys()), scores)
                totals = [sum(map(known.__getitem__, own)) for own in words]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, stop - start), pa.array(map(len, words), pa.int64()), pa.array(totals, pa.int64())],
                    ["doc_id", "n_words", "n_tokens"],
                )

    return count


def token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(unigram_scores(model))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of("text").alias("text")).mapInArrow(_counter(shared), f"doc_id {kind}, n_words long, n_tokens long")
