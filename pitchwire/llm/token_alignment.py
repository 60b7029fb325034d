"""Which tokens of one tokenizer correspond to which of another.

A byte-level vocabulary (A) and a SentencePiece model (B) cut the same bytes, a
space and the text, in different places. Where both cut, groups of corresponding
tokens end; every A token and B token of a group are linked. How many documents
of the corpus hold a pair of ids linked tells how well the two ids match.

Cuts come from the spans that the libraries report, which are exact except inside
characters: tokens that hold part of a character are placed by their own bytes.
Neither tokenizer joins anything across a single space between other characters,
so texts are cut there, and of many texts at a time each distinct stretch is encoded
once.

The counts of pairs are brought back to the documents by blocks of documents, with
one row per pair and block instead of one per document, so that a pair found in
every document is no more work than others.

Edge cases: a text that is null or empty, or that one of the tokenizers changes, has
no tokens; rows that repeat a ``doc_id`` count and are reported one by one; an empty
table gives no rows; columns other than ``doc_id`` and ``text`` are not read. A very
long text is encoded in pieces, unless it has no single spaces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchwire.llm.corpus import slices, stored, text_of

#: What isn't white space to any of the libraries; U+180E, U+200B and U+FEFF are to some.
_SOLID = r"[^\s᠎​﻿]"
#: A single space that neither tokenizer joins with what stands before it.
_BREAK = re.compile(f"(?<={_SOLID}) (?={_SOLID})")
_SOLID_ENDS = re.compile(f"{_SOLID}(.*{_SOLID})?", re.DOTALL)
#: Characters that are encoded at once.
ENCODED = 1 << 16
#: Bytes of text whose distinct stretches are encoded together.
SHARED_BYTES = 1 << 24
#: A tokens of a block of documents, at least; the block ends with their document.
BLOCK_TOKENS = 1_000_000


def _spread(counts: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n of ``counts``, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, rising, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values[order], first) if len(keys) else values


class Vocabulary:
    """The bytes of each token, and the tokens' ids as text for lists of groups."""

    def __init__(self, tokens: list[bytes], within: str, last: str):
        self.bytes = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.written = np.array([[f"{i}{within}" for i in range(len(tokens))], [f"{i}{last}" for i in range(len(tokens))]], object)

    def ends(self, ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Byte positions where tokens end. The reported spans are coarse: that of a
        token which holds part of a character covers all or none of it. Where a span
        isn't as long as its token, the token's own bytes are counted on from the
        last span that is."""
        sizes, at = self.sizes[ids], np.arange(1, len(ids) + 1)
        known = np.maximum.accumulate(np.where(stops - starts == sizes, at, 0))
        counted = np.append(0, np.cumsum(sizes))
        return np.append(0, stops)[known] + counted[at] - counted[known]


class Stretches:
    """Groups and links of some stretches of text, stretch by stretch."""

    def __init__(self, sizes: np.ndarray, groups: list[str | None], links: np.ndarray, pairs: np.ndarray, times: np.ndarray):
        self.sizes = sizes  # A tokens, B tokens and groups of each
        self.groups = groups  # as text; None if a tokenizer changes the stretch
        self.links, self.pairs, self.times = links, pairs, times  # number of pairs of each; A id << 32 | B id; how often linked

    @staticmethod
    def joined(parts: list[Stretches]) -> Stretches:
        return Stretches(
            np.concatenate([p.sizes for p in parts]), [g for p in parts for g in p.groups],
            *(np.concatenate([getattr(p, name) for p in parts]) for name in ("links", "pairs", "times")),
        )


class Aligner:
    """Aligns texts under two vocabularies."""

    def __init__(self, vocabulary: str, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a, self.b = Tokenizer.from_str(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True  # their strings are ordinary text here
        # The vocabulary writes each byte as a character: itself if printable, else the next one from U+0100 on.
        shown = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        tokens = {i: token for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.tokens_a = Vocabulary([bytes(byte[c] for c in tokens.get(i, "")) for i in range(max(tokens) + 1)], ",", "|")
        self.tokens_b = Vocabulary([
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))
        ], ",", ";")

    def _together(self, words: list[str]) -> Stretches:
        """The groups of each word with a space before it, all encoded as one text.
        Only a single word may have white space at its ends."""
        text = " ".join(words)
        whole, raw = " " + text, b" " + text.encode()
        encoded, mapped = self.a.encode(whole, add_special_tokens=False), self.b.encode(text, return_type="offset_mapping", return_bytes=True)
        ids_a, ids_b = np.array(encoded.ids), np.array(mapped["ids"])
        if any(b"".join(map(v.bytes.__getitem__, ids)) != raw for v, ids in ((self.tokens_a, encoded.ids), (self.tokens_b, mapped["ids"]))):
            if len(words) == 1:
                return Stretches(np.zeros((1, 3), np.int64), [None], *[np.zeros(n, np.int64) for n in (1, 0, 0)])
            half = len(words) // 2
            return Stretches.joined([self._together(words[:half]), self._together(words[half:])])
        spans_a, spans_b = (np.fromiter(chain.from_iterable(o), np.int64).reshape(-1, 2) for o in (encoded.offsets, mapped["offsets"]))
        spans_b += 1  # B adds the space itself
        if len(raw) != len(whole):  # from characters to bytes
            first = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
            spans_a = np.append(first, len(raw))[spans_a]
        ends_a, ends_b = self.tokens_a.ends(ids_a, *spans_a.T), self.tokens_b.ends(ids_b, *spans_b.T)

        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        word_ends = np.cumsum([1 + len(w.encode()) for w in words])
        word = np.searchsorted(word_ends, ends_a[last_a])  # of each group

        # Within a group, equal ids are counted before they are paired.
        keys_a, times_a = _summed(group_a << 32 | ids_a, np.ones(len(ids_a), np.int64))
        keys_b, times_b = _summed(group_b << 32 | ids_b, np.ones(len(ids_b), np.int64))
        kinds_b = np.bincount(keys_b >> 32, minlength=len(word))
        partners = kinds_b[keys_a >> 32]
        at_b = np.repeat((np.cumsum(kinds_b) - kinds_b)[keys_a >> 32], partners) + _spread(partners)
        low = (1 << 32) - 1
        pairs = np.repeat(keys_a & low, partners) << 32 | keys_b[at_b] & low
        links = np.bincount(word, weights=np.bincount(keys_a >> 32, weights=partners, minlength=len(word)), minlength=len(words)).astype(np.int64)

        # Ids in the order of their groups, A before B; the mark after a word's last one is a line end.
        shown_a, shown_b = self.tokens_a.written[last_a.astype(int), ids_a], self.tokens_b.written[last_b.astype(int), ids_b]
        ends = np.flatnonzero(last_b)[np.append(np.flatnonzero(np.diff(word)), len(word) - 1)]
        shown_b[ends] = [f"{i}\n" for i in ids_b[ends].tolist()]
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        groups = "".join(np.concatenate([shown_a, shown_b])[order].tolist()).split("\n")[:-1]
        sizes = np.stack([np.bincount(w, minlength=len(words)) for w in (word[group_a], word[group_b], word)], axis=1)
        return Stretches(sizes, groups, links, pairs, np.repeat(times_a, partners) * times_b[at_b])

    def texts(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """For each text its numbers of A tokens, B tokens and groups, the hash of its
        groups, its pairs and how often each is linked."""
        number: dict[str, int] = {}  # a text's words are kept as numbers only
        words = [np.array([number.setdefault(w, len(number)) for w in _BREAK.split(t)] if t else [], np.int64) for t in texts]
        distinct = list(number) or ["-"]
        inner = [_SOLID_ENDS.fullmatch(w) is not None for w in distinct]
        solid, others = ([w for w, i in zip(distinct, inner) if i == kind] for kind in (True, False))
        known = Stretches.joined([self._together(solid[low:high]) for low, high in slices([len(w) for w in solid], ENCODED)] + [self._together([w]) for w in others])
        place = np.where(inner, np.cumsum(inner) - 1, len(solid) + np.cumsum(~np.array(inner)) - 1)
        changed, first = np.array([g is None for g in known.groups]), np.cumsum(known.links) - known.links
        for mine in (place[w] for w in words):
            if len(mine) == 0 or changed[mine].any():
                yield np.zeros(3, np.int64), "", *[np.zeros(0, np.int64)] * 2
                continue
            distinct, repeats = np.unique(mine, return_counts=True)
            links = known.links[distinct]
            at = np.repeat(first[distinct], links) + _spread(links)
            pairs, times = _summed(known.pairs[at], known.times[at] * np.repeat(repeats, links))
            written = hashlib.sha256(";".join([known.groups[w] for w in mine.tolist()]).encode())
            yield repeats @ known.sizes[distinct], written.hexdigest(), pairs, times


_COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _align(shared):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, held = Aligner(*shared.value), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for low, high in slices(pc.binary_length(batch.column("text")).to_pylist(), SHARED_BYTES):
                part, blocks = batch.slice(low, high - low), []
                sizes, hashes, pairs, times = zip(*aligner.texts(part.column("text").to_pylist()))
                for n_a, *_ in sizes:
                    blocks.append(block)
                    held += n_a
                    if held >= BLOCK_TOKENS:
                        block, held = block + 1, 0
                lists = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(blocks), *map(pa.array, np.array(sizes).T), pa.array([int(t.sum()) for t in times]), pa.array(hashes), pa.array(pairs, lists), pa.array(times, lists)],
                    ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    return align


def _weigh(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums of the documents' links by the counts of their pairs, for one block."""
    docs, counts = docs.combine_chunks(), counts.sort_by("pair")
    known, n, best = (counts.column(c).to_numpy() for c in ("pair", "n", "best"))
    lengths = pc.list_value_length(docs.column("pairs")).to_numpy()
    pairs, times = (pc.list_flatten(docs.column(c)).to_numpy() for c in ("pairs", "times"))
    at = np.searchsorted(known, pairs)
    cuts = np.append(0, np.cumsum(lengths))

    def total(values: np.ndarray) -> pa.Array:
        sums = np.append(0, np.cumsum(values))
        return pa.array(sums[cuts[1:]] - sums[cuts[:-1]], pa.int64())

    matched = [np.zeros(0, np.int64)] * 2 if len(pairs) == 0 else [times * best[at], times * n[at]]
    return docs.drop_columns(["block", "pairs", "times"]).append_column("n_best", total(matched[0])).append_column("count_sum", total(matched[1]))


def token_alignment(docs: DataFrame, vocabulary: str, pieces: bytes) -> DataFrame:
    """Per document ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links,
    groups_sha256, n_best`` (links whose pair no other pair of the same A id exceeds)
    and ``count_sum`` (documents that hold a link's pair, summed over links).
    ``vocabulary`` is the JSON text of A, ``pieces`` the model file of B."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, pieces))
    aligned = stored(
        docs.select("doc_id", text_of("text").alias("text")).mapInArrow(_align(shared), f"doc_id {kind}, block long, {_COUNTS}, pairs array<long>, times array<long>"),
        "aligned",
    )
    in_block = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("docs"))
    totals = in_block.groupBy("pair").agg(F.sum("docs").alias("n"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))  # at most one row per B id
    rated = totals.select("pair", "n", (F.col("n") == F.max("n").over(same_a)).cast("long").alias("best"))
    counts = in_block.join(rated, "pair").select(F.col("block").alias("of_block"), "pair", "n", "best")
    return (
        aligned.groupBy("block").cogroup(counts.groupBy("of_block"))
        .applyInArrow(_weigh, f"doc_id {kind}, {_COUNTS}, n_best long, count_sum long")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    )
