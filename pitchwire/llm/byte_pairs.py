"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has one encoding, so it has one last token. That
token is the longest match ending there whose predecessor, the last token of the
remaining prefix, could stand before it: no merge of an earlier rank would have
crossed their border. One pass over the matches stores the last token of every
prefix; following them back from the end gives the ids that merging pair by pair
would give.

Edge cases: null reads as empty text, which has no ids; special tokens written
out in a text get their own id.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.llm.corpus import slices, text_of

#: White space as Unicode has it, which the pattern module counts a little wider.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that a space begins and none crosses; each splits into pre-tokens alone.
_COARSE = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces whose ids a task remembers at a time.
REMEMBERED = 400_000


def _byte_letters() -> dict[str, int]:
    """The letter that the vocabulary file writes for each byte: printable
    Latin-1 characters stand for themselves, the rest follow from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder of one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str):
        """``vocabulary`` is the file's JSON text."""
        spec, letters = json.loads(vocabulary), _byte_letters()
        read = lambda token: bytes(letters[c] for c in token)
        self.token = {i: read(t) for t, i in spec["model"]["vocab"].items()}
        ids = {t: i for i, t in self.token.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merged: dict[tuple[int, int], int] = {}  # rank of a pair
        self.parts: dict[int, tuple[int, int, int]] = {}  # rank, left and right of a token
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = (ids[read(t)] for t in (pair if isinstance(pair, list) else pair.split(" ")))
            self.merged[left, right] = rank
            self.parts.setdefault(ids[self.token[left] + self.token[right]], (rank, left, right))
        self.matches = ahocorasick.Automaton()
        for i, token in self.token.items():
            self.matches.add_word(token.decode("latin-1"), (len(token), i))
        self.matches.make_automaton()
        self.size = {i: len(token) for i, token in self.token.items()}
        self.token |= {i: t.encode() for t, i in self.special.items()}
        self._special = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self._fits: dict[int, bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}

    def _borders(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """Tokens that touch one end of ``token`` while it is merged, innermost
        first: ``(id, rank that made it, rank that absorbed it)``."""
        steps, end = [], len(self.merged)
        while token in self.parts:
            rank = self.parts[token][0]
            steps.append((token, rank, end))
            token, end = self.parts[token][side], rank
        return [(token, -1, end), *reversed(steps)]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their bytes are merged.
        They don't if two tokens that touch at the border at some moment form a
        pair whose turn comes while both are there; a tie goes to the left."""
        for a, a_from, a_to in self._borders(left, 2):
            for b, b_from, b_to in self._borders(right, 1):
                rank = self.merged.get((a, b))
                if rank is not None and max(a_from, b_from) <= rank < a_to and rank <= b_to:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token."""
        last, fits, done = [-1] * (len(piece) + 1), self._fits, 0
        for end, (size, token) in self.matches.iter(piece.decode("latin-1")):
            end += 1
            if end == done:  # matches of one end come longest first
                continue
            if size < end:
                left = last[end - size]
                if left < 0:
                    continue
                pair = left << 32 | token
                if (apart := fits.get(pair)) is None:
                    apart = fits[pair] = self.fits(left, token)
                if not apart:
                    continue
            last[end], done = token, end
        ids, end, size = [], len(piece), self.size
        while end:
            ids.append(last[end])
            end -= size[last[end]]
        return tuple(ids[::-1])

    def _ids(self, piece: str) -> tuple[int, ...]:
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        ids: tuple[int, ...] = ()
        for part in _PRE_TOKENS.findall(piece):
            if (own := self._known.get(part)) is None:
                own = self.encode_piece(part.encode("utf-8", "replace"))
                if len(part) < 64:
                    self._known[part] = own
            ids += own
        if len(piece) < 64:
            self._known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a text, as the library gives them without special tokens added."""
        ids: list[int] = []
        at, known = 0, self._known
        for found in [*(self._special.finditer(text) if self._special else ()), None]:
            for piece in _COARSE.findall(text, at, found.start() if found else len(text)):
                ids += known.get(piece) or self._ids(piece)
            if found:
                ids.append(self.special[found.group()])
                at = found.end()
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.token.__getitem__, ids)).decode("utf-8", "replace")


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


_open: dict[int, BytePairs] = {}


def coder(vocabulary: str) -> BytePairs:
    """The coder of a vocabulary, built once in each Python process."""
    key = hash(vocabulary)
    if key not in _open:
        _open.clear()
        _open[key] = BytePairs(vocabulary)
    return _open[key]


def _encoder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = coder(shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in slices([len(t) for t in texts], 1 << 22):
                part = batch.slice(start, stop - start)
                ids = pa.array([pairs.encode(t) for t in texts[start:stop]], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("record"), ids], ["record", "ids"])

    return encode


def _decoder(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = coder(shared.value)
        for batch in batches:
            for start, stop in slices(pc.list_value_length(batch.column("ids")).to_pylist(), 1 << 20):
                part = batch.slice(start, stop - start)
                texts = pa.array([pairs.decode(i) for i in part.column("ids").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("record"), part.column("ids"), texts], ["record", "ids", "decoded"])

    return decode


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``record`` (the whole row) and ``ids``, the token ids of its ``text``."""
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"] or [F.lit(None).alias("none")])
    rows = docs.select(record.alias("record"), text_of("text").alias("text"))
    return rows.mapInArrow(_encoder(docs.sparkSession.sparkContext.broadcast(vocabulary)), f"record {rows.schema['record'].dataType.simpleString()}, ids array<int>")


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``record``, ``ids`` and the text that the ids stand for, as ``decoded``."""
    return tokens.select("record", "ids").mapInArrow(
        _decoder(tokens.sparkSession.sparkContext.broadcast(vocabulary)),
        f"record {tokens.schema['record'].dataType.simpleString()}, ids array<int>, decoded string",
    )


def _digester(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = coder(shared.value)
        for batch in batches:
            sizes, ids_hashes, text_hashes = [], [], []
            for text in batch.column("text"):
                ids = pairs.encode(text.as_py())
                sizes.append(len(ids))
                ids_hashes.append(hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
                text_hashes.append(hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
            columns = [pa.array(sizes, pa.int64()), pa.array(ids_hashes, pa.string()), pa.array(text_hashes, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def coding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and hashes of its ids and of the text
    they decode to, to compare tokenised corpora without moving them. Ids and decoded
    texts stay in the task that makes them."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of("text").alias("text")).mapInArrow(
        _digester(docs.sparkSession.sparkContext.broadcast(vocabulary)), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def fast_coder(vocabulary: str):
    """The same vocabulary in a compiled library, for jobs that need only ids:
    a token's id grows with the rank of the merge that makes it."""
    spec, letters = json.loads(vocabulary), _byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding("corpus", pat_str=_PRE_TOKENS.pattern, mergeable_ranks=ranks, special_tokens=special)
