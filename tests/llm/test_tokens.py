"""Byte-pair coding, unigram counts and packing against the tokenizer library."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from pitchwire.llm import byte_pairs, jobs, token_counts

ODD = ["", "  a  b\n\n c\t\td", "<|endoftext|>x<|endoftext|>", "it's we'll 'S 12３ ½ é", "\x85 \x1c a\x1cb ​　x", "\r\n\r\n x", "a" * 300, "😀😀 ﷺ", "\x00\x01 \x7f", "中文字 text"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))


def test_coding_equals_the_library(library):
    coder, rng = byte_pairs.BytePairs(jobs.vocabulary()), random.Random(2)
    texts = ODD + ["".join(rng.choice("aehtinrso ' \n.,09éß中#<|>") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)
        assert byte_pairs.fast_coder(jobs.vocabulary()).encode(text, allowed_special="all") == ids if text in ODD else True


def test_digests_and_columns_equal_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, "a long way " * 20_000])], "doc_id long, text string, ids string")
    tokens = byte_pairs.decoded(byte_pairs.encoded(docs, jobs.vocabulary()), jobs.vocabulary())
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in tokens.select("record.doc_id", tokens["ids"], "decoded").collect():
        assert r["ids"] == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids and r["decoded"] == library.decode(r["ids"], skip_special_tokens=False)
    for r in byte_pairs.coding_digests(docs, jobs.vocabulary()).collect():
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        written, decoded = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (written, decoded)))


def test_digests_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, "a"), (None, "a b")], "doc_id long, text string")
    rows = byte_pairs.coding_digests(docs, jobs.vocabulary()).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in rows) == [(0, 2), (1, 0), (1, 1)]
    assert byte_pairs.coding_digests(docs.limit(0), jobs.vocabulary()).count() == 0


def test_unigram_counts_equal_the_library():
    rng = random.Random(4)
    pieces = {c: -rng.uniform(5, 9) for c in "abcde"} | {"".join(rng.choice("abcde") for _ in range(rng.randint(2, 5))): -rng.uniform(3, 12) for _ in range(200)}
    model = Tokenizer(models.Unigram([("?", 0.0), *pieces.items()], unk_id=0))
    texts = ["".join(rng.choice("abcde") for _ in range(rng.randint(1, 14))) for _ in range(500)]
    assert token_counts.terminal_counts(texts, pieces) == {t: len(model.encode(t).ids) for t in texts}


def test_token_counts_of_odd_rows(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECES), "rb") as file:
        model = file.read()
    docs = spark.createDataFrame([(1, None, "x"), (2, "the the", "x"), (2, "the", None)], "doc_id long, text string, n_tokens string")
    assert sorted(map(tuple, token_counts.token_counts(docs, model).collect())) == [(1, 0, 0), (2, 1, 1), (2, 2, 2)]
    assert token_counts.token_counts(docs.limit(0), model).count() == 0
