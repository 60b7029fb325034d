"""Token alignment, secret scans and whitening against brute force."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitchwire.llm import jobs, secret_scan, token_alignment, whitening

ODD = [None, "", " ", "a ", " a  b", "a  b\n", "<|endoftext|>x </s>", "日𠀀x é 👩‍👩‍👧 ﷺ", "▁a b", "it's we'll\n\n x\r\n\t y", "\x00 \x7f", "ab" * 300, "x ​ y᠎ z ﻿ k", "é ̈x a\x1cb"]


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, jobs.VOCABULARY))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, jobs.PIECES))


def whole_text_groups(text, libraries, byte_of):
    """The groups of one text, encoded whole and cut by the lengths of all tokens."""
    a, b = libraries
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = list(accumulate(map(len, bytes_a))), list(accumulate(map(len, bytes_b)))
    groups, low_a, low_b = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        high_a, high_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((ids_a[low_a:high_a], ids_b[low_b:high_b]))
        low_a, low_b = high_a, high_b
    return groups


def test_alignment_equals_brute_force(spark, libraries):
    rng, odd = random.Random(5), [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
    byte_of = {chr(b): b for b in range(256) if b not in odd} | {chr(256 + i): b for i, b in enumerate(odd)}
    texts = ODD + ["".join(rng.choice("aeth in  ' \n.,09éß中#<|>𠀀") for _ in range(rng.randint(1, 80))) for _ in range(400)] + ["the long road " * 5000]
    groups = [whole_text_groups(t or "", libraries, byte_of) for t in texts]
    links = [Counter((i, j) for a, b in g for i in a for j in b) for g in groups]
    held, best = Counter(pair for mine in links for pair in mine), defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.token_alignment(docs, jobs.vocabulary(), jobs.pieces()).collect()}
    for i, (mine, pairs) in enumerate(zip(groups, links)):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in mine)
        assert got[i] == (
            sum(len(a) for a, _ in mine), sum(len(b) for _, b in mine), len(mine), sum(pairs.values()),
            sum(n for p, n in pairs.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in pairs.items()),
            hashlib.sha256(written.encode()).hexdigest() if mine else "",
        ), texts[i]
    assert token_alignment.token_alignment(docs.limit(0), jobs.vocabulary(), jobs.pieces()).count() == 0


def test_known_secrets():
    # all secrets here are made up for the test
    cases = {
        'x password = "abc123" y': [(2, 0, 20)], "PassWord:abc": [], "api_key: 'aaaaaa'": [(0, 0, 16)], "toKen=abcdefg": [],
        "token=token:abcdefgh": [], "secret=token=ab": [(0, 0, 15)], "AKIA" + "Z" * 16: [(0, 1, 20)], "AKIA" + "Z" * 15: [], "é" + "ab12" * 6: [(1, 2, 25)],
        "token=" + "0f" * 12: [(0, 0, 30), (6, 2, 30)],
    }
    for text, spans in cases.items():
        assert secret_scan.known_spans(text) == spans, text


def test_random_strings_are_found_and_ordinary_ones_left(spark):
    # keys made up for the test
    rng = random.Random(3)
    words = ["payment", "Service", "config", "handler", "international", "users", "Account", "release", "football", "stadium", "2026"]
    keys = ["".join(rng.choice(secret_scan.ENCODINGS[e]) for _ in range(rng.choice([32, 40, 64]))) for e in ("base62", "base64", "base36") for _ in range(100)]
    names = ["".join(rng.choice(words) + rng.choice(["", "/", "_", "7"]) for _ in range(6)) for _ in range(300)]
    rows = [(i, f"see {k} here", "x") for i, k in enumerate(keys)] + [(1000 + i, f"see {n} here", "x") for i, n in enumerate(names)]
    rows += [(5000, None, "x"), (5000, "", None), (5001, "no secret", "x"), (5002, "word " * 100_000 + "AKIA" + "B" * 20, "x")]
    got = defaultdict(list)
    for r in secret_scan.secret_report(spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)).collect():
        got[r["doc_id"]].append(r)
    found = [got[i][0]["spans"] == f"random:4:{4 + len(k)}" for i, k in enumerate(keys)]
    assert sum(found) >= 0.9 * len(keys)
    assert sum(got[1000 + i][0]["spans"] != "" for i in range(len(names))) <= 0.01 * len(names)
    assert len(got[5000]) == 2 and {r["spans"] for r in got[5000]} == {""}
    assert got[5002][0]["spans"] == "access:500000:500024" and got[5002][0]["n_access"] == 1
    assert got[5002][0]["base_sha256"] == hashlib.sha256(b"access:500000:500024").hexdigest()
    assert got[5001][0]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_no_strings_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "plain")], "doc_id long, text string")
    assert [r["spans"] for r in secret_scan.secret_report(docs).collect()] == [""]
    assert secret_scan.secret_report(docs.limit(0)).count() == 0


def test_ordinary_limits_follow_the_share_of_ordinary_strings():
    assert secret_scan.ordinary_from({1: {0: 100}, 2: {0: 1, 40: 99}, 3: {8: 1}}) == {1: 1, 2: 40, 3: 8}


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_rank_one_updates_equal_a_whole_decomposition(size):
    rng = np.random.default_rng(size)
    vectors = np.floor(100 * rng.normal(size=(300, size)) * np.linspace(0.01, 1, size))
    vectors[:, size // 3] = 7
    vectors[150:200] = vectors[:50]
    parts = [whitening.Spectrum(size) for _ in range(3)]
    for i, vector in enumerate(vectors):
        parts[i % 3].add(vector)
    for part in parts[1:]:
        parts[0].merge(part.count, part.mean, part.values, part.vectors)
    scatter = np.cov(vectors.T, bias=True).reshape(size, size) * len(vectors)
    scale = max(np.abs(scatter).max(), 1)
    assert np.abs(parts[0].vectors * parts[0].values @ parts[0].vectors.T - scatter).max() < 1e-11 * scale
    assert np.abs(parts[0].vectors.T @ parts[0].vectors - np.eye(size)).max() < 1e-11


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist(), None) for i in range(200)]
    rows += [(2000, None, "x"), (2001, [float("nan")] * 12, "x"), (2002, [None] * 12, "x"), (2003, [float("inf")] + [0.0] * 11, "x"), (2004, [], "x"), (None, vectors[1].tolist(), "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(4)
    got = whitening.whitened(table).collect()
    x = np.floor(256 * vectors.astype(float))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * (500 + 200 + 1) and {r["n"] for r in got} == {len(fit)}
    ours = np.zeros((500, 4))
    for r in got:
        if r["vec_id"] is not None and r["vec_id"] < 500:
            ours[r["vec_id"], r["component"] - 1] = r["whitened"]
            assert r["deviation"] == int(((len(fit) * x[r["vec_id"]] - fit.sum(axis=0)) ** 2).sum())
            assert abs(r["explained"] * values.sum() / values[-r["component"]] - 1) < 1e-9
    assert np.abs(ours - expected * np.sign((ours * expected).sum(axis=0))).max() < 1e-9
    assert {r["identity_error"] for r in got} == {got[0]["identity_error"]} and got[0]["identity_error"] < 1e-9


def test_whitening_of_odd_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, [1e15, 0.0])], "vec_id long, embedding array<double>")
    assert whitening.whitened(table.limit(0)).count() == 0
    assert whitening.whitened(table.where("vec_id > 5")).count() == 0
    lone = whitening.whitened(table.where("vec_id = 1")).collect()
    assert [(r["component"], r["whitened"], r["deviation"], r["identity_error"]) for r in lone] == [(1, 0.0, 0, 1.0), (2, 0.0, 0, 1.0)]
    assert {r["deviation"] for r in whitening.whitened(table.where("vec_id < 3")).collect()} == {512**2}
    assert None in {r["deviation"] for r in whitening.whitened(table).collect()}
