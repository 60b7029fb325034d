"""Exact and near duplicates and shared passages against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pitchwire.llm.corpus import _star, components

DOCS = "doc_id long, text string, keep_id string, group_size string"


def words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n)]


def table(spark, texts, ids=None):
    """Documents with two columns that are named like results."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", None) for i, t in zip(ids, texts)], DOCS)


def test_components_match_brute_force(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)] + [(500, i) for i in range(460, 540)]
    label = {x: x for edge in edges if edge[0] != edge[1] for x in edge}
    for a, b in edges:
        if a != b:
            low, high = sorted((label[a], label[b]))
            label = {x: low if own == high else own for x, own in label.items()}
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len(label) and {r["node"]: r["label"] for r in found} == label


def test_ties_of_a_large_component_do_not_multiply(spark):
    ties = spark.createDataFrame([(i, low) for i in range(20, 60) for low in range(5)], "node long, low long")
    moved = _star(ties)
    assert "Join" not in _plan(moved)
    assert moved.count() <= 45


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
