"""Periodic runs against a plain search; all texts are made up for the tests."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from dukkan.llm.periodic_runs import collapse_runs, find_runs, squared_differences

draw = np.random.default_rng(11)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_sums_of_squared_differences():
    blocks, windows = draw.integers(0, 9, (7, 8)), draw.integers(0, 9, (7, 16))
    plain = [[((b - w[k : k + 8]) ** 2).sum() for k in range(8)] for b, w in zip(blocks, windows, strict=True)]
    assert (squared_differences(blocks, windows) == plain).all()


def test_runs_match_a_plain_search():
    for _ in range(400):
        words = draw.integers(0, draw.integers(1, 5), draw.integers(0, 90))
        if len(words) > 9:
            words = np.concatenate([words[:5], np.resize(words[5:], draw.integers(5, 90)), words[:3]])
        assert find_runs(words) == plain_runs(words.tolist())


def test_documents_are_collapsed(spark):
    long = " ".join(map(str, np.resize(draw.integers(0, 10**6, 900), 5000)))
    texts = ["x " + "a b c " * 5 + "a y", "no no no no no no", "a b " * 3, None, "", " \n", long, long, "ha " * 20_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        runs = [(0, 20_000, 1)] if r.doc_id == 8 else plain_runs(words)
        assert [tuple(x) for x in r.runs] == runs
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        assert r.strongest == best
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert rows[0].collapsed == "x a b c y"


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "text string, other string")).where(F.size("runs") > 0).count() == 0
