"""Hard negatives against a plain search; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from dukkan.llm.hard_negatives import Residues, exact_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string, slice string"
draw = np.random.default_rng(12)


def test_products_are_exact():
    for size, width in ((3, 7), (200, 64), (2**27, 200)):
        left, right = draw.integers(-size, size, (5, width)), draw.integers(-size, size, (9, width))
        assert (exact_products(Residues(left), Residues(right)) == left @ right.T).all()


def test_negatives_match_a_plain_search(spark):
    centres = draw.normal(0, 1, (3, 6))
    rows = [(i, (centres[i % 3] + draw.normal(0, 0.7, 6)).round(1).tolist(), int(draw.integers(0, 3)), "a", "b") for i in range(150)]
    rows += [(60, rows[60][1], rows[60][2], "a", "b"), (61, rows[61][1], rows[61][2], "a", "b")]  # repeated rows
    odd = [(300, None, 1), (301, [None] * 6, 1), (302, [float("nan")] * 6, 1), (303, [1.0] * 6, None), (None, [1.0] * 6, 1), (310, [], 1), (320, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + [(*r, None, None) for r in odd], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    expected = []
    for i, (anchor, _, label, *_) in enumerate(rows):
        if anchor % 10:
            continue
        scores = whole @ whole[i]
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if j != i and rows[j][2] == label][:5]:
            inside = [j for j in order if rows[j][2] != label and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            expected += [(anchor, rows[p][0], k + 1, rows[j][0], scores[p], scores[j]) for k, j in enumerate(inside[:3])]
    assert sorted(map(tuple, found)) == sorted(expected) and expected


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
