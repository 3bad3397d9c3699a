"""Hard negatives against a plain search with Python integers, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwatch.llm.hard_negatives import Residues, hard_negatives, moduli, scores

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, chunk int"


def plain_search(rows, is_anchor, n_positives=5, n_negatives=3):
    """All rows of the operator's answer, one anchor after another."""
    whole = {}
    for vec_id, vector, label, *_ in sorted((r for r in rows if r[1] is not None and r[2] is not None), key=lambda r: (r[2], str(r[1]))):
        if all(x is not None and math.isfinite(x) for x in vector):
            whole.setdefault(vec_id, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = set()
    for a, (label, vector) in whole.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            hard = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:n_negatives]
            out |= {(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(hard)}
    return out


@pytest.mark.parametrize("size,width", [(0.3, 16), (1e6, 5)])
def test_equals_plain_search(spark, size, width):
    chance = random.Random(3)
    rows = [(i, [chance.gauss(size / 3, size) for _ in range(width)], chance.choice([1, 1, 2, 3]), "x", 1) for i in range(300)]
    # Ties, short, empty and unusable vectors, and a repeated row.
    rows += [(1000 + i, rows[i % 3][1], 1 + i % 2, "x", 1) for i in range(20)] + [rows[0]]
    rows += [(2000, [], 1, "x", 1), (2001, rows[4][1][:3], 2, "x", 1), (2002, None, 1, "x", 1), (2003, rows[5][1], None, "x", 1),
             (2004, [float("nan")] * width, 1, "x", 1), (2005, [float("inf")] * width, 1, "x", 1), (2006, [None] * width, 1, "x", 1)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_search(rows, lambda i: i % 10 == 0)


def test_nothing_to_mine(spark):
    rows = spark.createDataFrame([(0, [3e38], 1, "x", 1)], SCHEMA)
    assert hard_negatives(rows, F.lit(True)).count() == 0
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("width,most", [(3, 1 << 30), (64, 256), (3000, 1 << 25)])
def test_residue_products_are_exact(width, most):
    chance = np.random.default_rng(2)
    a, b = (chance.integers(-most, most, (n, width), endpoint=True) for n in (4, 50))
    a[0], b[0] = most, -most
    primes = moduli(width, width * most * most)
    exact = a.astype(object) @ b.T.astype(object)
    assert (scores(Residues(a, primes), Residues(b, primes), primes, slice(0, 50)) == exact).all()
