"""Hard negatives against a brute-force search; the vectors are made up for the tests."""

import math

import numpy as np
import pytest

from adtrail.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, anchors, positives=5, negatives=10):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
            if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, own, label in rows:
        if not anchors(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [(i, -s) for s, i, other in scored if other != label and -30 * p <= -100 * s <= -90 * p][:negatives]
            found += [(anchor, positive, n + 1, i, -p, s) for n, (i, s) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("clustered", [False, True])
def test_negatives_equal_brute_force(spark, monkeypatch, clustered):
    monkeypatch.setattr(mining, "FEWEST_ROWS", 100)
    rand = np.random.default_rng(8)
    vectors = rand.normal(size=(700, 20)) + (4 * rand.normal(size=(5, 20))[rand.integers(0, 5, 700)] if clustered else 0)
    vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(n, v.tolist(), int(n % 3 and rand.integers(0, 4)), "own") for n, v in enumerate(vectors)]
    for n, odd in enumerate([None, [], [None] * 20, [math.nan] * 20, [math.inf] * 20, [0.0] * 20]):
        rows[20 + n] = (20 + n, odd, 1, None)
    rows[40] = (40, rows[40][1], None, None)
    rows.append((None, rows[50][1], 1, None))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sorted(tuple(r) for r in mining.hard_negatives(table, "vec_id % 20 = 0").collect())
    expected = brute_force(rows, lambda i: i % 20 == 0)
    assert len(expected) > 300 and found == expected


def test_empty_tables_and_too_great_components(spark):
    rows = [(n, [1.0, float(n)], n % 2, None) for n in range(6)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert mining.hard_negatives(table.limit(0), "vec_id = 0").count() == 0
    assert mining.hard_negatives(table, "vec_id = 99").count() == 0
    assert mining.hard_negatives(table.where("label = 1"), "vec_id = 1").count() == 0
    with pytest.raises(Exception, match="smaller scale"):
        mining.hard_negatives(spark.createDataFrame([(1, [1e30], 1, None)], SCHEMA), "true").count()
