"""The vector index against a search of all pairs, with vectors whose codes lie close and cells of very uneven size."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxstream.llm import vector_search


def vectors_in_groups():
    """Made up for the test: a third of all rows near one point, copies among them, small groups, and rows far from all others."""
    rng = np.random.default_rng(3)
    points = rng.standard_normal((60, 32))
    near = np.concatenate([np.repeat(points[:1], 700, axis=0), np.repeat(points, 20, axis=0)])
    near += 0.05 * rng.standard_normal(near.shape)
    return np.concatenate([near, near[:200], 3 * rng.standard_normal((30, 32))])


@pytest.mark.parametrize("part_values", [1 << 20, 32 * 64])
def test_index_finds_the_neighbours_of_all_pairs(spark, part_values):
    vectors = vectors_in_groups()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 15 == 0, k=10, part_values=part_values).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for i in range(0, len(vectors), 15):
        away = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        true = [j for j in np.lexsort((np.arange(len(vectors)), away)) if j != i][:10]
        got = found.pop(i)
        assert len({v for v, _ in got}) == 10 and got == sorted(got, key=lambda x: (x[1], x[0]))
        assert [score for _, score in got] == pytest.approx(away[[v for v, _ in got]].tolist())
        hits += len({v for v, _ in got} & set(true))
    assert not found and hits >= 0.9 * 10 * len(range(0, len(vectors), 15))


def test_layout_meets_every_code_within_the_radius():
    rng = np.random.default_rng(4)
    layout = vector_search.Layout.cheapest(width=10, code_bits=64, radius=9)
    assert layout.positions > 1 and not layout.complete()
    codes = rng.integers(0, 256, (500, 8), dtype=np.uint8)
    flipped = np.unpackbits(codes, axis=1)
    for row in flipped:
        row[rng.choice(64, 9, replace=False)] ^= 1
    visited = (layout.values(codes)[:, :, None] ^ layout.probes()) == layout.values(np.packbits(flipped, axis=1))[:, :, None]
    assert visited.any(axis=(1, 2)).all()
    assert vector_search.Layout.cheapest(width=10, code_bits=64, radius=40).complete()
