"""Embedding near-duplicates against a comparison of all pairs."""

import numpy as np
import pytest

from roadlens.llm import lattice_dedup
from roadlens.llm.lattice_dedup import decode_e8, e8_neighbours, near_duplicates

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def brute_force(vectors, cosine):
    rows = np.array(vectors, dtype=np.float32).astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= cosine
    component = np.arange(len(rows))
    for _ in rows:
        component = np.array([component[n].min() for n in near])
    return near.sum(axis=1) - 1, component


def clustered(rng, sizes, dims=32):
    vectors = []
    for size in sizes:
        centre = rng.normal(size=dims)
        vectors += [centre + rng.normal(size=dims) * rng.choice([0.05, 0.25]) for _ in range(size)]
    return vectors


@pytest.mark.parametrize("block", [4096, 16])
def test_links_and_groups_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(lattice_dedup, "BLOCK_ROWS", block)  # the smaller one cuts the large cluster
    vectors = clustered(np.random.default_rng(4), [1] * 60 + [2] * 20 + [60])
    vectors += [vectors[-1]] * 3 + [vectors[0] * 5]
    n_links, component = brute_force(vectors, 0.9)
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 32, [1.0, None], [nan] * 32, [inf] + [1.0] * 31, [1.0] * 3]
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v], "other", None)
            for i, v in enumerate([*vectors, *odd])]
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    same = [found[i].n_links == n_links[i] and found[i].component_id == component[i] for i in range(len(vectors))]
    assert np.mean(same) > 0.98
    assert all(found[i].n_links <= n_links[i] for i in range(len(vectors)))
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(rows)))
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values())


def test_empty_table_gives_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_decoding_finds_the_nearest_lattice_point():
    assert e8_neighbours().shape == (240, 8)
    points = np.random.default_rng(2).normal(size=(500, 8)) * 3
    nearest = decode_e8(points)
    assert np.isin(nearest % 1, [0, 0.5]).all() and (nearest.sum(axis=1) % 2 == 0).all()
    own = ((points - nearest) ** 2).sum(axis=1)
    others = ((points[:, None] - nearest[:, None] - e8_neighbours()[None]) ** 2).sum(axis=2)
    assert (own <= others.min(axis=1) + 1e-9).all()
