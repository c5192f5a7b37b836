"""Embedding near-dedup against all comparisons."""

import numpy as np

from lexiclass.llm.embedding_dedup import near_vectors
from lexiclass.llm.small_world import SmallWorld


def test_links_match_all_comparisons(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 500)] + rng.normal(size=(500, 16)) * 0.2
    rows = [(n, v.tolist(), n % 2) for n, v in enumerate(vectors)]
    rows += [(500, rows[0][1], 0), (501, None, 0), (502, [0.0] * 16, 0), (503, [float("nan")] * 16, 1), (504, rows[0][1], None), (505, [1.0], 0)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = np.concatenate([vectors, vectors[:1]])
    unit = usable / np.linalg.norm(usable, axis=1)[:, None]
    label = np.append(np.arange(500) % 2, 0)
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    assert sum(found[n][0] for n in range(501)) >= 0.98 * (near.sum() - 501)
    assert all(found[n] == (0, n, True) for n in range(501, 506))
    assert found[500][1] == found[0][1]


def test_large_group_is_found_whole():
    rng = np.random.default_rng(5)
    vectors = np.ones(32) + rng.normal(size=(700, 32)) * 0.05
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    query, _ = SmallWorld(vectors).within(vectors[:20], 0.9, 8)
    assert len(query) >= 0.99 * 20 * 700
