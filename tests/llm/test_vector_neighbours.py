"""Near-equal vectors against all pairs compared by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm.vector_neighbours import near_vectors, without_near_copies

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string"


def _brute_force(rows, threshold=0.93):
    """Partners and smallest reachable id of every row, from all pairs."""
    partners, group = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    good = [(i, np.array(v, np.float32).astype(float), label) for i, v, label, _ in rows
            if label is not None and v and len(v) == 64 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in good])
    for x, y in np.argwhere(np.triu(unit @ unit.T >= threshold, 1)):
        (a, _, label), (b, _, other) = good[x], good[y]
        if label == other:
            partners[a] += 1
            partners[b] += 1
            low, high = sorted((group[a], group[b]))
            if low != high:
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (partners[i], group[i]) for i in partners}


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: scattered ones, a large group, copies, and unusable ones."""
    rng = np.random.default_rng(4)
    out = [rng.normal(size=64) for _ in range(400)]
    centre = rng.normal(size=64)
    out += [centre + rng.normal(size=64) * 0.12 for _ in range(300)]
    out += [v + rng.normal(size=64) * 0.15 for v in out[:150]]
    out += [out[5] * 3.0] * 4 + [out[6]] * 60
    out = [[float(x) for x in v] for v in out]
    labels = [i % 2 if i < 400 else 1 for i in range(len(out))]
    bad = [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0, 2.0]]
    out += [*bad, *bad, out[6], out[6]]
    labels += [1] * 14 + [None, None]
    return [(1000 - i, v, label, "kept as it is") for i, (v, label) in enumerate(zip(out, labels))]


@pytest.mark.parametrize("share_rows", [2048, 40])
def test_links_and_groups_are_those_of_all_pairs(spark, rows, share_rows):
    want = _brute_force(rows)
    got = {r.id: (r.n_links, r.component_id) for r in
           near_vectors(spark.createDataFrame(rows, SCHEMA), share_rows=share_rows).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.95 * sum(n for n, _ in want.values())
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.97 * len(want)


def test_one_vector_of_each_group_stays(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    kept = without_near_copies(vectors)
    assert kept.columns == vectors.columns
    assert {r.vec_id for r in kept.collect()} == {r.id for r in near_vectors(vectors).where("kept").collect()}


def test_tables_without_usable_vectors_give_no_links(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert near_vectors(vectors.limit(0)).count() == 0
    lonely = near_vectors(vectors.where("label is null")).collect()
    assert len(lonely) == 2 and all(r.n_links == 0 and r.component_id == r.id and r.kept for r in lonely)
    one = near_vectors(vectors.where("vec_id = 1000")).collect()
    assert [tuple(r) for r in one] == [(1000, 0, 1000, True)]
