import random

import numpy as np

from kvartal.llm import vector_links
from kvartal.llm.components import connected_components
from kvartal.llm.cuckoo import CuckooFilter
from kvartal.llm.vector_links import COSINE, Coded, Side, block_size, coded_distances, decode, encode, fit, link_blocks, link_vectors, lists_in_reach, squared_distances


def _groups(n, pairs):
    group = list(range(n))
    for i, j in pairs:
        a, b = group[i], group[j]
        group = [min(a, b) if g in (a, b) else g for g in group]
    return group


def test_vector_links_match_all_pairs(spark):
    r = np.random.default_rng(2)
    centres = r.normal(size=(40, 24))
    x = centres[r.integers(0, 40, 600)] + 0.22 * r.normal(size=(600, 24))
    x[50:60] = x[50]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= COSINE
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 24, [None, *[1.0] * 23], [float("nan")] * 24, [float("inf"), *[0.0] * 23], [1.0, 2.0]]
    rows = [*((i, v.tolist()) for i, v in enumerate(x)), *((600 + i, v) for i, v in enumerate(odd))]
    got = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).toPandas().set_index("vec_id").sort_index()
    assert linked.any() and (got.n_links[:600].to_numpy() == linked.sum(1)).all()
    assert got.component_id[:600].tolist() == _groups(600, np.argwhere(linked).tolist())
    assert (got.n_links[600:] == 0).all() and got.kept[600:].all() and len(got) == 607
    assert link_vectors(spark.createDataFrame(rows[600:], "vec_id bigint, embedding array<double>")).where("n_links = 0").count() == 7


def test_each_length_has_its_links(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (1, [2.0, 0.1, 0.0]), (2, [0.0, 0.0, 1.0]), (3, [1.0, 2.0]), (4, [1.0, 2.0]), (5, [1.0, 0.0]), (6, [-3.0]), (7, [1.0]), (8, [5.0])]
    got = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == [1, 1, 0, 1, 1, 0, 0, 1, 1]
    assert [r.component_id for r in got] == [0, 0, 2, 3, 3, 5, 6, 7, 7]


def test_tables_give_the_distances_of_decoded_vectors():
    x = np.random.default_rng(5).normal(size=(300, 21))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    quantiser = fit(x, 6)
    own, _ = lists_in_reach(x, quantiser.centroids)
    codes, error, square = encode(x, own, quantiser)
    got = coded_distances(x[:40].astype(np.float32), Coded(own, codes, error, square), quantiser)
    assert np.allclose(got.T, squared_distances(x[:40], decode(own, codes, quantiser)), atol=1e-5)


def test_a_large_group_of_near_copies_is_linked_throughout(spark):
    r = np.random.default_rng(4)
    near = np.eye(16)[0] + 0.03 * r.normal(size=(10_500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.r_[near, r.normal(size=(500, 16)) - 3 * np.eye(16)[0]])]
    got = link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).where("vec_id < 10500").toPandas()
    assert (got.n_links == 10_499).all() and (got.component_id == 0).all() and got.kept.sum() == 1


def test_vectors_travel_to_few_tasks_however_many_there_are():
    assert [-(-n // block_size(n, 64)) for n in (30_000, 120_000, 480_000)] == [15, 16, 16]
    assert block_size(10**9, 64) * 64 * 8 <= 16 << 20 and block_size(10**9, 10**6) == 2_048


def test_blocks_searched_in_parts_keep_all_links(monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    r = np.random.default_rng(8)
    x = r.normal(size=(25, 12))[r.integers(0, 25, 300)] + 0.3 * r.normal(size=(300, 12))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    quantiser, ids, copies = fit(x, 9), r.permutation(300), r.integers(1, 4, 300)
    own, _ = lists_in_reach(x, quantiser.centroids)
    coded = Coded(own[140:], *(v[140:] for v in encode(x, own, quantiser)))
    got, n, label = link_blocks(Side(x[:140], ids[:140], copies[:140]), Side(x[140:], ids[140:], copies[140:]), coded, quantiser)
    linked = x[:140] @ x[140:].T >= COSINE
    links = np.zeros(300, int)
    np.add.at(links, got, n)
    assert linked.any() and (links[ids] == np.r_[linked @ copies[140:], copies[:140] @ linked]).all()
    want = _groups(300, [(ids[i], ids[140 + j]) for i, j in np.argwhere(linked)])
    assert _groups(300, zip(got.tolist(), label.tolist(), strict=True)) == want


def test_components_of_chains_and_stars(spark, scratch):
    r = random.Random(3)
    pairs = [(r.randrange(200), r.randrange(200)) for _ in range(120)] + [(i, i + 1) for i in range(200, 260)] + [(299, i) for i in range(270, 299)]
    want = _groups(300, pairs)
    got = dict(connected_components(spark.createDataFrame(pairs, "a bigint, b bigint"), f"{scratch}/c").collect())
    assert got == {i: want[i] for p in pairs if p[0] != p[1] for i in p}


def test_cuckoo_filter_forgets():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64))
    known = CuckooFilter()
    for part in np.array_split(keys, 4):
        known.add(part)
    known = CuckooFilter.from_bytes(known.to_bytes())
    assert known.contains(keys).all() and known.contains(keys + np.uint64(1)).mean() < 0.01
    known.remove(keys[:500])
    assert known.contains(keys[:500]).mean() < 0.05 and known.contains(keys[500:]).mean() > 0.999
