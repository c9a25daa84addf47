"""Similarity joins and components against brute force on small made-up data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stationlake.llm import shingle_join
from stationlake.llm.components import connected_components
from stationlake.llm.embedding_links import link_embeddings


def _components(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(50, 50), (60, 61), (61, 60), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert {r["node"]: r["component"] for r in found} == _components({n for x in real for n in x}, real)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _near_texts(prose):
    """Copies with growing numbers of changed words around the threshold, short and odd texts."""
    rng, rows = random.Random(4), []
    for family, size in enumerate((12, 60, 300, 2500)):
        words = prose(100 + family, size).split()
        for k in range(14):
            own = list(words)
            for _ in range(rng.randint(0, max(1, size // 40))):
                own[rng.randrange(size)] = f"w{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(own)))
    more = [None, "", "  \n", "one", "ONE", "one two three", "one two  three", "one two three four", "é è", "É è", rows[3][1], rows[3][1].upper()]
    return rows + [(1000 - k, t) for k, t in enumerate(more)]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_shingle_join_against_all_pairs(documents, prose, monkeypatch, words, percent):
    monkeypatch.setattr(shingle_join, "PIECE_DOCUMENTS", 5)  # so that families are split
    rows, sets = _near_texts(prose), {}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in rows:
        own = (text or "").translate(lower).split()
        sets[i] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _components(ids, links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.link_documents(documents(rows), words, percent).collect()}
    assert found == {i: (len(sets[i]), expected[i]) for i in ids}
    kept = shingle_join.drop_near_duplicates(documents(rows + [(None, "one")]), words, percent)
    assert kept.columns == ["doc_id", "text", "h1", "component"]
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == [i for i in ids if expected[i] == i]
    assert kept.where("doc_id is null").count() == 1


def test_tree_finds_every_link():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, (3, 200)).astype(np.uint64)
    sets = []
    for k in range(90):
        own = base[k % 3].copy()
        own[:rng.integers(0, 30)] = rng.integers(0, 2**63)
        sets.append(np.unique(own))
    links = [(a, b) for a in range(90) for b in range(a) if (c := len(np.intersect1d(sets[a], sets[b]))) * 100
             >= 85 * (len(sets[a]) + len(sets[b]) - c)]
    found = shingle_join.tree_links(np.arange(90), sets, 85)
    assert _components(range(90), found.itertuples(index=False)) == _components(range(90), links)


def test_empty_documents_table(documents):
    assert shingle_join.link_documents(documents([])).count() == 0


def test_embedding_links_against_all_pairs(spark):
    rng, rows = np.random.default_rng(3), []
    for _ in range(40):
        center = rng.normal(size=24)
        for _ in range(rng.integers(1, 12)):
            rows.append((center + rng.normal(size=24) * rng.choice([0, 0.05, 0.15, 0.3])).astype(float).tolist())
    rows += [rows[5], rows[5], [2 * x for x in rows[5]], None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23,
             [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], [1e300] * 24, [1e-300] * 24]
    frame = spark.createDataFrame([(k, v, "x") for k, v in enumerate(rows)], "vec_id long, embedding array<double>, id string")
    usable = {k: np.array(v) for k, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)}
    units = {k: (v / np.abs(v).max()) / np.linalg.norm(v / np.abs(v).max()) for k, v in usable.items()}
    links = [(a, b) for a in units for b in units if a < b and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.95]
    expected, n_links = _components(range(len(rows)), links), np.bincount(np.array(links).ravel(), minlength=len(rows))
    found = link_embeddings(frame).collect()
    assert len(found) == len(rows) and len(links) > 50
    wrong = [r for r in found if (r["n_links"], r["component_id"], r["kept"])
             != (n_links[r["vec_id"]], expected[r["vec_id"]], expected[r["vec_id"]] == r["vec_id"])]
    assert len(wrong) <= 0.02 * len(rows)  # groups bring almost all pairs at the very threshold together
    assert link_embeddings(frame.limit(0)).count() == 0
