from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from ledgerlens.llm import similar_texts as st
from ledgerlens.llm.components import connected_components


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def components_of(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def by_brute_force(texts, width, percent):
    sets = [shingles(text, width) for text in texts]
    links = [
        (i, j)
        for i, j in itertools.combinations(range(len(texts)), 2)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    return list(zip(map(len, sets), components_of(len(texts), links), strict=True))


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 50)])
def test_components_equal_brute_force(make_docs, width, percent):
    rng = np.random.default_rng(width)
    texts = [None, "", " \n", "one", "One", "one two", "a a a a a a a a", "x" * 9000]
    passage = " ".join(f"p{i}" for i in range(30))
    for base in range(12):
        words = [f"w{rng.integers(0, 400)}" for _ in range(int(rng.integers(5, 80)))]
        for _ in range(int(rng.integers(1, 9))):
            copy = list(words)
            for _ in range(int(rng.integers(0, 4))):
                copy[int(rng.integers(0, len(copy)))] = f"e{rng.integers(0, 3)}"
            copy = copy[: len(copy) - int(rng.integers(0, 4))]
            texts.append(" ".join(copy) + (f"\n{passage}" if base % 3 == 0 else ""))
    rows = st.similar_documents(make_docs(texts).repartition(5), width, percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == by_brute_force(texts, width, percent)


def test_a_large_group_of_near_copies_equals_brute_force(make_docs):
    # One text with up to three words changed in each copy: some pairs are just similar enough, others just not.
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(70)]
    texts = []
    for _ in range(260):
        copy = list(words)
        for place in rng.integers(0, len(copy), int(rng.integers(1, 4))):
            copy[place] = f"e{rng.integers(0, 500)}"
        texts.append(" ".join(copy[int(rng.integers(0, 3)) :]))
    rows = st.similar_documents(make_docs(texts).repartition(5), 4, 85).orderBy("doc_id").collect()
    expected = by_brute_force(texts, 4, 85)
    assert 20 < len({component for _, component in expected}) < 250
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == expected


@pytest.mark.parametrize("percent", [60, 85])
def test_links_by_pivot_join_what_brute_force_joins(spark, make_docs, percent):
    rng = np.random.default_rng(percent)
    texts = []
    for base in range(3):
        words = [f"b{base}w{i}" for i in range(40)]
        for _ in range(30):
            copy = list(words)
            for place in rng.integers(0, len(copy), int(rng.integers(0, 6))):
                copy[place] = f"e{rng.integers(0, 4)}"
            texts.append(" ".join(copy[int(rng.integers(0, 6)) :]))
    sets = [shingles(text, 2) for text in texts]
    # All sets are in one list, each a component of its own, and differ from the first.
    rows = [(0, i, len(s), i, len(sets[0]), len(s ^ sets[0]), [hash(g) for g in s ^ sets[0]]) for i, s in enumerate(sets)]
    schema = "pivot long, node long, n long, component long, pivot_n long, apart long, grams array<long>"
    links = [(r["a"], r["b"]) for r in st.links_by_pivot(spark.createDataFrame(rows, schema), percent).collect()]
    assert components_of(len(texts), links) == [component for _, component in by_brute_force(texts, 2, percent)]
    assert all(100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) for a, b in links)


def test_few_sets_share_parts_for_a_common_passage():
    rng = np.random.default_rng(4)
    frequencies = np.ones(1 << st.CELL_BITS, dtype="<u4")
    passage = rng.integers(0, 2**64, 60, dtype=np.uint64)
    sets = [np.sort(np.append(passage, rng.integers(0, 2**64, 200, dtype=np.uint64))) for _ in range(60)]
    parts = [set(st.part_hashes(grams, frequencies, 85).tolist()) for grams in sets]
    # All pairs would meet in the passage's n-grams, even if nothing tells that these are frequent.
    assert sum(bool(a & b) for a, b in itertools.combinations(parts, 2)) < 60 * 59 / 2 / 2


@pytest.mark.parametrize("percent", [50, 60, 85])
def test_sets_just_similar_enough_share_a_part(percent):
    rng = np.random.default_rng(percent)
    frequencies = rng.integers(1, 9, 1 << st.CELL_BITS).astype("<u4")
    for n in range(1, 400):
        grams = rng.integers(0, 2**64, n, dtype=np.uint64)
        fewer = grams[: -(-percent * n // 100)]
        a, b = (set(st.part_hashes(np.sort(g), frequencies, percent).tolist()) for g in (grams, fewer))
        assert a & b


def test_a_drifting_chain_stays_one_component(make_docs):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[4 * i : 4 * i + 100]) for i in range(60)] + ["apart from all of these"]
    rows = st.similar_documents(make_docs(texts), 4, 85).orderBy("doc_id").collect()
    assert [r["component_id"] for r in rows] == [0] * 60 + [60]


def test_no_documents(make_docs):
    assert st.similar_documents(make_docs([])).count() == 0


def test_components_of_links(spark):
    rng = np.random.default_rng(8)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (200, 2))] + [(i, i + 1) for i in range(300, 380)]
    expected = components_of(381, links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {n: expected[n] for a, b in links if a != b for n in (a, b)}
    assert len(rows) == len({n for a, b in links if a != b for n in (a, b)})
