from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from ledgerlens.llm import decontamination as dc

ITEM = (
    "A carpenter has 17 planks of oak and cuts every one of them into 3 equal pieces. He then sells half of all pieces, "
    "rounded down, to a neighbour who builds a fence. How many pieces does the carpenter keep for the table?"
)


def fewest_edits(pattern, text):
    """Plain dynamic programming over the whole text, with free ends."""
    row = np.zeros(len(text) + 1, dtype=int)
    for i, char in enumerate(pattern):
        new = np.zeros_like(row)
        new[0] = i + 1
        for j, other in enumerate(text):
            new[j + 1] = min(row[j] + (char != other), row[j + 1] + 1, new[j] + 1)
        row = new
    return int(row.min())


def test_matches_equal_brute_force():
    rng = np.random.default_rng(11)
    letters = np.array(list("abcdefgh "))
    item = "".join(rng.choice(letters, 95)).strip()
    index = dc.Segments.of([1], [item])
    for edits in [0, 1, 2, 4, 5, 6, 7, 9, 14] * 4:
        copy = list(dc.normalised(item))
        for _ in range(edits):
            at = int(rng.integers(0, len(copy)))
            copy[at : at + int(rng.integers(0, 2))] = rng.choice(letters[:8], int(rng.integers(0, 2)))
        before = "".join(rng.choice(letters, int(rng.integers(0, 60))))
        text = dc.codes(before + "".join(copy) + "".join(rng.choice(letters, 40)))
        segment, found, _ = index.matches(text, *index.candidates(text))
        for one, pattern in enumerate(index.chars):
            best = fewest_edits(pattern, text)
            if best <= index.edits[one]:
                assert found[segment == one].min() == best
            else:
                assert not (segment == one).any()


def test_leaks_in_documents(spark, make_docs):
    edited = ITEM.replace("carpenter has", "carpenter had").replace("half of", "half off").upper()
    docs = make_docs(
        [f"Before. {ITEM} After.", f"x\n\n{edited}", "Nothing of the kind. " * 500, None, "", ITEM[:104], f"{ITEM} {ITEM}", ITEM[:40]]
    ).withColumnRenamed("lang", "item_id")
    items = [(5, ITEM), (6, "too short"), (7, None), (None, "An item without an id is an item all the same, as anyone can see.")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (4_000_000, 60):
        rows = dc.find_leaks(docs, benchmark, block_chars).orderBy("doc_id").collect()
        assert [(r["doc_id"], r["item_id"], r["segments"], r["matched"]) for r in rows] == [
            (0, 5, 2, 2), (1, 5, 2, 2), (5, 5, 2, 1), (6, 5, 2, 2),
        ]
        assert (rows[0]["edits"], rows[0]["first_at"]) == (0, pytest.approx(8, abs=13))
        kept = dc.without_leaks(docs, benchmark, block_chars)
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 7]
    assert dc.find_leaks(make_docs([]), benchmark).count() == 0
    assert dc.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_excerpts_cut_at_both_ends_leak(spark, make_docs):
    shortest = dc.WINDOW + dc.STEP - 1
    cuts = [(20, len(ITEM) - 20), *((at, at + shortest) for at in range(0, len(ITEM) - shortest + 1, 7))]
    short = ITEM[:100]
    docs = make_docs([f"Before it. {ITEM[a:b]} And after." for a, b in cuts] + [short[20:], short[:80], "Nothing of the kind."])
    benchmark = spark.createDataFrame([(5, ITEM), (6, short)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in dc.find_leaks(docs, benchmark).collect()}
    n = len(cuts)
    assert {(i, 5) for i in range(n)} | {(n, 6), (n + 1, 6)} <= found
    assert [r["doc_id"] for r in dc.without_leaks(docs, benchmark).collect()] == [n + 2]


def test_every_exact_copy_is_found(spark, medium_dir):
    docs, benchmark = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    copies = docs.alias("d").join(benchmark.alias("b"), docs["text"].contains(benchmark["text"]))
    expected = {tuple(r) for r in copies.select("doc_id", "item_id").collect()}
    found = {(r["doc_id"], r["item_id"]) for r in dc.benchmark_leaks(spark, medium_dir).collect()}
    assert expected and expected <= found


def test_items_without_an_id(spark, make_docs):
    other = ITEM.replace("carpenter", "gardener").replace("planks of oak", "rows of leeks")
    items = spark.createDataFrame([(None, ITEM), (None, other), (3, ITEM[::-1])], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(make_docs([f"So: {ITEM}", "Nothing here.", ITEM[::-1]]), items).collect()}
    assert found == {(0, None), (2, 3)}


def test_documents_are_searched_about_a_million_characters_at_a_time(spark, monkeypatch):
    searched = []

    def leaks(index, frame):
        searched.append(frame["text"].str.len().sum())
        return pd.DataFrame({"doc_id": frame["doc_id"].iloc[:1]})

    monkeypatch.setattr(dc, "_leaks", leaks)
    clean = dc._is_clean(SimpleNamespace(value=None)).func(pd.Series(["x" * 100_000] * 40))
    assert sum(searched) == 4_000_000 and max(searched) <= 1_200_000
    assert len(clean) == 40 and (~clean).sum() == len(searched)
