from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm import packing
from ledgerlens.llm.encoding import WORD_TOKENIZER, tokenizer_path


def test_plan_uses_every_piece_once_and_fills_exactly():
    rng = np.random.default_rng(3)
    counts = np.zeros(65, dtype=np.int64)
    counts[1:] = rng.integers(0, 3200 // np.arange(8, 72))
    used = np.zeros_like(counts)
    sequences = 0
    for times, lengths in packing.packing_plan(counts):
        assert sum(n * copies for n, copies in lengths) <= 64
        sequences += times
        for n, copies in lengths:
            used[n] += times * copies
    assert (used == counts).all()
    by_volume = -(-int((np.arange(65) * counts).sum()) // 64)
    assert sequences <= by_volume + 1


def test_exact_fill_finds_singles_pairs_and_triples():
    counts = np.bincount([3, 5, 5, 7], minlength=30)
    assert packing.exact_fill(counts, 7) == (7,)
    assert packing.exact_fill(counts, 10) == (7, 3)
    assert packing.exact_fill(counts, 12, most=1) is None
    assert packing.exact_fill(np.bincount([5, 5], minlength=11), 10) == (5, 5)
    assert packing.exact_fill(counts, 15) == (7, 5, 3)
    assert packing.exact_fill(counts, 14) is None
    assert packing.exact_fill(counts, 21) is None


def test_sequences_hold_all_ids_in_place(spark, make_docs):
    texts = ["a b c", None, "", "word " * 100, "Some Text, here.", "a b c", "x " * 39, *["tie"] * 40]
    docs = make_docs(texts).repartition(4)
    pieces, placed = packing.pack_documents(docs, capacity=40)
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    rows = placed.collect()
    assert len(rows) == pieces.count()
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 40
    assert len(ends) == -(-sum(map(len, ids.values())) // 40)
    found = {}
    for row in packing.packed_sequences(docs, capacity=40).collect():
        rest = np.frombuffer(bytes(row["input_ids"]), dtype="<u4").tolist()
        assert len(rest) == row["n_tokens"] == sum(row["lengths"])
        for doc_id, n in zip(row["doc_ids"], row["lengths"], strict=True):
            found.setdefault(doc_id, []).append(rest[:n])
            rest = rest[n:]
    assert {i: sorted(p) for i, p in found.items()} == {
        i: sorted(x[a : a + 40] for a in range(0, len(x), 40)) for i, x in ids.items()
    }


def test_no_documents(make_docs):
    _, placed = packing.pack_documents(make_docs([]))
    assert placed.count() == 0
