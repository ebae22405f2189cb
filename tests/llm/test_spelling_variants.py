from __future__ import annotations

import random

import pyarrow as pa

from ledgerlens.llm import spelling_variants as sv
from ledgerlens.llm import text_arrays


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_brute_force(words, ratio=10):
    forms, rows = {}, {}
    for word, n in words.items():
        near = [other for other in words if differ_by_one(word, other)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        if best is not None and words[best] >= ratio * n:
            forms[word] = best
        rows[word] = (forms.get(word), n, len(near), words[forms[word]] if word in forms else None)
    result = set()
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        result.add((word, form, root, n, n_near, form_n))
    return result


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 6))): draw.choice([1, 2, 9, 10, 100, 1000, 10_000]) for _ in range(500)}
    words |= {"aaaaaaa": 1, "aaaaaa": 10, "aaaaa": 100, "zebra": 5, "x" * 3_000: 2, "x" * 2_999: 3}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in sv.group_variants(table).collect()} == by_brute_force(words)


def test_chains_of_forms_end_at_their_root(spark):
    chain = ["abcdefg", "abcdefh", "abcdeih", "abcdjih", "abckjih", "abckjim"]
    table = spark.createDataFrame([(w, 10**i) for i, w in enumerate(chain)], "word string, n long")
    assert {(r.word, r.root) for r in sv.group_variants(table).collect()} == {(w, chain[-1]) for w in chain}


def test_words_of_documents(spark, make_docs):
    texts = ["Colours, COLOURS colours2colours", "ÉCOLIERS écoliers Écoliers", "shorter", None, "", "under_scores under-scores", "abcdefg " * 100_000]
    found = {r.word: r.n for r in sv.word_counts(make_docs(texts)).collect()}
    assert found == {"colours": 4, "Écoliers": 2, "abcdefg": 100_000}
    assert sv.group_variants(sv.word_counts(make_docs([]))).isEmpty()


def test_large_batches_are_read_in_small_pieces():
    texts = ["é" * (text_arrays.BATCH_BYTES // 4), None, "", "b" * (3 * text_arrays.BATCH_BYTES)] * 5
    batch = pa.record_batch({"doc_id": list(range(20)), "text": texts})
    pieces = list(text_arrays.small_lists([batch.slice(0, 0), batch]))
    assert [i for ids, _ in pieces for i in ids] == list(range(20))
    assert [text for _, found in pieces for text in found] == texts
    sizes = [[len((text or "").encode()) for text in found] for _, found in pieces]
    assert all(sum(found) - max(found) <= text_arrays.BATCH_BYTES for found in sizes)
