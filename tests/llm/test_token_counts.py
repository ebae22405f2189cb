from __future__ import annotations

from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import token_counts as tc

SCORES = {"▁": -3.0, "▁a": -2.0, "a": -3.0, "b": -3.1, "ab": -4.5, "▁ab": -5.5, "ba": -3.9, "abb": -6.5}


def by_brute_force(word):
    """Best score over all cuts, and the numbers of tokens that reach it."""
    text = tc.WORD_START + word

    @lru_cache(None)
    def best(at):
        if at == len(text):
            return 0.0, frozenset([0])
        size = len(text[at].encode())
        options = [(size * (min(SCORES.values()) - 10), size, at + 1)]
        options += [(SCORES[text[at:end]], 1, end) for end in range(at + 1, len(text) + 1) if text[at:end] in SCORES]
        results = [(score + best(end)[0], {n + more for more in best(end)[1]}) for score, n, end in options]
        top = max(score for score, _ in results)
        return top, frozenset(n for score, ns in results if score > top - 1e-9 for n in ns)

    return best(0)


def test_counts_equal_brute_force():
    trie = tc.TokenTrie(SCORES, max_nodes=40)
    words = ["", "a", "ab", "abb", "abba", "ba", "bab", "ü", "abüba", "aabbab", "abbaabba"]
    for word in words * 3:
        assert trie.count([[word]])[0] in by_brute_force(word)[1]
    for word, n in zip(words, trie.count([[word] for word in words]), strict=True):
        assert n in by_brute_force(word)[1]


def test_shared_beginnings_are_worked_out_once():
    trie = tc.TokenTrie(SCORES)
    trie.count([["abba"]])
    nodes = len(trie.best)
    trie.count([["abbb", "abba"], ["abb"]])
    assert len(trie.best) == nodes + 1


def test_documents(spark, make_docs):
    docs = make_docs(["the cat", None, "", " \n", "the cat the cat", "日本 \U0001f600", "x" * 50_000]).withColumn("n_words", F.lit("clash"))
    rows = [(r["n_words"], r["n_tokens"]) for r in tc.count_tokens(docs).orderBy("doc_id").collect()]
    assert rows[0][0] == 2 <= rows[0][1]
    assert rows[1:4] == [(0, 0)] * 3
    assert rows[4] == (4, 2 * rows[0][1])
    assert rows[5][0] == 2 and rows[6][0] == 1
    assert tc.count_tokens(make_docs([])).count() == 0


def test_probabilities_sum_to_one():
    scores = tc.piece_scores(tc.tokenizer_path(tc.VOCABULARY))
    assert sum(2.718281828459045**s for s in scores.values()) == pytest.approx(1)
