from __future__ import annotations

import itertools
import re
from collections import Counter
from math import log, log10
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import suffix_tree as st
from ledgerlens.llm.storage import RELEASE_SHUFFLES, shuffles_released, stored_by


def tokens_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def base_scores(texts, learned):
    counts = Counter(t for text, use in zip(texts, learned, strict=True) if use for t in tokens_of(text))
    total, types = sum(counts.values()), len(counts)
    return total, [
        (len(ts), sum(counts[t] > 0 for t in ts), sum(log10((counts[t] + 0.1) / (total + 0.1 * (types + 1))) for t in ts))
        for ts in map(tokens_of, texts)
    ]


def test_counts_and_base_scores_by_brute_force(make_docs):
    texts = ["The cat\x0bsat on the mat", None, "", " \n", "Élan élan THE the", "the cat " * 50, "cat\xa0the", "x" * 10_000]
    docs = make_docs(texts).repartition(3)
    total, expected = base_scores(texts, [i % 3 != 0 for i in range(len(texts))])
    rows = st.score_texts(docs, F.col("doc_id") % 3 == 0).orderBy("doc_id").collect()
    for row, (n, known, base) in zip(rows, expected, strict=True):
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (n, known, total)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] <= 0
    assert st.score_texts(make_docs([]), F.lit(False)).count() == 0
    assert st.score_texts(make_docs(["a", None]), F.lit(True)).filter("score <= 0").count() == 2


def plain_tree(texts):
    """The same tree by dictionaries: a function that gives the probability of a word after some others."""
    grams = Counter(tuple(ts[i : i + n]) for ts in map(tokens_of, texts) for n in range(1, 5) for i in range(len(ts) - n + 1))
    words = {g[0]: n for g, n in grams.items() if len(g) == 1}
    total, states = sum(words.values()), {}

    def chance(context, word):
        if not context:
            return (words[word] - st.DISCOUNT) / total if word in words else st.DISCOUNT * len(words) / total
        shorter = chance(context[1:], word)
        if context not in states:
            return shorter
        given, backoff = states[context]
        return given.get(word, backoff * shorter)

    for length in range(1, 4):
        after = {}
        for gram, n in grams.items():
            if len(gram) == length + 1 and grams[gram[:-1]] >= st.MIN_COUNT:
                after.setdefault(gram[:-1], {})[gram[-1]] = n
        for context, follows in after.items():
            seen = sum(follows.values())
            given = {w: (n - st.DISCOUNT) / seen for w, n in follows.items() if n >= st.MIN_COUNT}
            expected = {w: chance(context[1:], w) for w in given}
            rest, other = 1 - sum(given.values()), max(1 - sum(expected.values()), 1e-9)
            gain = sum(p * log(p / expected[w]) for w, p in given.items()) + rest * log(rest / other)
            if gain >= st.MIN_GAIN + 10 / seen and (length == 1 or context[1:] in states):
                states[context] = given, rest / other
    return chance, states, words


def test_contexts_that_matter_become_states_and_sum_to_one(make_docs):
    rng = np.random.default_rng(4)
    # After "x" comes "y", after "z x" comes "w"; all else is drawn at random.
    texts = []
    for _ in range(400):
        words = rng.choice(list("abcdxz"), 30).tolist()
        for i, (before, word) in enumerate(itertools.pairwise(words)):
            if word == "x" and i + 2 < len(words):
                words[i + 2] = "w" if before == "z" else "y"
        texts.append(" ".join(words))
    rows = st.score_texts(make_docs(texts).repartition(3), F.col("doc_id") % 10 == 0).collect()
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held_out) > 0.9 * sum(r["base_score"] for r in held_out)
    chance, states, words = plain_tree([t for i, t in enumerate(texts) if i % 10])
    assert {len(context) for context in states} >= {1, 2}
    for context in states:
        assert sum(chance(context, word) for word in [*words, "unseen"]) == pytest.approx(1, abs=1e-6)
    for row in rows:
        tokens = tokens_of(texts[row["doc_id"]])
        expected = sum(log10(chance(tuple(tokens[max(0, i - 3) : i]), word)) for i, word in enumerate(tokens))
        assert row["score"] == pytest.approx(expected)


def test_rare_contexts_count_in_large_corpora_too(make_docs):
    rng = np.random.default_rng(5)
    filler = [" ".join(map(str, rng.integers(0, 1000, 50_000))) for _ in range(10)]
    docs = make_docs([*filler, *["salt pepper"] * 6, "salt pepper"])
    row = st.score_texts(docs, F.col("doc_id") == 16).filter("held_out").first()
    # "pepper" follows each of the six "salt", and the text ends after each "pepper".
    assert row["score"] > log10(6 / 500_000) + 2 * log10(0.85)


def test_groups_ask_only_for_words_whose_parts_are_common():
    words, ends = np.arange(1, 101, dtype="<u8"), [100]
    counts = np.where(np.arange(100) < 10, 9, 1).astype("<u8")
    answer = {"step": 0, "bucket": 0, "first": counts.tobytes(), "second": b""}
    row = SimpleNamespace(
        answers=[answer], tokens=np.arange(100, dtype="<u4").tobytes(), words=words.tobytes(), ends=ends, held_out=[False]
    )
    # Of 99 pairs of neighbours, nine have two common words.
    assert len(st.follow(row, st.Root(180, 100), 1)[0]) == 9


def test_groups_stay_in_place_and_shuffles_are_released(spark):
    numbers = spark.range(50).select("id", F.col("id").cast("string").alias("chunk"))
    kept = stored_by(numbers, "test-groups", "chunk", 3)
    joined = kept.join(numbers.drop("id").repartition(3, "chunk").hint("merge"), "chunk")
    assert joined.count() == 50
    # Only the other side is shuffled.
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    before = spark.conf.get(RELEASE_SHUFFLES)
    with shuffles_released(spark):
        assert spark.conf.get(RELEASE_SHUFFLES) == "true"
    assert spark.conf.get(RELEASE_SHUFFLES) == before


def test_held_out_texts_are_likelier_than_by_single_words(spark, medium_dir):
    rows = st.document_scores(spark, medium_dir).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert rows[0] > rows[1]
