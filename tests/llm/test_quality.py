from __future__ import annotations

import itertools

import numpy as np
import pytest

from ledgerlens.llm import quality


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(5)
    odds, agree, first = rng.normal(size=9), 0.7, np.array([0, 4, 5, 9])
    good, same = quality.chain_marginals(odds, agree, first)
    for a, b in zip(first[:-1], first[1:], strict=True):
        total, alike, weights = np.zeros(b - a), np.zeros(b - a), 0.0
        for labels in itertools.product([0, 1], repeat=int(b - a)):
            pairs = [x == y for x, y in itertools.pairwise(labels)]
            weight = np.exp(np.dot(labels, odds[a:b]) + agree * sum(pairs))
            weights += weight
            total += weight * np.array(labels)
            alike[1:] += weight * np.array(pairs)
        assert good[a:b] == pytest.approx(total / weights)
        assert same[a:b] == pytest.approx(alike / weights)


def test_line_features_by_hand():
    lines = quality.line_features(["Ab cd cd.\n\nX! # 12", None, "", " \n "])
    assert lines.first.tolist() == [0, 2, 3, 4, 5]
    first, second = lines.features[0], lines.features[1]
    assert first[:8] == pytest.approx([1 / 6, 0, 0, 0, 0, 0.2, np.log(4) / 5, 0])
    assert second[:8] == pytest.approx([1, 1 / 3, 1 / 3, 2 / 3, 0, 1 / 30, np.log(4) / 5, 1])
    assert first[16:] == pytest.approx(second[:8])
    assert second[8:16] == pytest.approx(first[:8])
    assert (lines.features[2][8:] == 0).all()


def test_held_out_accuracy_and_odd_texts(spark, make_docs, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality.quality_scores(spark, medium_dir).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)
    field = quality.fit_quality(spark.createDataFrame([("fine.", 1.0)], "text string, label double"))
    docs = make_docs([None, "", "\n\n", "x" * 100_000, "a b\n" * 20_000])
    assert quality.score_quality(docs, field).filter("quality between 0 and 1").count() == 5
    assert quality.score_quality(make_docs([]), field).count() == 0
