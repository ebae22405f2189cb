from __future__ import annotations

import numpy as np

from ledgerlens.llm import neighbours


def brute_force(rows, k):
    vectors = {}
    for vec_id, vector, _ in rows:
        if vec_id is None or vector is None or any(x is None or not np.isfinite(x) for x in vector) or not any(vector):
            continue
        vectors[vec_id] = min(vectors.get(vec_id, vector), vector)
    ids = np.array(sorted(vectors))
    all_vectors = np.array([vectors[i] for i in ids], dtype=float)
    found = {}
    for query in ids[ids % 100 == 0]:
        distances = np.sqrt(((all_vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distances)) if ids[i] != query][:k]
        found[int(query)] = [(int(ids[i]), float(distances[i])) for i in order]
    return found


def recall(found, truth):
    got = {}
    for row in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert got.keys() == truth.keys()
    assert all(len(got[q]) == len(truth[q]) for q in truth)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in truth[q]}) for q in truth)
    return hits / sum(map(len, truth.values()))


def test_recall_on_all_embeddings(spark, medium_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()]
    assert recall(neighbours.embedding_neighbours(spark, medium_dir).collect(), brute_force(rows, 10)) >= 0.9


def test_many_copies_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(2)
    rows = [(i, [1.0, 2.0, 3.0] if i % 3 == 0 else rng.normal(size=3).round(3).tolist(), 0) for i in range(3000)]
    rows += [(3000, None, 0), (3100, [0.0, 0.0, 0.0], 0), (3200, [1.0, None, 2.0], 0), (3300, [1.0, float("nan"), 2.0], 0)]
    rows += [(3400, [1.0], 0), (None, [1.0, 2.0, 3.0], 0), (300, [1.0, 2.0, 3.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf int")
    truth = brute_force([r for r in rows if r[0] != 3400], 10)
    found = neighbours.find_neighbours(df, "vec_id % 100 = 0").collect()
    assert recall(found, truth) >= 0.9
    copies = [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 300]
    assert copies == truth[300]


def test_outliers_among_clusters_get_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 100)
    outliers = {300: [90.0, 90.0], 1: [91.0, 90.0], 2: [90.0, 93.0]}
    rows = [(i, outliers.get(i, [float(i % 5), 1.0]), 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf int")
    assert recall(neighbours.find_neighbours(df, "vec_id % 100 = 0").collect(), brute_force(rows, 10)) >= 0.9


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert neighbours.find_neighbours(spark.createDataFrame([], schema), "vec_id % 100 = 0").count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], schema)
    found = neighbours.find_neighbours(few, "vec_id % 100 = 0").orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 2), (2, 1)]
