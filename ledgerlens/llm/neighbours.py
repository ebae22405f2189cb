"""Nearest neighbours by a hierarchical k-means tree, searched best bin first.

A bounded sample of vectors shapes the tree: each node splits its part of the
space among a few centres.  Every vector goes to the leaf that it reaches by
following the nearest centres.  A query keeps the branches it passed by in a
priority queue, nearest first, and so visits leaves in the order in which they
promise neighbours.

How many leaves to visit is measured, not guessed: for some queries the exact
neighbours are found by comparing them with all vectors, and visits are widened
until the leaves seen hold the wanted share of those.  The same number then
serves all queries, except that a query whose leaves hold too few vectors goes on
until there are enough.

Leaves of any size are searched in blocks of bounded size, so a vector with
very many copies costs more blocks but no larger ones.

Vectors that are null or zero, or have null or non-finite components, take no
part; neither do those without an id, nor those of another length than most.
Rows that share an id count once, with the smallest of their vectors.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored

SAMPLE = 20_000
LEAF_ROWS = 500
BRANCHES = 8
BLOCK_ROWS = 4_096
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.96


@dataclass
class Tree:
    """Nodes of the tree: centres of their children, and either the children or the number of a leaf."""

    centres: list[np.ndarray]
    children: list[list[int]]
    leaf: list[int]

    @property
    def leaves(self) -> int:
        return sum(number >= 0 for number in self.leaf)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        result = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.leaf[node] >= 0:
                result[rows] = self.leaf[node]
                continue
            nearest = squared_distances(vectors[rows], self.centres[node]).argmin(axis=1)
            waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node]) if (nearest == i).any()]
        return result

    def visits(self, query: np.ndarray, least: int, rows: np.ndarray | None = None, enough: int = 0) -> list[int]:
        """The first ``least`` leaves for a query, most promising first, and more until their ``rows`` are ``enough``."""
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < least or held < enough):
            _, node = heapq.heappop(queue)
            while self.leaf[node] < 0:
                distances = squared_distances(query[None], self.centres[node])[0]
                nearest = int(distances.argmin())
                for i, child in enumerate(self.children[node]):
                    if i != nearest:
                        heapq.heappush(queue, (float(distances[i]), child))
                node = self.children[node][nearest]
            found.append(self.leaf[node])
            held += int(rows[self.leaf[node]]) if rows is not None else 0
        return found


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all of ``b``, up to rounding."""
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def fit_tree(sample: np.ndarray, leaves: int, seed: int = 0) -> Tree:
    """Split the sample by k-means again and again, the largest part first, until there are ``leaves`` parts."""
    rng = np.random.default_rng(seed)
    tree = Tree([np.empty((0, 0))], [[]], [0])
    parts, ended = [(-len(sample), 0, np.arange(len(sample)))], 1
    while parts and ended < leaves:
        _, node, rows = heapq.heappop(parts)
        centres, nearest = _k_means(sample[rows], min(BRANCHES, leaves - ended + 1), rng)
        if len(centres) < 2:
            continue
        tree.centres[node], tree.leaf[node] = centres, -1
        for i in range(len(centres)):
            child = len(tree.leaf)
            tree.centres.append(np.empty((0, 0)))
            tree.children.append([])
            tree.leaf.append(0)
            tree.children[node].append(child)
            heapq.heappush(parts, (-int((nearest == i).sum()), child, rows[nearest == i]))
        ended += len(centres) - 1
    ends = [node for node, number in enumerate(tree.leaf) if number >= 0]
    for number, node in enumerate(ends):
        tree.leaf[node] = number
    return tree


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    different = np.unique(points, axis=0)
    centres = different[rng.choice(len(different), min(k, len(different)), replace=False)]
    for _ in range(steps):
        nearest = squared_distances(points, centres).argmin(axis=1)
        used = np.unique(nearest)
        centres = np.stack([points[nearest == i].mean(axis=0) for i in used])
    return centres, squared_distances(points, centres).argmin(axis=1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """One ``vec_id`` and ``vector`` for each id that takes part."""
    usable = (
        embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
        .filter("exists(vector, x -> x <> 0)")
    )
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return usable.filter(F.size("vector") == (common["n"] if common else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_rows(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query the row numbers and distances of its ``k`` nearest vectors, ties to smaller ids.

    ``own`` are the queries' ids, which don't count as their neighbours.
    """
    rough = squared_distances(queries, vectors)
    rough[own[:, None] == ids] = np.inf
    scale = np.abs(rough[np.isfinite(rough)]).max(initial=1.0)
    for i, query in enumerate(queries):
        # The quick distances only rule rows out; those left are measured exactly.
        last = np.partition(rough[i], k - 1)[k - 1] if len(ids) > k else np.inf
        rows = np.flatnonzero((rough[i] <= last + 1e-9 * scale) & np.isfinite(rough[i]))
        distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
        order = np.lexsort((ids[rows], distances))[:k]
        yield i, rows[order], distances[order]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def exact_neighbours(queries: pd.DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` for a bounded set of queries, by comparing every pair."""
    kept = [column for column in vectors.columns if column not in ("vec_id", "vector")]
    asked, own = _matrix(queries["vector"]), queries["vec_id"].to_numpy()

    def compare(frames):
        for frame in frames:
            ids, block = frame["vec_id"].to_numpy(), _matrix(frame["vector"])
            for i, rows, distances in nearest_rows(asked, own, block, ids, k):
                yield pd.DataFrame({"query_id": own[i], "vec_id": ids[rows], "score": distances} | {c: frame[c].to_numpy()[rows] for c in kept})

    schema = "query_id long, vec_id long, score double" + "".join(f", {c} long" for c in kept)
    return _best(vectors.mapInPandas(compare, schema), k)


def needed_visits(tree: Tree, queries: pd.DataFrame, truth: pd.DataFrame, target: float) -> int:
    """The fewest leaves to visit for ``target`` of the true neighbours (``query_id``, ``leaf``)."""
    places = []
    by_query = dict(zip(queries["vec_id"], _matrix(queries["vector"]), strict=True))
    for query_id, own in truth.groupby("query_id"):
        order = {leaf: place for place, leaf in enumerate(tree.visits(by_query[query_id], tree.leaves), 1)}
        places += [order[leaf] for leaf in own["leaf"]]
    return int(np.quantile(places, target, method="higher")) if places else 1


def find_neighbours(embeddings: DataFrame, is_query: str, k: int = 10, target: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``embeddings`` (``vec_id``, ``embedding``) that is a query.

    ``is_query`` is an SQL condition on ``vec_id``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the Euclidean distance.
    """
    spark = embeddings.sparkSession
    vectors = stored(usable_vectors(embeddings), "vectors")
    n = vectors.count()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def drawn(most: int, of: int, seed: str):
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, most / max(1, of)) * (1 << 30))

    sample = vectors.filter(drawn(SAMPLE, n, "tree")).select("vector").toPandas()
    tree = fit_tree(_matrix(sample["vector"]), max(1, n // LEAF_ROWS)) if len(sample) else Tree([np.empty((0, 0))], [[]], [0])
    shared = spark.sparkContext.broadcast(tree)

    def assign(frames):
        for frame in frames:
            yield frame.assign(leaf=shared.value.assign(_matrix(frame["vector"])))

    index = stored(vectors.mapInPandas(assign, "vec_id long, vector array<double>, leaf long"), "vector-index")
    queries = index.filter(is_query).select("vec_id", "vector")
    some = queries.filter(drawn(CALIBRATION_QUERIES, queries.count(), "calibration")).toPandas()
    visits = tree.leaves
    if len(some):
        visits = needed_visits(tree, some, exact_neighbours(some, index, k).select("query_id", "leaf").toPandas(), target)

    filled = index.groupBy("leaf").count().toPandas()
    rows = np.zeros(tree.leaves, dtype=np.int64)
    rows[filled["leaf"]] = filled["count"]
    leaf_rows = spark.sparkContext.broadcast(rows)

    def probe(frames):
        for frame in frames:
            # One more than k, since a query meets itself.
            leaves = [shared.value.visits(query, visits, leaf_rows.value, k + 1) for query in _matrix(frame["vector"])]
            yield frame.rename(columns={"vec_id": "query_id"}).assign(leaf=leaves).explode("leaf").astype({"leaf": "int64"})

    probes = queries.mapInPandas(probe, "query_id long, vector array<double>, leaf long")
    # Blocks of a leaf's rows meet blocks of its queries; both are dealt by a hash of the id.
    parts = (
        index.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("row_parts"))
        .join(probes.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("query_parts")), "leaf")
    )

    def dealt(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        return (
            rows.join(parts, "leaf")
            .withColumn(own, F.pmod(F.xxhash64(key), F.col(f"{own}s")))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
            .select("leaf", "row_part", "query_part", key, "vector")
        )

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(block):
            ids, own, rows_of = block["vec_id"].to_numpy(), asked["query_id"].to_numpy(), _matrix(block["vector"])
            for start in range(0, len(own), 256):
                part = slice(start, start + 256)
                for i, rows, distances in nearest_rows(_matrix(asked["vector"][part]), own[part], rows_of, ids, k):
                    found.append(pd.DataFrame({"query_id": own[part][i], "vec_id": ids[rows], "score": distances}))
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})

    keys = ("leaf", "row_part", "query_part")
    found = (
        dealt(probes, "query_id", "query_part", "row_part").groupBy(*keys)
        .cogroup(dealt(index, "vec_id", "row_part", "query_part").groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return find_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id % 100 = 0")
