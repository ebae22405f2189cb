"""Groups of similar documents by an exact n-gram Jaccard join.

A document is the set of its word n-grams.  Two documents are linked when their
sets' Jaccard similarity reaches a threshold, and a component is everything
that links lead to.

Similar sets differ in few n-grams.  So if all n-grams are dealt to more parts
than that, by their hashes, two similar sets agree in whole parts.  A set is
known by the hashes of its parts, rarest first, and of as many as it takes for
similar sets to share one.  A part holds several n-grams, so sets that only have
a passage in common hardly ever share any, however many they are.  Then:

1. Documents with equal sets are one node.
2. In the list of each part, nodes are compared with the smallest one only.
   What turns out similar joins up into components.
3. Where a list still holds several components, one member of each is compared
   with one of the largest, until hardly anything joins up any more.
4. What is left are pairs of different components that share parts.  In short
   lists all of them are compared.  In long ones sets are known by their
   differences from one of them, the list's pivot: similar sets lie close to the
   pivot or share differences, and a prefix join, on those, finds the latter.
   So no link that could join two components is lost.

Copies and near copies, however many, thus cost a few comparisons each instead
of one for every pair.

Parts are ranked by the frequency of their rarest n-gram over all documents,
counted in a fixed number of cells.  N-grams that share a cell count together,
which only makes them seem more frequent; any ranking gives the same result.
N-grams, parts and sets are known by 64-bit hashes.

Null and blank texts have no n-grams and stay alone.  A text with fewer words
than n is one n-gram.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text_arrays
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import documents_of, likely_among, stored

CELL_BITS = 20
SHORT_LIST = 16
"""Lists of up to so many sets are compared pair by pair, longer ones through a pivot; both ways find every link."""
_SLICES = 64


def text_grams(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted different n-grams of each text, hashed."""
    buffer, starts = text_arrays.joined([text or "" for text in texts])
    found = text_arrays.words(buffer, starts)
    hashes = found.hashes
    grams = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for place in range(width):
        grams = text_arrays.mix(grams + hashes[place : place + len(grams)])
    result = []
    for first, last in zip(found.first[:-1], found.first[1:], strict=True):
        if last - first >= width:
            result.append(np.unique(grams[first : last - width + 1]))
        else:
            short = np.zeros(min(1, last - first), dtype=np.uint64)
            for word in hashes[first:last]:
                short = text_arrays.mix(short + word)
            result.append(short)
    return result


def gram_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """In how many documents the n-grams of each cell occur; a few megabytes, whatever the corpus."""

    def tally(frames):
        cells = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for frame in text_arrays.small_batches(frames):
            grams = np.concatenate(text_grams(frame["text"].tolist(), width))
            cells += np.bincount(grams >> np.uint64(64 - CELL_BITS), minlength=len(cells))
        parts = np.split(np.minimum(cells, 2**32 - 1).astype("<u4"), _SLICES)
        yield pd.DataFrame({"slice": range(_SLICES), "cells": [part.tobytes() for part in parts]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((1 << CELL_BITS) // _SLICES, dtype="<u8")
        for part in frame["cells"]:
            total += np.frombuffer(part, dtype="<u4")
        return pd.DataFrame({"slice": frame["slice"].iloc[:1], "cells": [np.minimum(total, 2**32 - 1).astype("<u4").tobytes()]})

    schema = "slice int, cells binary"
    rows = docs.select("text").mapInPandas(tally, schema).groupBy("slice").applyInPandas(add, schema).orderBy("slice").collect()
    return np.frombuffer(b"".join(bytes(row["cells"]) for row in rows) or bytes(4 << CELL_BITS), dtype="<u4")


def _node(grams: np.ndarray) -> int:
    """A hash of a set of n-grams."""
    both = text_arrays.mix(np.array([grams.sum(), np.bitwise_xor.reduce(grams)]) + np.uint64(len(grams)))
    return int(text_arrays.mix(both[:1] * np.uint64(3) + both[1:])[0].view(np.int64))


def part_hashes(grams: np.ndarray, frequencies: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of those parts of a sorted set by which every set that is similar to at least ``percent`` shares one.

    How many parts there are depends on the smaller of two sets, by its binary
    digits; where similar sets may have fewer digits, the set is parted for those too.
    Of n and m n-grams, the smaller n, at most ``n * (100 - percent) / percent``
    are in one set only, and so many parts may differ.  All others are equal, and
    the first equal one comes after no more than those that differ.
    """
    n, found = len(grams), []
    times = frequencies[grams >> np.uint64(64 - CELL_BITS)].astype(np.int64)
    for digits in range((-(-percent * n // 100)).bit_length(), n.bit_length() + 1):
        differing = ((1 << digits) - 1) * (100 - percent) // percent
        parts = differing + differing // 8 + 1
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        sums, rarest = np.zeros(parts, dtype=np.uint64), np.full(parts, 1 << 32)
        used = part[first].astype(np.int64)
        sums[used], rarest[used] = np.add.reduceat(grams, first), np.minimum.reduceat(times, first)
        hashes = text_arrays.mix(sums + text_arrays.mix(np.arange(parts) + (digits << 32)))
        found.append(hashes[np.lexsort((hashes, rarest))[: min(differing, n * (100 - percent) // percent) + 1]])
    return np.concatenate(found)


def parted_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document its set's size, hash (``node``) and the hashes of its rarest ``parts``."""
    shared = docs.sparkSession.sparkContext.broadcast(gram_frequencies(docs, width))

    def cut(frames):
        for frame in text_arrays.small_batches(frames):
            sets = text_grams(frame["text"].tolist(), width)
            # Hashes need all 64 bits, which a column of plain numbers with gaps would not keep.
            node = pd.array([_node(grams) if len(grams) else None for grams in sets], dtype="Int64")
            parts = [part_hashes(grams, shared.value, percent).view(np.int64) if len(grams) else [] for grams in sets]
            yield pd.DataFrame({"n": [len(grams) for grams in sets], "node": node, "parts": parts}).assign(doc_id=frame["doc_id"].to_numpy())

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        cut, "n long, node long, parts array<long>, doc_id long"
    )


def lists_with_company(postings: DataFrame, percent: int) -> DataFrame:
    """Those ``postings`` (``token``, ``n``, ``node``) whose token has several, each with the node to compare it with.

    That ``rep``, of size ``rep_n``, is the first node of the list, by ``place``, and
    null for that node itself; where sizes differ too much, the next ones start anew.  Lists are read in order, a row
    at a time, so their length doesn't matter.
    """

    def read(frames):
        held, token, rep, least = None, None, None, 0
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            tokens = frame["token"].to_numpy()
            same = tokens[1:] == tokens[:-1]
            company = np.append(same, False)
            company[1:] |= same
            company[0] |= tokens[0] == token
            # Whether the last row has company only shows with the next frame.
            held, part = frame.iloc[-1:], frame.iloc[:-1][company[:-1]]
            reps, sizes = [], []
            for now, n, node in zip(part["token"].tolist(), part["n"].tolist(), part["node"].tolist(), strict=True):
                if now == token and 100 * min(least, n) >= percent * max(least, n):
                    reps.append(rep)
                else:
                    token, rep, least = now, node, n
                    reps.append(None)
                sizes.append(least)
            yield part.assign(rep=pd.array(reps, dtype="Int64"), rep_n=sizes)
        if held is not None and held["token"].iloc[0] == token:
            n = held["n"].iloc[0]
            similar = 100 * min(least, n) >= percent * max(least, n)
            yield held.assign(rep=pd.array([rep if similar else None], dtype="Int64"), rep_n=least)

    ordered = postings.repartition("token").sortWithinPartitions("token", "place", "n", "node")
    return ordered.select("token", "n", "node").mapInPandas(read, "token long, n long, node long, rep long, rep_n long")


def similar_pairs(pairs: DataFrame, docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose sets are similar enough, built anew from the texts of ``members``."""
    pairs = stored(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    nodes = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
    sets = stored(_sets_of(docs, members.select("node", "doc_id").join(nodes, "node"), width), "compared-sets")
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    return stored(
        pairs.join(sets.selectExpr("node AS b", "grams AS b_grams"), "b")
        .join(sets.selectExpr("node AS a", "grams AS a_grams"), "a")
        .select("a", "b", shared.alias("both"), (F.size("a_grams") + F.size("b_grams")).alias("sizes"))
        .filter(f"100 * both >= {percent} * (sizes - both)")
        .select("a", "b")
        .distinct(),
        "similar",
    )


def differences(postings: DataFrame, docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """How the sets of each list differ from the list's pivot: ``apart`` n-grams, ``grams``, that only one of both has.

    ``postings`` are rows ``token``, ``node``, ``n`` and ``component``.  The pivot is
    the set found in most lists, so lists of the same near copies share theirs.
    """
    busy = postings.groupBy("node").agg(F.count(F.lit(1)).alias("lists"))
    pivots = postings.join(busy, "node").groupBy("token").agg(F.max_by("node", F.struct("lists", "node")).alias("pivot"))
    rows = stored(postings.join(pivots, "token").select("pivot", "node", "n", "component").distinct(), "listed")
    wanted = members.select("node", "doc_id").join(rows.select("node").distinct(), "node")
    sets = stored(_sets_of(docs, wanted, width).dropDuplicates(["node"]), "listed-sets")
    grams = F.concat(F.array_except("grams", "pivot_grams"), F.array_except("pivot_grams", "grams"))
    return stored(
        rows.join(sets, "node")
        .join(sets.select(F.col("node").alias("pivot"), F.col("grams").alias("pivot_grams")), "pivot")
        .select("pivot", "node", "n", "component", F.size("pivot_grams").cast("long").alias("pivot_n"), grams.alias("grams"))
        .withColumn("apart", F.size("grams").cast("long")),
        "differences",
    )


def links_by_pivot(apart: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the components of similar sets, from their ``differences``.

    Sets of n and m n-grams are similar if at most ``(n + m) * (100 - percent) /
    (100 + percent)`` are in one of them only.  That number is what both differ
    from the pivot, less twice the differences they share.  Where it is small
    enough without any shared, both are similar to the pivot, and links to that
    suffice, as they do for any two sets similar to it.  All others share
    differences, the rarest of which come first, and meet at one of their first.
    """
    apart = apart.withColumn("near", F.expr(f"{100 + percent} * apart <= {100 - percent} * (n + pivot_n)"))
    near = apart.filter("near AND node <> pivot")
    keys = ["pivot", "node", "n", "component", "apart", "near"]
    each = apart.select(*keys, F.explode("grams").alias("gram"))
    usual = each.groupBy("pivot", "gram").agg(F.count(F.lit(1)).alias("times"))
    ranked = each.join(usual, ["pivot", "gram"]).groupBy(keys).agg(F.sort_array(F.collect_list(F.struct("times", "gram"))).alias("ranked"))
    placed = stored(
        ranked.select(*keys, F.posexplode("ranked").alias("at", "told"))
        .filter(f"told.times > 1 AND {percent} * at <= {100 - percent} * n")
        .select(*keys, "at", "told.gram"),
        "shared-differences",
    )
    # Twice the differences that two similar sets share at least.
    least = f"a.apart + b.apart - ({100 - percent} * (a.n + b.n)) div {100 + percent}"
    met = (
        # The set nearer to the pivot shows a shared difference in half as many places.
        placed.filter(f"2 * {percent} * at <= {100 - percent} * n").alias("a")
        .join(
            placed.alias("b"),
            F.expr(
                "a.pivot = b.pivot AND a.gram = b.gram AND a.component <> b.component AND NOT (a.near AND b.near)"
                " AND struct(a.apart, a.node) < struct(b.apart, b.node)"
                f" AND 2 * (a.apart - a.at) >= {least} AND 2 * (b.apart - b.at) >= {least}"
            ),
        )
        .selectExpr("a.pivot", "a.node AS a", "b.node AS b")
        .distinct()
    )
    alike = (
        met.alias("met")
        .join(apart.alias("a"), F.expr("met.pivot = a.pivot AND met.a = a.node"))
        .join(apart.alias("b"), F.expr("met.pivot = b.pivot AND met.b = b.node"))
        .filter(f"2 * size(array_intersect(a.grams, b.grams)) >= {least}")
        .select("met.a", "met.b")
    )
    return stored(near.select(F.col("node").alias("a"), F.col("pivot").alias("b")).unionAll(alike).distinct(), "similar")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of all ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's
    own included.
    """
    sets = stored(parted_sets(docs, width, percent), "gram-sets")
    filled = sets.filter("n > 0")
    members = stored(filled.groupBy("node", "n").agg(F.min("doc_id").alias("doc_id")), "set-members")
    nodes = filled.groupBy("node").agg(F.first("n").alias("n"), F.first("parts").alias("parts"))
    tokens = nodes.select(F.explode("parts").alias("token"), F.lit(0).alias("place"), "n", "node")
    lists = stored(lists_with_company(tokens, percent), "postings")

    def by_rep(rows: DataFrame) -> DataFrame:
        return rows.filter("rep IS NOT NULL").selectExpr("greatest(node, rep) AS a", "least(node, rep) AS b").distinct()

    links = similar_pairs(by_rep(lists), docs, members, width, percent)
    postings = lists.select("token", "n", "node")
    for attempt in count():
        components = connected_components(links)
        placed = postings.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # Each time another member speaks for a component, and all others are compared with the largest one's.
        draw = F.struct(F.xxhash64("node", F.lit(attempt)), "n", "node")
        speakers = placed.groupBy("token", "component").agg(F.min(draw).alias("drawn"), F.count(F.lit(1)).alias("size"))
        told = speakers.select("token", (-F.col("size")).alias("place"), "drawn.n", "drawn.node")
        mixed = stored(lists_with_company(told, percent), "mixed-lists")
        found = similar_pairs(by_rep(mixed), docs, members, width, percent)
        # Stars join up in fewer rounds than the links they came from.
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(found)
        # The last few are quicker to find among the pairs below.
        if 100 * found.count() <= links.count():
            break
    open_lists = stored(placed.join(mixed.select("token").distinct(), "token"), "open-lists")
    listed = open_lists.groupBy("token").agg(F.count(F.lit(1)).alias("listed"))
    short = open_lists.join(listed.filter(F.col("listed") <= SHORT_LIST), "token")
    a, b = short.alias("a"), short.alias("b")
    rest = a.join(
        b,
        (F.col("a.token") == F.col("b.token"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.col("a.node") > F.col("b.node"))
        & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")),
    ).selectExpr("a.node AS a", "b.node AS b").distinct()
    found = found.unionAll(similar_pairs(rest, docs, members, width, percent))
    long = open_lists.join(listed.filter(F.col("listed") > SHORT_LIST), "token")
    if not long.isEmpty():
        found = found.unionAll(links_by_pivot(differences(long, docs, members, width), percent))
    if not found.isEmpty():
        components = connected_components(links.unionAll(found))
    owners = members.select("node", "doc_id").join(components, "node")
    smallest = owners.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_node = members.select("node", F.col("doc_id").alias("least_id")).join(
        owners.select("node", "component").join(smallest, "component").select("node", "component_id"), "node", "left"
    )
    return sets.select("doc_id", "n", "node").join(by_node, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "least_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The first document, by ``doc_id``, of each component.

    Rows that share an id stay together, but for exact repetitions.
    """
    firsts = similar_documents(docs, width, percent).filter("doc_id <=> component_id").select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(firsts, docs["doc_id"].eqNullSafe(firsts["_first"]), "left_semi").dropDuplicates()


def _sets_of(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The n-grams of the ``wanted`` nodes, each from its own document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    chosen = likely_among(texts, "id", wanted, "doc_id").join(wanted, F.col("id").eqNullSafe(F.col("doc_id"))).select("node", "text")

    def cut(frames):
        done: set[int] = set()
        for frame in text_arrays.small_batches(frames):
            # The join brought repeated rows together, so most repetitions end here.
            frame = frame[~frame["node"].isin(done)].drop_duplicates()
            grams = text_grams(frame["text"].tolist(), width)
            # Rows that share an id but not their text don't belong to the node.
            real = [len(g) > 0 and _node(g) == node for g, node in zip(grams, frame["node"], strict=True)]
            found = pd.DataFrame({"node": frame["node"][real], "grams": [g.view(np.int64) for g, good in zip(grams, real, strict=True) if good]})
            done.update(found["node"])
            yield found

    return chosen.mapInPandas(cut, "node long, grams array<long>")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 85 % or more."""
    return similar_documents(documents_of(spark, data_dir), width=4, percent=85)
