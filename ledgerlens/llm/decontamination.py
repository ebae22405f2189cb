"""Passages of a benchmark inside training documents, found despite small edits.

Texts are compared in lower case with white space collapsed.  Every benchmark
item is cut into parts of about a hundred characters, which leave room for edits
that lie close together, and into overlapping windows of ``WINDOW`` characters, one
every ``STEP``.  So every excerpt of an item that has at least ``WINDOW + STEP - 1``
characters holds a whole window, wherever it was cut.  Parts and windows are both
segments, and each may occur with a few edits.  By the q-gram lemma, a place that holds a segment of
length L with at most k edits shares at least L + 1 - q(k + 1) q-grams with it,
all on neighbouring diagonals.  So the shared q-grams are counted in
overlapping bands of diagonals, and only bands that reach the bound are
verified, by an alignment that stays inside the band.

The benchmark is the stated query set: it is taken in blocks of bounded size,
each of which every task can hold, and documents are only read, never shuffled.

Items with fewer than 24 characters are too short to tell a leak from chance
and match nothing, and so do null and empty texts on either side.  Rows that
share an id are treated one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import documents_of
from ledgerlens.llm.text_arrays import mix, small_batches

Q = 12
SEGMENT = 100
WINDOW = 60
STEP = 20
MIN_ITEM = 2 * Q
EDIT_SHARE = 0.06
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 22
_HITS_AT_ONCE = 2_000_000
_CHARS_AT_ONCE = 1 << 20
_RESULT = "doc_id long, item_id long, segments int, matched int, edits int, first_at long"


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def gram_hashes(chars: np.ndarray) -> np.ndarray:
    """A hash of the q-gram that starts at each position (none for the last q - 1)."""
    n = max(0, len(chars) - Q + 1)
    wide, hashes = chars.astype(np.uint64), np.zeros(n, dtype=np.uint64)
    # Doubling: the hash of 12 characters from those of 3 and 6.
    three = wide[: n + 9] + wide[1 : n + 10] * np.uint64(0x100000001B3) + wide[2 : n + 11] * np.uint64(0x9E3779B97F4A7C15)
    six = three[: n + 6] + three[3 : n + 9] * np.uint64(0xBF58476D1CE4E5B9)
    if n:
        hashes = mix(six[:n] + six[6 : n + 6] * np.uint64(0x94D049BB133111EB))
    return hashes


@dataclass
class Segments:
    """A block of benchmark items, cut into segments, with an index of their q-grams."""

    item: np.ndarray
    row: np.ndarray
    is_part: np.ndarray
    chars: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    gram_first: np.ndarray
    gram_segment: np.ndarray
    gram_at: np.ndarray
    maybe: np.ndarray

    @classmethod
    def of(cls, item_ids: list[int | None], texts: list[str | None]) -> Segments:
        item, row, is_part, chars = [], [], [], []
        for number, (item_id, text) in enumerate(zip(item_ids, texts, strict=True)):
            all_chars = codes(normalised(text))
            if len(all_chars) >= MIN_ITEM:
                parts = np.array_split(all_chars, max(1, round(len(all_chars) / SEGMENT)))
                last = len(all_chars) - WINDOW
                windows = [all_chars[at : at + WINDOW] for at in [*range(0, last, STEP), last] if last > 0]
                item += [item_id] * (len(parts) + len(windows))
                row += [number] * (len(parts) + len(windows))
                is_part += [True] * len(parts) + [False] * len(windows)
                chars += [*parts, *windows]
        lengths = np.array([len(c) for c in chars], dtype=np.int64)
        edits = np.minimum((EDIT_SHARE * lengths).astype(np.int64), (lengths - Q) // Q)
        hashes = [gram_hashes(c) for c in chars]
        every = np.concatenate(hashes) if hashes else np.empty(0, dtype=np.uint64)
        order = np.argsort(every, kind="stable")
        grams, first = np.unique(every[order], return_index=True)
        sizes = [len(h) for h in hashes]
        maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        maybe[grams >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(
            np.array(item, dtype=object),
            np.array(row, dtype=np.int64),
            np.array(is_part, dtype=bool),
            chars,
            edits,
            lengths + 1 - Q * (edits + 1),
            grams,
            np.append(first, len(every)),
            np.repeat(np.arange(len(chars), dtype=np.int32), sizes)[order],
            np.concatenate([np.arange(n, dtype=np.int32) for n in sizes] or [np.empty(0, dtype=np.int32)])[order],
            maybe,
        )

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segments and the diagonals at which their bands begin, where enough q-grams are shared."""
        hashes = gram_hashes(text)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), max(0, len(self.grams) - 1))
        real = self.grams[gram] == hashes[at] if len(at) else np.zeros(0, dtype=bool)
        at, gram = at[real], gram[real]
        copies = self.gram_first[gram + 1] - self.gram_first[gram]
        keys, counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(copies), np.arange(_HITS_AT_ONCE, copies.sum(), _HITS_AT_ONCE))
        span = len(text) + 2 * SEGMENT + 2
        for a, b in pairwise([0, *cuts, len(at)]):
            n = copies[a:b]
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            where = np.repeat(self.gram_first[gram[a:b]], n) + nth
            segment = self.gram_segment[where].astype(np.int64)
            # Where the segment would begin; shifted so that it is never negative.
            diagonal = np.repeat(at[a:b], n) - self.gram_at[where] + 2 * SEGMENT
            width = self.edits[segment] + 1
            bands = np.concatenate([diagonal // width, diagonal // width - 1])
            found, times = np.unique(np.tile(segment, 2) * span + bands, return_counts=True)
            keys, inverse = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(inverse, weights=np.concatenate([counts, times]), minlength=len(keys)).astype(np.int64)
        segment = keys // span
        enough = counts >= self.needed[segment]
        segment, band = segment[enough], (keys % span)[enough]
        return segment, band * (self.edits[segment] + 1) - 2 * SEGMENT

    def matches(self, text: np.ndarray, segment: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment, edits and beginning of those candidates in ``text`` that an alignment verifies."""
        results = [np.empty((3, 0), dtype=np.int64)]
        for one in np.unique(segment):
            edits, starts = int(self.edits[one]), begin[segment == one]
            for some in np.array_split(starts, len(starts) // 10_000 + 1):
                found = banded_distance(self.chars[one], text, some, 2 * (edits + 1), edits)
                good = found <= edits
                results.append(np.stack([np.full(good.sum(), one), found[good], np.maximum(some[good], 0)]))
        return tuple(np.concatenate(results, axis=1))


def banded_distance(segment: np.ndarray, text: np.ndarray, starts: np.ndarray, width: int, slack: int) -> np.ndarray:
    """Fewest edits that turn ``segment`` into a part of ``text``, for each of several places.

    The part begins on one of ``width`` diagonals from each of ``starts``, and the
    alignment may leave those by ``slack`` on either side.
    """
    band = np.arange(-slack, width + slack)
    begins = starts[:, None] + band
    costs = np.where((band >= 0) & (band < width), 0, slack + 1) + np.zeros(begins.shape, dtype=np.int64)
    padded = np.concatenate([text, [0]])
    for i, char in enumerate(segment):
        at = begins + i
        inside = (at >= 0) & (at < len(text))
        step = costs + (padded[np.where(inside, at, len(text))] != char)
        step[:, :-1] = np.minimum(step[:, :-1], costs[:, 1:] + 1)
        # Skipping characters of the text costs one each: a running minimum along the band.
        costs = np.minimum.accumulate(step - band, axis=1) + band
    return costs.min(axis=1)


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Broadcast[Segments]]:
    """The benchmark's index in blocks of about ``block_chars`` characters."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("length(text) > 0")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    for block in range(blocks):
        rows = numbered.filter(F.col("block") == block).toPandas()
        ids = [None if pd.isna(i) else int(i) for i in rows["item_id"]]
        yield benchmark.sparkSession.sparkContext.broadcast(Segments.of(ids, rows["text"].tolist()))


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each pair of a document and a benchmark item of which it holds at least one segment.

    Returns ``doc_id``, ``item_id``, how many parts (``segments``) the item has, how
    many ``matched``, their fewest ``edits`` in sum, and about where the first match
    lies in the document's normalised text.  An excerpt that holds no whole part has 0
    ``matched``, and the ``edits`` of its best window.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("length(text) > 0")

    def search(index):
        def leaks(frames):
            for frame in small_batches(frames):
                yield _leaks(index.value, frame)

        return texts.mapInPandas(leaks, _RESULT)

    return reduce(DataFrame.unionAll, map(search, benchmark_blocks(benchmark, block_chars)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``docs`` that hold no segment of the benchmark."""
    for index in benchmark_blocks(benchmark, block_chars):
        docs = docs.filter(_is_clean(index)("text"))
    return docs


def _is_clean(index: Broadcast[Segments]) -> Callable[[str], Column]:
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        rows = pd.DataFrame({"doc_id": range(len(texts)), "text": texts.to_numpy()})
        leaking = [_leaks(index.value, part)["doc_id"] for part in small_batches([rows], size=_CHARS_AT_ONCE)]
        return ~rows["doc_id"].isin(pd.concat(leaking) if leaking else [])

    return clean


def _leaks(index: Segments, frame: pd.DataFrame) -> pd.DataFrame:
    # Documents are laid end to end, so far apart that no segment can reach from one into the next.
    texts = [normalised(text) for text in frame["text"]]
    gap = "\0" * (2 * SEGMENT)
    starts = np.cumsum([0, *(len(text) + len(gap) for text in texts)])
    text = codes(gap.join(texts))

    def doc_of(begin: np.ndarray) -> np.ndarray:
        return np.searchsorted(starts, np.maximum(begin, 0) + SEGMENT // 4, side="right") - 1

    segment, begin = index.candidates(text)
    is_part = index.is_part[segment]
    parts = index.matches(text, segment[is_part], begin[is_part])
    # Windows matter only where a document holds no whole part of the item.
    rows = index.row.max(initial=0) + 1
    settled = np.isin(doc_of(begin) * rows + index.row[segment], doc_of(parts[2]) * rows + index.row[parts[0]])
    windows = index.matches(text, segment[~is_part & ~settled], begin[~is_part & ~settled])
    segment, edits, at = (np.concatenate(both) for both in zip(parts, windows, strict=True))
    doc = doc_of(at)
    hits = pd.DataFrame({"doc": doc, "segment": segment, "edits": edits, "at": np.maximum(at - starts[doc], 0)})
    hits = hits.groupby(["doc", "segment"], as_index=False).min()
    hits["item"] = [index.item[s] for s in hits["segment"]]
    # Items without an id count as one, and no id equals itself as a key only when it is None.
    sizes = Counter(None if pd.isna(item) else int(item) for item in index.item[index.is_part])
    rows = []
    for (doc, item), own in hits.groupby(["doc", "item"], dropna=False):
        whole = own["edits"][index.is_part[own["segment"]]]
        fewest = whole.sum() if len(whole) else own["edits"].min()
        item = None if pd.isna(item) else int(item)
        rows.append((frame["doc_id"].iloc[doc], item, sizes[item], len(whole), int(fewest), int(own["at"].min())))
    columns = [field.split()[0] for field in _RESULT.split(", ")]
    return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "item_id": "Int64"})


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item it comes from."""
    return find_leaks(documents_of(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
