"""Packing documents into training sequences of fixed capacity.

Only lengths decide what fits together, and there are at most ``capacity``
different ones.  So the plan is made from the number of pieces of each length,
whatever the corpus's size: for the gap a piece leaves, a single length, a pair
or a triple that fills it exactly is looked up and used as often as all its
lengths are available; what is left is packed by best fit.  The plan says which
copies of a length go where, and every piece then finds its own place by its
rank among the pieces of its length.

A null text counts as empty: such a document is its end id alone.  Documents
longer than the capacity are cut; all others stay whole.  Rows that share a
``doc_id`` are packed one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import WORD_TOKENIZER, encoder
from ledgerlens.llm.storage import documents_of, stored

CAPACITY = 4096

_PIECE_SCHEMA = (
    "part int, row long, doc_id long, piece int, start long, length int, nth long, ids_crc32 long, ids binary"
)
_RUN_COLUMNS = ("length", "first_rank", "n", "each", "first_sequence", "offset")


def exact_fill(counts: np.ndarray, gap: int, most: int = 3) -> tuple[int, ...] | None:
    """Up to ``most`` (one, two or three) available lengths that sum to ``gap``; None if there are none.

    ``counts[n]`` says how many pieces of length n are left.
    """
    if gap < 1:
        return None
    if counts[gap]:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, int] | None:
        larger = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        fits = (counts[larger] > 0) & (counts[total - larger] > 0) & ((2 * larger != total) | (counts[larger] > 1))
        at = int(np.argmax(fits)) if len(fits) else 0
        return (int(larger[at]), int(total - larger[at])) if len(fits) and fits[at] else None

    if most > 1 and (found := pair(gap, gap)):
        return found
    if most < 3:
        return None
    for largest in np.flatnonzero(counts[: gap - 1])[::-1]:
        if 3 * largest < gap:
            break
        counts[largest] -= 1
        rest = pair(gap - int(largest), int(largest))
        counts[largest] += 1
        if rest:
            return (int(largest), *rest)
    return None


def packing_plan(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1``.

    Returns (number of sequences, [(length, copies in each), ...]) entries.
    Filling gaps with pairs and triples uses up short pieces, which long ones
    may need more; so the shortest of the plans with and without them is taken.
    """
    plans = [_plan(counts, most) for most in (3, 2, 1)]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _plan(counts: np.ndarray, most: int) -> list[tuple[int, list[tuple[int, int]]]]:
    counts, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    plan: list[tuple[int, list[tuple[int, int]]]] = []

    def use(lengths: list[tuple[int, int]]) -> None:
        times = min(int(counts[n]) // copies for n, copies in lengths)
        for n, copies in lengths:
            counts[n] -= times * copies
        plan.append((times, lengths))

    if counts[capacity]:
        use([(capacity, 1)])
    for longest in range(capacity - 1, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            fill = exact_fill(counts, capacity - longest, most)
            counts[longest] += 1
            if fill is None:
                break
            lengths, copies = np.unique([longest, *fill], return_counts=True)
            use([(int(n), int(c)) for n, c in zip(lengths[::-1], copies[::-1], strict=True)])
    while len(left := np.flatnonzero(counts)):
        gap, lengths = capacity, []
        while gap and len(fitting := left[: np.searchsorted(left, gap, side="right")]):
            length = int(fitting[-1])
            copies = min(gap // length, int(counts[length]))
            lengths.append((length, copies))
            gap -= copies * length
            left = left[left < length]
        use(lengths)
    return plan


def plan_runs(plan: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences, and at what offset."""
    rows, used, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for length, copies in lengths:
            first = used.get(length, 0)
            rows.append((length, first, times * copies, copies, sequence, offset))
            used[length] = first + times * copies
            offset += length * copies
        sequence += times
    return pd.DataFrame(rows, columns=_RUN_COLUMNS, dtype=np.int64).sort_values(["length", "first_rank"], ignore_index=True)


def place(runs: pd.DataFrame, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces of the given lengths and ranks."""
    # Runs follow each other by length and rank, so a running count over all lengths orders both.
    ends = runs["n"].cumsum().to_numpy()
    first_of = np.searchsorted(runs["length"].to_numpy(), length, side="left")
    before = np.concatenate([[0], ends])[first_of]
    run = runs.iloc[np.searchsorted(ends, before + rank, side="right")]
    nth = rank - run["first_rank"].to_numpy()
    each = run["each"].to_numpy()
    return run["first_sequence"].to_numpy() + nth // each, run["offset"].to_numpy() + length * (nth % each)


def _pieces(frames: Iterator[pd.DataFrame], tokenizer: str, end_id: int, capacity: int) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    part, row = TaskContext.get().partitionId(), 0
    encode = encoder(tokenizer, keeps_spaces=False).encode_batch
    end = np.array([end_id], dtype="<u4").tobytes()
    seen = np.zeros(capacity + 1, dtype=np.int64)
    for frame in frames:
        for at in range(0, len(frame), 256):
            some, rows = frame.iloc[at : at + 256], []
            for doc_id, ids in zip(some["doc_id"], encode(some["text"].tolist()), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[start : start + 4 * capacity]
                    n = len(cut) // 4
                    doc = None if pd.isna(doc_id) else int(doc_id)
                    rows.append((part, row, doc, piece, start // 4, n, int(seen[n]), zlib.crc32(cut), cut))
                    seen[n] += 1
                    row += 1
            out = pd.DataFrame(rows, columns=[f.split()[0] for f in _PIECE_SCHEMA.split(", ")])
            yield out.astype({"doc_id": "Int64"})


def pack_documents(
    docs: DataFrame, tokenizer: str = WORD_TOKENIZER, end_id: int = 1, capacity: int = CAPACITY
) -> tuple[DataFrame, DataFrame]:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` ids.

    Returns two tables that share the key (``part``, ``row``): every piece with
    its ids, and every piece's place.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = stored(
        texts.mapInPandas(lambda frames: _pieces(frames, tokenizer, end_id, capacity), _PIECE_SCHEMA), "pieces"
    )
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():  # at most one row a length
        counts[length] = n
    runs = plan_runs(packing_plan(counts))
    # The runs' number depends on the capacity, not on the documents.
    shared = docs.sparkSession.sparkContext.broadcast(runs)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def places(frames):
        for frame in frames:
            sequence, offset = place(shared.value, frame["length"].to_numpy(np.int64), frame.pop("rank").to_numpy())
            yield frame.assign(sequence_id=sequence, offset=offset)

    placed = (
        pieces.drop("ids")
        .join(offsets, ["part", "length"])
        .select("part", "row", "doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("rank"))
        .mapInPandas(
            places,
            "part int, row long, doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )
    return pieces, placed


def packed_sequences(docs: DataFrame, tokenizer: str = WORD_TOKENIZER, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``n_tokens``, ``doc_ids`` and ``lengths`` in order, ``input_ids``.

    ``input_ids`` holds little-endian unsigned 32-bit integers.  A group holds
    one sequence, so it never exceeds the capacity.
    """
    pieces, placed = pack_documents(docs, tokenizer, end_id, capacity)
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        placed.select("part", "row", "sequence_id", "offset")
        .join(pieces.select("part", "row", "doc_id", "length", "ids"), ["part", "row"])
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.expr("cast(aggregate(parts, 0, (n, p) -> n + p.length) as long)").alias("n_tokens"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.expr("unhex(array_join(transform(parts, p -> hex(p.ids)), ''))").alias("input_ids"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document, with its checksum."""
    _, placed = pack_documents(documents_of(spark, data_dir))
    return placed.drop("part", "row")
