"""Token ids as compact binary blocks: canonical length-limited Huffman codes.

``write_token_blocks`` encodes every text, counts the ids of the whole corpus
once, derives one code from those counts and writes the documents in ascending
``doc_id`` order as independent blocks.  ``read_token_blocks`` decodes them.

File format: two Parquet tables in one folder.

``codebook``  one row: ``lengths``, one byte a symbol, the code length of ids
              0, 1, 2, ... (0: unused).  Codes are canonical: shorter first,
              then by id, so that the lengths say everything.
``blocks``    one row a block of whole documents: ``part`` and ``block`` give
              the order; ``first_token`` counts the corpus's ids before it;
              ``doc_ids`` and ``doc_tokens`` list its documents; ``bits`` holds
              the codes, highest bit first; ``checkpoints`` the bit offset of
              every 256th id, as unsigned 64-bit integers.

A reader can start at any block, and inside it at any checkpoint.  The decoder
follows all stretches between checkpoints side by side with one table look-up
an id.

A null text counts as empty, so such a document has only its end id.  Rows
with a null ``doc_id`` come first; rows sharing one stay separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import BYTE_TOKENIZER, encoder
from ledgerlens.llm.storage import documents_of, stored
from ledgerlens.sources.storage import new_run_folder

MAX_CODE_BITS = 20
CHECKPOINT_IDS = 256
BLOCK_IDS = 1 << 19

_PLAIN_SCHEMA = "part int, block int, first_token long, doc_ids array<long>, doc_tokens array<long>, ids binary"
_BLOCK_SCHEMA = (
    "part int, block int, first_token long, doc_ids array<long>, doc_tokens array<long>, bits binary, checkpoints binary"
)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for symbol ``counts``, by package-merge (0: unused)."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels = []
    packages = np.empty(0, dtype=np.int64)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(weights) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        lengths[used[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol, from the lengths alone."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    spans = np.uint64(1) << (np.uint64(63) - lengths[order].astype(np.uint64))
    starts = np.cumsum(spans, dtype=np.uint64) - spans
    codes[order] = starts >> (np.uint64(63) - lengths[order].astype(np.uint64))
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Width of the look-up in bits, and for each value of so many next bits the id and its code length."""
    used = np.flatnonzero(lengths)
    width = int(lengths.max()) if len(used) else 1
    order = used[np.lexsort((used, lengths[used]))]
    spans = 1 << (width - lengths[order].astype(np.int64))
    ids = np.zeros(1 << width, dtype=np.uint32)
    sizes = np.ones(1 << width, dtype=np.int64)
    filled = int(spans.sum())
    ids[:filled] = np.repeat(order, spans)
    sizes[:filled] = np.repeat(lengths[order].astype(np.int64), spans)
    return width, ids, sizes


def encode_block(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """The bits of ``ids`` and the bit offset of every 256th."""
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ids) else 0
    starts = ends - sizes
    words = total // 32 + 2
    # Each code lies in at most two 32-bit words; codes don't overlap, so sums put them together.
    placed = codes[ids] << (64 - sizes - (starts & 31)).astype(np.uint64)
    at = starts >> 5
    buffer = np.bincount(at, weights=(placed >> np.uint64(32)).astype(np.float64), minlength=words)
    buffer += np.bincount(at + 1, weights=(placed & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=words)
    return buffer.astype(np.uint32).astype(">u4").tobytes()[: (total + 7) // 8], starts[::CHECKPOINT_IDS].astype("<u8").tobytes()


def decode_block(
    bits: bytes, checkpoints: bytes, n_ids: int, table: tuple[int, np.ndarray, np.ndarray]
) -> np.ndarray:
    """The ids of a block, following all stretches between checkpoints at once."""
    width, ids, sizes = table
    raw = np.frombuffer(bits + bytes(8), dtype=np.uint8).astype(np.uint32)
    window = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    at = np.frombuffer(checkpoints, dtype="<u8").astype(np.int64)
    out = np.zeros((CHECKPOINT_IDS, len(at)), dtype="<u4")
    last = n_ids - (len(at) - 1) * CHECKPOINT_IDS
    for step in range(CHECKPOINT_IDS if len(at) > 1 else n_ids):
        if step == last:
            at = at[:-1]
        value = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - width)
        out[step, : len(at)] = ids[value]
        at = at + sizes[value]
    return out.T.reshape(-1)[:n_ids]


def _plain_blocks(frames: Iterator[pd.DataFrame], tokenizer: str, end_id: int, block_ids: int) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    encode = encoder(tokenizer, keeps_spaces=True).encode_batch
    end = np.array([end_id], dtype="<u4").tobytes()
    block, first, size, doc_ids, sizes, held = 0, 0, 0, [], [], []

    def full():
        return pd.DataFrame([(part, block, first, doc_ids, sizes, b"".join(held))], columns=_columns(_PLAIN_SCHEMA))

    for frame in frames:
        for at in range(0, len(frame), 64):
            some = frame.iloc[at : at + 64]
            for doc_id, ids in zip(some["doc_id"], encode(some["text"].tolist()), strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                held.append(ids + end)
                sizes.append(len(ids) // 4 + 1)
                size += sizes[-1]
                if size >= block_ids:
                    yield full()
                    block, first, size, doc_ids, sizes, held = block + 1, first + size, 0, [], [], []
    if doc_ids:
        yield full()


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def write_token_blocks(
    docs: DataFrame,
    folder: str,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 2,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write the ids of all ``docs`` (``doc_id``, ``text``), each followed by ``end_id``, to ``folder``."""
    spark = docs.sparkSession
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("_tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "_tie")
        .sortWithinPartitions("doc_id", "_tie", "text")
        .drop("_tie")
    )
    plain = stored(
        ordered.mapInPandas(lambda frames: _plain_blocks(frames, tokenizer, end_id, block_ids), _PLAIN_SCHEMA), "token-ids"
    )

    def count(frames):
        total = np.zeros(0, dtype=np.int64)
        for frame in frames:
            for ids in frame["ids"]:
                seen = np.bincount(np.frombuffer(ids, dtype="<u4"), minlength=len(total))
                seen[: len(total)] += total
                total = seen
        yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0]})

    # One row an id of the vocabulary, and one a partition: neither grows with the documents.
    totals = plain.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(totals["id"].max()) + 1 if len(totals) else 1, dtype=np.int64)
    counts[totals["id"]] = totals["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    sizes = plain.groupBy("part").agg(F.sum(F.expr("length(ids) div 4")).alias("n")).orderBy("part").toPandas()
    before = dict(zip(sizes["part"], sizes["n"].cumsum() - sizes["n"], strict=True))

    def encode(frames):
        for frame in frames:
            for row in frame.itertuples(index=False):
                bits, checkpoints = encode_block(np.frombuffer(row.ids, dtype="<u4"), codes, lengths)
                first = int(before[row.part]) + row.first_token
                yield pd.DataFrame(
                    [(row.part, row.block, first, row.doc_ids, row.doc_tokens, bits, checkpoints)],
                    columns=_columns(_BLOCK_SCHEMA),
                )

    plain.mapInPandas(encode, _BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/codebook")


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of ``folder`` with its ids: ``doc_id``, ``start``, ``ids`` (little-endian unsigned 32-bit)."""
    lengths = np.frombuffer(bytes(spark.read.parquet(f"{folder}/codebook").first()["lengths"]), dtype=np.uint8)

    def decode(frames):
        table = decoding_table(lengths)
        for frame in frames:
            for row in frame.itertuples(index=False):
                ends = np.cumsum(row.doc_tokens)
                ids = decode_block(row.bits, row.checkpoints, int(ends[-1]), table).tobytes()
                starts = ends - row.doc_tokens
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], dtype="Int64"),
                        "start": row.first_token + starts,
                        "ids": [ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)],
                    }
                )

    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks").mapInPandas(decode, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token blocks, read them back and give each document's place, size and checksum."""
    folder = new_run_folder(spark, "token-blocks")
    write_token_blocks(documents_of(spark, data_dir), folder)
    return read_token_blocks(spark, folder).select(
        "doc_id", "start", F.expr("cast(length(ids) div 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
