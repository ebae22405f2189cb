from __future__ import annotations

import heapq

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import token_files as tf
from ledgerlens.llm.encoding import BYTE_TOKENIZER, tokenizer_path
from ledgerlens.sources.storage import new_run_folder


def huffman_cost(counts):
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 1000, 300)
    lengths = tf.code_lengths(counts)
    assert (lengths * counts).sum() == huffman_cost(counts)
    steep = np.array([2**i for i in range(30)])
    limited = tf.code_lengths(steep, max_bits=8)
    assert limited.max() <= 8
    assert sum(2.0 ** -int(n) for n in limited) == 1
    assert list(tf.code_lengths(np.array([0, 5, 0]))) == [0, 1, 0]


@pytest.mark.parametrize("n", [1, 255, 256, 257, 5000])
def test_blocks_round_trip(n):
    ids = (np.random.default_rng(n).pareto(1, n) * 3).astype(np.int64) % 50_000
    lengths = tf.code_lengths(np.bincount(ids))
    bits, checkpoints = tf.encode_block(ids, tf.canonical_codes(lengths), lengths)
    assert (tf.decode_block(bits, checkpoints, n, tf.decoding_table(lengths)) == ids).all()


def test_documents_come_back_in_order(spark, make_docs):
    # Made-up texts, with odd white space and a control string of the tokenizer.
    texts = ["one two", None, "", "a  b\n c <|endoftext|> ünï ", "one two", "long word " * 3000, "日本   x"]
    docs = make_docs(texts).withColumn("ids", docs_clash()).repartition(3)
    folder = new_run_folder(spark, "test-token-blocks")
    tf.write_token_blocks(docs, folder, block_ids=50)
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    start = 0
    rows = tf.read_token_blocks(spark, folder).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for i, row in enumerate(rows):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"]) == (i, start)
        assert np.frombuffer(bytes(row["ids"]), dtype="<u4").tolist() == ids
        start += len(ids)


def docs_clash():
    from pyspark.sql import functions as F

    return F.lit("a column named like one of the operator's own")


def test_no_documents(spark, make_docs):
    folder = new_run_folder(spark, "test-token-blocks")
    tf.write_token_blocks(make_docs([]), folder)
    assert tf.read_token_blocks(spark, folder).count() == 0
