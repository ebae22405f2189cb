"""All records and turns here are made up for the tests."""

from __future__ import annotations

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlens.llm import chat

ASKED = [("user", "Why?"), ("assistant", "Because.")]


@pytest.mark.parametrize(
    "record, layout, turns",
    [
        ({"prompt": "Why?", "completion": "Because."}, "prompt", ASKED),
        ({"id": 7, "prompt": "Why?", "response": "Because.", "meta": "x"}, "response", ASKED),
        ({"instruction": "Why?", "output": "Because."}, "instruction", ASKED),
        ({"instruction": "Why", "input": "now?", "output": None}, "instruction", [("user", "Why\n\nnow?"), ("assistant", "")]),
        ({"system": "Be kind.", "prompt": "Why?", "response": "Because."}, "system prompt", [("system", "Be kind."), *ASKED]),
        ({"messages": [{"role": "user", "content": "Why?"}, {"role": "assistant", "content": "Because."}]}, "messages", ASKED),
        ({"conversations": [{"from": "human", "value": "Why?"}, {"from": "gpt", "value": "Because."}]}, "shared", ASKED),
        ({"messages": []}, "no messages", []),
        ({"something": "else"}, None, None),
    ],
)
def test_layouts_become_turns(spark, record, layout, turns):
    row = chat.canonical_turns(spark.createDataFrame([(json.dumps(record),)], "record string")).first()
    assert row["layout"] == layout
    assert (row["turns"] and [tuple(t) for t in row["turns"]]) == turns


def test_broken_records_have_no_turns(spark):
    rows = chat.canonical_turns(spark.createDataFrame([(None,), ("{broken",), ("",)], "record string")).collect()
    assert [(r["layout"], r["turns"]) for r in rows] == [(None, None)] * 3


def test_any_text_comes_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s><\\\\|end|> <|turn|>x<|text|>", "<", "|end|>", "", "ü\n\t \\ \"日本\" [[INST]", "<|end|" * 3]
    turns = [(r, t) for t in texts for r in ("user", "assistant", "a<|text|>b")]
    df = spark.createDataFrame([(turns, "kept")], "turns array<struct<role:string,text:string>>, formatted string")
    formatted = chat.format_chat(df)
    text = formatted.first()["formatted"]
    assert text.count(chat.TURN) == text.count(chat.END) == len(turns)
    assert "</s>" not in text and "[INST]" not in text
    row = chat.read_chat(formatted.drop("turns")).first()
    assert [tuple(t) for t in row["turns"]] == turns
    assert list(row["loss_texts"]) == texts


def test_digests_of_odd_conversations(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    got = {r["conv_id"]: r for r in chat.chat_digests(df).collect()}
    assert {k: v["n_turns"] for k, v in got.items()} == {1: 3, 2: 1, None: 1}
    assert got[1]["loss_chars"] == 1
    expected = spark.range(1).select(F.sha2(F.lit("user\na\nuser\na\nassistant\nb\n"), 256)).first()[0]
    assert got[1]["turns_sha256"] == expected
    assert chat.chat_digests(df.limit(0)).count() == 0


def test_very_long_conversations(spark):
    size = 9_000_000
    df = spark.range(2).selectExpr("1L AS conv_id", "id AS turn", "if(id = 0, 'user', 'assistant') AS role", f"repeat(char(97 + id), {size}) AS text")
    row = chat.chat_digests(df).first()
    assert (row.n_turns, row.loss_chars, row.formatted_chars > 2 * size) == (2, size, True)
    record = df.select(F.concat(F.lit('{"prompt": "'), "text").alias("record"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        chat.canonical_turns(record).collect()
