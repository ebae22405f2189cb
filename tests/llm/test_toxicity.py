"""The abusive phrases here are made up for the tests."""

from __future__ import annotations

import pandas as pd

from ledgerlens.llm import toxicity


def events(text):
    grammar = toxicity.Grammar(tuple(toxicity.INSULTS))
    return {toxicity.EVENTS[i]: int(n) for i, n in enumerate(grammar.events(text)) if n}


def test_transducers_mark_events():
    assert events("What an idiot.") == {"insult": 1}
    assert events("You absolute idiot! A clown too.") == {"insult+addressed": 1, "insult": 1}
    assert events("You are not stupid") == {"insult+addressed+negated": 1}
    assert events('He said "trash" again') == {"insult+addressed+reported": 1}
    assert events("I will kill it") == {"threat": 1}
    assert events("Skills and idioms") == events("") == events(None) == {}


def test_learned_words_and_scores(spark):
    clean = [f"the w{i} was green and the garden {i} grew" for i in range(60)]
    toxic = [f"the w{i} was {chr(97 + i % 26) * 3} blarfo{'xyz'[i % 3]} and so on" for i in range(60)]
    sample = spark.createDataFrame([(t, 0.0) for t in clean] + [(t, 1.0) for t in toxic], "text string, label double")
    assert toxicity.learned_stems(sample) == ["blar"]
    grammar = toxicity.fit_grammar(sample)
    scores = grammar.score(pd.Series(["such a blarfony", "a green garden", "", None]))
    assert scores[0] > 0.5 > 0.3 > scores[1] == scores[2] == scores[3]


def test_no_labels_and_no_documents(spark, make_docs):
    sample = spark.createDataFrame([], "text string, label double")
    grammar = toxicity.fit_grammar(sample)
    assert toxicity.score_toxicity(make_docs([]), grammar).count() == 0
    assert toxicity.score_toxicity(make_docs([None, "x"]), grammar).filter("toxicity between 0 and 1").count() == 2


def test_held_out_accuracy(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, medium_dir).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r["predicted"] == r["toxic"] for r in rows) >= 0.9 * len(rows)
