"""Toxicity scores from a weighted finite-state pattern grammar.

Three transducers read a clause word by word and feed a fourth:

* *speech* notes whether the words are reported ("he said", quotation marks);
* *polarity* notes whether a negation came within the last three words;
* *address* notes whether a person was named or addressed within the last five;
* *abuse* emits an event for each insult or threat, marked with the states of
  the other three, such as ``insult`` or ``threat+addressed`` or
  ``insult+negated``.

A document's score is a logistic function of how often each event occurs in
it, so an insult that is denied or quoted counts for what such insults are
worth in labelled documents, not for the word alone.  The vocabulary starts
from the lists below; beginnings of words that labelled toxic documents use in
many different contexts, and others hardly ever, are learned as insults.

Null and empty texts have no clauses and get the score of a text without
events.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import fold, training_sample
from ledgerlens.llm.storage import documents_of

# Abusive nouns and adjectives in the corpus's languages.
INSULTS = """
idiot idiots stupid moron morons loser losers trash scum clown pathetic worthless disgusting dumb imbecile fool
cretin bastard vermin filth garbage dumbass asshole
dummkopf trottel abschaum arschloch widerlich wertlos
imbécile crétin connard ordure minable
idiota estúpido estúpida imbécil basura escoria asqueroso
""".split()
# Verbs and phrases that announce harm.
THREATS = "kill hurt destroy beat strangle burn töten umbringen tuer frapper matar golpear".split()
# Words that name or address somebody.
PERSONS = "you your yourself u he she they him them du dich dein ihr er sie tu toi vous il elle ils tú usted él ella ellos".split()
NEGATIONS = "not no never isn't aren't wasn't don't won't nicht kein keine nie pas jamais no nunca jamás".split()
REPORTING = "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

EVENTS = tuple(
    kind + "".join(mark for mark, on in zip(("+addressed", "+negated", "+reported"), marks, strict=True) if on)
    for kind in ("insult", "threat")
    for marks in ((a, n, r) for a in (0, 1) for n in (0, 1) for r in (0, 1))
)
_CLAUSE_END = re.compile(r"[.!?;\n]")
_TOKEN = re.compile(r"[\w'’]+|[\"“”«»]")
MAX_TRAINING_DOCS = 8_000


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, word class) to the next state; other words lead one step back towards state 0."""

    arcs: dict[tuple[int, str], int]
    fades: bool = True

    def step(self, state: int, word_class: str) -> int:
        after = self.arcs.get((state, word_class), self.arcs.get((-1, word_class)))
        return after if after is not None else max(0, state - 1) if self.fades else state


# State -1 stands for any state.  Speech is in state 1 after a verb of saying and in 2 between quotes.  A fading transducer's state counts the words for which it still holds.
ADDRESS = Transducer({(-1, "person"): 5})
POLARITY = Transducer({(-1, "negation"): 3})
SPEECH = Transducer({(0, "reporting"): 1, (0, "quote"): 2, (1, "quote"): 2, (2, "quote"): 0}, fades=False)


@dataclass
class Grammar:
    """The composed transducers over a vocabulary, with a weight for each event.

    ``insults`` are beginnings of words, so that inflected forms count.
    """

    insults: tuple[str, ...]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(EVENTS)))
    bias: float = 0.0

    def __post_init__(self):
        lists = {"person": PERSONS, "negation": NEGATIONS, "reporting": REPORTING, "quote": '"“”«»', "threat": THREATS}
        self.classes = {word: name for name, members in lists.items() for word in members}
        insults = "|".join(map(re.escape, self.insults))
        self.insulting = re.compile(insults)
        # Only clauses with an insult or threat can produce an event, so the rest need no reading.
        self.triggers = re.compile(rf"\b(?:{insults}|(?:{'|'.join(THREATS)})\b)")

    def events(self, text: str | None) -> np.ndarray:
        """How often each event of ``EVENTS`` occurs in a text."""
        counts = np.zeros(len(EVENTS))
        text = (text or "").lower()
        at = 0
        while hit := self.triggers.search(text, at):
            start = max(at, *(text.rfind(mark, at, hit.start()) + 1 for mark in ".!?;\n"))
            end = _CLAUSE_END.search(text, hit.end())
            at = end.start() if end else len(text)
            for event in self.clause_events(text[start:at]):
                counts[event] += 1
        return counts

    def clause_events(self, clause: str) -> list[int]:
        address = polarity = speech = 0
        found = []
        for token in _TOKEN.findall(clause):
            word_class = "insult" if self.insulting.match(token) else self.classes.get(token, "")
            address, polarity = ADDRESS.step(address, word_class), POLARITY.step(polarity, word_class)
            speech = SPEECH.step(speech, word_class)
            if word_class in ("insult", "threat"):
                marks = 4 * (address > 0) + 2 * (polarity > 0) + (speech > 0)
                found.append(8 * (word_class == "threat") + marks)
        return found

    def score(self, texts: pd.Series) -> np.ndarray:
        events = np.array([self.events(text) for text in texts]).reshape(-1, len(EVENTS))
        return 1 / (1 + np.exp(-(np.log1p(events) @ self.weights + self.bias)))


def learned_stems(sample: DataFrame, min_contexts: int = 8, min_lift: float = 20.0) -> list[str]:
    """Beginnings of words that toxic texts use in many different contexts and others hardly ever.

    A context is the whole word and the one before it.  Counting those instead
    of documents keeps out the words of a text that merely has many copies.
    """
    tokens = F.split(F.lower("text"), r"[^\p{L}']+")
    before = F.slice(F.concat(F.array(F.lit("")), tokens), 1, F.size(tokens))
    used = (
        sample.select("label", F.explode(F.arrays_zip(tokens.alias("word"), before.alias("before"))).alias("at"))
        .select("label", "at.word", "at.before")
        .filter("length(word) > 3")
        .distinct()
    )
    lengths = F.expr("explode(transform(sequence(4, least(length(word), 8)), n -> left(word, n)))")
    contexts = (
        used.select("label", lengths.alias("stem"))
        .groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter(F.col("toxic") >= min_contexts)
    )
    totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = (totals[0] or 0) + 1, (totals[1] or 0) + 1
    found = contexts.filter(F.col("toxic") / toxic >= min_lift * (F.col("clean") + 1) / clean)
    chosen: list[str] = []
    for stem in sorted(row["stem"] for row in found.select("stem").collect()):
        if not chosen or not stem.startswith(chosen[-1]):
            chosen.append(stem)
    return chosen


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
        weights -= np.linalg.solve(hessian, x.T @ (p - y) + penalty * weights)
    return weights[:-1], float(weights[-1])


def fit_grammar(sample: DataFrame) -> Grammar:
    """Learn vocabulary and event weights from labelled texts (``text``, ``label``)."""
    grammar = Grammar(tuple(sorted({*INSULTS, *learned_stems(sample)})))

    def featurise(frames):
        for frame in frames:
            counts = [grammar.events(text).tolist() for text in frame["text"]]
            yield pd.DataFrame({"events": counts, "label": frame["label"]})

    # Sixteen numbers for each document of a bounded sample.
    rows = sample.mapInPandas(featurise, "events array<double>, label double").toPandas()
    if len(rows):
        events = np.array(rows["events"].tolist())
        grammar.weights, grammar.bias = fit_logistic(np.log1p(events), rows["label"].to_numpy())
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``: 0 to 1, higher for toxic texts (replacing a column of that name)."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(grammar.score(texts))

    return docs.withColumn(column, score("text"))


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning from three of four folds of the labelled ones."""
    docs, labels = documents_of(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    sample = training_sample(docs, labels, "toxic", fold("doc_id", 4) != 2, MAX_TRAINING_DOCS)
    return score_toxicity(docs, fit_grammar(sample)).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
