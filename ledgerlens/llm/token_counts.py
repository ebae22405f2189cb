"""Token counts under a unigram tokenizer, shared between words with equal beginnings.

A unigram tokenizer cuts a word into the pieces whose log-probabilities sum
highest.  The best cut of a word's beginning doesn't depend on what follows, so
each worker keeps the beginnings it has met in a trie: a node holds the best
score and the number of pieces up to it.  A new word only adds the nodes that
its beginning doesn't share, and the last node says how many tokens it has.

The vocabulary comes from a stored sentencepiece model.  Models that list
their pieces by merge order, not by probability, get probabilities by Zipf's
law: the n-th piece is as likely as 1 / (n + 2.7).  Characters without a piece
count as one token for each UTF-8 byte.

Null, empty and blank texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import inf, log
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.encoding import tokenizer_path
from ledgerlens.llm.storage import documents_of

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
MAX_NODES = 600_000
NEW_WORDS = 100_000
_counters: dict[str, TokenTrie] = {}


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    real = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in real}
    if min(scores.values()) < -100:
        scores = {piece: -log(rank + 2.7) for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True), 1)}
        total = log(sum(map(lambda s: 2.718281828459045**s, scores.values())))
        scores = {piece: score - total for piece, score in scores.items()}
    return scores


class TokenTrie(dict):
    """Number of tokens of each word met so far; missing words are worked out along the trie.

    A node knows the best score and the number of tokens up to it, and how far
    back the earliest piece began that could still go on after it.
    ``max_nodes`` bounds the trie; beyond it both start afresh.
    """

    def __init__(self, scores: Mapping[str, float], max_nodes: int = MAX_NODES):
        super().__init__()
        # Beginnings of pieces that aren't pieces themselves can't end a cut, only go on.
        self.scores = {piece[:end]: -inf for piece in scores for end in range(1, len(piece))} | dict(scores)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.max_nodes = max_nodes
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.next: dict[tuple[int, str], int] = {}
        self.best, self.tokens, self.open = [0.0], [0], [0]

    def learn(self, words: set[str]) -> None:
        """Work out words in alphabetical order, so that each goes on where it leaves the one before."""
        text, path = "", [0]
        for word in sorted(words):
            before, text = text, WORD_START + word
            shared = len(commonprefix((before, text)))
            del path[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                step = path[-1], text[end - 1]
                path.append(self.next.get(step) or self._grow(step, text, end, path))
            self[word] = self.tokens[path[-1]]

    def _grow(self, step: tuple[int, str], text: str, end: int, path: list[int]) -> int:
        node, char = step
        size = len(char.encode("utf-8", "surrogatepass"))
        best, tokens, reach = self.best[node] + size * self.unknown, self.tokens[node] + size, 0
        for start in range(end - 1 - self.open[node], end):
            score = self.scores.get(text[start:end])
            if score is not None:
                reach = reach or end - start
                if (score := score + self.best[path[start]]) > best:
                    best, tokens = score, self.tokens[path[start]] + 1
        child = self.next[step] = len(self.best)
        self.best.append(best)
        self.tokens.append(tokens)
        self.open.append(reach)
        return child

    def count(self, texts: list[list[str]]) -> list[int]:
        """Number of tokens of each text, given as its words."""
        result: list[int] = []
        new: set[str] = set()
        for number, words in enumerate(texts, 1):
            new |= {word for word in words if word not in self}
            if len(new) >= NEW_WORDS or number == len(texts):
                self.learn(new)
                result += [sum(map(self.__getitem__, known)) for known in texts[len(result) : number]]
                new = set()
                if len(self.best) > self.max_nodes:
                    self.forget()
        return result


def trie_of(path: str) -> TokenTrie:
    """The worker process's trie for a vocabulary file."""
    if path not in _counters:
        _counters[path] = TokenTrie(piece_scores(path))
    return _counters[path]


def count_tokens(docs: DataFrame, vocabulary: str = VOCABULARY) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of ``text`` (replacing columns of those names)."""

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        trie = trie_of(tokenizer_path(vocabulary))
        words = [(text or "").split() for text in texts]
        return pd.DataFrame({"n_words": [len(w) for w in words], "n_tokens": trie.count(words)})

    return docs.withColumn("_counts", count("text")).withColumns(
        {"n_words": F.col("_counts.n_words"), "n_tokens": F.col("_counts.n_tokens")}
    ).drop("_counts")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(documents_of(spark, data_dir).select("doc_id", "text")).drop("text")
