"""Log-probabilities of texts under a probabilistic suffix tree of words.

The tree's root knows how often every word occurs.  Below it are contexts, of
one to three words, that make a difference: a context becomes a state only if
it is common and the words that follow it diverge clearly from what its own
shorter suffix predicts.  To score a word, the longest suffix of what came
before that is a state gives the probability; words that a state has not often
seen get a share of its remaining mass by the next shorter one.

All counts cover every training text, and whatever occurs at least ``MIN_COUNT``
times can become a state or a transition, so the tree grows with the corpus.  No
machine holds it.  It is exchanged between groups of documents: each group asks
once for every different word, then for every common word after a common context,
and then for the contexts; the buckets that these fall into add up what all groups
know, and answer.  The groups themselves stay where they are stored.

Words are runs of anything but ASCII white space, with A-Z lowered; every text
closes with an end, which counts as a word.  A null text is empty.  Rows that
share an id are scored one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import text_arrays
from ledgerlens.llm.labelled import fold
from ledgerlens.llm.storage import documents_of, shuffles_released, stored, stored_by

GROUP_BYTES = 1 << 21
MIN_COUNT = 5
MAX_CONTEXT = 3
MIN_GAIN = 0.002
DISCOUNT = 0.6
END = np.uint64(0)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ANSWER = "chunk string, step int, bucket long, first binary, second binary, types long"

_ASKED = "chunk string, bucket long, words binary, counts binary"

_GROUP_SCHEMA = (
    "chunk string, doc_ids array<long>, held_out array<boolean>, ends array<long>, "
    "tokens binary, words binary, counts binary, learned long"
)


def _groups(frames):
    """Documents about two megabytes at a time: each word as its place among the group's different ones."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    for number, frame in enumerate(text_arrays.small_batches(frames, size=GROUP_BYTES)):
        buffer, starts = text_arrays.joined(frame["text"].tolist())
        found = text_arrays.words(buffer, starts)
        ends = found.first[1:] + np.arange(1, len(frame) + 1)
        hashes = np.insert(np.maximum(found.hashes, 1), found.first[1:], END)
        words, tokens = np.unique(hashes, return_inverse=True)
        learned = np.repeat(~frame["held_out"].to_numpy(bool), np.diff(ends, prepend=0))
        counts = np.bincount(tokens[learned], minlength=len(words))
        row = (
            f"{part}-{number}", [None if pd.isna(d) else int(d) for d in frame["doc_id"]], frame["held_out"].tolist(), ends,
            tokens.astype("<u4").tobytes(), words.astype("<u8").tobytes(), counts.astype("<u4").tobytes(), int(learned.sum()),
        )
        yield pd.DataFrame([row], columns=["chunk", "doc_ids", "held_out", "ends", "tokens", "words", "counts", "learned"])


def _dealt(chunk: str, words: np.ndarray, values: np.ndarray, buckets: int) -> pd.DataFrame:
    """Cut a group's sorted ``words`` and what it knows of each by the bucket of the word."""
    shift = np.uint64(64 - int(buckets - 1).bit_length()) if buckets > 1 else None
    bucket = words >> shift if shift is not None else np.zeros(len(words), dtype=np.uint64)
    used, first = np.unique(bucket, return_index=True)
    cuts = list(zip(first, [*first[1:], len(words)], strict=True)) if len(words) else []
    return pd.DataFrame(
        {
            "chunk": chunk, "bucket": used.astype(np.int64),
            "words": [words[a:b].tobytes() for a, b in cuts], "counts": [values[a:b].tobytes() for a, b in cuts],
        }
    )


def _answers(frame: pd.DataFrame, step: int, first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
    cuts = np.cumsum([0, *(len(w) // 8 for w in frame["words"])])
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pd.DataFrame(
        {
            "chunk": frame["chunk"], "step": step, "bucket": frame["bucket"],
            "first": [first[a:b].tobytes() for a, b in parts], "second": [second[a:b].tobytes() for a, b in parts], "types": 0,
        }
    )


def word_counts(requests: DataFrame, step: int) -> DataFrame:
    """Total training counts of every group's different words (or words after a context), in the groups' own order.

    ``first`` holds the counts, after a context only those that matter, and
    ``second`` marks each word for one of the groups that know it.  The first row of
    a bucket says in ``types`` how many different words it has.
    """

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        asked = np.frombuffer(b"".join(frame["words"]), dtype="<u8")
        words, place = np.unique(asked, return_inverse=True)
        totals = np.bincount(place, weights=np.frombuffer(b"".join(frame["counts"]), dtype="<u4"), minlength=len(words)).astype("<u8")
        if step:
            totals[totals < MIN_COUNT] = 0
        one, marked = np.zeros(len(words), dtype=np.int64), np.zeros(len(asked), dtype=bool)
        one[place] = np.arange(len(asked))
        marked[one] = True
        return _answers(frame, step, totals[place], marked).assign(types=[int((totals > 0).sum()), *[0] * (len(frame) - 1)])

    return requests.groupBy("bucket").applyInPandas(answer, _ANSWER)


def context_states(requests: DataFrame, step: int) -> DataFrame:
    """For every group's different contexts, the back-off factor (0 unless the context is a state)."""

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        contexts, place = np.unique(np.frombuffer(b"".join(frame["words"]), dtype="<u8"), return_inverse=True)
        sums = np.frombuffer(b"".join(frame["counts"]), dtype="<f8").reshape(-1, 4)
        left, surprise, expected = (np.bincount(place, column, len(contexts)) for column in sums.T[1:])
        total, told = np.ones(len(contexts)), sums[:, 0] > 0
        total[place[told]] = sums[told, 0]
        rest, expected_rest = 1 - left / total, np.maximum(1 - expected, 1e-9)
        divergence = (surprise - left * np.log(total)) / total + rest * np.log(rest / expected_rest)
        kept = divergence >= MIN_GAIN + 10 / total
        return _answers(frame, step, np.where(kept, rest / expected_rest, 0)[place], np.empty(0))

    return requests.groupBy("bucket").applyInPandas(answer, _ANSWER)


@dataclass
class Root:
    """How many words the training texts have, and how many different ones."""

    train_tokens: int
    types: int

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words seen ``counts`` times; unseen ones share what discounting the others left."""
        total = max(self.train_tokens, 1)
        unseen = DISCOUNT * self.types / total if self.train_tokens else 1.0
        return np.where(counts > 0, (counts - DISCOUNT) / total, unseen)


def _positions(ends: np.ndarray) -> np.ndarray:
    sizes = np.diff(ends, prepend=0)
    return np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)


def _back(values: np.ndarray, by: int) -> np.ndarray:
    """What stood ``by`` places before each (zero where there is none)."""
    moved = np.zeros_like(values)
    moved[by:] = values[:-by]
    return moved


def _distinct(hashes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique`` with the inverse, for hashes that small ``numbers`` tell apart: only different ones are sorted."""
    if not len(hashes):
        return hashes, np.zeros(0, dtype=np.int64)
    one = np.full(int(numbers.max()) + 1, -1, dtype=np.int64)
    one[numbers] = np.arange(len(numbers))
    used = np.flatnonzero(one >= 0)
    found = hashes[one[used]]
    order = np.argsort(found)
    one[used[order]] = np.arange(len(used))
    return found[order], one[numbers]


def follow(row, root: Root, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Go through a group's answers up to ``step``, and return what it asks there.

    Step 0 asked for words; for contexts of each length, the odd step asks for the
    words after them and the even step for the contexts.  Past the last step, the
    result is the count of each different word and the probability of every word.
    """
    if step == 0:
        return np.frombuffer(row.words, dtype="<u8"), np.frombuffer(row.counts, dtype="<u4")
    replies = {n: ([], []) for n in range(step)}
    for answer in sorted(row.answers, key=lambda a: (a["step"], a["bucket"])):
        for parts, part in zip(replies[answer["step"]], (answer["first"], answer["second"]), strict=True):
            parts.append(bytes(part))
    first, second = ([b"".join(replies[n][i]) for n in range(step)] for i in range(2))
    tokens, ends = np.frombuffer(row.tokens, dtype="<u4"), np.asarray(row.ends)
    words, begins = np.frombuffer(row.words, dtype="<u8")[tokens], _positions(ends)
    learned = np.repeat(~np.asarray(row.held_out, dtype=bool), np.diff(ends, prepend=0))
    counts = np.frombuffer(first[0], dtype="<u8").astype(float)
    chance, seen, number = root.chance(counts)[tokens], counts[tokens], tokens
    is_state, context = np.ones(len(words), dtype=bool), np.zeros(len(words), dtype=np.uint64)
    for length in range(1, MAX_CONTEXT + 1):
        context = text_arrays.mix(context * _FACTOR + _back(words, length))
        # A context occurs as often as its words do together, since a text never stops without its end.
        total = np.where(begins >= length, _back(seen, 1), 0)
        # Words are no more common together than any of them, so rare parts needn't be asked for.
        wanted = (total >= MIN_COUNT) & (seen >= MIN_COUNT)
        # A context is a state only if its shorter suffix is one.
        open_context = (total >= MIN_COUNT) & is_state
        at = np.flatnonzero(wanted & is_state if length == MAX_CONTEXT else wanted)
        pairs, pair = np.unique(text_arrays.mix(context[at] * _FACTOR + words[at]), return_inverse=True)
        if step == 2 * length - 1:
            return pairs, np.bincount(pair, learned[at], len(pairs)).astype("<u4")
        n = np.frombuffer(first[2 * length - 1], dtype="<u8").astype(float)
        here = np.flatnonzero(open_context)
        # The words before were numbered together as the last length's pairs.
        contexts, owner = _distinct(context[here], _back(number, 1)[here])
        if step == 2 * length:
            # Each transition enters the sums of its context once, through the group that it is marked for.
            one = np.zeros(len(pairs), dtype=np.int64)
            one[pair] = at
            mine = np.frombuffer(second[2 * length - 1], dtype=bool) & (n > 0) & is_state[one]
            place, left = one[mine], n[mine] - DISCOUNT
            own, expected = np.searchsorted(contexts, context[place]), chance[place]
            sums = np.stack([np.bincount(own, what, len(contexts)) for what in (left, left, left * np.log(left / expected), expected)], axis=1)
            sums[own, 0] = total[place]
            return contexts, sums
        backoff = np.frombuffer(first[2 * length], dtype="<f8")[owner]
        seen, number = np.zeros(len(words)), np.zeros(len(words), dtype=np.int64)
        seen[at], number[at] = n[pair], pair
        known, follows = backoff > 0, seen[here]
        given = np.where(follows > 0, (follows - DISCOUNT) / total[here], backoff * chance[here])
        chance[here] = np.where(known, given, chance[here])
        is_state = np.zeros_like(is_state)
        is_state[here] = known
    return counts, chance


def _with_answers(groups: DataFrame, answers: list[DataFrame], parts: int) -> DataFrame:
    # The marks serve the next step only.
    marks = F.when(F.col("step") == len(answers) - 1, F.col("second")).otherwise(F.lit(b"")).alias("second")
    told = reduce(DataFrame.unionAll, answers).select("chunk", F.struct("step", "bucket", "first", marks).alias("answer"))
    told = told.repartition(parts, "chunk").groupBy("chunk").agg(F.collect_list("answer").alias("answers"))
    return groups.drop("counts", "learned").join(told, "chunk")


def exchange(groups: DataFrame, answers: list[DataFrame], root: Root | None, buckets: int, parts: int) -> DataFrame:
    """What all groups know together of what each asks after ``answers``; see ``follow``."""
    step = len(answers)

    def ask(frames):
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield _dealt(row.chunk, *follow(row, root, step), buckets)

    asking = _with_answers(groups, answers, parts) if answers else groups.select("chunk", "words", "counts")
    requests = asking.mapInPandas(ask, _ASKED)
    return stored(context_states(requests, step) if step and step % 2 == 0 else word_counts(requests, step), "tree-answers")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the ``docs`` (``doc_id``, ``text``) that aren't ``held_out``, and score all.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (words seen in
    training), ``train_tokens``, ``base_score`` (single words' log10 probability
    with 0.1 added to each count) and ``score`` (the tree's log10 probability).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    # About two groups for each task, however many there are.
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (2 * GROUP_BYTES)
    with shuffles_released(docs.sparkSession):
        groups = stored_by(texts.mapInPandas(_groups, _GROUP_SCHEMA), "word-groups", "chunk", parts)
        total, n_docs = (n or 0 for n in groups.agg(F.sum("learned"), F.sum(F.size("ends"))).first())
        buckets = 1 << max(0, (n_docs // 4000).bit_length())
        answers = [exchange(groups, [], None, buckets, parts)]
        root = Root(total, answers[0].agg(F.sum("types")).first()[0] or 0)
        while len(answers) <= 2 * MAX_CONTEXT:
            answers.append(exchange(groups, answers, root, buckets, parts))

    def score(frames):
        smoothing = root.train_tokens + 0.1 * (root.types + 1)
        for frame in frames:
            for row in frame.itertuples(index=False):
                counts, chance = follow(row, root, 2 * MAX_CONTEXT + 1)
                tokens, ends = np.frombuffer(row.tokens, dtype="<u4"), np.asarray(row.ends)
                starts = np.concatenate([[0], ends[:-1]])
                base = np.log10((counts + 0.1) / smoothing)[tokens]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.doc_ids], dtype="Int64"),
                        "held_out": row.held_out,
                        "n_tokens": ends - starts,
                        "n_known": np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts),
                        "train_tokens": root.train_tokens,
                        "base_score": np.add.reduceat(base, starts),
                        "score": np.add.reduceat(np.log10(chance), starts),
                    }
                )

    return _with_answers(groups, answers, parts).mapInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from nine of ten folds."""
    return score_texts(documents_of(spark, data_dir), fold("doc_id", 10) == 0)
