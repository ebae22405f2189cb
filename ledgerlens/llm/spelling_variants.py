"""Spelling variants: words of a corpus that differ by one letter, and the usual spelling of each.

A word's end is marked and the marked word is turned until each of its letters
stood last.  What comes before that letter is the word without it, turned so
that its place shows: ``colour`` gives ``r$colo`` for its ``u``.  Words with
another letter there give the same, and so does the shorter word ``color``
when turned as a whole.  Sorted by these beginnings, near words are neighbours:
no words are compared that aren't near, and a group can't be larger than the
alphabet.

A word's form is its most frequent near word, if that is much more frequent;
its root is the last word of the chain of forms that starts at it.

Null and empty texts have no words.  Words are counted over all texts; repeated
rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text_arrays import small_lists

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
"""A form is at least so many times as frequent as its variant."""
END = "$"


def lowered(text: str) -> str:
    """``text`` with A-Z, and nothing else, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least ``min_length`` letters that occur ``min_count`` times or more: ``word``, ``n``."""
    # A run of letters shorter than that can't begin within a longer one, so whole runs are found.
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in small_lists(batches):
            counts: Counter[str] = Counter()
            for text in texts:
                counts.update(run.findall(lowered(text)))
            if counts:
                yield pa.record_batch({"word": list(counts), "n": list(counts.values())})

    counted = docs.select("text").filter("text IS NOT NULL").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def turned_words(words: DataFrame) -> DataFrame:
    """Each word (``word``, ``n``) turned in every way: ``beginning``, ``letter`` and ``n``.

    ``letter`` is the one left out, null for the word as a whole.  ``first`` tells
    whether it begins a run of equal letters: leaving out any of a run gives the
    same shorter word, which has to count once.
    """
    size = F.length("word")

    def turn(at: Column) -> Column:
        letter = F.substring("word", at, F.lit(1))
        before, after = F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, size)
        first = (at == 1) | (letter != F.substring("word", at - 1, F.lit(1)))
        return F.struct(F.concat(after, F.lit(END), before).alias("beginning"), letter.alias("letter"), first.alias("first"))

    def whole(at: Column) -> Column:
        turned = F.concat(F.substring("word", at, size), F.lit(END), F.substring("word", F.lit(1), at - 1))
        return F.struct(turned.alias("beginning"), F.lit(None).cast("string").alias("letter"), F.lit(False).alias("first"))

    # substring counts from 1, and at 0 it would start at 1 again.
    turns = F.concat(F.transform(F.sequence(F.lit(1), size), turn), F.transform(F.sequence(F.lit(1), size + 1), whole))
    return words.select("n", F.inline(turns))


def near_words(words: DataFrame) -> DataFrame:
    """``words`` with ``n_near``, how many of them differ by one letter, and the most frequent of those: ``near``, ``near_n``.

    Among equally frequent near words the first in code-point order counts.
    """
    turned = turned_words(words).repartition("beginning")
    before, after = F.substring_index("beginning", END, -1), F.substring_index("beginning", END, 1)
    turned = turned.withColumn("word", F.concat(before, F.coalesce("letter", F.lit("")), after))
    group = Window.partitionBy("beginning")
    by_rank = group.orderBy(F.desc("n"), "word")
    rank = F.row_number().over(by_rank)
    # The best of a group is everyone's nearest but its own, whose nearest is the second.
    ranked = F.struct((-F.col("n")).alias("minus_n"), "word")
    best, second = F.first(ranked).over(by_rank), F.lead(ranked).over(by_rank)
    is_whole = F.col("letter").isNull()
    others = F.when(is_whole, F.count_if("first").over(group)).otherwise(
        F.count("letter").over(group) - 1 + F.when(F.col("first"), F.count_if(is_whole).over(group)).otherwise(0)
    )
    grouped = turned.select(
        "word",
        "n",
        others.alias("others"),
        F.when(rank == 1, second).otherwise(best).alias("best"),
        # One row of every word stays, near words or not.
        (is_whole & F.startswith("beginning", F.lit(END))).alias("own"),
    ).filter("best IS NOT NULL OR own")
    found = grouped.groupBy("word").agg(F.first("n").alias("n"), F.sum("others").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.minus_n")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """The last word of each chain: ``word``, ``root`` for every row of ``word``, ``form``.

    Each round doubles how far a word looks ahead.  A form is ten times as
    frequent as its variant, so chains are short and a few rounds do.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(ahead.join(further, "root", "left").select("word", "root", "next"), "spelling-roots")
        ahead = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next IS NOT NULL").isEmpty():
            return ahead


def group_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The usual spelling of each of ``words`` (``word``, ``n``; each word once).

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``; a
    word without a form is its own root.
    """
    usual = F.col("near_n") >= min_ratio * F.col("n")
    near = stored(
        near_words(words).select("word", F.when(usual, F.col("near")).alias("form"), "n", "n_near", F.when(usual, F.col("near_n")).alias("form_n")),
        "spelling-forms",
    )
    chains = roots(near.filter("form IS NOT NULL"))
    return near.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
