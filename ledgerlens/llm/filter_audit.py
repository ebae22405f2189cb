"""What each quality filter removes, alone and behind the others, in every order of five filters.

A document's failures are five bits.  Counting documents by those bits gives
the number that any coalition of filters removes together; everything else
follows from these 32 counts of a part of the corpus.  A filter behind others
removes what the coalition with it removes beyond the one without.

The fair share of a filter, its mean removal over all orders (its Shapley
value), comes from the potential of Hart and Mas-Colell: a coalition's potential is its
count plus the potentials of the coalitions that lack one member, divided by
its size.  A filter's share is the potential of all filters less the one
without it.

Null texts count as empty and null languages as ''.  Of documents with the same
text, the one with the smallest id is the original; those without an id come
last, and of repeated rows one is the original.  No documents, no rows.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import documents_of

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKS = "[#$%&*|]"
FILTERS = ("A", "B", "C", "D", "E")
"""Short, repetitive, shouting, marked up, copied: bit 0 to bit 4 of a document's failures."""

_COPIED = 1 << FILTERS.index("E")
_ALL = (1 << len(FILTERS)) - 1


def text_failures(text: Column) -> Column:
    """The bits of the filters that look at a text alone: A to D."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [
        n_words < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * n_words,
        100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(MARKS),
    ]
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by language and failures: ``part``, ``fails``, ``n``, and how many are ``good`` and ``toxic``.

    ``labels`` marks some of the documents as good (``quality`` 1) or toxic
    (``toxic`` 1).  Copies are counted before they meet at their text's
    digest, so that a text with very many copies is a few rows there.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    kinds = (
        rows.join(marks, "doc_id", "left")
        .groupBy("digest", "part", "fails", "good", "toxic")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first"))
    )
    # A text has few kinds of documents, however many copies; the kind with the smallest id holds the original.
    same_text = Window.partitionBy("digest").orderBy("first", "part", "good", "toxic")
    originals = F.when(F.row_number().over(same_text) == 1, 1).otherwise(0)
    split = kinds.withColumn("originals", originals).select(
        "part",
        "good",
        "toxic",
        F.inline(
            F.array(
                F.struct("fails", F.col("originals").cast("long").alias("n")),
                F.struct(F.col("fails").bitwiseOR(_COPIED).alias("fails"), (F.col("n") - F.col("originals")).alias("n")),
            )
        ),
    )
    return split.groupBy("part", "fails").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good") == 1, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
    )


def coalition_counts(counts: DataFrame) -> DataFrame:
    """One row per part: ``n``, and arrays of what each coalition removes (``removed``, ``good``, ``toxic``), by its bits."""
    each = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(_ALL))))
    caught = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    sums = each.groupBy("part", "coalition").agg(
        F.sum("n").alias("total"), *[F.sum(F.when(caught, F.col(c)).otherwise(0)).alias(c) for c in ("n", "good", "toxic")]
    )
    rows = sums.groupBy("part").agg(F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("coalition", "n", "good", "toxic"))).alias("c"))
    return rows.select("part", F.col("total").alias("n"), F.col("c.n").alias("removed"), F.col("c.good").alias("good"), F.col("c.toxic").alias("toxic"))


def potentials(removed: Column) -> Column:
    """Each coalition's potential, times the number of orders so that all are whole numbers."""

    def add(known: Column, coalition: Column) -> Column:
        smaller = [
            F.when(coalition.bitwiseAND(1 << bit) != 0, F.get(known, coalition - (1 << bit))).otherwise(0) for bit in range(len(FILTERS))
        ]
        total = sum(smaller, factorial(len(FILTERS)) * F.get(removed, coalition))
        return F.array_append(known, F.call_function("div", total, F.bit_count(coalition)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ALL)), F.array(F.lit(0).cast("long")), add)


def order_steps(coalitions: DataFrame) -> DataFrame:
    """Every step of every order: what its filter removes there, and the filter's figures that hold in any order."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (
        coalitions.withColumn("potential", potentials(F.col("removed")))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    )
    place = {name: F.instr("filter_order", name) for name in FILTERS}
    own = sum((F.when(place[name] == F.col("step"), 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)), F.lit(0))
    before = sum((F.when(place[name] < F.col("step"), 1 << bit).otherwise(0) for bit, name in enumerate(FILTERS)), F.lit(0))
    steps = steps.withColumn("own", own).withColumn("before", before)

    def beyond(values: str, smaller: Column) -> Column:
        return F.get(values, smaller + F.col("own")) - F.get(values, smaller)

    others = F.lit(_ALL) - F.col("own")
    removed = beyond("removed", F.col("before"))
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("n") - F.get("removed", F.col("before") + F.col("own"))).alias("kept"),
        removed.alias("removed"),
        (F.get("removed", F.col("own")) - removed).alias("redundant"),
        beyond("removed", others).alias("unique_fails"),
        beyond("good", F.col("before")).alias("good_lost"),
        beyond("toxic", F.col("before")).alias("toxic_lost"),
        beyond("potential", others).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of the five filters on each language's documents, in all 120 orders."""
    return order_steps(coalition_counts(failure_counts(docs, labels)))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters over the documents and labels of a folder."""
    return audit_filters(documents_of(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
