"""From raw documents to packed training sequences.

Five stages, each working on what the one before kept: low quality goes, toxic
texts go, one document of each group of near copies stays, documents that leak
a benchmark go, and the rest is packed into sequences.  Every stage's result is
written to shared storage and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, packing, quality, similar_texts, toxicity
from ledgerlens.llm.labelled import fold, training_sample
from ledgerlens.llm.storage import documents_of, stored

MIN_QUALITY = 0.3
MAX_TOXICITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad; a fifth of the labels stays unseen."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    sample = training_sample(docs, labels, "quality", fold("doc_id", 5) != 0, quality.MAX_TRAINING_DOCS)
    scored = quality.score_quality(docs, quality.fit_quality(sample), "_quality")
    return scored.filter(F.col("_quality") >= MIN_QUALITY).drop("_quality")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with abusive clauses; a quarter of the labels stays unseen."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    sample = training_sample(docs, labels, "toxic", fold("doc_id", 4) != 2, toxicity.MAX_TRAINING_DOCS)
    scored = toxicity.score_toxicity(docs, toxicity.fit_grammar(sample), "_toxicity")
    return scored.filter(F.col("_toxicity") < MAX_TOXICITY).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles overlap by 80 % or more."""
    return similar_texts.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, each with the documents in it."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents_of(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
