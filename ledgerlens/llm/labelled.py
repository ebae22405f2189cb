"""Labelled documents for training, and how well scores separate them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text; a null id falls in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, keep: Column, max_docs: int) -> DataFrame:
    """Texts and labels (``text``, ``label``) of at most about ``max_docs`` labelled documents.

    ``keep`` selects the rows of ``labels`` that may be learned from.  Beyond
    the bound, documents are drawn by a hash of their id.  A document with
    several labels counts as the largest.
    """
    known = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & keep)
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
    )
    share = min(1.0, max_docs / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1 << 30)) < int(share * (1 << 30))
    # The drawn ids are bounded by max_docs, so that they fit every executor.
    return docs.select("doc_id", "text").join(F.broadcast(known.filter(draw)), "doc_id").select("text", "label")
