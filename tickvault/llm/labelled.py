"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.tables import stored

_JOB = "labelled"


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels to learn from; a quarter of all documents is held out to test on."""
    return labels.where(~held_out())


def held_out():
    """Whether ``doc_id`` belongs to the quarter that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> tuple[DataFrame, float]:
    """The documents of up to ``limit / 2`` labels of each class, and a correction for their shares.

    Returns the columns of ``docs`` with ``label`` (0 or 1) in front, and the logarithm of the
    odds by which the classes in all labels differ from those in the sample.  Which labels are
    taken depends on their ids alone.  Other values than 0 and 1 are no labels.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL").distinct()
    sizes = {row["label"]: row["count"] for row in known.where("label IN (0, 1)").groupBy("label").count().collect()}
    by_chance = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == value).orderBy(by_chance, "doc_id").limit(limit // 2) for value in (0, 1)]
    chosen = stored(chosen[0].unionByName(chosen[1]), _JOB)
    taken = {value: min(sizes.get(value, 0), limit // 2) for value in (0, 1)}
    odds = math.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1)) - math.log((taken[1] + 1) / (taken[0] + 1))
    texts = docs.join(chosen.withColumnRenamed("label", "_label"), "doc_id")
    return texts.select(F.col("_label").alias("label"), *[docs[name] for name in docs.columns if name != "label"]), odds
