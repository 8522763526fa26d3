"""A quality classifier for texts: a factorisation machine over words and structure.

A text is a sparse vector: the share of each hashed word, a few statistics of its structure and
its stated length.  Besides a weight, each feature has a short vector, and the product of two such
vectors weighs the pair, so the model sees which words and traits occur together.  The sum over
all pairs equals half of (square of the sum less sum of the squares), which takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.labelled import held_out, labelled_sample, training_labels
from tickvault.llm.shingles import word_hashes
from tickvault.llm.tables import read_table
from tickvault.llm.workers import in_small_batches, release

WORD_BITS = 14
FACTORS = 4
#: The most labelled documents that a model is fitted on.
SAMPLE = 4000
KEPT_FROM = 0.7
_SYMBOLS = bytes(set(range(33, 127)) - set(b".,;:!?'\"()-") - set(b"0123456789") - set(range(65, 91)) - set(range(97, 123)))
_CAPITALS, _NUMERALS, _MARKS = bytes(range(65, 91)), b"0123456789", b".,;:!?"
TRAITS = 10


def features(text: bytes | None, length: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features; the traits of its structure come first."""
    text = text or b""
    ids, size = word_hashes(text), len(text) or 1
    lines = text.split(b"\n")
    distinct, counts = np.unique(ids >> np.uint64(64 - WORD_BITS), return_counts=True)
    count = len(ids) or 1
    shares = [(len(text) - len(text.translate(None, some))) / size for some in (_SYMBOLS, _CAPITALS, _NUMERALS, _MARKS)]
    traits = [
        0.0 if len(ids) else 1.0,
        np.log1p(len(ids)) / 10,
        np.log1p(max(length or 0, 0)) / 10,
        min(size / count, 40) / 10,
        np.count_nonzero(ids[1:] == ids[:-1]) / count,
        1 - len(set(lines)) / len(lines),
        *(3 * share for share in shares),
    ]
    index = np.concatenate([np.arange(TRAITS), distinct.astype(np.int64) + TRAITS])
    return index.astype(np.int32), np.concatenate([traits, np.sqrt(counts / count)]).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logit(self, index: np.ndarray, value: np.ndarray) -> float:
        scaled = self.vectors[index] * value[:, None]
        pairs = np.square(scaled.sum(axis=0)).sum() - np.square(scaled).sum()
        return float(self.bias + self.weights[index] @ value + pairs / 2)


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], passes: int = 8, step: float = 0.1) -> FactorisationMachine:
    """Minimise the logistic loss over (label, indices, values) by steps scaled for each feature."""
    size, random = TRAITS + (1 << WORD_BITS), np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(size), random.normal(0, 0.05, (size, FACTORS)))
    if not rows:
        model.vectors[:] = 0
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2), 1e-2
    for _ in range(passes):
        for at in random.permutation(len(rows)):
            label, index, value = rows[at]
            scaled = model.vectors[index] * value[:, None]
            error = 1 / (1 + np.exp(-np.clip(model.logit(index, value), -30, 30))) - label
            by_weight = error * value + 1e-5 * model.weights[index]
            by_vector = error * value[:, None] * (scaled.sum(axis=0) - scaled) + 1e-4 * model.vectors[index]
            seen_b += error**2
            seen_w[index] += by_weight**2
            seen_v[index] += by_vector**2
            model.bias -= step * error / np.sqrt(seen_b)
            model.weights[index] -= step * by_weight / np.sqrt(seen_w[index])
            model.vectors[index] -= step * by_vector / np.sqrt(seen_v[index])
    return model


def fitted(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = SAMPLE) -> FactorisationMachine:
    """A model of ``label`` (0 or 1 by ``doc_id`` in ``labels``), fitted on at most ``limit`` documents.

    Workers turn the sampled texts into features.  Without labels the model gives 0.5.
    """

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("text", "n_chars"))
            index, value = zip(*(features(text, length) for text, length in zip(*columns)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(index, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float32()))],
                names=["label", "index", "value"],
            )

    in_small_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("binary"), F.col("n_chars").cast("double"))
    sample, odds = labelled_sample(docs, labels, label, limit)
    found = sample.mapInArrow(featured, "label int, index array<int>, value array<float>").toArrow()
    rows = [
        (label.as_py(), index.values.to_numpy(), value.values.to_numpy())
        for label, index, value in zip(*(found.column(name) for name in ("label", "index", "value")))
    ]
    model = fit(rows)
    model.bias += odds
    return model


def quality_score(text: Column, n_chars: Column, model: FactorisationMachine) -> Column:
    """The model's probability of label 1 for each text, null and empty ones included."""
    spark = SparkSession.active()
    in_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        release()
        own = shared.value
        for texts, lengths in batches:
            logits = [own.logit(*features(t.as_py(), n.as_py())) for t, n in zip(texts, lengths)]
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())

    return scored(text.cast("binary"), n_chars.cast("double"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all ``documents``, learnt from three quarters of ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    model = fitted(docs, training_labels(read_table(spark, tables_dir, "labels")))
    scores = docs.select("doc_id", quality_score(F.col("text"), F.col("n_chars"), model).alias("score"))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEPT_FROM).cast("int").alias("predicted")
    )


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the classifier does not reject."""
    model = fitted(docs, training_labels(read_table(spark, tables_dir, "labels")))
    return docs.where(quality_score(F.col("text"), F.col("n_chars"), model) >= KEPT_FROM)
