"""A toxicity classifier for texts: a linear model over runs of characters.

A text is the set of its runs of four and five characters, lower-cased, so misspelt and inflected words
share most features with their stem.  Each feature is scaled by its naive Bayes log-count ratio:
how much more often toxic texts hold it than others.  A logistic model is fitted on the scaled
features, and its weights and the ratios are multiplied into one table for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.labelled import held_out, labelled_sample, training_labels
from tickvault.llm.tables import read_table

BITS = 20
LENGTHS = (4, 5)
#: The most labelled documents that a model is fitted on.
SAMPLE = 4000
#: A run of characters counts if at least so many sampled documents hold it.
LEAST_DOCUMENTS = 4
#: ... and if toxic texts hold it at least twice as often as others, or half as often.
LEAST_RATIO = 0.69
TOXIC_FROM = 0.3
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Runs:
    """Finds the distinct hashed runs of characters of one text after another."""

    def __init__(self) -> None:
        self._last = np.zeros(1 << BITS, np.int64)

    def of(self, text: str | None) -> np.ndarray:
        """Their indices, each once, in no stated order; a blank frames the text."""
        own = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
        found = []
        for length in LENGTHS:
            count = len(own) - length + 1
            if count > 0:
                code = np.full(count, length, np.uint64)
                for k in range(length):
                    code = (code + own[k : k + count]) * _SPREAD
                found.append(code >> np.uint64(64 - BITS))
        if not found:
            return np.empty(0, np.int64)
        index = np.concatenate(found).astype(np.int64)
        order = np.arange(len(index))
        self._last[index] = order
        return index[self._last[index] == order]


def fit(labels: np.ndarray, starts: np.ndarray, index: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Bias and one weight per feature.

    Text ``i`` has the features ``index[starts[i]:starts[i + 1]]``.
    """
    size, texts = 1 << BITS, np.repeat(np.arange(len(labels)), np.diff(starts))
    toxic = np.bincount(index, labels[texts], size)
    other = np.bincount(index, 1 - labels[texts], size)
    ratio = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((other + 1) / ((1 - labels).sum() + 2))
    ratio[(toxic + other < LEAST_DOCUMENTS) | (np.abs(ratio) < LEAST_RATIO)] = 0
    used = ratio[index] != 0
    texts, index = texts[used], index[used]
    scale, weights, bias = ratio[index], np.zeros(size), 0.0
    seen, seen_bias = np.full(size, 1e-4), 1e-4
    for _ in range(rounds):
        logits = bias + np.bincount(texts, weights[index] * scale, len(labels))
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / max(len(labels), 1)
        slope = np.bincount(index, error[texts] * scale, size) + 1e-4 * weights
        seen += slope**2
        seen_bias += error.sum() ** 2
        weights -= 0.1 * slope / np.sqrt(seen)
        bias -= 0.1 * error.sum() / np.sqrt(seen_bias)
    return bias, weights * ratio


def fitted(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = SAMPLE) -> tuple[float, np.ndarray]:
    """A model of ``label`` (0 or 1 by ``doc_id`` in ``labels``), fitted on at most ``limit`` documents.

    Workers turn the sampled texts into features.  Without labels the model gives 0.5.
    """

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs()
        for batch in batches:
            found = [runs.of(text.as_py()).astype(np.int32) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.list_(pa.int32()))], names=["label", "found"]
            )

    sample, odds = labelled_sample(docs.select("doc_id", "text"), labels, label, limit)
    rows = sample.mapInArrow(featured, "label int, found array<int>").toArrow().combine_chunks()
    known, found = rows.column("label").to_numpy().astype(float), rows.column("found")
    sizes = [len(one.values) for one in found]
    index = np.concatenate([one.values.to_numpy() for one in found]) if sizes else np.empty(0, np.int64)
    bias, weights = fit(known, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), index.astype(np.int64))
    return bias + odds, weights


def toxicity_score(text: Column, model: tuple[float, np.ndarray]) -> Column:
    """The model's probability of label 1 for each text, null and empty ones included."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        runs, (bias, weights) = Runs(), shared.value
        for texts in batches:
            logits = [bias + weights[runs.of(text.as_py())].sum() for text in texts]
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())

    return scored(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of all ``documents``, learnt from three quarters of ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    model = fitted(docs, training_labels(read_table(spark, tables_dir, "labels")))
    scores = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
