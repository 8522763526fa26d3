"""Classifiers on held-out labels, and on tables without any."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickvault.llm import quality, toxicity
from tickvault.llm.tables import read_table

LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize(("query", "label"), [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_labels(spark, sf001, query, label):
    """Both recall and precision count, so always giving the more frequent answer fails."""
    labels = read_table(spark, sf001, "labels").select("doc_id", label)
    rows = query(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= row.score <= 1 for row in rows)
    for value in (0, 1):
        right = sum(row.predicted == row[label] == value for row in rows)
        recall = right / sum(row[label] == value for row in rows)
        precision = right / sum(row.predicted == value for row in rows)
        assert min(recall, precision) >= 0.7, (label, value, recall, precision)


def test_texts_score_without_labels_and_odd_texts_score_too(spark):
    docs = spark.createDataFrame(
        [(1, None, None, 5), (2, "", 0, 5), (3, "word " * 50000, -4, 5), (None, "x", 1, 5), (3, "again", 1, 5)],
        "doc_id long, text string, n_chars long, label int",
    )
    for labels in ([], [(3, 1, 1), (3, 1, 1), (2, 0, 0), (None, 1, 1), (1, None, 7)]):
        known = spark.createDataFrame(labels, LABELS)
        good = quality.quality_score(F.col("text"), F.col("n_chars"), quality.fitted(docs, known))
        bad = toxicity.toxicity_score(F.col("text"), toxicity.fitted(docs, known))
        rows = docs.select(good.alias("good"), bad.alias("bad")).collect()
        assert len(rows) == 5
        assert all(0 <= row.good <= 1 and 0 <= row.bad <= 1 for row in rows)
        if not labels:
            assert {row.good for row in rows} == {row.bad for row in rows} == {0.5}
