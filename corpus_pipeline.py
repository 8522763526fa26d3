"""Turn raw documents into the token ids of a clean training corpus.

Each stage takes what its predecessor kept: texts of poor quality go, then all but one of each
group of near-duplicates, then documents that hold benchmark items.  What stays gets pseudonyms
for personal data and is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.llm.byte_bpe import with_token_ids
from tickvault.llm.decontaminate import without_benchmark_items
from tickvault.llm.near_dedup import one_of_each_group
from tickvault.llm.pii import with_pseudonyms
from tickvault.llm.quality import of_good_quality
from tickvault.llm.tables import read_table, stored

STAGES = [
    ("quality", of_good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark items", without_benchmark_items),
    ("personal data", with_pseudonyms),
    ("token ids", with_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return STAGES[-1][1](spark, docs, tables_dir)
