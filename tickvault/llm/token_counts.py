"""Count the tokens of whole texts without building their token lists in Spark.

Texts are cut at blanks and line ends, which the tokenizer drops anyway, so no token reaches over
a cut.  A run of texts of about a megabyte is counted at a time, and a longer text is spread over
several such runs; so the work of one step depends on bytes, not on the number of rows.  Pieces
seen before keep their count; only new ones go through the tokenizer, in one batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import read_table

RUN_CHARS = 1 << 20
_REMEMBERED_PIECES = 1 << 19


def runs(texts: Iterable[str | None], limit: int = RUN_CHARS) -> Iterator[list[tuple[int, str]]]:
    """Lists of (row, part of its text) of about ``limit`` characters each, in order.

    A text longer than what a run has left is cut at the next blank or line end.
    """
    run, size = [], 0
    for row, text in enumerate(texts):
        start, text = 0, text or ""
        while start < len(text):
            end = len(text)
            if end - start > limit - size:
                cuts = [text.find(blank, start + limit - size) for blank in " \n"]
                end = min((cut for cut in cuts if cut >= 0), default=end)
            run.append((row, text[start:end]))
            size += end - start
            start = end
            if size >= limit:
                yield run
                run, size = [], 0
    if run:
        yield run


class TokenCounter:
    """Counts tokens as the tokenizer in ``definition`` (its JSON text) gives them."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one Spark task is one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        totals = [0] * len(texts)
        for run in runs(texts):
            pieces = [part.replace("\n", " ").split(" ") for _, part in run]
            if len(self._known) > _REMEMBERED_PIECES:
                self._known.clear()
            new = list(set(chain.from_iterable(pieces)).difference(self._known))
            encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self._known.update(zip(new, map(len, encoded)))
            for (row, _), words in zip(run, pieces):
                totals[row] += sum(map(self._known.__getitem__, words))
        return totals


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each text, as a long; 0 for null and empty texts.

    The driver reads the tokenizer's JSON file and ships it with the tasks.  Special tokens are
    not added; their strings inside a text count as the tokenizer's settings say.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = SparkSession.active().sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition.value)
        for batch in batches:
            yield pa.array(counter.count(batch.to_pylist()), pa.int64())

    return counted(text)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than 2048 tokens) of all ``documents``."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_count(F.col("text"), file).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > 2048)
