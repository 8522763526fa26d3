"""Group spelling variants: words that one letter tells apart, each under its most frequent form.

A word is treated as the multiset of its letters, a binary vector with one place for each letter and
occurrence.  One inserted or deleted letter changes one place, a replaced letter two.  The letters
are dealt to a few parts, so vectors at most two places apart agree on all parts but one (other
length) or two (same length).  Each word's signatures name the parts left out and list the letters
of the others; words that share a signature are candidates, found by an equi-join, and
compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.shingles import scramble
from tickvault.llm.tables import stored

#: Per Latin-1 byte what becomes of it: A-Z turn to a-z, U+00C0 to U+00FF stay, no letter is a blank.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
PARTS = 8
#: Different words that a task counts before it hands them on.
_AT_ONCE = 500_000
_JOB = "spelling"


def latin_words(text: str | None) -> list[bytes]:
    """The runs of A-Z, a-z and U+00C0 to U+00FF in a text, in Latin-1, with A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of all words of ``text`` that are long and frequent enough.

    Texts are read whole, however long; null and empty ones have no words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update([word for word in latin_words(text.as_py()) if len(word) >= least_letters])
                if len(counts) >= _AT_ONCE:
                    yield handed_on(counts)
                    counts.clear()
        yield handed_on(counts)

    def handed_on(counts: Counter[bytes]) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    words = docs.select("text").mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def signatures(words: list[str], parts: int = PARTS) -> np.ndarray:
    """What two words have in common if at most one letter was inserted, deleted or replaced.

    Two words of the same length share the letters outside some two parts; two words whose length
    differs by one share those outside a single part.  One row per word; letters are summed up as
    64-bit hashes, so their order does not matter.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(word) for word in words], np.int64)
    sums = np.zeros((len(words), parts), np.uint64)
    np.add.at(sums, (np.repeat(np.arange(len(words)), lengths), letters % np.uint64(parts)), scramble(letters))
    total = sums.sum(axis=1, dtype=np.uint64)
    one = [total - sums[:, a] + np.uint64(a) for a in range(parts)]
    two = [
        scramble(total - sums[:, a] - sums[:, b] + np.uint64(parts * (a + 1) + b)) + lengths.astype(np.uint64)
        for a, b in combinations(range(parts), 2)
    ]
    return scramble(np.stack(one + two, axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of different words that one inserted, deleted or replaced letter tells apart."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = signatures(batch.column("word").to_pylist()).view(np.int64)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * found.shape[1]
            lists = pa.ListArray.from_arrays(ends, found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("word"), lists], names=["word", "signatures"])

    every = stored(words.select("word").mapInArrow(signed, "word string, signatures array<long>"), _JOB)
    each = every.select("word", F.explode("signatures").alias("signature"))
    same = F.expr("a.signature = b.signature AND a.word < b.word AND levenshtein(a.word, b.word, 1) = 1")
    return each.alias("a").join(each.alias("b"), same).select(F.col("a.word").alias("a"), F.col("b.word").alias("b")).distinct()


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word with the form that it is probably a variant of.

    ``words`` needs ``word`` and ``n``; other columns are ignored.  ``form`` is the most frequent
    near word (the smallest among equals) if it is at least ``times`` as frequent, else null.
    ``root`` follows the forms to the last one; a word without a form is its own root.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (near words) and ``form_n``.

    Null words take no part, and rows that repeat a word count together.
    """
    known = stored(words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")), _JOB)
    pairs = stored(near_words(known), _JOB)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (
        both.join(known.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
        .groupBy(F.col("a").alias("word"))
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("rank"), "b")).alias("top"))
    )
    frequent = -F.col("top.rank") >= times * F.col("n")
    formed = known.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("top.b")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("top.rank")).alias("form_n"),
    )
    formed = stored(formed, _JOB)
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``word`` to ``root`` until no root has a root of its own.

    Each pass doubles the steps taken.  Frequencies grow along them, so there are no circles and
    few passes.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(steps.join(further, "root", "left"), _JOB)
        if joined.where("further IS NOT NULL").isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
