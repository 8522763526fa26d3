"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its word shingles.  Its sketch has one coordinate per bin.  In each
round every shingle is thrown into a bin picked by that round's hash; a bin keeps the smallest
hash of the first round that reached it.  If a bin is still empty after as many rounds as there
are bins, a second run of rounds fills one given bin each, so every coordinate is filled.  Two
sketches agree in a coordinate with a probability equal to the Jaccard similarity of the sets.

Documents that agree in a whole band of coordinates are compared on their full sets.  Groups of
copies may be very large, so bands never yield all pairs: members are compared with one pivot of
their bucket.  Where a bucket still holds several components, its members are searched once more
by their rarest shingles, which finds every remaining link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.llm.shingles import scramble, shingle_hashes
from tickvault.llm.tables import read_table, stored
from tickvault.llm.workers import in_small_batches, release

BANDS = 48
ROWS = 6
_JOB = "near_dedup"
_OWN = "_document"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One 64-bit coordinate per bin for a non-empty set of shingle hashes."""
    filled = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    at_once = max(1, math.ceil(bins * (math.log(bins) + 2) / len(shingles)))
    for first in range(0, bins, at_once):
        rounds = np.arange(first, min(first + at_once, bins), dtype=np.uint64)
        thrown = scramble(shingles + (rounds[:, None] + np.uint64(1)) * _STEP)
        into = ((thrown >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
        value = (thrown & np.uint64(0xFFFFFFFF)) | (rounds[:, None] << np.uint64(32))
        np.minimum.at(filled, into.ravel().astype(np.intp), value.ravel())
        empty = np.flatnonzero(filled == np.iinfo(np.uint64).max)
        if not len(empty):
            return filled
    late = (np.uint64(bins) + empty.astype(np.uint64))[:, None]
    thrown = scramble(shingles + (late + np.uint64(1)) * _STEP)
    filled[empty] = ((thrown & np.uint64(0xFFFFFFFF)) | (late << np.uint64(32))).min(axis=1)
    return filled


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One key per band for each row of coordinates; keys of different bands never share a bucket."""
    table = coordinates.reshape(len(coordinates), bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * _STEP
    for row in range(table.shape[2]):
        keys = scramble(keys + table[:, :, row])
    return keys


def near_duplicates(
    docs: DataFrame, words: int = 5, similar_percent: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Group the documents whose shingle sets are linked by a Jaccard similarity of 80 % or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links) and ``kept``,
    true for that smallest document.  A pair just at the threshold is missed with a probability
    of (1 - 0.8**rows)**bands, 5e-7 with the defaults.

    Null, empty and blank texts have no shingles and are linked with nothing.  A row without a
    doc_id takes no part: its component is null and it is kept.  Rows that repeat a doc_id count
    as one document that has each of their texts.
    """
    in_small_batches(docs.sparkSession)
    sketches = stored(_sketches(docs, words, bands, rows), _JOB)
    sets = sketches.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc"), F.first("bands").alias("bands")
    )
    sets = stored(sets, _JOB)
    buckets = sets.select("doc", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("doc").alias("pivot"), F.count("*").alias("members")).where("members > 1")
    shared = stored(buckets.join(shared, "key"), _JOB)

    same_id = sketches.where("doc_id IS NOT NULL AND n_shingles > 0").select("doc_id", "set_id").join(
        sets.select("set_id", "doc"), "set_id"
    )
    same_id = stored(same_id.select("doc_id", "doc").distinct(), _JOB)
    repeated = same_id.where("doc_id <> doc").select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))

    with_pivot = stored(
        shared.where("doc <> pivot").select(F.col("doc").alias("a"), F.col("pivot").alias("b")).distinct(), _JOB
    )
    named = with_pivot.select(F.explode(F.array("a", "b")).alias("doc_id"))
    links = _confirmed(with_pivot, _full_sets(docs, named, words), similar_percent)
    found = connected_components(links.unionByName(repeated), _JOB)

    rest = _unmet(shared, found)
    if not rest.isEmpty():
        full = _full_sets(docs, rest.select(F.col("doc").alias("doc_id")), words)
        more = _confirmed(_sharing_rare_shingles(rest, full, similar_percent), full, similar_percent)
        found = connected_components(links.unionByName(more).unionByName(repeated), _JOB)
    return sketches.select("doc_id", "n_shingles").join(
        found.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component").isNull(), F.lit(True)).alias("kept"),
    )


def _sketches(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            sizes, ids = np.zeros(len(batch), np.int64), []
            coordinates = np.zeros((len(batch), bands * rows), np.uint64)
            for at, text in enumerate(batch.column("text")):
                shingles = shingle_hashes(text.as_py(), words)
                sizes[at] = len(shingles)
                ids.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    coordinates[at] = sketch(shingles, bands * rows)
            keys = band_keys(coordinates[sizes > 0], bands).view(np.int64).ravel()
            ends = np.append(0, np.cumsum((sizes > 0) * bands)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(ids, pa.binary()),
                 pa.ListArray.from_arrays(ends, keys)],
                names=["doc_id", "n_shingles", "set_id", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        sketched, "doc_id long, n_shingles long, set_id binary, bands array<long>"
    )


def _unmet(shared: DataFrame, found: DataFrame) -> DataFrame:
    """``doc`` and ``component`` of the members of buckets that hold several components.

    Each was compared with its pivot alone, so a link to another member may still be missing.
    """
    members = (
        shared.where("members > 2")
        .join(found.select(F.col("node").alias("doc"), "component"), "doc", "left")
        .withColumn("component", F.coalesce("component", "doc"))
    )
    mixed = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return stored(members.join(mixed.where("low < high"), "key").select("doc", "component").distinct(), _JOB)


def _sharing_rare_shingles(rest: DataFrame, full: DataFrame, similar_percent: int) -> DataFrame:
    """Every pair of different components that can be similar enough, without a quadratic join.

    Order each set by how many of these documents hold a shingle, rarest first.  Two similar
    sets must first meet so early that enough shingles are left behind that place in both.  What
    thousands of documents share comes late in that order, so it brings no pairs together unless
    these have next to nothing of their own.
    """
    # What describes a whole set is stored first: beside explode it would be computed once per shingle.
    sets = full.select("doc_id", F.xxhash64("shingles").alias("set"), F.size("shingles").alias("size"), "shingles")
    each = (
        stored(sets.join(rest.withColumnRenamed("doc", "doc_id"), "doc_id"), _JOB)
        .withColumn("shingle", F.explode("shingles"))
        .drop("shingles")
    )
    holders = each.groupBy("shingle").agg(F.count("*").alias("holders"))
    ordered = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
    first_part = F.expr(f"slice(ordered, 1, size - cast(ceil(size * {similar_percent} / 100) AS int) + 1)")
    starts = (
        each.join(holders, "shingle")
        .groupBy("doc_id", "component", "set", "size")
        .agg(ordered.alias("ordered"))
        .select("doc_id", "component", "size", F.posexplode(first_part).alias("place", "one"))
        .where("one.holders > 1")
        .select("doc_id", "component", "one.shingle", "size", (F.col("size") - F.col("place")).alias("left"))
    )
    starts = stored(starts, _JOB)
    a, b = starts.alias("a"), starts.alias("b")
    met = a.join(
        b,
        F.expr(
            "a.shingle = b.shingle AND a.doc_id < b.doc_id AND a.component <> b.component AND "
            f"least(a.left, b.left) * {100 + similar_percent} >= (a.size + b.size) * {similar_percent}"
        ),
    )
    return stored(met.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct(), _JOB)


def _full_sets(docs: DataFrame, named: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of the named documents."""
    named = stored(named.distinct(), _JOB)

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            sets = [shingle_hashes(text.as_py(), words).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).join(named, "doc_id", "left_semi")
    return stored(texts.mapInArrow(shingled, "doc_id long, shingles array<long>").distinct(), _JOB)


def _confirmed(pairs: DataFrame, full: DataFrame, similar_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")), "a").join(
        full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")), "b"
    )
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return stored(both.where(shared * 100 >= union * similar_percent).select("a", "b").distinct(), _JOB)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` on shingles of two words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=2)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with one of each group of near-duplicates on shingles of five words.

    Rows that share a doc_id are documents of their own if their texts differ, so no text is lost
    with them; if the texts are equal too, one row stays.  Rows without a doc_id all stay.
    """
    known = docs.where("doc_id IS NOT NULL")
    text = F.xxhash64("text")
    several = known.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low < high")
    several = stored(several.select("doc_id", F.lit(True).alias(_OWN)), _JOB)
    # Such texts get numbers beyond all ids, so a document with an id of its own stays before them.
    own = F.when(F.col(_OWN), F.lit(1 << 62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62)))
    numbered = known.join(several, "doc_id", "left").withColumn(_OWN, F.coalesce(own, "doc_id"))
    groups = near_duplicates(numbered.select(F.col(_OWN).alias("doc_id"), "text"))
    kept = stored(groups.where("kept").select(F.col("doc_id").alias(_OWN)).distinct(), _JOB)
    once = numbered.join(kept, _OWN, "left_semi").dropDuplicates([_OWN])
    return docs.where("doc_id IS NULL").unionByName(once.select(docs.columns))
