"""Similarity join of documents on their word n-grams, filtered under several token orders.

If all tokens (the shingles of the documents) are put in any one order, two similar sets share a
token near the start of both.  This holds for every order, so a pair must pass under each:

* Leading tokens.  Sixteen orders by chance, taken in pairs, put documents into buckets that start
  with the same token under two orders.  Members are compared with a few typical members, which
  joins nearly all copies to components without ever pairing all of them.
* Long prefixes under one order by chance.  The longer the prefix, the more tokens a pair must share in
  it.  A document whose prefix holds too few tokens of other components is done.
* Fewest components first.  For what is left, tokens held by one component only come first, and
  those of common passages last.  Candidates share a token in these short prefixes and enough
  tokens in the long ones; then their full sets are compared.

The last two steps find every link between different components, so no link is lost.

Token sets are by far the largest tables here.  Each is deleted after the step that needs it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.components import connected_components
from tickvault.llm.shingles import scramble, shingle_hashes
from tickvault.llm.tables import read_table, stored, stored_meanwhile

#: Buckets per document, each by the leading tokens under two orders.
BUCKETS = 8
#: How often the members of a bucket are compared with one of them before the exact search.
COMPARISONS = 1
#: Bits of the map that tells which documents are not wanted, 2 MB at every size of the corpus.
MAP_BITS = 1 << 24
#: Slices of the token range that are searched one after the other, so that the shuffle files of one exist at a time.
SLICES = 4
#: A prefix is longer by this share of the set than it must be to share one token.
_LONGER = 10
_JOB = "ngram_join"
_SEEDS = np.arange(1, 2 * BUCKETS + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)


def prefix_length(size: int, similar_percent: int) -> int:
    """Tokens of a set that can hold the shared ones of :func:`shared_tokens`."""
    return size + (-size * similar_percent) // 100 + 1 + size // _LONGER


def shared_tokens(size: Column, similar_percent: int) -> Column:
    """Tokens that a set's prefix shares with that of every similar set, of whatever size."""
    return F.floor(F.ceil(size * similar_percent / 100) / _LONGER) + 1


def leading_keys(tokens: np.ndarray) -> np.ndarray:
    """One key per bucket: the tokens that come first under two orders of its own."""
    first = scramble(tokens + _SEEDS).min(axis=1)
    return scramble(first[::2] + scramble(first[1::2] + _SEEDS[:BUCKETS, 0]))


def joined_documents(docs: DataFrame, words: int = 4, similar_percent: int = 85) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of 85 % or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable over links.

    Null, empty and blank texts have no shingles and are linked with nothing; a text of fewer words
    is one shingle.  A row without a doc_id takes no part and has no component.  Rows that repeat a
    doc_id count as one document that has each of their texts.
    """
    with stored_meanwhile(_profiles(docs, words, similar_percent), _JOB) as profiles:
        sizes = stored(profiles.select("doc_id", "n_shingles"), _JOB)
        links, open_docs = _linked_by_buckets(docs, profiles, words, similar_percent)
    pairs = stored(_sharing_early_tokens(docs, open_docs, words, similar_percent), _JOB)
    more = _linked(docs, pairs, words, similar_percent)
    found = connected_components(links.unionByName(more), _JOB)
    return (
        sizes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _linked_by_buckets(
    docs: DataFrame, profiles: DataFrame, words: int, similar_percent: int
) -> tuple[DataFrame, DataFrame]:
    """The links between copies and within buckets, and the documents that may have more."""
    ids = profiles.where("doc_id IS NOT NULL AND n_shingles > 0").select("doc_id", "set_id").distinct()
    sets = stored(ids.groupBy("set_id").agg(F.min("doc_id").alias("doc")), _JOB)
    copies = ids.join(sets, "set_id").where("doc_id <> doc").select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    copies = stored(copies, _JOB)
    # One profile for each different set, known by its smallest document.
    different = profiles.join(sets.withColumnRenamed("doc", "doc_id"), ["doc_id", "set_id"], "left_semi")

    links = copies
    found = connected_components(links, _JOB)
    crowded = _crowded(different)
    for turn in range(COMPARISONS):
        pairs = stored(_with_one_member(crowded, found, turn), _JOB)
        if pairs.isEmpty():
            break
        links = links.unionByName(_linked(docs, pairs, words, similar_percent))
        found = connected_components(links, _JOB)
    return links, _open_documents(profiles, sets, found, similar_percent)


def _profiles(docs: DataFrame, words: int, similar_percent: int) -> DataFrame:
    """Per row the size and a digest of its set, its bucket keys and its prefix by token value."""

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, prefixes = [], [], [], []
            for text in batch.column("text"):
                tokens = shingle_hashes(text.as_py(), words)
                sizes.append(len(tokens))
                digests.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                keys.append(leading_keys(tokens).view(np.int64) if len(tokens) else tokens.view(np.int64))
                prefixes.append(tokens[: prefix_length(len(tokens), similar_percent)].view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, longs), pa.array(prefixes, longs)],
                names=["doc_id", "n_shingles", "set_id", "keys", "prefix"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        profiled, "doc_id long, n_shingles long, set_id binary, keys array<long>, prefix array<long>"
    )


def _with_components(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the ``component`` of their ``doc``, which is itself where it has no links."""
    named = rows.join(found.withColumnRenamed("node", "doc"), "doc", "left")
    return named.withColumn("component", F.coalesce("component", "doc"))


def _crowded(different: DataFrame) -> DataFrame:
    """``key``, ``doc`` and ``weight`` of all buckets with several members.

    The weight counts the members of all buckets of a document: the more, the more typical it is.
    """
    keys = different.select(F.col("doc_id").alias("doc"), F.explode("keys").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keys.join(sizes, "key"), _JOB)
    return stored(members.join(members.groupBy("doc").agg(F.sum("members").alias("weight")), "doc"), _JOB)


def _with_one_member(crowded: DataFrame, found: DataFrame, turn: int) -> DataFrame:
    """Pairs of one member per bucket with all members of other components.

    The first turn takes the most typical member, later ones take any.
    """
    rank = F.struct("weight", -F.col("doc")) if turn == 0 else F.xxhash64("key", "doc", F.lit(turn))
    members = _with_components(crowded.select("key", "doc", "weight"), found)
    chosen = members.groupBy("key").agg(F.max_by(F.struct("doc", "component"), rank).alias("one"))
    pairs = members.join(chosen, "key").where("component <> one.component")
    return pairs.select(F.least("doc", "one.doc").alias("a"), F.greatest("doc", "one.doc").alias("b")).distinct()


def _full_sets(docs: DataFrame, named: DataFrame, words: int) -> DataFrame:
    """``doc``, ``size`` and ``tokens`` of the documents named by ``doc``, and of a few others.

    A join would shuffle all texts.  A bitmap of fixed size goes to every task instead: a document
    whose bit is not set is not named.  More names than bits only mean more of the others.
    """
    bit = F.crc32(F.col("doc").cast("string").cast("binary")) % MAP_BITS
    in_word = F.expr("shiftleft(1L, cast(bit % 64 AS int))")
    rows = named.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(in_word).alias("bits"))
    bits = np.zeros(MAP_BITS // 64, np.int64)
    for row in rows.collect():
        bits[row["word"]] = row["bits"]

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            chosen = batch.filter(pa.array((bits[bit // 64] >> (bit % 64)) & 1 == 1))
            sets = [shingle_hashes(text.as_py(), words).view(np.int64) for text in chosen.column("text")]
            yield pa.RecordBatch.from_arrays(
                [chosen.column("doc"), pa.array([len(one) for one in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                names=["doc", "size", "tokens"],
            )

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary"))
    texts = texts.withColumn("bit", bit)
    return texts.mapInArrow(shingled, "doc long, size long, tokens array<long>").where("size > 0")


def _linked(docs: DataFrame, pairs: DataFrame, words: int, similar_percent: int) -> DataFrame:
    """The pairs that share enough tokens in their long prefixes and, if so, in their full sets."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc"))
    with stored_meanwhile(_full_sets(docs, named, words), _JOB) as full:
        return stored(_similar(pairs, full, similar_percent), _JOB)


def _similar(pairs: DataFrame, full: DataFrame, similar_percent: int) -> DataFrame:
    """The similar ones of ``pairs``, by the sets in ``full``."""
    both = pairs
    for side in ("a", "b"):
        left_out = F.expr(f"cast(ceil(size * {similar_percent} / 100) - 1 - floor(size / {_LONGER}) AS int)")
        own = [F.col("doc").alias(side), F.col("tokens").alias(f"{side}_tokens"), left_out.alias(f"{side}_out")]
        both = both.join(full.select(own), side)
    a_size, b_size = F.size("a_tokens"), F.size("b_tokens")
    prefixes = [F.slice(f"{side}_tokens", F.lit(1), F.size(f"{side}_tokens") - F.col(f"{side}_out")) for side in "ab"]
    # Similar sets share so many tokens in all; those outside a prefix cannot be more than it leaves out.
    in_all = F.ceil((a_size + b_size) * similar_percent / (100 + similar_percent))
    passed = F.size(F.array_intersect(*prefixes)) >= in_all - F.greatest("a_out", "b_out")
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    similar = shared * 100 >= (a_size + b_size - shared) * similar_percent
    return both.where(passed & similar).select("a", "b").distinct()


def _open_documents(profiles: DataFrame, sets: DataFrame, found: DataFrame, similar_percent: int) -> DataFrame:
    """``doc`` and ``component`` of all documents that may be similar to some of other components."""
    prefixes = profiles.where("doc_id IS NOT NULL AND n_shingles > 0").select(
        F.col("doc_id").alias("doc"), F.col("n_shingles").alias("size"), "prefix"
    )
    counts = [stored(_shared_with_others(prefixes, found, part), _JOB) for part in range(SLICES)]
    open_docs = (
        reduce(DataFrame.unionByName, counts)
        .groupBy("doc")
        .agg(F.sum("shared").alias("shared"))
        .join(prefixes.select("doc", "size"), "doc")
        .where(F.col("shared") >= shared_tokens(F.col("size"), similar_percent))
    )
    # One document of each different set is enough.
    open_docs = open_docs.select("doc").distinct().join(sets, "doc", "left_semi")
    return stored(_with_components(open_docs, found), _JOB)


def _shared_with_others(prefixes: DataFrame, found: DataFrame, part: int) -> DataFrame:
    """Per document, how many prefix tokens of one slice are held by several components."""
    in_part = F.filter("prefix", lambda token: F.pmod(token, F.lit(SLICES)) == part)
    own = prefixes.select("doc", in_part.alias("prefix"))
    held = _with_components(own, found).select("component", F.explode("prefix").alias("token")).groupBy("token")
    held = held.agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    shared = own.select("doc", F.explode("prefix").alias("token")).join(held.select("token"), "token", "left_semi")
    return shared.groupBy("doc").agg(F.count("*").alias("shared"))


def _sharing_early_tokens(docs: DataFrame, open_docs: DataFrame, words: int, similar_percent: int) -> DataFrame:
    """Pairs of different components that share an early token, those of a single component first.

    Similar sets share a token that leaves at least 85 % of each set behind it.  A common passage that
    several components hold brings no pairs together unless their documents have next to nothing else.
    """

    with stored_meanwhile(_full_sets(docs, open_docs, words).join(open_docs, "doc"), _JOB) as sets:
        starts = stored(_early_tokens(sets, similar_percent), _JOB)
    met = starts.alias("a").join(
        starts.alias("b"),
        F.expr(
            "a.token = b.token AND a.doc < b.doc AND a.component <> b.component AND "
            f"least(a.left, b.left) * {100 + similar_percent} >= (a.size + b.size) * {similar_percent}"
        ),
    )
    return met.select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct()


def _early_tokens(sets: DataFrame, similar_percent: int) -> DataFrame:
    """The first tokens of each set that several components hold, and how many are ``left`` from each on."""
    held = sets.select("component", F.explode("tokens").alias("token")).groupBy("token")
    held = held.agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("holders"))
    crossing = sets.select("doc", "component", "size", F.explode("tokens").alias("token")).join(
        held.where("low < high").select("token", "holders"), "token"
    )
    least = f"cast(ceil(size * {similar_percent} / 100) AS int)"
    return (
        crossing.groupBy("doc", "component", "size")
        .agg(F.sort_array(F.collect_set(F.struct("holders", "token"))).alias("ordered"))
        .withColumn("crossing", F.size("ordered"))
        .where(f"crossing >= {least}")
        .select("doc", "component", "size", "crossing", F.posexplode(F.expr(f"slice(ordered, 1, crossing - {least} + 1)")))
        .select("doc", "component", "size", "col.token", (F.col("crossing") - F.col("pos")).alias("left"))
    )


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The components of all ``documents`` that share 85 % of their four-word shingles."""
    return joined_documents(read_table(spark, tables_dir, "documents"))
