"""Byte-level BPE: texts to token ids and back.

A piece of text (a match of the split pattern) starts as single bytes in a linked list.  Each pair
of neighbours that the vocabulary knows waits in the bucket of its merge rank.  A two-level bitmap
marks the buckets in use; the lowest set bit names the next rank, and within a bucket the leftmost
position goes first.  A merge leaves the entries of its old neighbours behind, which are skipped
when they come up.  So a piece of n bytes takes about n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import read_table
from tickvault.llm.workers import held, in_small_batches

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED_PIECES = 250_000
_LEAF_BITS = 8
_LEAF_MASK = (1 << _LEAF_BITS) - 1


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece."""
    rank_of = ranks.get
    if (whole := rank_of(piece)) is not None:
        return [whole]
    size = len(piece)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    waiting = [rank_of(piece[at : at + 2]) for at in range(size - 1)]
    waiting.append(None)

    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    top = 0
    fresh = range(size - 1)
    while True:
        for at in fresh:
            rank = waiting[at]
            if rank is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], at)
            else:
                buckets[rank] = [at]
                leaf = rank >> _LEAF_BITS
                leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & _LEAF_MASK)
                top |= 1 << leaf
        while top:
            leaf = (top & -top).bit_length() - 1
            bits = leaves[leaf]
            rank = (leaf << _LEAF_BITS) + (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            at = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf] = bits & (bits - 1)
                if not leaves[leaf]:
                    top &= top - 1
            if waiting[at] == rank:
                break
        else:
            break
        middle = after[at]
        waiting[middle] = None
        end = after[at] = after[middle]
        if end < size:
            before[end] = at
            waiting[at] = rank_of(piece[at : after[end]])
        else:
            waiting[at] = None
        left = before[at]
        if left >= 0:
            waiting[left] = rank_of(piece[left:end])
            fresh = (left, at)
        else:
            fresh = (at,)

    ids, at = [], 0
    while at < size:
        end = after[at]
        ids.append(ranks[piece[at:end]])
        at = end
    return ids


class PackedPieces(dict):
    """The ids of each piece as little-endian 32-bit integers, merged at its first use.

    Pieces that were not used lately are dropped when there are too many.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks, self._older = ranks, {}

    def __missing__(self, piece: str) -> bytes:
        packed = self._older.get(piece)
        if packed is None:
            ids = merge(piece.encode(), self._ranks)
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= _REMEMBERED_PIECES:
            self._older = dict(self)
            self.clear()
        if len(piece) < 100:
            self[piece] = packed
        return packed


class ByteBpe:
    """Encodes and decodes by the merge ranks in ``listing``, the content of a rank file."""

    def __init__(self, listing: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in listing.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = PackedPieces(ranks)
        self._matches = regex.compile(pattern).findall

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, self._matches(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, array("I", ids)))


def _codec(listing: bytes) -> ByteBpe:
    return held(listing, lambda: ByteBpe(listing))


def _listing(rank_file: str):
    spark = SparkSession.active()
    in_small_batches(spark)
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(text: Column, rank_file: str) -> Column:
    """Token ids of each text as a binary of little-endian unsigned 32-bit integers.

    Null and empty texts give an empty binary.  Strings of special tokens are ordinary text.
    """
    listing = _listing(rank_file)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(listing.value)
        for batch in batches:
            yield pa.array((codec.encode(text.as_py() or "") for text in batch), pa.binary())

    return encode(text)


def decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that the packed token ids stand for; null ids give an empty binary."""
    listing = _listing(rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(listing.value)
        for batch in batches:
            yield pa.array((codec.decode(packed.as_py() or b"") for packed in batch), pa.binary())

    return decode(ids)


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all ``documents``; digests of the ids and of the decoded bytes."""
    docs = read_table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", encoded(F.col("text"), _rank_file()).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), _rank_file()), 256).alias("decoded_sha256"),
    )


def with_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their ``n_tokens`` and packed ``token_ids`` in place of the text."""
    kept = [F.col(name) for name in docs.columns if name not in ("text", "token_ids", "n_tokens")]
    ids = docs.select(*kept, encoded(F.col("text"), _rank_file()).alias("token_ids"))
    return ids.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
