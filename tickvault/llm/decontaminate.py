"""Find documents that contain benchmark items, so that no model is trained on its own test.

The items are short and the documents long, so their Jaccard similarity says little; what counts
is how much of an item's shingles a document contains.  Items are partitioned by size, and each
size has its own MinHash sketch: the shingles of the item with the smallest hashes.  Its length
leaves no room for a miss: a document that contains 80 % of an item must contain a known number of
the sketched shingles, so one lookup of the documents' shingles finds every candidate.  Candidates
are then verified on the exact shingles.  All of it runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import read_table, stored

_JOB = "decontaminate"


def _words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits, so case and punctuation hide nothing."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _shingles(words: str, width: int, make: str) -> Column:
    """``make`` (a SQL function) of each run of ``width`` words in the array column ``words``."""
    run = ", ".join(f"{words}[i + {k}]" for k in range(width))
    return F.expr(
        f"CASE WHEN size({words}) >= {width} "
        f"THEN transform(sequence(0, size({words}) - {width}), i -> {make.format(run=run)}) END"
    )


def _item_shingles(words: str, width: int, make: str) -> Column:
    """The shingles of an item; one of fewer words is a single shingle as a whole."""
    whole = [
        F.expr(f"CASE WHEN size({words}) = {n} THEN array({make.format(run=', '.join(f'{words}[{k}]' for k in range(n)))}) END")
        for n in range(1, width)
    ]
    return F.coalesce(_shingles(words, width, make), *whole)


def contained_items(
    docs: DataFrame, items: DataFrame, width: int = 5, contained_percent: int = 80
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds 80 % of the shingles or more.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored.  Returns ``doc_id``, ``item_id``, ``item_shingles`` and ``contained``
    (their share found in the document), one row per pair.  Clean documents have no row.

    An item of fewer than ``width`` words is searched as one whole run of words.  Null texts and
    those without words match nothing.  Repeated rows count once; rows without an id take no part.
    """
    exact = items.where("item_id IS NOT NULL").select("item_id", _words(F.col("text")).alias("words"))
    exact = exact.select(
        "item_id",
        F.array_distinct(_item_shingles("words", width, "concat_ws(' ', {run})")).alias("shingles"),
        F.least(F.size("words"), F.lit(width)).alias("width"),
    ).where("size(shingles) > 0")
    exact = stored(exact, _JOB)
    # At most ``width`` different ones; as a rule, ``width`` alone.
    widths = sorted(row["width"] for row in exact.select("width").distinct().collect()) or [width]

    def held(make: str) -> Column:
        runs = [_shingles("words", n, make) for n in widths]
        return runs[0] if len(runs) == 1 else F.flatten(F.array_compact(F.array(*runs)))

    probes = stored(_sketches(items, width, contained_percent), _JOB)
    hashed = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", _words(F.col("text")).alias("words"))
        .select("doc_id", F.explode(held("xxhash64({run})")).alias("shingle"))
    )
    candidates = (
        hashed.join(probes, "shingle")
        .groupBy("doc_id", "item_id", "needed")
        .agg(F.count_distinct("shingle").alias("found"))
        .where("found >= needed")
        .select("doc_id", "item_id")
    )
    candidates = stored(candidates, _JOB)

    suspects = (
        docs.select("doc_id", "text")
        .join(candidates, "doc_id")
        .select("doc_id", "item_id", _words(F.col("text")).alias("words"))
        .select("doc_id", "item_id", held("concat_ws(' ', {run})").alias("held"))
    )
    return (
        suspects.join(exact, "item_id")
        .select(
            "doc_id",
            "item_id",
            F.size("shingles").cast("long").alias("item_shingles"),
            F.size(F.array_intersect("shingles", "held")).alias("found"),
        )
        .where(F.col("found") * 100 >= F.col("item_shingles") * contained_percent)
        .groupBy("doc_id", "item_id", "item_shingles")
        .agg((F.max("found") / F.col("item_shingles")).alias("contained"))
    )


def _sketches(items: DataFrame, width: int, contained_percent: int) -> DataFrame:
    """``shingle``, ``item_id`` and ``needed``: how many sketched shingles a match must hold.

    Sizes from one power of two to the next form a partition.  With at most ``missing`` absent
    shingles per item of that partition, a sketch of twice as many and four more keeps over half
    of its shingles in every match.
    """
    hashed = (
        items.where("item_id IS NOT NULL")
        .select("item_id", _words(F.col("text")).alias("words"))
        .select("item_id", F.array_sort(F.array_distinct(_item_shingles("words", width, "xxhash64({run})"))).alias("all"))
        .where("size(all) > 0")
        .withColumn("partition_top", F.expr("cast(pow(2, floor(log2(size(all))) + 1) AS int) - 1"))
        .withColumn("missing", F.expr(f"cast(floor(partition_top * {100 - contained_percent} / 100) AS int)"))
        .withColumn("sketch", F.expr("slice(all, 1, 2 * missing + 4)"))
        .withColumn("absent", F.expr(f"cast(floor(size(all) * {100 - contained_percent} / 100) AS int)"))
    )
    return hashed.select(
        "item_id", F.expr("size(sketch) - absent").alias("needed"), F.explode("sketch").alias("shingle")
    ).distinct()


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of ``benchmark``, with the item."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no item of ``benchmark``; rows without a doc_id all stay."""
    found = contained_items(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), _JOB), "doc_id", "left_anti").select(docs.columns)
