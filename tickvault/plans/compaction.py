"""Compacting a Bronze table: many small files per ingest date into few large ones.

For each ``ingest_date`` partition the number of output files is its size on
storage divided by the target file size (at least one).  Rows are spread over
that many files by a hash of their record key (each file number its own
range partition, so one task writes one file) and written as a new, complete
copy of the table.  Readers keep reading the old copy until they are pointed
at the new one, so they see the whole table before or after compaction, never
a mix.  The old files are left in place for the owner's retention policy;
compaction never deletes anything it did not write.

Readers that use a catalog view are switched by :func:`compact_behind_view`.  The
view adds to the copy whatever the landing job has appended since the
compaction listed its files, so no row is lost or doubled.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.plans.landing import RAW_TABLE, land_batch
from tickvault.schemas import BRONZE_COLUMNS
from tickvault.session import prepare, run_folder, table_path
from tickvault.sinks.bronze import bronze_trades_path, read_bronze
from tickvault.sources.topic import read_topic

#: Default size of a compacted file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def partition_sizes(spark: SparkSession, table: str) -> dict[str, int]:
    """Bytes of data files per ``ingest_date=...`` folder, from the file listing only."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    sizes: dict[str, int] = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("ingest_date="):
            continue
        files = fs.listFiles(status.getPath(), True)
        total = 0
        while files.hasNext():
            f = files.next()
            if not f.getPath().getName().startswith(("_", ".")):
                total += f.getLen()
        sizes[name.split("=", 1)[1]] = total
    return sizes


def compact_table(
    spark: SparkSession,
    table: str,
    compacted: str,
    target_bytes: int = TARGET_FILE_BYTES,
    before: dt.date | None = None,
    listed: DataFrame | None = None,
) -> dict[str, int]:
    """Write a copy of ``table`` to ``compacted`` with files near ``target_bytes``.

    ``compacted`` must be a new folder.  With ``before``, only ingest dates
    earlier than it are copied (the closed partitions).  ``listed`` is the table
    as :func:`read_bronze` listed it earlier, by default as it is now.  Returns the
    number of files written per ingest date.
    """
    sizes = partition_sizes(spark, table)
    plan = {
        day: max(1, math.ceil(size / target_bytes))
        for day, size in sizes.items()
        if before is None or day < before.isoformat()
    }
    if not plan:
        return {}
    first_file, total = {}, 0
    for day in sorted(plan):
        first_file[day] = total
        total += plan[day]
    day_text = F.col("ingest_date").cast("string")
    files_per_day = F.create_map(*[x for day, n in plan.items() for x in (F.lit(day), F.lit(n))])
    base_per_day = F.create_map(*[x for day, b in first_file.items() for x in (F.lit(day), F.lit(b))])
    listed = read_bronze(spark, table) if listed is None else listed
    rows = listed.where(day_text.isin(list(plan)))
    bucket = F.pmod(F.xxhash64("kafka_topic", "kafka_partition", "kafka_offset"), files_per_day[day_text])
    file_number = base_per_day[day_text] + bucket
    (
        rows.repartitionByRange(total, file_number)
        .select(*BRONZE_COLUMNS)
        .write.mode("errorifexists")
        .partitionBy("ingest_date")
        .parquet(compacted)
    )
    return plan


def point_view(spark: SparkSession, view: str, table: str, compacted: str, days: list[str], rewritten: list[str]) -> None:
    """Make ``view`` show ``compacted`` plus what ``table`` holds beyond the ``rewritten`` files.

    Replacing a view is one step in the catalog: a query sees the old files or the new ones.  Of the
    compacted ``days``, all that ended over an hour ago are taken from the copy alone.  Files can
    still be added to the others, so there the view leaves out the rewritten files by name.
    """
    open_since = (dt.datetime.now(dt.timezone.utc) - dt.timedelta(hours=1)).date().isoformat()
    closed = [day for day in days if day < open_since]
    still_open = [day for day in days if day >= open_since]
    names = [file.rsplit("/", 1)[1] for file in rewritten if any(f"ingest_date={day}/" in file for day in still_open)]
    columns = ", ".join(f"`{name}`" for name in BRONZE_COLUMNS)
    conditions = []
    if closed:
        conditions.append(f"ingest_date NOT IN ({', '.join(f"DATE '{day}'" for day in closed)})")
    if names:
        conditions.append(f"_metadata.file_name NOT IN ({', '.join(f"'{name}'" for name in names)})")
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{compacted}` "
        f"UNION ALL SELECT {columns} FROM parquet.`{table}` WHERE {' AND '.join(conditions)}"
    )


def compact_behind_view(
    spark: SparkSession,
    view: str,
    table: str,
    compacted: str,
    target_bytes: int = TARGET_FILE_BYTES,
    before: dt.date | None = None,
) -> dict[str, int]:
    """Compact ``table`` into the new folder ``compacted``, then switch the readers of ``view`` to it.

    The landing job may go on appending to ``table``.  Returns the files written per ingest date;
    with nothing to compact the view stays as it is.
    """
    listed = read_bronze(spark, table)
    plan = compact_table(spark, table, compacted, target_bytes, before, listed)
    if plan:
        point_view(spark, view, table, compacted, list(plan), listed.inputFiles())
    return plan


def bronze_compaction(spark: SparkSession, tables_dir: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Land the raw topic in batch, compact the good table, and read it through the view that was switched."""
    prepare(spark)
    run = run_folder(spark, "bronze_compaction")
    land_batch(read_topic(spark, table_path(tables_dir, RAW_TABLE)), f"{run}/data")
    view = f"bronze_trades_{uuid.uuid4().hex}"
    compact_behind_view(spark, view, bronze_trades_path(f"{run}/data"), f"{run}/compacted", target_bytes)
    table = spark.table(view)
    spark.sql(f"DROP VIEW {view}")
    return table
