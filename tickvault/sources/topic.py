"""Broker topic sources: Kafka, or captured topic files with the same record schema.

A captured topic is Parquet with the seven Kafka source columns.  Batch reads
use ``spark.read``; streaming reads use the file source with the schema
declared, never inferred.  Against a live broker the same plans take
``kafka_stream`` / ``kafka_batch``, which build the Kafka source with the
options of the landing job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.text import utf8_text
from tickvault.schemas import TOPIC_RECORD


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A captured topic as a bounded table of broker records.

    Besides the seven record columns it carries ``_pos``, the file and row index
    of each captured row, which lets repeated captures of one record be merged
    without shuffling message bodies (see
    :func:`tickvault.operators.dedup.distinct_records`).
    """
    scan = spark.read.schema(TOPIC_RECORD).parquet(path)
    return scan.withColumn(
        "_pos",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def stream_glob(spark: SparkSession, path: str) -> str:
    """Path usable by the streaming file source.

    The file source lists a folder or a glob.  A single captured file is turned
    into a glob that matches only itself.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_topic(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    ignore_missing_files: bool = False,
) -> DataFrame:
    """A captured topic as an unbounded table; new files are picked up as they land.

    A listed file that is removed before it is read stops the stream, since its
    records would be lost; ``ignore_missing_files`` goes on without them (the file
    analogue of expired offsets).
    """
    reader = spark.readStream.schema(TOPIC_RECORD).option(
        "ignoreMissingFiles", str(ignore_missing_files).lower()
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_glob(spark, path))


def kafka_options(
    bootstrap: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options of the Kafka source used by the landing job.

    ``starting_offsets`` is ``latest``, ``earliest`` or a JSON map of per-partition
    offsets; it only applies when the checkpoint is new.  ``fail_on_data_loss``
    false keeps the stream running when offsets have expired.  The topic has
    few partitions and one symbol fills a large share of one of them;
    ``min_partitions`` splits each partition's offset range over several tasks
    so the hot partition is read in parallel.
    """
    if not bootstrap or not topic:
        raise ValueError("bootstrap servers and topic are required")
    options = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    if min_partitions:
        options["minPartitions"] = str(int(min_partitions))
    if extra:
        options.update(extra)
    return options


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def kafka_batch(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read a Kafka topic as a bounded table, from ``startingOffsets`` to the end."""
    return spark.read.format("kafka").options(**batch_options(options)).load()


def batch_options(options: Mapping[str, str]) -> dict[str, str]:
    """The options of a stream made fit for a bounded read.

    ``latest`` is no start for one, so it gives way to ``earliest``.
    """
    own = {name: value for name, value in options.items() if name != "maxOffsetsPerTrigger"}
    if own.get("startingOffsets", "latest") == "latest":
        own["startingOffsets"] = "earliest"
    return own


def as_text(records: DataFrame) -> DataFrame:
    """Broker records with key and value decoded as UTF-8 text, for inspection."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )


def from_start_offsets(records: DataFrame, start_offsets: Mapping[int, int] | str) -> DataFrame:
    """Keep records at or after the start offset of their partition.

    ``'earliest'`` keeps every record; ``'latest'`` keeps none of those present;
    a mapping gives the first offset per partition (partitions not named start
    at the earliest).
    """
    if start_offsets == "earliest":
        return records
    if start_offsets == "latest":
        return records.where(F.lit(False))
    if isinstance(start_offsets, str):
        raise ValueError(f"unknown start offsets {start_offsets!r}")
    if not start_offsets:
        return records
    start = F.lit(None).cast("bigint")
    for partition, offset in sorted(start_offsets.items()):
        start = F.when(F.col("partition") == int(partition), F.lit(int(offset))).otherwise(start)
    return records.where(start.isNull() | (F.col("offset") >= start))
