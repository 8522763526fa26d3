"""A small table that a stream keeps current, such as the latest quote of each product.

The stream's own state merges each micro-batch into the table, and the micro-batch writes the result
as the table's next version.  Readers take the newest version alone, never the history.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.streaming.runner import LIVE_TRIGGER, starting_with_state_partitions

#: Versions of a run that stay for readers that have already begun.
VERSIONS_KEPT = 20


def start_current(rows: DataFrame, path: str, checkpoint: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Keep ``rows``, a streaming aggregate with few groups, as a table at ``path``.

    A version is one file, so it appears at once.  Each start writes below its own folder; a
    micro-batch that is repeated after a stop gives the same version again, and readers take one of
    the two.  A run removes its own outdated versions.
    """
    spark = rows.sparkSession
    run = f"{path}/run={uuid.uuid4().hex}"
    versions: list[str] = []

    def write_version(table: DataFrame, batch_id: int) -> None:
        folder = f"{run}/version={batch_id}"
        table.coalesce(1).write.parquet(folder)
        versions.append(folder)
        if len(versions) > VERSIONS_KEPT:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(versions.pop(0))
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    with starting_with_state_partitions(spark):
        return (
            rows.writeStream.foreachBatch(write_version)
            .outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .trigger(**dict(trigger or LIVE_TRIGGER))
            .start()
        )


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version of the table at ``path``; empty while no version has rows."""
    versions = spark.read.schema(f"{schema}, run string, version bigint").parquet(path)
    newest = versions.agg(F.max(F.struct("version", "run")).alias("newest")).first()["newest"]
    if newest is None:
        return versions.drop("run", "version")
    return versions.where((F.col("version") == newest["version"]) & (F.col("run") == newest["run"])).drop("run", "version")
