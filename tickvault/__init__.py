"""tickvault: Spark-native ingestion of exchange trade feeds.

The package turns captured exchange WebSocket frames and raw broker topics into
canonical trade records, validates them, dead-letters what cannot be used and
lands the rest in date-partitioned Parquet ("Bronze") with full broker lineage.
Every step is a DataFrame transform built from Spark's own expressions, so the
same code runs on a bounded table and on a Structured Streaming source.

Layout
------
``functions``  column-level building blocks (UTF-8 text, strict JSON objects,
               event-time parsing, ISO text, safe numbers)
``sources``    readers for broker topics, captured frames, product lists, the
               send log and generated mock trades
``operators``  DataFrame -> DataFrame transforms (Bronze projection, feed
               normalisation, validation, message encoding, offsets, dedup)
``sinks``      Bronze table and topic writers (Kafka or file transport)
``streaming``  helpers to start, drain and fan out streaming queries
``plans``      end-to-end jobs and reports, each callable as
               ``job(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
