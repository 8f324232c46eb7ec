"""Publish the outbox change feed once per event, with sale-order customer ids hidden.

The feed delivers some events twice (exact copies, same id) and some late,
with timestamps earlier than their neighbours.  The stream drops copies by
id in Spark's state store, which keeps every seen id (keyed and spread over
the shuffle partitions), so a copy is dropped however late it comes and no
late event is lost: there is no watermark to fall behind.  That state grows
with the number of distinct ids, so the session keeps it in RocksDB.  The
parquet sink and the checkpoint make the output exactly-once: a stopped stream restarted
on the same checkpoint neither repeats nor loses events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablecare.plans.erp import redact_sale_orders


def stream_source(path: str) -> str:
    """The path to give the file stream source.

    A folder is watched for new files.  A single file is passed as a
    one-file glob pattern, since the file source treats a plain path as a
    folder.
    """
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def redacted_feed(events: DataFrame) -> DataFrame:
    """The streaming transformation: one row per event id, sale-order payloads redacted."""
    return redact_sale_orders(events.dropDuplicates(["id"]))


def redact_outbox_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         schema: StructType, max_files_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the redaction stream from parquet files under ``source`` into ``output``.

    ``available_now`` processes what has arrived (in batches of
    ``max_files_per_trigger`` files) and stops; otherwise the stream runs on
    ``processing_time`` triggers until stopped.  Progress lives in
    ``checkpoint``; restart with the same folders to resume.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(stream_source(source))
    writer = (redacted_feed(events).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
