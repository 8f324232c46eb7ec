"""The outbox redaction stream as a job over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecare.session import run_dir, table_path
from tablecare.streaming.outbox import redact_outbox_stream

EVENT_COLUMNS = ["id", "uuid", "title", "category", "timestamp", "uri", "object", "tags"]


def outbox_stream_redact(spark: SparkSession, root: str) -> DataFrame:
    """Read ``event_records`` as a stream to the end, publish each event once, redacted."""
    source = table_path(root, "event_records")
    schema = spark.read.parquet(source).schema
    run = run_dir(spark, "outbox")
    query = redact_outbox_stream(spark, source, f"{run}/published", f"{run}/checkpoint", schema)
    query.awaitTermination()
    return spark.read.parquet(f"{run}/published").select(*EVENT_COLUMNS)


PUBLISHED_EVENTS_SQL = """
SELECT DISTINCT id, uuid, title, category, timestamp, uri,
       CASE WHEN category = 'sale_order'
            THEN regexp_replace(object, '"customerId": "[^"]*"', '"customerId": "XXX123456"', 'g')
            ELSE object END AS object,
       tags
FROM event_records"""
