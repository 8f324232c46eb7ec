"""Structured Streaming jobs over the outbox change feed."""

from tablecare.streaming.outbox import redact_outbox_stream, stream_source

__all__ = ["redact_outbox_stream", "stream_source"]
