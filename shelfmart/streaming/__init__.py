"""Structured Streaming versions of the loads, reading from a landing zone.

Each `follow_*` function returns a `Feed`, which can run continuously or be drained on a
schedule. Each micro-batch is evaluated at its processing time, unless `as_of` sets a fixed time.
The corresponding `stream_*` job backfills the stream from stored extracts.

Rows can arrive months late and must still be processed, so no stream sets an event-time watermark
or uses Spark's state store: all state is persisted in warehouse tables.
"""
