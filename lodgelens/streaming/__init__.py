"""Incremental versions of the analyses on Structured Streaming.

Each stream keeps a result table current in a :class:`TableStore`. Running
aggregates live in Spark's state store and only the groups a micro-batch
changed are merged into the table (``update`` output mode through
``foreachBatch``). Merges are keyed upserts of complete values, so replaying a
micro-batch after a failure writes the same rows again: with the checkpoint,
no row is lost or counted twice.
"""

from lodgelens.streaming.jobs import (
    StreamPaths, stream_booked_days, stream_budget_results, stream_calendar_latest,
    stream_daily_reviews, stream_response_review_correlation, stream_review_rate, table_stream,
)

__all__ = [
    "StreamPaths", "stream_booked_days", "stream_budget_results", "stream_calendar_latest",
    "stream_daily_reviews", "stream_response_review_correlation", "stream_review_rate",
    "table_stream",
]
