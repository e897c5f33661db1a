"""Spark-native analytics for short-term rental marketplace data.

The package cleans raw listing, calendar and review tables, scores review
sentiment from a word list, scales price and booking features, ranks the
listings on each street for budget and luxury guests, and measures how host
responsiveness relates to review quality and turnover.

Sub-packages:

* ``functions`` -- Column -> Column helpers (parsing, arithmetic, text).
* ``operators`` -- DataFrame -> DataFrame building blocks (joins, counts,
  scaling, ranking, sentiment, statistics).
* ``sources``   -- readers, writers and the versioned table store.
* ``plans``     -- the analyses composed from the operators.
* ``streaming`` -- incremental versions of the analyses on Structured Streaming.
* ``jobs``      -- one ``(spark, data_dir)`` entry point per analysis.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
