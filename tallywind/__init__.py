"""tallywind: word counting, windowed message analytics and record ingestion on Spark.

The package turns landed text files, message topics and a JSON feed into word
frequencies, per-window aggregates and typed tables. Every transform is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the same
code runs on batch tables and on Structured Streaming input.

Layout:

* ``functions`` - column expressions: tokenizers, UTF-8 and JSON record parsing,
  time formatting, stable hashing.
* ``sources``   - readers for text lines, message topics and the JSON feed.
* ``operators`` - first-arrival deduplication, arrival-order watermarks, window
  assignment, per-window collection and quantile sketches.
* ``sinks``     - text files, typed tables, window archives and topic folders.
* ``plans``     - the batch jobs, one function per job.
* ``streaming`` - the Structured Streaming jobs with checkpoints.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
