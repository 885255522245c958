"""Spark jobs for an online shop's lakehouse.

The package turns raw click messages and landed transaction files into a
day-partitioned fact table, per-user churn features, a boosted-tree churn
model with scores, and governance reports on personal data.

Layout:

* ``functions`` - column expressions (payload decoding, time parsing,
  personal-data patterns, glob matching).
* ``sources`` - table schemas, readers and writers.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans`` - named jobs that read tables from a folder and return a result.
* ``streaming`` - Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
