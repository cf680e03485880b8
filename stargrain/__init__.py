"""stargrain: a Spark-native toolkit for building and maintaining a dimensional warehouse.

It extracts full and incremental copies of source tables, assigns dense surrogate keys at
scale, keeps type 1 and type 2 slowly changing dimensions, loads star-schema facts and runs
table-level data-quality, de-duplication and word-count jobs. Every job is a DataFrame
transformation on stock Spark; I/O stays at the edges (``stargrain.sources``).

Layout:

- ``stargrain.functions``: column expressions (comparisons, dates, ID-number checks, draws).
- ``stargrain.operators``: DataFrame -> DataFrame building blocks (keys, snapshots,
  dimensions, facts, calendar, de-duplication, word count, quality checks, order generation).
- ``stargrain.sources``: extracts, catalogue tables, JDBC, the load-window control table.
- ``stargrain.streaming``: incremental file ingestion with Structured Streaming.
- ``stargrain.plans``: complete jobs (initial load, daily load, dimension replay) and the
  table-level queries that read a folder of source tables.
"""

__version__ = "0.1.0"
