"""mailscope: Spark-native analytics over large mail archives.

The library turns raw message files into a nested message table and a
one-row-per-recipient delivery table, exposes both to Spark SQL, and answers
reports on volume, direct and broadcast traffic, response times, threads,
connections, blind copies, cross-domain traffic, charsets and attachments.

Every function takes and returns DataFrames; nothing is computed until an
action runs, so Catalyst can prune columns, push filters into the Parquet scan
and plan partial aggregation across the whole job.
"""

__version__ = "0.1.0"
