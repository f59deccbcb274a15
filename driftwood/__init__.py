"""driftwood: batch and streaming data jobs on Spark's DataFrame, SQL and Structured Streaming APIs.

Six workloads share one set of building blocks:

* a listening service: song catalogue and event-log JSON turned into a star schema;
* bulk loads of delimited, gzipped exports into typed, validated tables;
* a sales star (SSB shape) stored under several physical layouts and queried;
* web-server access logs structured on read and ranked;
* forum posts: nested JSON, word counts and part-of-speech tags;
* payments: CSV read three ways and revenue per period.

Every function takes and returns DataFrames or Columns; only readers, writers and
the whole-job pipelines trigger Spark jobs.
"""

__all__ = ["session"]
