"""qalake: a Spark-native lakehouse for question-and-answer community data.

The package turns raw exports of four tables (questions, answers, users and
badges) into typed, month-partitioned Parquet, exposes them as catalog tables and
computes the community reports over them. Every job is a DataFrame plan that Spark
plans and distributes; nothing passes table data through the Spark driver.

Modules:
  schemas      fixed conformed schemas and per-table metadata
  functions    column expressions: lenient casts, time parsing, rounding, day counts
  operators    DataFrame -> DataFrame building blocks (conform, joins, ranking,
               validation, graph and learning operators)
  sources      raw tables, CSV export files, the lake and the catalog warehouse
  plans        end-to-end jobs: reports, ingest, backfill, warehouse, load monitoring
  streaming    Structured Streaming versions of ingest and reports
"""

__version__ = "0.1.0"
