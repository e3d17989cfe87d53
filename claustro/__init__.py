"""claustro: academic-records analytics on Spark.

Students, professors, subjects, enrolments, enrolment requests, change feeds,
audit logs and a vendor/part catalogue held as Parquet tables, queried and
maintained with Spark DataFrame jobs.

Sub-packages:
  sources    declared table schemas, readers and snapshot writers
  functions  Column expressions (text folding, trigrams, JSON, geodesy, labels)
  operators  reusable multi-stage DataFrame operators (paging, prefix scans,
             fuzzy and spatial joins, snapshot maintenance, rule checks)
  plans      the jobs: each takes (spark, data_dir) and returns a DataFrame
  streaming  Structured Streaming versions of the audit and enrolment jobs
"""

__version__ = "0.1.0"
