"""metricforge: retail, warehouse, HR and customer-scoring analytics as Spark jobs.

Layout:
  sources/    reading raw Parquet files with declared schemas, catalog tables, CSV export
  functions/  reusable column helpers (month starts, exact de-duplication, skew-safe numbering)
  operators/  DataFrame -> DataFrame building blocks of every report and model step
  plans/      complete jobs taking (spark, data_dir): read inputs, run operators, write outputs
  streaming/  Structured Streaming versions of the incremental reports
"""

__version__ = "0.1.0"
