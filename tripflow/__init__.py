"""tripflow: typed ingestion and analytics of monthly taxi-trip feeds on Apache Spark.

The package loads monthly trip files (headered, optionally gzip-compressed CSV)
and a zone lookup into Spark tables or Parquet data sets with the loader's
typing, null-token and file-order row-numbering rules, and runs reports,
data-quality checks, graph, sketch, model and streaming jobs over the loaded
trips.  Every job is a Spark DataFrame plan; Python only orchestrates.
"""

__version__ = "0.1.0"
