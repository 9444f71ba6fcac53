"""tasador: cleaning, preparing and exploring rental listings with Spark.

Sub-packages:

* ``functions``  column expressions (flag parsing, age and month parsing, safe log, clipping)
* ``operators``  DataFrame -> DataFrame operators: cleaning, de-duplication, feature
  fitting and replay, profiling, exploratory statistics, quantiles, models
* ``sources``    readers and writers: Parquet tables, CSV folders, CSV export files
* ``plans``      end-to-end jobs that take a SparkSession and a data folder
* ``streaming``  incremental ingest of CSV export files with Structured Streaming
"""

__version__ = "0.1.0"
