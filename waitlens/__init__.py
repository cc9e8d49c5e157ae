"""waitlens: diagnose database contention from exported telemetry with Spark.

Reports take a ``SparkSession`` and a table bundle (or a folder of exported
Parquet tables) and return lazy DataFrames.
"""

__version__ = "0.1.0"
