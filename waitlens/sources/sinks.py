"""Storing reports as tables.

Reports are written partitioned by database with dynamic partition
overwrite: writing a new result replaces only the partitions of the
databases it contains, so fleets can be reported on in slices and re-runs
never touch other databases' results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitlens.operators.cluster import gc_waits_by_object
from waitlens.plans.session import fresh_location
from waitlens.sources.tables import Telemetry, as_tables


def write_report(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ("db_id",), fmt: str = "parquet"
) -> None:
    """Write a report, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_report(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a stored report back with the columns, order and types of ``like``."""
    return spark.read.schema(like.schema).format(fmt).load(path).select(*like.columns)


def store_report(
    spark: SparkSession,
    tables: "Telemetry | str",
    path: str | None = None,
    event: str = "gc buffer busy acquire",
    min_count: int = 2,
) -> DataFrame:
    """Store the cluster-wait-by-object report per database and read it back."""
    t = as_tables(spark, tables)
    path = path or fresh_location(spark, "gc_waits_by_object")
    report = gc_waits_by_object(spark, t, event=event, min_count=min_count)
    write_report(report, path)
    return read_report(spark, path, report)
