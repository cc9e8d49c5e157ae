"""A daily report from the stored sample table that checks itself against the raw export."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.plans.session import fresh_location
from waitlens.sources.ingest import clean_samples, ingest_ash
from waitlens.sources.tables import Telemetry, as_tables

DAY = ["db_id", "inst_id", "sample_day", "wait_class", "event"]


def daily_waits(samples: DataFrame) -> DataFrame:
    """Samples, sessions and waited time per instance, day, wait class and event (NULL on CPU).

    Sessions are counted in two steps, so that no task gathers all samples of a day.
    """
    per_session = samples.groupBy(*DAY, "session_id", "session_serial_no").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("time_waited").alias("time_waited_us")
    )
    return per_session.groupBy(*DAY).agg(
        F.sum("samples").alias("samples"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("time_waited_us").alias("time_waited_us"),
    )


def differing_rows(one: DataFrame, other: DataFrame) -> DataFrame:
    """Rows that ``one`` and ``other`` do not hold equally often."""
    both = one.withColumn("side", F.lit(1)).unionByName(other.withColumn("side", F.lit(-1)))
    return both.groupBy(*one.columns).agg(F.sum("side").alias("surplus")).filter(F.col("surplus") != 0)


def stored_samples_report(
    spark: SparkSession,
    tables: "Telemetry | str",
    start="2024-03-10 06:00:00",
    end="2024-03-17 18:00:00",
    store: str | None = None,
) -> DataFrame:
    """Daily waits per event from ``start`` to ``end``, both included, read from the stored samples.

    The export is stored first, partitioned by database and day, and the report
    reads only the days of the period.  It is then made again from the raw export;
    a difference means that the store lost or repeated samples, and is an error.
    """
    t = as_tables(spark, tables)
    store = store or fresh_location(spark, "report_samples")
    ingest_ash(spark, t, store)
    period = (start, end)
    stored = replace(t, paths={**t.paths, "ash": store}, ash_is_clean=True, sample_range=period)
    report = daily_waits(stored.ash)
    raw = daily_waits(clean_samples(replace(t, sample_range=period).samples()))
    wrong = differing_rows(report, raw).take(3)
    if wrong:
        raise ValueError(f"the stored samples differ from the export, as in {wrong}")
    return report


STORED_SAMPLES_REPORT_SQL = """
SELECT db_id, inst_id, CAST(sample_time AS DATE) AS sample_day, nullif(wait_class, '') AS wait_class,
       nullif(event, '') AS event, count(*) AS samples, count(DISTINCT (session_id, session_serial_no)) AS sessions,
       sum(time_waited)::BIGINT AS time_waited_us
FROM (SELECT DISTINCT * FROM ash)
WHERE sample_time BETWEEN TIMESTAMP '2024-03-10 06:00:00' AND TIMESTAMP '2024-03-17 18:00:00'
GROUP BY ALL
"""
