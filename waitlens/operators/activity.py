"""Fleet-wide views of sampled activity: scope, load, top events and blockers.

Every report reads distinct session samples and aggregates with map-side
partial aggregation, so a hot statement or blocker that owns a large share of
the samples is combined inside each task before the shuffle.  Distinct counts
are written as two grouping levels (or as a mergeable sketch) rather than as a
global distinct.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from waitlens.functions.columns import blank_to_null, ratio_half_up
from waitlens.functions.times import as_datetime, closed_range, day_of, look_back, trunc_hour, trunc_minute
from waitlens.sources.tables import Telemetry, as_tables


def ash_scope(
    spark: SparkSession,
    tables: "Telemetry | str",
    start=None,
    end=None,
    as_of="2024-03-20 00:00:00",
    minutes: float | None = 10080,
    inst_id: int | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Distinct samples in a closed range ``[start, end]`` or in ``(as_of - minutes, as_of]``.

    With ``start`` or ``end`` given the range wins; otherwise the look-back
    window applies.  ``inst_id`` restricts to one instance.  On a stored
    sample table the same bounds also prune ``sample_day`` partitions.
    """
    t = as_tables(spark, tables)
    ts = F.col("sample_time")
    if start is not None or end is not None:
        where = closed_range(ts, start, end)
        lo, hi = start, end
    else:
        where = look_back(ts, as_of, minutes)
        hi = as_datetime(as_of)
        lo = hi - dt.timedelta(minutes=minutes)
    if inst_id is not None:
        where = where & (F.col("inst_id") == inst_id)
    if t.ash_is_clean:
        if lo is not None:
            where = where & (F.col("sample_day") >= F.to_date(F.lit(str(lo)[:10])))
        if hi is not None:
            where = where & (F.col("sample_day") <= F.to_date(F.lit(str(hi)[:10])))
    cols = columns or ["sample_time", "event", "sql_id"]
    out = t.samples(where, cols)
    text = {f.name for f in out.schema.fields if isinstance(f.dataType, StringType)}
    out = out.withColumns({c: blank_to_null(c) for c in cols if c in text})
    return out.select("db_id", "inst_id", "sample_id", "session_id", *cols)


ASH_SCOPE_SQL = """
SELECT DISTINCT db_id, inst_id, sample_id, session_id, sample_time,
       nullif(event, '') AS event, nullif(sql_id, '') AS sql_id
FROM ash
WHERE sample_time > TIMESTAMP '2024-03-20 00:00:00' - INTERVAL 10080 MINUTE
  AND sample_time <= TIMESTAMP '2024-03-20 00:00:00'
"""


def top_blockers(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Sessions that block others most, per database, instance and day.

    ``blocked_sessions`` counts distinct (session, serial) pairs; it is
    computed as a second grouping level over per-session partial counts.
    """
    t = as_tables(spark, tables)
    keys = ["db_id", "inst_id", "day", "blocking_session"]
    per_session = (
        t.samples(
            F.col("blocking_session").isNotNull(),
            ["sample_time", "blocking_session", "session_serial_no", "time_waited"],
        )
        .withColumn("day", day_of("sample_time"))
        .groupBy(*keys, "session_id", "session_serial_no")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("time_waited").alias("w"))
    )
    return per_session.groupBy(*keys).agg(
        F.sum("n").alias("blocked_samples"),
        F.count(F.lit(1)).alias("blocked_sessions"),
        F.sum("w").alias("time_waited_us"),
    )


TOP_BLOCKERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash WHERE blocking_session IS NOT NULL)
SELECT db_id, inst_id, CAST(sample_time AS DATE) AS day, blocking_session,
       count(*) AS blocked_samples,
       count(DISTINCT (session_id, session_serial_no)) AS blocked_sessions,
       CAST(sum(time_waited) AS BIGINT) AS time_waited_us
FROM s GROUP BY ALL
"""


def active_session_load(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Average active sessions per minute and wait class (samples are 10 s apart)."""
    t = as_tables(spark, tables)
    return (
        t.samples(None, ["sample_time", "wait_class"])
        .select(
            "db_id",
            "inst_id",
            trunc_minute("sample_time").alias("minute"),
            F.coalesce("wait_class", F.lit("CPU")).alias("wait_class"),
        )
        .groupBy("db_id", "inst_id", "minute", "wait_class")
        .agg(F.count(F.lit(1)).alias("samples"))
        .withColumn("aas", F.col("samples") / F.lit(6.0))
    )


ACTIVE_SESSION_LOAD_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash)
SELECT db_id, inst_id, date_trunc('minute', sample_time) AS minute,
       coalesce(wait_class, 'CPU') AS wait_class,
       count(*) AS samples, count(*) / 6.0 AS aas
FROM s GROUP BY ALL
"""


def top_events(
    spark: SparkSession, tables: "Telemetry | str", start=None, end=None, n: int = 10
) -> DataFrame:
    """Wait events ranked by share of samples (an estimate of database time).

    Samples on CPU are reported as event ``ON CPU`` in class ``CPU``.  The
    ranking window is partitioned by instance and sees one row per event.
    """
    t = as_tables(spark, tables)
    per_event = (
        t.samples(closed_range(F.col("sample_time"), start, end), ["event", "wait_class"])
        .select(
            "db_id",
            "inst_id",
            F.coalesce("event", F.lit("ON CPU")).alias("event"),
            F.when(F.col("event").isNull(), F.lit("CPU")).otherwise(F.col("wait_class")).alias("wait_class"),
        )
        # Counting per class first leaves few rows for the greatest text, which needs sorted input.
        .groupBy("db_id", "inst_id", "event", "wait_class")
        .agg(F.count(F.lit(1)).alias("samples"))
        .groupBy("db_id", "inst_id", "event")
        .agg(F.sum("samples").alias("samples"), F.max("wait_class").alias("wait_class"))
    )
    inst = Window.partitionBy("db_id", "inst_id")
    ranked = per_event.withColumn("total", F.sum("samples").over(inst)).withColumn(
        "rank",
        F.row_number().over(inst.orderBy(F.desc("samples"), F.asc("event"))).cast("long"),
    )
    return ranked.filter(F.col("rank") <= n).select(
        "db_id",
        "inst_id",
        "event",
        "wait_class",
        "samples",
        ratio_half_up(F.col("samples") * 100, "total", 2).alias("pct"),
        "rank",
    )


TOP_EVENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash),
e AS (
  SELECT db_id, inst_id, coalesce(event, 'ON CPU') AS event,
         max(CASE WHEN event IS NULL THEN 'CPU' ELSE wait_class END) AS wait_class,
         count(*) AS samples
  FROM s GROUP BY db_id, inst_id, coalesce(event, 'ON CPU')),
r AS (
  SELECT *, sum(samples) OVER (PARTITION BY db_id, inst_id) AS total,
         row_number() OVER (PARTITION BY db_id, inst_id ORDER BY samples DESC, event) AS rank
  FROM e)
SELECT db_id, inst_id, event, wait_class, samples,
       floor((samples * 100 * 200 + total) / (2 * total)) / 100.0 AS pct,
       CAST(rank AS BIGINT) AS rank
FROM r WHERE rank <= 10
"""


def wait_latency_percentiles(
    spark: SparkSession, tables: "Telemetry | str", accuracy: int = 1000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile wait per event, instance and day.

    Uses Spark's mergeable quantile sketch (relative rank error
    ``1/accuracy``), so groups of any size are summarised in bounded memory
    and every reported value is a wait time that occurred.
    """
    t = as_tables(spark, tables)
    where = (F.col("session_state") == "WAITING") & (F.col("time_waited") > 0)
    q = F.percentile_approx("time_waited", [0.5, 0.9, 0.99], accuracy)
    return (
        t.samples(where, ["sample_time", "event", "time_waited"])
        .withColumn("day", day_of("sample_time"))
        .groupBy("db_id", "inst_id", "event", "day")
        .agg(F.count(F.lit(1)).alias("waits"), q.alias("q"))
        .select(
            "db_id", "inst_id", "event", "day", "waits",
            F.col("q")[0].alias("p50_us"),
            F.col("q")[1].alias("p90_us"),
            F.col("q")[2].alias("p99_us"),
        )
    )


def sql_distinct_sessions(
    spark: SparkSession,
    tables: "Telemetry | str",
    approximate: bool = False,
    rsd: float = 0.01,
) -> DataFrame:
    """Samples and distinct sessions per statement and hour.

    By default sessions are counted exactly with two grouping levels: one
    row per (statement, hour, session) after map-side de-duplication, then a
    count, so a statement that owns a large share of all samples is never
    gathered in one place.  ``approximate=True`` uses Spark's HyperLogLog
    sketch instead, which merges per-task sketches and saves that shuffle,
    but without a sparse mode it can miss a session or two in small groups.
    """
    t = as_tables(spark, tables)
    sql_id = blank_to_null("sql_id")
    keys = ["db_id", "sql_id", "hour"]
    rows = t.samples(sql_id.isNotNull(), ["sample_time", "sql_id", "session_serial_no"]).withColumn(
        "hour", trunc_hour("sample_time")
    )
    if approximate:
        session = F.struct("inst_id", "session_id", "session_serial_no")
        return rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("samples"),
            F.approx_count_distinct(session, rsd).cast("double").alias("sessions"),
        )
    per_session = rows.groupBy(*keys, "inst_id", "session_id", "session_serial_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_session.groupBy(*keys).agg(
        F.sum("n").alias("samples"), F.count(F.lit(1)).cast("double").alias("sessions")
    )


SQL_DISTINCT_SESSIONS_SQL = """
SELECT db_id, sql_id, date_trunc('hour', sample_time) AS hour, count(*) AS samples,
       CAST(count(DISTINCT (inst_id, session_id, session_serial_no)) AS DOUBLE) AS sessions
FROM (SELECT DISTINCT * FROM ash WHERE sql_id IS NOT NULL AND sql_id <> '')
GROUP BY ALL
"""


def io_waits_by_block(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = "%control%"
) -> DataFrame:
    """Cluster-wide samples per event, file, block and statement for events LIKE ``pattern``."""
    t = as_tables(spark, tables)
    return (
        t.samples(F.col("event").like(pattern), ["event", "p1", "p2", "sql_id"])
        .withColumn("sql_id", blank_to_null("sql_id"))
        .groupBy("db_id", "event", "p1", "p2", "sql_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


IO_WAITS_BY_BLOCK_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash WHERE event LIKE '%control%')
SELECT db_id, event, p1, p2, nullif(sql_id, '') AS sql_id, count(*) AS cnt
FROM s GROUP BY ALL
"""


def event_definitions(
    spark: SparkSession, tables: "Telemetry | str", names: list[str] | None = None
) -> DataFrame:
    """Parameter meanings and wait class of wait events, as recorded with the samples."""
    t = as_tables(spark, tables)
    where = F.col("event").isNotNull()
    if names is not None:
        where = where & F.col("event").isin(list(names))
    return (
        t.ash.filter(where)
        .select(
            "db_id",
            F.col("event").alias("name"),
            F.col("p1text").alias("parameter1"),
            F.col("p2text").alias("parameter2"),
            F.col("p3text").alias("parameter3"),
            "wait_class",
        )
        .distinct()
    )


EVENT_DEFINITIONS_SQL = """
SELECT DISTINCT db_id, event AS name, p1text AS parameter1, p2text AS parameter2,
       p3text AS parameter3, wait_class
FROM ash WHERE event IS NOT NULL
"""
