"""Problem periods found in the samples themselves, without naming a period to look at."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.functions.ranking import most_frequent
from waitlens.functions.times import day_of, trunc_hour
from waitlens.sources.tables import Telemetry, as_tables

SAMPLE = ["db_id", "inst_id", "sample_id"]


def wait_incidents(
    spark: SparkSession, tables: "Telemetry | str", min_sessions: int = 10, gap: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Bursts of waiting sessions per instance, with their main event, statement and blocker.

    A sample in which at least ``min_sessions`` sessions wait is busy.  Busy
    samples of an instance that follow each other by at most ``gap`` are one
    incident.  Incidents are found among busy samples, one row each, and only
    their waits are then counted.
    """
    t = as_tables(spark, tables)
    waits = t.samples(F.col("session_state") == "WAITING", ["sample_time", "event", "sql_id", "blocking_session"])
    in_order = Window.partitionBy("db_id", "inst_id").orderBy("taken", "sample_id")
    late = F.col("taken") > F.lag("taken").over(in_order) + F.lit(gap)
    busy = (
        waits.groupBy(*SAMPLE)
        .agg(F.count(F.lit(1)).alias("sessions"), F.min("sample_time").alias("taken"))
        .filter(F.col("sessions") >= min_sessions)
        .withColumn("starts", F.when(late, 1).otherwise(0))
        .withColumn("incident", F.sum("starts").over(in_order))
    )
    key = ["db_id", "inst_id", "incident"]
    incidents = busy.groupBy(*key).agg(
        F.min("taken").alias("started"),
        F.max("taken").alias("ended"),
        F.count(F.lit(1)).alias("busy_samples"),
        F.max("sessions").alias("peak_sessions"),
    )
    values = ["event", "sql_id", "blocking_session"]
    counts = waits.join(busy.select(*SAMPLE, "incident"), SAMPLE).groupBy(*key, *values).agg(F.count(F.lit(1)).alias("n"))
    return incidents.join(most_frequent(counts, key, values), key, "left").select(
        "db_id", "inst_id", "started", "ended", "busy_samples", "peak_sessions",
        F.col("event").alias("top_event"), F.col("sql_id").alias("top_sql_id"),
        F.col("blocking_session").alias("top_blocker"),
    )


WAIT_INCIDENTS_SQL = """
WITH w AS (SELECT DISTINCT * FROM ash WHERE session_state = 'WAITING'),
busy AS (
  SELECT db_id, inst_id, sample_id, count(*) AS n, min(sample_time) AS taken
  FROM w GROUP BY ALL HAVING count(*) >= 10),
marked AS (
  SELECT *, taken - lag(taken) OVER (PARTITION BY db_id, inst_id ORDER BY taken, sample_id) > INTERVAL 1 HOUR AS far
  FROM busy),
numbered AS (
  SELECT *, count(*) FILTER (far) OVER (PARTITION BY db_id, inst_id ORDER BY taken, sample_id) AS incident FROM marked),
i AS (
  SELECT db_id, inst_id, incident, min(taken) AS started, max(taken) AS ended, count(*) AS busy_samples,
         max(n) AS peak_sessions
  FROM numbered GROUP BY ALL),
x AS (SELECT incident, w.* FROM w JOIN numbered USING (db_id, inst_id, sample_id)),
e AS (SELECT db_id, inst_id, incident, event, row_number() OVER (PARTITION BY db_id, inst_id, incident
        ORDER BY count(*) DESC, event) AS nth FROM x WHERE event <> '' GROUP BY db_id, inst_id, incident, event),
s AS (SELECT db_id, inst_id, incident, sql_id, row_number() OVER (PARTITION BY db_id, inst_id, incident
        ORDER BY count(*) DESC, sql_id) AS nth FROM x WHERE sql_id <> '' GROUP BY db_id, inst_id, incident, sql_id),
b AS (SELECT db_id, inst_id, incident, blocking_session, row_number() OVER (PARTITION BY db_id, inst_id, incident
        ORDER BY count(*) DESC, blocking_session) AS nth FROM x WHERE blocking_session IS NOT NULL GROUP BY db_id, inst_id, incident, blocking_session)
SELECT i.db_id, i.inst_id, started, ended, busy_samples, peak_sessions, e.event AS top_event,
       s.sql_id AS top_sql_id, b.blocking_session AS top_blocker
FROM i
LEFT JOIN e ON e.nth = 1 AND (e.db_id, e.inst_id, e.incident) = (i.db_id, i.inst_id, i.incident)
LEFT JOIN s ON s.nth = 1 AND (s.db_id, s.inst_id, s.incident) = (i.db_id, i.inst_id, i.incident)
LEFT JOIN b ON b.nth = 1 AND (b.db_id, b.inst_id, b.incident) = (i.db_id, i.inst_id, i.incident)
"""


def unusual_hours(
    spark: SparkSession, tables: "Telemetry | str", min_samples: int = 5, factor: float = 3
) -> DataFrame:
    """Hours in which an event had over ``factor`` times its usual waits for that time of day.

    ``usual`` is the median of the event's samples in the same clock hour on all
    other days of the instance, where an hour without samples counts 0.  Only
    hours with samples are stored: the sorted counts of the other days are the
    missing days' zeros followed by the known counts without the hour's own.
    """
    t = as_tables(spark, tables)
    instance = ["db_id", "inst_id"]
    days = (
        t.ash.groupBy(*instance)
        .agg(F.min("sample_time").alias("first"), F.max("sample_time").alias("last"))
        .select(*instance, (F.date_diff(day_of("last"), day_of("first")) + 1).alias("days"))
        .filter(F.col("days") > 1)
    )
    waits = t.samples(
        (F.col("session_state") == "WAITING") & (F.col("event") != ""), ["sample_time", "event", "sql_id"]
    )
    counts = waits.groupBy(*instance, "event", trunc_hour("sample_time").alias("hour"), "sql_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    key = [*instance, "event", "hour"]
    same_hour = Window.partitionBy(*instance, "event", F.hour("hour"))

    def other_day(at: str) -> str:
        """The count at a place of the other days' sorted counts."""
        known = f"({at}) - (days - size(known))"
        return f"if({known} < 0, 0, known[greatest(0, {known}) + if({known} < own, 0, 1)])"

    hours = (
        counts.groupBy(*key)
        .agg(F.sum("n").alias("samples"))
        .withColumn("known", F.sort_array(F.collect_list("samples").over(same_hour)))
        .withColumn("own", F.array_position("known", F.col("samples")).cast("int") - 1)
        .join(days, instance)
        .withColumn("usual", F.expr(f"({other_day('(days - 2) div 2')} + {other_day('(days - 1) div 2')}) / 2D"))
        .filter((F.col("samples") >= min_samples) & (F.col("samples") > factor * F.col("usual")))
    )
    return hours.join(most_frequent(counts, key, ["sql_id"]), key, "left").select(
        *key, "samples", "usual", F.col("sql_id").alias("top_sql_id")
    )


UNUSUAL_HOURS_SQL = """
WITH d AS (
  SELECT db_id, inst_id, unnest(generate_series(min(sample_time)::DATE, max(sample_time)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM ash GROUP BY db_id, inst_id),
w AS (SELECT DISTINCT * FROM ash WHERE session_state = 'WAITING' AND event <> ''),
c AS (SELECT db_id, inst_id, event, date_trunc('hour', sample_time) AS hour, count(*) AS samples FROM w GROUP BY ALL),
q AS (
  SELECT db_id, inst_id, event, date_trunc('hour', sample_time) AS hour, sql_id,
         row_number() OVER (PARTITION BY db_id, inst_id, event, date_trunc('hour', sample_time)
                            ORDER BY count(*) DESC, sql_id) AS nth
  FROM w WHERE sql_id <> '' GROUP BY db_id, inst_id, event, date_trunc('hour', sample_time), sql_id),
u AS (
  SELECT c.db_id, c.inst_id, c.event, c.hour, c.samples, median(coalesce(o.samples, 0)) AS usual
  FROM c JOIN d ON d.db_id = c.db_id AND d.inst_id = c.inst_id AND d.day <> c.hour::DATE
  LEFT JOIN c o ON o.db_id = c.db_id AND o.inst_id = c.inst_id AND o.event = c.event
    AND o.hour = d.day + to_hours(hour(c.hour))
  GROUP BY ALL)
SELECT u.*, q.sql_id AS top_sql_id
FROM u LEFT JOIN (FROM q WHERE nth = 1) q USING (db_id, inst_id, event, hour)
WHERE samples >= 5 AND samples > 3 * usual
"""
