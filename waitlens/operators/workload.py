"""Workload comparison from cumulative wait counters.

Counters in ``system_events`` only grow, except after an instance restart,
when they start again from a small value.  Deltas are taken between
consecutive stored snapshots of the same database, instance and event (gaps
allowed); a counter that fell is read as a restart, and its new value is the
delta.  The window is partitioned by that key, so each task holds one
event's history, whose length is the number of snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.sources.tables import Telemetry, as_tables

COUNTERS = {
    "delta_waits": "total_waits",
    "delta_timeouts": "total_timeouts",
    "delta_time_waited_micro": "time_waited_micro",
}


def event_deltas(events: DataFrame) -> DataFrame:
    """Per-interval deltas of the cumulative counters of a ``system_events`` frame."""
    w = Window.partitionBy("db_id", "inst_id", "event").orderBy("snap_id")
    prev = {c: F.lag(c).over(w) for c in COUNTERS.values()}
    out = events.select(
        "db_id", "inst_id", "event", "snap_id",
        F.lag("snap_id").over(w).alias("prev_snap_id"),
        *[
            F.when(F.col(c) < prev[c], F.col(c)).otherwise(F.col(c) - prev[c]).alias(name)
            for name, c in COUNTERS.items()
        ],
    )
    return out.filter(F.col("prev_snap_id").isNotNull())


def system_event_deltas(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Cumulative wait counters turned into deltas between consecutive snapshots."""
    return event_deltas(as_tables(spark, tables).system_events)


SYSTEM_EVENT_DELTAS_SQL = """
WITH l AS (
  SELECT db_id, inst_id, event, snap_id,
         lag(snap_id) OVER w AS prev_snap_id,
         total_waits, lag(total_waits) OVER w AS pw,
         total_timeouts, lag(total_timeouts) OVER w AS pt,
         time_waited_micro, lag(time_waited_micro) OVER w AS pm
  FROM system_events
  WINDOW w AS (PARTITION BY db_id, inst_id, event ORDER BY snap_id))
SELECT db_id, inst_id, event, snap_id, prev_snap_id,
       CASE WHEN total_waits < pw THEN total_waits ELSE total_waits - pw END AS delta_waits,
       CASE WHEN total_timeouts < pt THEN total_timeouts ELSE total_timeouts - pt END
         AS delta_timeouts,
       CASE WHEN time_waited_micro < pm THEN time_waited_micro ELSE time_waited_micro - pm END
         AS delta_time_waited_micro
FROM l WHERE prev_snap_id IS NOT NULL
"""


def period_comparison(
    spark: SparkSession,
    tables: "Telemetry | str",
    baseline: tuple[int, int] = (1, 336),
    problem: tuple[int, int] = (337, 672),
) -> DataFrame:
    """Waits and mean latency per event in a baseline and a problem period.

    A delta at snapshot ``s`` belongs to a period ``(first, last)`` when
    ``first < s <= last``.  ``waits_ratio`` tells "more waits" apart from
    ``latency_ratio``, "slower waits".
    """
    d = event_deltas(as_tables(spark, tables).system_events)
    s = F.col("snap_id")
    in_base = (s > baseline[0]) & (s <= baseline[1])
    in_prob = (s > problem[0]) & (s <= problem[1])
    sums = (
        d.filter(in_base | in_prob)
        .groupBy("db_id", "inst_id", "event")
        .agg(
            F.sum(F.when(in_base, F.col("delta_waits"))).alias("base_waits"),
            F.sum(F.when(in_prob, F.col("delta_waits"))).alias("prob_waits"),
            F.sum(F.when(in_base, F.col("delta_time_waited_micro"))).alias("base_us"),
            F.sum(F.when(in_prob, F.col("delta_time_waited_micro"))).alias("prob_us"),
        )
    )

    def ratio(num, den):
        return F.when(den != 0, num.cast("double") / den.cast("double"))

    base_avg = ratio(F.col("base_us"), F.col("base_waits"))
    prob_avg = ratio(F.col("prob_us"), F.col("prob_waits"))
    return sums.select(
        "db_id", "inst_id", "event", "base_waits", "prob_waits",
        base_avg.alias("base_avg_us"),
        prob_avg.alias("prob_avg_us"),
        ratio(F.col("prob_waits"), F.col("base_waits")).alias("waits_ratio"),
        ratio(prob_avg, base_avg).alias("latency_ratio"),
    )


PERIOD_COMPARISON_SQL = f"""
WITH d AS ({SYSTEM_EVENT_DELTAS_SQL}),
g AS (
  SELECT db_id, inst_id, event,
         CAST(sum(delta_waits) FILTER (WHERE snap_id > 1 AND snap_id <= 336) AS BIGINT) AS bw,
         CAST(sum(delta_waits) FILTER (WHERE snap_id > 337 AND snap_id <= 672) AS BIGINT) AS pw,
         sum(delta_time_waited_micro) FILTER (WHERE snap_id > 1 AND snap_id <= 336) AS bu,
         sum(delta_time_waited_micro) FILTER (WHERE snap_id > 337 AND snap_id <= 672) AS pu
  FROM d WHERE (snap_id > 1 AND snap_id <= 336) OR (snap_id > 337 AND snap_id <= 672)
  GROUP BY ALL),
a AS (
  SELECT *, CASE WHEN bw <> 0 THEN bu::DOUBLE / bw END AS base_avg_us,
            CASE WHEN pw <> 0 THEN pu::DOUBLE / pw END AS prob_avg_us
  FROM g)
SELECT db_id, inst_id, event, bw AS base_waits, pw AS prob_waits, base_avg_us, prob_avg_us,
       CASE WHEN bw <> 0 THEN pw::DOUBLE / bw END AS waits_ratio,
       CASE WHEN base_avg_us <> 0 THEN prob_avg_us / base_avg_us END AS latency_ratio
FROM a
"""


def libcache_event_averages(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = "library cache%"
) -> DataFrame:
    """Cumulative time waited and average wait of matching events, per snapshot.

    The divisor is ``total_waits`` for ``latch free`` and otherwise the waits
    that did not time out, with 0 replaced by 1.
    """
    e = as_tables(spark, tables).system_events.filter(F.col("event").like(pattern))
    untimed = F.col("total_waits") - F.col("total_timeouts")
    divisor = F.when(F.col("event") == "latch free", F.col("total_waits")).otherwise(
        F.when(untimed == 0, F.lit(1)).otherwise(untimed)
    )
    return e.select(
        "db_id", "snap_id", "inst_id",
        F.substring("event", 1, 40).alias("event"),
        "time_waited",
        F.try_divide(F.col("time_waited").cast("double"), divisor.cast("double")).alias("average_wait"),
    )


LIBCACHE_EVENT_AVERAGES_SQL = """
SELECT db_id, snap_id, inst_id, substr(event, 1, 40) AS event, time_waited,
       time_waited::DOUBLE / CASE WHEN event = 'latch free' THEN total_waits
                                  WHEN total_waits - total_timeouts = 0 THEN 1
                                  ELSE total_waits - total_timeouts END AS average_wait
FROM system_events WHERE event LIKE 'library cache%'
"""


def event_histogram(
    spark: SparkSession, tables: "Telemetry | str", event: str = "cursor: pin S wait on X"
) -> DataFrame:
    """Stored latency buckets of one wait event, per snapshot and instance.

    ``wait_time_milli`` is a bucket's upper bound, ``wait_count`` the waits in
    it since the instance started.
    """
    return as_tables(spark, tables).event_histograms.filter(F.col("event") == event)


EVENT_HISTOGRAM_SQL = """
SELECT db_id, snap_id, inst_id, event, wait_time_milli, wait_count
FROM instance_views WHERE kind = 'event_histograms' AND event = 'cursor: pin S wait on X'
"""


def latency_shift(
    spark: SparkSession,
    tables: "Telemetry | str",
    baseline: tuple[int, int] = (1, 336),
    problem: tuple[int, int] = (337, 672),
) -> DataFrame:
    """How each event's waits spread over latency buckets in two periods of snapshots.

    A period ``(first, last)`` holds what the counters grew by in snapshots after
    ``first`` and up to ``last``.  A bucket that a snapshot did not store had no
    waits yet, or lost them in a restart: its counter is 0 there, so that the next
    stored value has grown from 0 and not from an older one.  Shares divide by all
    waits of the event on that instance in the period.
    """
    t = as_tables(spark, tables)
    stored = t.event_histograms.filter(F.col("snap_id") <= max(baseline[1], problem[1]))
    instance = ["db_id", "inst_id"]
    snaps = stored.select(*instance, "snap_id").distinct()
    snaps = snaps.withColumn("snap_before", F.lag("snap_id").over(Window.partitionBy(*instance).orderBy("snap_id")))
    bucket = [*instance, "event", "wait_time_milli"]
    history = Window.partitionBy(*bucket).orderBy("snap_id")
    before = F.when(F.lag("snap_id").over(history) == F.col("snap_before"), F.lag("wait_count").over(history))
    before = F.coalesce(before, F.lit(0))
    grown = (
        stored.join(snaps, [*instance, "snap_id"])
        .withColumn("before", before)
        .filter(F.col("snap_before").isNotNull())
        .withColumn("delta", F.col("wait_count") - F.when(F.col("wait_count") >= F.col("before"), F.col("before")).otherwise(0))
    )

    def waits_in(period: tuple[int, int]) -> Column:
        within = (F.col("snap_id") > period[0]) & (F.col("snap_id") <= period[1])
        return F.sum(F.when(within, F.col("delta")).otherwise(0))

    waits = grown.groupBy(*bucket).agg(waits_in(baseline).alias("base_waits"), waits_in(problem).alias("prob_waits"))
    event = Window.partitionBy(*instance, "event")

    def share(c: str) -> Column:
        total = F.sum(c).over(event)
        return F.col(c) / F.when(total > 0, total)

    return waits.withColumns({"base_share": share("base_waits"), "prob_share": share("prob_waits")}).filter(
        (F.col("base_waits") > 0) | (F.col("prob_waits") > 0)
    )


LATENCY_SHIFT_SQL = """
WITH h AS (FROM instance_views WHERE kind = 'event_histograms'),
snaps AS (SELECT DISTINCT db_id, inst_id, snap_id FROM h),
buckets AS (SELECT DISTINCT db_id, inst_id, event, wait_time_milli FROM h),
filled AS (
  SELECT b.*, s.snap_id, coalesce(h.wait_count, 0) AS n
  FROM buckets b JOIN snaps s USING (db_id, inst_id)
  LEFT JOIN h ON h.db_id = b.db_id AND h.inst_id = b.inst_id AND h.event = b.event
    AND h.wait_time_milli = b.wait_time_milli AND h.snap_id = s.snap_id),
d AS (
  SELECT *, lag(n) OVER (PARTITION BY db_id, inst_id, event, wait_time_milli ORDER BY snap_id) AS before FROM filled),
w AS (
  SELECT db_id, inst_id, event, wait_time_milli,
         coalesce(sum(if(n < before, n, n - before)) FILTER (snap_id > 1 AND snap_id <= 336), 0)::BIGINT AS base_waits,
         coalesce(sum(if(n < before, n, n - before)) FILTER (snap_id > 337 AND snap_id <= 672), 0)::BIGINT AS prob_waits
  FROM d WHERE before IS NOT NULL GROUP BY ALL)
SELECT *, base_waits / nullif(sum(base_waits) OVER e, 0) AS base_share,
       prob_waits / nullif(sum(prob_waits) OVER e, 0) AS prob_share
FROM w WINDOW e AS (PARTITION BY db_id, inst_id, event) QUALIFY base_waits > 0 OR prob_waits > 0
"""


def io_by_file_type(
    spark: SparkSession,
    tables: "Telemetry | str",
    first_snap: int | None = None,
    last_snap: int | None = None,
) -> DataFrame:
    """Bytes read and written per file type after ``first_snap`` and up to ``last_snap``.

    Sums the growth of the counters between stored snapshots; a counter that
    fell started again, and its new value is the growth.
    """
    over = Window.partitionBy("db_id", "inst_id", "file_type").orderBy("snap_id")

    def growth(c: str) -> Column:
        before = F.lag(c).over(over)
        return F.when(F.col(c) < before, F.col(c)).otherwise(F.col(c) - before)

    grown = (
        as_tables(spark, tables)
        .io_stats.withColumns(
            {
                "earlier": F.lag("snap_id").over(over),
                "read_growth": growth("read_bytes"),
                "write_growth": growth("write_bytes"),
            }
        )
        .filter(F.col("earlier").isNotNull())
    )
    if first_snap is not None:
        grown = grown.filter(F.col("snap_id") > first_snap)
    if last_snap is not None:
        grown = grown.filter(F.col("snap_id") <= last_snap)
    return grown.groupBy("db_id", "inst_id", "file_type").agg(
        F.sum("read_growth").alias("read_bytes"), F.sum("write_growth").alias("write_bytes")
    )


IO_BY_FILE_TYPE_SQL = """
WITH s AS (
  SELECT *, lag(snap_id) OVER w AS p, lag(read_bytes) OVER w AS r, lag(write_bytes) OVER w AS x
  FROM instance_views WHERE kind = 'io_stats'
  WINDOW w AS (PARTITION BY db_id, inst_id, file_type ORDER BY snap_id))
SELECT db_id, inst_id, file_type,
       CAST(sum(CASE WHEN read_bytes < r THEN read_bytes ELSE read_bytes - r END) AS BIGINT) AS read_bytes,
       CAST(sum(CASE WHEN write_bytes < x THEN write_bytes ELSE write_bytes - x END) AS BIGINT) AS write_bytes
FROM s WHERE p IS NOT NULL GROUP BY ALL
"""
