"""Scheduled fleet report: every contention report for one period, stored as tables.

The job de-duplicates the period's samples once into a stored sample table
(partitioned by database and day) and points every sample report at it, so
each report reads pruned partitions of clean samples instead of repeating
the de-duplicating shuffle over the raw export.  Snapshot reports read the
snapshots of the period; counter growth also counts the interval that leads
into the period, so adjacent periods add up.  The reports are independent, so their writes are
submitted from a few threads at once: Spark runs the jobs side by side and
small reports fill executor slots that one report at a time would leave
idle.  Each report is replaced as a whole, so no row of an earlier run is left
in it; give each period a folder of its own to keep them all.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.times import closed_range, day_of
from waitlens.operators import activity, blockers, buffers, cluster, locks, mutexes, rowcache, workload
from waitlens.plans.session import fresh_location
from waitlens.sources.schemas import CLEAN_ASH
from waitlens.sources.ingest import write_partitioned
from waitlens.sources.tables import Telemetry, as_tables

# Reports over samples of the period.
SAMPLE_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "gc_waits_by_object": cluster.gc_waits_by_object,
    "gc_waits_by_block": cluster.gc_waits_by_block,
    "cluster_wait_hotspots": cluster.cluster_wait_hotspots,
    "gc_busy_origin": cluster.gc_busy_origin,
    "waits_by_plan_line": cluster.waits_by_plan_line,
    "buffer_busy_summary": partial(buffers.buffer_busy_summary, minutes=None),
    "hot_latch_buffers": buffers.hot_latch_buffers,
    "mutex_waits_decoded": mutexes.mutex_waits_decoded,
    "row_cache_lock_samples": rowcache.row_cache_lock_samples,
    "top_events": activity.top_events,
    "top_blockers": activity.top_blockers,
    "active_session_load": activity.active_session_load,
    "cbc_hot_blocks": buffers.cbc_hot_blocks,
    "cbc_latch_addresses": buffers.cbc_latch_addresses,
    "cursor_pin_hourly": mutexes.cursor_pin_hourly,
    "ash_root_blockers": blockers.ash_root_blockers,
    "blocker_chain_rollup": blockers.blocker_chain_rollup,
}

# Reports over captured state and counters of the period.
SNAPSHOT_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "libcache_blocking_pairs": locks.libcache_blocking_pairs,
    "libcache_blocked_counts": locks.libcache_blocked_counts,
    "libcache_locked_objects": locks.libcache_locked_objects,
    "pin_blocker_activity": locks.pin_blocker_activity,
    "top_pinned_objects": locks.top_pinned_objects,
    "session_root_blockers": blockers.session_root_blockers,
}


def stage_samples(t: Telemetry, path: str) -> Telemetry:
    """Write the bundle's samples once per key, partitioned by database and day."""
    rows = t.ash.distinct().withColumn("sample_day", day_of("sample_time"))
    write_partitioned(rows.select(*CLEAN_ASH.fieldNames()), ["db_id", "sample_day"]).mode(
        "overwrite"
    ).option("partitionOverwriteMode", "static").parquet(path)
    return replace(t, paths={**t.paths, "ash": path}, ash_is_clean=True)


def counter_growth(spark: SparkSession, t: Telemetry) -> DataFrame:
    """Counter deltas that end in the bundle's snapshots, the first one included."""
    first, last = t.snap_range or (None, None)
    deltas = workload.system_event_deltas(spark, replace(t, snap_range=None))
    if first is not None:
        deltas = deltas.filter(F.col("snap_id") >= first)
    return deltas if last is None else deltas.filter(F.col("snap_id") <= last)


def period_snaps(t: Telemetry, start, end) -> tuple[int | None, int | None]:
    """The snapshots taken from ``start`` to ``end``; an impossible range if there are none."""
    if start is None and end is None:
        return None, None
    within = t.system_events.filter(closed_range(F.col("snap_time"), start, end))
    first, last = within.agg(F.min("snap_id"), F.max("snap_id")).first()
    return (1, 0) if first is None else (first, last)


def contention_reports(
    spark: SparkSession,
    tables: "Telemetry | str",
    out: str,
    start=None,
    end=None,
    first_snap: int | None = None,
    last_snap: int | None = None,
    concurrent_reports: int = 8,
) -> dict[str, DataFrame]:
    """Run every report for the period and store each under ``out/<report>``.

    ``start`` and ``end`` bound the samples and, through the times at which
    snapshots were taken, the snapshots too; ``first_snap`` and ``last_snap``
    bound the snapshots directly.  A missing bound leaves its side open.
    ``concurrent_reports`` reports are written at a time.  Returns the stored
    reports by name.
    """
    t = as_tables(spark, tables)
    if first_snap is None and last_snap is None:
        first_snap, last_snap = period_snaps(t, start, end)
    period = replace(
        t,
        sample_range=(start, end) if (start is not None or end is not None) else None,
        snap_range=(first_snap, last_snap),
    )
    staged = stage_samples(period, os.path.join(out, "_samples"))
    plans = [(name, report, staged) for name, report in SAMPLE_REPORTS.items()] + [
        (name, report, period) for name, report in SNAPSHOT_REPORTS.items()
    ] + [("system_event_deltas", counter_growth, period)]

    def run(name: str, report: Callable[..., DataFrame], bundle: Telemetry) -> DataFrame:
        rows, path = report(spark, bundle), os.path.join(out, name)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("db_id").parquet(path)
        return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        jobs = {plan[0]: pool.submit(run, *plan) for plan in plans}
        return {name: job.result() for name, job in jobs.items()}


def contention_report_job(
    spark: SparkSession,
    tables: "Telemetry | str",
    out: str | None = None,
    start=None,
    end=None,
    first_snap: int | None = None,
    last_snap: int | None = None,
    concurrent_reports: int = 8,
) -> DataFrame:
    """Run the fleet report for a period; return rows stored per report and database."""
    out = out or fresh_location(spark, "contention_reports")
    written = contention_reports(
        spark, tables, out, start, end, first_snap, last_snap, concurrent_reports
    )
    parts = [
        report.groupBy("db_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report"), "db_id", "rows")
        for name, report in written.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
