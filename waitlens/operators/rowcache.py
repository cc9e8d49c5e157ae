"""Dictionary (row) cache: lock waits, cache efficiency and cache latches.

A ``row cache lock`` wait names the dictionary cache in ``p1``.  Samples are
filtered and de-duplicated in the scan, then meet the catalog and the
optional cache names through left joins on keys that hold one row each, so
no lookup multiplies samples.

The counter reports read the optional ``row_cache_stats`` table (cumulative
gets, misses, modifications and flushes per cache, snapshot and instance,
with the child latch that guards each cache) and ``latch_children``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.columns import blank_to_null, ratio_half_up
from waitlens.functions.times import look_back
from waitlens.sources.schemas import SNAP_SCOPE
from waitlens.sources.tables import Telemetry, as_tables

ROW_CACHE_LOCK = "row cache lock"


def cache_names(row_caches: DataFrame) -> DataFrame:
    """One name per ``(db_id, cache_no)`` from dictionary cache rows.

    Parent and subordinate caches can share a number; the parent's name
    wins, then the smallest name, so a sample never repeats once per cache.
    Input columns: ``db_id, cache_no, type, parameter``.
    """
    best = F.min(F.struct((F.col("type") != "PARENT").alias("child"), "parameter"))
    named = row_caches.filter(F.col("cache_no").isNotNull() & F.col("parameter").isNotNull())
    return (
        named.groupBy("db_id", "cache_no")
        .agg(best.alias("best"))
        .select("db_id", "cache_no", F.col("best.parameter").alias("cache_name"))
    )


def row_cache_lock_samples(
    spark: SparkSession,
    tables: "Telemetry | str",
    minutes: float | None = None,
    as_of=None,
    cache_no: int | None = None,
    object_id: int | None = None,
    row_caches: DataFrame | None = None,
) -> DataFrame:
    """Waiting ``row cache lock`` samples with blocker, object and cache.

    ``minutes`` with ``as_of`` keeps samples in ``(as_of - minutes, as_of]``;
    without them every sample counts.  ``cache_no`` and ``object_id`` keep
    one cache or one object.  The object is its name when the catalog knows
    it, else its number.  The cache is its name in ``row_caches`` (by default the
    exported ``row_cache_stats``; see ``cache_names``), else its number.
    ``lock_request`` is the mode in which the session wants the lock.
    """
    t = as_tables(spark, tables)
    where = (F.col("event") == ROW_CACHE_LOCK) & (F.col("session_state") == "WAITING")
    if minutes is not None:
        if as_of is None:
            raise ValueError("minutes needs as_of")
        where = where & look_back(F.col("sample_time"), as_of, minutes)
    if cache_no is not None:
        where = where & (F.col("p1") == cache_no)
    if object_id is not None:
        where = where & (F.col("current_obj_no") == object_id)
    cols = [
        "sample_time", "blocking_session", "current_obj_no", "current_file_no",
        "current_block_no", "sql_id", "p1", "p3",
    ]
    samples = t.samples(where, cols)
    objects = t.db_objects.select(
        "db_id", F.col("object_id").alias("current_obj_no"), "object_name", "object_type"
    )
    # A cache keeps its name, so names may come from any snapshot.
    caches = replace(t, snap_range=None).row_cache_stats if row_caches is None else row_caches
    names = cache_names(caches).withColumnRenamed("cache_no", "p1")
    out = samples.join(objects, ["db_id", "current_obj_no"], "left").join(names, ["db_id", "p1"], "left")
    return out.select(
        "db_id", "inst_id", "sample_id", "sample_time",
        F.col("session_id").alias("sid"),
        F.col("blocking_session").alias("bsid"),
        F.coalesce(F.col("object_name"), F.col("current_obj_no").cast("string")).alias("obj"),
        F.col("object_type").alias("otype"),
        F.col("current_file_no").alias("filen"),
        F.col("current_block_no").alias("blockn"),
        blank_to_null("sql_id").alias("sql_id"),
        F.col("p1").alias("cache_no"),
        F.coalesce("cache_name", F.col("p1").cast("string")).alias("row_cache"),
        F.col("p3").alias("lock_request"),
    )


ROW_CACHE_LOCK_SAMPLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash
           WHERE event = 'row cache lock' AND session_state = 'WAITING'),
c AS (SELECT db_id, cache_no, arg_min(parameter, (type <> 'PARENT', parameter)) AS cache_name
      FROM instance_views WHERE kind = 'row_cache' GROUP BY db_id, cache_no)
SELECT s.db_id, s.inst_id, s.sample_id, s.sample_time, s.session_id AS sid,
       s.blocking_session AS bsid,
       coalesce(o.object_name, CAST(s.current_obj_no AS VARCHAR)) AS obj,
       o.object_type AS otype, s.current_file_no AS filen, s.current_block_no AS blockn,
       nullif(s.sql_id, '') AS sql_id, s.p1 AS cache_no,
       coalesce(c.cache_name, CAST(s.p1 AS VARCHAR)) AS row_cache, s.p3 AS lock_request
FROM s LEFT JOIN db_objects o ON o.db_id = s.db_id AND o.object_id = s.current_obj_no
LEFT JOIN c ON c.db_id = s.db_id AND c.cache_no = s.p1
"""


def row_cache_hit_ratio(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Gets, misses, modifications and the share of gets served, per cache parameter.

    Over caches with any gets, per snapshot and instance: ``pct_succ_gets``
    is ``100 * sum(gets - getmisses) / sum(gets)`` to 2 places (a
    percentage; near 100 means the cache is sized well).
    """
    t = as_tables(spark, tables)
    totals = (
        t.row_cache_stats.filter(F.col("gets") > 0)
        .groupBy(*SNAP_SCOPE, "parameter")
        .agg(
            F.sum("gets").alias("gets"),
            F.sum("getmisses").alias("getmisses"),
            F.sum("modifications").alias("updates"),
        )
    )
    return totals.select(
        *SNAP_SCOPE, "parameter", "gets", "getmisses", "updates",
        ratio_half_up((F.col("gets") - F.col("getmisses")) * 100, "gets", 2).alias("pct_succ_gets"),
    )


def row_cache_activity(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Caches with any gets, fewest gets first within each snapshot and instance."""
    t = as_tables(spark, tables)
    return (
        t.row_cache_stats.filter(F.col("gets") > 0)
        .select(*SNAP_SCOPE, "cache_no", "type", "parameter", "gets", "getmisses", "modifications")
        .orderBy(*SNAP_SCOPE, "gets", "cache_no", "parameter")
    )


def row_cache_latches(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Each cache beside the ``row cache objects`` child latch that guards it.

    The latch is matched on its child number within the same snapshot and
    instance.  The subordinate number shows only for subordinate caches.
    Busiest caches first.
    """
    t = as_tables(spark, tables)
    latches = t.latch_children.filter(F.col("name") == "row cache objects").select(
        *SNAP_SCOPE, "child_no",
        F.col("gets").alias("latch_gets"),
        F.col("misses").alias("latch_misses"),
        F.col("immediate_gets").alias("latch_immediate_gets"),
    )
    parent = F.col("type") == "PARENT"
    caches = t.row_cache_stats.select(
        *SNAP_SCOPE, "cache_no", "parameter",
        F.when(parent, F.lit("PARENT")).otherwise(F.lit("SUBORDINATE")).alias("type"),
        F.when(F.col("type") == "SUBORDINATE", F.col("subordinate_no")).alias("subordinate_no"),
        F.col("gets").alias("cache_gets"),
        F.col("getmisses").alias("cache_misses"),
        F.col("modifications").alias("cache_modifications"),
        F.col("flushes").alias("cache_flushes"),
        "child_no",
    )
    return caches.join(latches, [*SNAP_SCOPE, "child_no"]).orderBy(
        F.desc("cache_gets"), *SNAP_SCOPE, "cache_no", "subordinate_no"
    )
