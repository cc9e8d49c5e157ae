"""Cursor pins, mutexes and the statements behind them.

Mutex waits pack two 32-bit numbers into ``p2`` (blocker, reference count)
and ``p3`` (code location, sleeps); they are unpacked with shifts and masks,
which keep every bit (a double-precision ``POWER`` would not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.functions.columns import blank_to_null, high32, low32, ratio_half_up
from waitlens.functions.ranking import most_frequent
from waitlens.functions.times import clock, trunc_hour
from waitlens.sources.schemas import SNAP_SCOPE
from waitlens.sources.tables import Telemetry, as_tables

PIN_S_WAIT_ON_X = "cursor: pin S wait on X"


def cursor_pin_samples(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Samples of sessions waiting for a cursor another session is building."""
    t = as_tables(spark, tables)
    cols = [
        "sample_time", "session_serial_no", "sql_id", "event", "wait_time", "time_waited",
        "blocking_session", "blocking_session_serial_no", "in_parse",
    ]
    return t.samples(F.col("event") == PIN_S_WAIT_ON_X, cols).select(
        "db_id", "inst_id", "sample_id", "sample_time", "session_id", "session_serial_no",
        blank_to_null("sql_id").alias("sql_id"), "event", "wait_time", "time_waited",
        "blocking_session", "blocking_session_serial_no", "in_parse",
    )


CURSOR_PIN_SAMPLES_SQL = """
SELECT DISTINCT db_id, inst_id, sample_id, sample_time, session_id, session_serial_no,
       nullif(sql_id, '') AS sql_id, event, wait_time, time_waited, blocking_session,
       blocking_session_serial_no, in_parse
FROM ash WHERE event = 'cursor: pin S wait on X'
"""


def cursor_pin_hourly(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Hourly cursor-pin waits and hard parses of statements that suffer pin waits.

    Statements qualify by a semi-join, so each sample counts once however
    many pin waits its statement has.  The session list of a group is built
    from a first grouping level with one row per session, so a statement
    with many samples never gathers them in one place.
    """
    t = as_tables(spark, tables)
    sql_id = blank_to_null("sql_id")
    statements = (
        t.ash.filter((F.col("event") == PIN_S_WAIT_ON_X) & sql_id.isNotNull())
        .select("db_id", "inst_id", "sql_id")
        .distinct()
    )
    params = ["event", "p1", "p1text", "p2", "p2text", "p3", "p3text", "in_hard_parse"]
    where = sql_id.isNotNull() & (
        F.col("event").like("cursor: pin S%") | (F.col("in_hard_parse") == "Y")
    )
    rows = t.samples(where, ["sql_id", "sample_time", "wait_time", "time_waited"] + params).join(
        statements, ["db_id", "inst_id", "sql_id"], "left_semi"
    )
    keys = ["db_id", "inst_id", "sql_id", "timeframe"] + params
    per_session = (
        rows.withColumn("timeframe", trunc_hour("sample_time"))
        .groupBy(*keys, "session_id")
        .agg(
            F.min("sample_time").alias("first"),
            F.max("sample_time").alias("last"),
            F.sum("wait_time").alias("wt"),
            F.sum("time_waited").alias("tw"),
        )
    )
    groups = per_session.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        (F.sum("wt") + F.sum("tw")).alias("total_us"),
        F.array_join(F.sort_array(F.collect_list("session_id")), ",").alias("sids"),
    )
    return groups.select(
        "db_id", "inst_id", "sql_id", "timeframe",
        F.concat(clock("first"), F.lit("-"), clock("last")).alias("timeperiod"),
        ratio_half_up("total_us", 1_000_000, 2).alias("total_wait_in_s"),
        *params, "sids",
    )


CURSOR_PIN_HOURLY_SQL = """
WITH st AS (
  SELECT DISTINCT db_id, inst_id, sql_id FROM ash
  WHERE event = 'cursor: pin S wait on X' AND sql_id IS NOT NULL AND sql_id <> ''),
s AS (
  SELECT DISTINCT a.* FROM ash a
  JOIN st ON st.db_id = a.db_id AND st.inst_id = a.inst_id AND st.sql_id = a.sql_id
  WHERE a.event LIKE 'cursor: pin S%' OR a.in_hard_parse = 'Y'),
g AS (
  SELECT db_id, inst_id, sql_id, date_trunc('hour', sample_time) AS timeframe,
         event, p1, p1text, p2, p2text, p3, p3text, in_hard_parse,
         min(sample_time) AS first, max(sample_time) AS last,
         sum(wait_time) + sum(time_waited) AS total_us,
         list_sort(list_distinct(list(session_id))) AS ids
  FROM s GROUP BY ALL)
SELECT db_id, inst_id, sql_id, timeframe,
       strftime(first, '%H:%M:%S') || '-' || strftime(last, '%H:%M:%S') AS timeperiod,
       sign(total_us) * floor((abs(total_us) * 200 + 1000000) / 2000000) / 100.0 AS total_wait_in_s,
       event, p1, p1text, p2, p2text, p3, p3text, in_hard_parse,
       array_to_string(ids, ',') AS sids
FROM g
"""


def cursor_pin_blockers(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Sessions waiting on a cursor pin, the statement they want, and who holds it.

    Within one snapshot and instance: the wanted statement is the cursor
    whose hash is the waiter's ``p1``; the holder is the session whose
    ``sid`` is the upper half of ``p2``, and it must run a cached statement.
    """
    t = as_tables(spark, tables)
    s = t.session_snaps
    cursors = t.sql_cursors.select(*SNAP_SCOPE, "hash_value", "sql_id")
    blocked = s.filter(F.col("event") == PIN_S_WAIT_ON_X).select(
        *SNAP_SCOPE,
        F.col("sid").alias("blocked_sid"),
        F.col("username").alias("blocked_user"),
        F.col("p1").alias("hash_value"),
        high32("p2").alias("blocking_sid"),
    )
    wanted = blocked.join(cursors.distinct(), SNAP_SCOPE + ["hash_value"]).withColumnRenamed(
        "sql_id", "blocked_sql_id"
    )
    blockers = s.select(
        *SNAP_SCOPE,
        F.col("sid").alias("blocking_sid"),
        F.col("username").alias("blocking_user"),
        F.col("sql_id").alias("blocking_sql_id"),
    ).join(
        cursors.select(*SNAP_SCOPE, F.col("sql_id").alias("blocking_sql_id")),
        SNAP_SCOPE + ["blocking_sql_id"],
        "left_semi",
    )
    return (
        wanted.join(blockers, SNAP_SCOPE + ["blocking_sid"])
        .select(
            "db_id", "snap_id", F.col("inst_id").alias("blocked_inst"), "blocked_sid",
            "blocked_user", "blocked_sql_id", "blocking_sid", "blocking_user", "blocking_sql_id",
        )
        .distinct()
    )


CURSOR_PIN_BLOCKERS_SQL = """
SELECT DISTINCT w.db_id, w.snap_id, w.inst_id AS blocked_inst, w.sid AS blocked_sid,
       w.username AS blocked_user, c.sql_id AS blocked_sql_id,
       b.sid AS blocking_sid, b.username AS blocking_user, b.sql_id AS blocking_sql_id
FROM session_snaps w
JOIN sql_cursors c ON c.db_id = w.db_id AND c.snap_id = w.snap_id AND c.inst_id = w.inst_id
                  AND c.hash_value = w.p1
JOIN session_snaps b ON b.db_id = w.db_id AND b.snap_id = w.snap_id AND b.inst_id = w.inst_id
                    AND b.sid = CAST((CAST(w.p2 AS UBIGINT) >> 32) AS BIGINT)
WHERE w.event = 'cursor: pin S wait on X'
  AND EXISTS (SELECT 1 FROM sql_cursors c2
              WHERE c2.db_id = b.db_id AND c2.snap_id = b.snap_id AND c2.inst_id = b.inst_id
                AND c2.sql_id = b.sql_id)
"""


def mutex_waits_decoded(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Mutex wait samples decoded into blocker, reference count, location and sleeps.

    ``library cache:`` events with a small ``p1`` name a hash bucket; other
    identifiers are resolved to the smallest name among parent handles with
    that name hash, taken over all snapshots of the instance.
    """
    t = as_tables(spark, tables)
    cols = ["sample_time", "session_serial_no", "sql_id", "event", "p1", "p2", "p3"]
    rows = t.samples((F.col("session_state") == "WAITING") & (F.col("p1text") == "idn"), cols)
    # Only handles that a wait names are grouped.
    parents = (
        t.lib_handles.filter(F.col("kglhdadr") == F.col("kglhdpar"))
        .withColumn("p1", F.col("kglnahsh"))
        .join(rows.select("db_id", "inst_id", "p1").distinct(), ["db_id", "inst_id", "p1"], "left_semi")
        .groupBy("db_id", "inst_id", "p1")
        .agg(F.min("kglnaobj").alias("parent_name"))
    )
    bucket = F.col("event").like("library cache:%") & (F.col("p1") <= 131072)
    return rows.join(parents, ["db_id", "inst_id", "p1"], "left").select(
        "db_id", "inst_id", "sample_id", "sample_time", "session_id", "session_serial_no",
        "sql_id", "event",
        F.col("p1").alias("idn"),
        high32("p2").alias("blocking_sid"),
        low32("p2").alias("shared_refcount"),
        high32("p3").alias("location_id"),
        low32("p3").alias("sleeps"),
        F.when(bucket, F.concat(F.lit("library cache bucket: "), F.col("p1").cast("string")))
        .otherwise(F.col("parent_name"))
        .alias("mutex_object"),
    )


MUTEX_WAITS_DECODED_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash WHERE session_state = 'WAITING' AND p1text = 'idn'),
p AS (SELECT db_id, inst_id, kglnahsh, min(kglnaobj) AS parent_name FROM lib_handles
      WHERE kglhdadr = kglhdpar GROUP BY ALL)
SELECT s.db_id, s.inst_id, s.sample_id, s.sample_time, s.session_id, s.session_serial_no,
       s.sql_id, s.event, s.p1 AS idn,
       CAST((CAST(s.p2 AS UBIGINT) >> 32) AS BIGINT) AS blocking_sid,
       s.p2 & 4294967295 AS shared_refcount,
       CAST((CAST(s.p3 AS UBIGINT) >> 32) AS BIGINT) AS location_id,
       s.p3 & 4294967295 AS sleeps,
       CASE WHEN s.event LIKE 'library cache:%' AND s.p1 <= 131072
            THEN 'library cache bucket: ' || CAST(s.p1 AS VARCHAR)
            ELSE p.parent_name END AS mutex_object
FROM s LEFT JOIN p ON p.db_id = s.db_id AND p.inst_id = s.inst_id AND p.kglnahsh = s.p1
"""


def mutex_sleeps_by_blocker(
    spark: SparkSession, tables: "Telemetry | str", sid: int | None = None
) -> DataFrame:
    """Recorded mutex sleeps caused by one blocking session (all sleeps when ``None``)."""
    t = as_tables(spark, tables)
    h = t.mutex_sleep_history
    return h if sid is None else h.filter(F.col("blocking_session") == sid)


MUTEX_SLEEPS_BY_BLOCKER_SQL = "SELECT * FROM mutex_sleep_history"


def mutex_sleeps_at_location(
    spark: SparkSession, tables: "Telemetry | str", location: str = "pin_child:12"
) -> DataFrame:
    """Mutex sleeps recorded at one code location (exact match)."""
    t = as_tables(spark, tables)
    return t.mutex_sleep_history.filter(F.col("location") == location).select(
        "db_id", "inst_id", "mutex_type", "location", "requesting_session",
        "blocking_session", "sleep_timestamp",
    )


MUTEX_SLEEPS_AT_LOCATION_SQL = """
SELECT db_id, inst_id, mutex_type, location, requesting_session, blocking_session,
       sleep_timestamp
FROM mutex_sleep_history WHERE location = 'pin_child:12'
"""


def mutex_sleep_ranking(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Mutex types and code locations ranked by the sleeping they caused, per instance."""
    t = as_tables(spark, tables)
    keys = ["db_id", "inst_id", "mutex_type", "location"]
    per_blocker = t.mutex_sleep_history.groupBy(*keys, "blocking_session").agg(
        F.sum("sleeps").alias("s"), F.count(F.lit(1)).alias("n")
    )
    totals = per_blocker.groupBy(*keys).agg(
        F.sum("s").alias("sleeps"),
        F.sum("n").alias("sleep_records"),
        F.count_if(F.col("blocking_session") != 0).alias("blockers"),
    )
    order = Window.partitionBy("db_id", "inst_id").orderBy(
        F.desc("sleeps"), F.desc("sleep_records"), F.asc("mutex_type"), F.asc("location")
    )
    return totals.withColumn("rank", F.row_number().over(order).cast("long"))


MUTEX_SLEEP_RANKING_SQL = """
WITH g AS (
  SELECT db_id, inst_id, mutex_type, location, CAST(sum(sleeps) AS BIGINT) AS sleeps,
         count(*) AS sleep_records,
         count(DISTINCT blocking_session) FILTER (WHERE blocking_session <> 0) AS blockers
  FROM mutex_sleep_history GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY db_id, inst_id
                             ORDER BY sleeps DESC, sleep_records DESC, mutex_type, location) AS rank
FROM g
"""


def top_sampled_statement(t: Telemetry) -> DataFrame:
    """The statement with the most distinct samples across the fleet (ties: smallest id)."""
    sql_id = blank_to_null("sql_id")
    return (
        t.samples(sql_id.isNotNull(), ["sql_id"])
        .groupBy("sql_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("sql_id"))
        .limit(1)
        .select("sql_id")
    )


def sql_cursor_lookup(
    spark: SparkSession, tables: "Telemetry | str", sql_ids: list[str] | None = None
) -> DataFrame:
    """All cached child cursors of the given statements.

    Without a list, looks up the statement with the most samples.
    """
    t = as_tables(spark, tables)
    cursors = t.sql_cursors.select(
        "db_id", "snap_id", "inst_id", "sql_id", "child_number", "address", "hash_value",
        "plan_hash_value", "sql_text", "executions",
    )
    if sql_ids is None:
        top = top_sampled_statement(t)
        return cursors.join(top, ["sql_id"], "left_semi").select(*cursors.columns)
    return cursors.filter(F.col("sql_id").isin(list(sql_ids)))


SQL_CURSOR_LOOKUP_SQL = """
WITH top AS (
  SELECT sql_id FROM (SELECT DISTINCT * FROM ash WHERE sql_id IS NOT NULL AND sql_id <> '')
  GROUP BY sql_id ORDER BY count(*) DESC, sql_id LIMIT 1)
SELECT db_id, snap_id, inst_id, sql_id, child_number, address, hash_value, plan_hash_value,
       sql_text, executions
FROM sql_cursors WHERE sql_id IN (SELECT sql_id FROM top UNION ALL SELECT 'zzzzzzzzzzzzz')
"""


def sql_statistics(
    spark: SparkSession, tables: "Telemetry | str", sql_ids: list[str] | None = None
) -> DataFrame:
    """Statement-level statistics summed over child cursors, per snapshot and instance."""
    t = as_tables(spark, tables)
    c = t.sql_cursors
    if sql_ids is not None:
        c = c.filter(F.col("sql_id").isin(list(sql_ids)))
    return c.groupBy(*SNAP_SCOPE, "sql_id").agg(
        F.min(blank_to_null("module")).alias("module"),
        F.min_by("sql_fulltext", "child_number").alias("sql_fulltext"),
        F.sum("cpu_time").alias("cpu_time"),
        F.sum("elapsed_time").alias("elapsed_time"),
        F.sum("concurrency_wait_time").alias("concurrency_wait_time"),
        F.count(F.lit(1)).alias("version_count"),
        F.sum("parse_calls").alias("parse_calls"),
        F.sum("invalidations").alias("invalidations"),
    )


SQL_STATISTICS_SQL = """
SELECT db_id, snap_id, inst_id, sql_id, min(nullif(module, '')) AS module,
       arg_min(sql_fulltext, child_number) AS sql_fulltext,
       CAST(sum(cpu_time) AS BIGINT) AS cpu_time,
       CAST(sum(elapsed_time) AS BIGINT) AS elapsed_time,
       CAST(sum(concurrency_wait_time) AS BIGINT) AS concurrency_wait_time,
       count(*) AS version_count,
       CAST(sum(parse_calls) AS BIGINT) AS parse_calls,
       CAST(sum(invalidations) AS BIGINT) AS invalidations
FROM sql_cursors GROUP BY ALL
"""


def cursor_pin_drilldown(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Per statement and hour of cursor pin waits: who built the cursor, and what held that session up.

    The blocker is the session most waits name.  ``hard_parses`` and ``sleeps``
    are the blocker's own in that hour, for whatever statement; the cursor
    counters are those of the latest snapshot that has the statement.
    """
    t = as_tables(spark, tables)
    scope = ["db_id", "inst_id"]
    statement = [*scope, "sql_id"]
    key = [*statement, "hour"]
    counts = (
        t.samples(
            (F.col("event") == PIN_S_WAIT_ON_X) & (F.col("sql_id") != ""),
            ["sql_id", "sample_time", "session_serial_no", "time_waited", "p2"],
        )
        .groupBy(
            *statement, trunc_hour("sample_time").alias("hour"), "session_id", "session_serial_no",
            high32("p2").alias("blocker"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("time_waited").alias("waited"))
    )
    waits = counts.groupBy(*key).agg(
        F.sum("n").alias("waits"),
        F.count_distinct("session_id", "session_serial_no").alias("waiters"),
        F.sum("waited").alias("waited_us"),
    )
    blockers = most_frequent(counts.filter(F.col("blocker") != 0), key, ["blocker"])
    parses = (
        t.samples(F.col("in_hard_parse") == "Y", ["sample_time"])
        .groupBy(*scope, F.col("session_id").alias("blocker"), trunc_hour("sample_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("hard_parses"))
    )
    per_location = t.mutex_sleep_history.groupBy(
        *scope, F.col("blocking_session").alias("blocker"), trunc_hour("sleep_timestamp").alias("hour"), "location"
    ).agg(F.sum("sleeps").alias("n"))
    sleeps = per_location.groupBy(*scope, "blocker", "hour").agg(
        F.sum("n").alias("sleeps"), F.min(F.struct(-F.col("n"), "location"))["location"].alias("location")
    )
    cursor = ["version_count", "parse_calls", "invalidations"]
    cursors = (
        sql_statistics(spark, t)
        .join(counts.select(*statement), statement, "left_semi")
        .groupBy(*statement)
        .agg(F.max(F.struct("snap_id", *cursor)).alias("latest"))
        .select(*statement, *[F.col(f"latest.{c}") for c in cursor])
    )
    return (
        waits.join(blockers, key, "left")
        .join(parses, [*scope, "blocker", "hour"], "left")
        .join(sleeps, [*scope, "blocker", "hour"], "left")
        .join(cursors, statement, "left")
        .select(
            *key, "waits", "waiters", "waited_us", "blocker",
            F.coalesce("hard_parses", F.lit(0)).alias("hard_parses"),
            F.coalesce("sleeps", F.lit(0)).alias("sleeps"), "location", *cursor,
        )
    )


CURSOR_PIN_DRILLDOWN_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ash),
w AS (
  SELECT *, date_trunc('hour', sample_time) AS hour, (p2 >> 32) & 4294967295 AS named FROM s
  WHERE event = 'cursor: pin S wait on X' AND sql_id <> ''),
g AS (
  SELECT db_id, inst_id, sql_id, hour, count(*) AS waits,
         count(DISTINCT (session_id, session_serial_no)) AS waiters, sum(time_waited)::BIGINT AS waited_us
  FROM w GROUP BY ALL),
b AS (
  SELECT db_id, inst_id, sql_id, hour, named AS blocker FROM w WHERE named <> 0
  GROUP BY db_id, inst_id, sql_id, hour, named
  QUALIFY row_number() OVER (PARTITION BY db_id, inst_id, sql_id, hour ORDER BY count(*) DESC, named) = 1),
h AS (
  SELECT db_id, inst_id, session_id AS blocker, date_trunc('hour', sample_time) AS hour, count(*) AS hard_parses
  FROM s WHERE in_hard_parse = 'Y' GROUP BY ALL),
l AS (
  SELECT db_id, inst_id, blocking_session AS blocker, date_trunc('hour', sleep_timestamp) AS hour, location,
         sum(sleeps)::BIGINT AS n
  FROM mutex_sleep_history GROUP BY ALL),
m AS (
  SELECT db_id, inst_id, blocker, hour, location, (sum(n) OVER x)::BIGINT AS sleeps FROM l
  WINDOW x AS (PARTITION BY db_id, inst_id, blocker, hour)
  QUALIFY row_number() OVER (PARTITION BY db_id, inst_id, blocker, hour ORDER BY n DESC, location) = 1),
c AS (
  SELECT * FROM ({SQL_STATISTICS_SQL})
  QUALIFY row_number() OVER (PARTITION BY db_id, inst_id, sql_id ORDER BY snap_id DESC) = 1)
SELECT g.*, blocker, coalesce(hard_parses, 0) AS hard_parses, coalesce(sleeps, 0) AS sleeps, location,
       version_count, parse_calls, invalidations
FROM g LEFT JOIN b USING (db_id, inst_id, sql_id, hour) LEFT JOIN h USING (db_id, inst_id, blocker, hour)
LEFT JOIN m USING (db_id, inst_id, blocker, hour) LEFT JOIN c USING (db_id, inst_id, sql_id)
"""
