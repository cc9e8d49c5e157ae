"""Captured sessions: lists, current waits, process details and last statements.

Session state is captured per snapshot and instance, and addresses repeat
across instances and databases, so every join here matches the whole scope
``(db_id, snap_id, inst_id)`` as well as the address or number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.columns import ratio_half_up
from waitlens.functions.times import day_mon_yy_hh_mi, day_mon_yyyy_time
from waitlens.sources.schemas import SNAP_SCOPE
from waitlens.sources.tables import Telemetry, as_tables

WAIT_COLUMNS = ["seq_no", "event", "p1", "p2", "p3", "wait_time", "seconds_in_wait", "state"]


def session_list(
    spark: SparkSession, tables: "Telemetry | str", snap_id: int | None = None
) -> DataFrame:
    """All captured sessions, or those of one snapshot."""
    t = as_tables(spark, tables)
    s = t.session_snaps
    if snap_id is not None:
        s = s.filter(F.col("snap_id") == snap_id)
    return s.select(
        *SNAP_SCOPE, "sid", "serial_no", "username", "status", "event", "wait_time",
        "seconds_in_wait",
    )


SESSION_LIST_SQL = """
SELECT db_id, snap_id, inst_id, sid, serial_no, username, status, event, wait_time,
       seconds_in_wait
FROM session_snaps
"""


def longest_waits(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Current waits, longest first (``wait_time + seconds_in_wait``, NULL first)."""
    t = as_tables(spark, tables)
    total = F.col("wait_time") + F.col("seconds_in_wait")
    return (
        t.session_snaps.select(*SNAP_SCOPE, "sid", *WAIT_COLUMNS, total.alias("wait_total"))
        .orderBy(
            F.desc_nulls_first("wait_total"), "db_id", "snap_id", "inst_id", "sid"
        )
    )


LONGEST_WAITS_SQL = """
SELECT db_id, snap_id, inst_id, sid, seq_no, event, p1, p2, p3, wait_time, seconds_in_wait,
       state, wait_time + seconds_in_wait AS wait_total
FROM session_snaps
ORDER BY wait_total DESC NULLS FIRST, db_id, snap_id, inst_id, sid
"""


def _sid_filter(sids, pattern=None) -> Column:
    cond = F.lit(False)
    if sids is not None:
        cond = cond | F.col("sid").isin(list(sids))
    if pattern is not None:
        cond = cond | F.col("event").like(pattern)
    return cond


def session_wait_lookup(
    spark: SparkSession,
    tables: "Telemetry | str",
    sids: list[int] | None = (10, 20),
    pattern: str | None = "control file%",
) -> DataFrame:
    """Current waits of the given sessions or of sessions whose event is LIKE ``pattern``."""
    t = as_tables(spark, tables)
    return t.session_snaps.filter(_sid_filter(sids, pattern)).select(
        *SNAP_SCOPE, "sid", *WAIT_COLUMNS
    )


SESSION_WAIT_LOOKUP_SQL = """
SELECT db_id, snap_id, inst_id, sid, seq_no, event, p1, p2, p3, wait_time, seconds_in_wait,
       state
FROM session_snaps WHERE sid IN (10, 20) OR event LIKE 'control file%'
"""


def session_details(
    spark: SparkSession,
    tables: "Telemetry | str",
    sids: list[int] | None = (10, 20),
    spid: str | None = None,
    client_process: str | None = None,
) -> DataFrame:
    """Session and server process details, looked up by session, server or client process."""
    t = as_tables(spark, tables)
    cond = _sid_filter(sids)
    if spid is not None:
        cond = cond | F.col("spid").isin([spid] if isinstance(spid, str) else list(spid))
    if client_process is not None:
        cond = cond | (F.col("process") == client_process)
    s = t.session_snaps
    p = t.db_processes.select(*SNAP_SCOPE, F.col("addr").alias("paddr"), "spid")
    return s.join(p, SNAP_SCOPE + ["paddr"]).filter(cond).select(
        *SNAP_SCOPE, "spid", "sid", "serial_no", "status", "username", "action", "program",
        "module",
        day_mon_yy_hh_mi("logon_time").alias("logon_time"),
        ratio_half_up("last_call_et", 3600, 2).alias("hours_since_call"),
        "process", "machine",
    )


SESSION_DETAILS_SQL = """
SELECT s.db_id, s.snap_id, s.inst_id, p.spid, s.sid, s.serial_no, s.status, s.username,
       s.action, s.program, s.module,
       upper(strftime(s.logon_time, '%d-%b-%y, %H:%M')) AS logon_time,
       sign(s.last_call_et) * floor((abs(s.last_call_et) * 200 + 3600) / 7200) / 100.0
         AS hours_since_call,
       s.process, s.machine
FROM session_snaps s
JOIN db_processes p ON p.db_id = s.db_id AND p.snap_id = s.snap_id
                   AND p.inst_id = s.inst_id AND p.addr = s.paddr
WHERE s.sid IN (10, 20)
"""


def session_process_waits(
    spark: SparkSession, tables: "Telemetry | str", sids: list[int] | None = (10, 20)
) -> DataFrame:
    """Session, server process and current wait together for the given sessions."""
    t = as_tables(spark, tables)
    s = t.session_snaps.filter(_sid_filter(sids))
    p = t.db_processes.select(*SNAP_SCOPE, F.col("addr").alias("paddr"), "spid")
    return s.join(p, SNAP_SCOPE + ["paddr"]).select(
        *SNAP_SCOPE, "spid", "sid", "serial_no", "status", "username", "terminal", "program",
        "module", "action",
        day_mon_yyyy_time("logon_time").alias("logon_time"),
        ratio_half_up("last_call_et", 60, 2).alias("minutes_since_call"),
        "process", "machine", "event", "state",
    )


SESSION_PROCESS_WAITS_SQL = """
SELECT s.db_id, s.snap_id, s.inst_id, p.spid, s.sid, s.serial_no, s.status, s.username,
       s.terminal, s.program, s.module, s.action,
       strftime(s.logon_time, '%d-%b-%Y %H:%M:%S') AS logon_time,
       sign(s.last_call_et) * floor((abs(s.last_call_et) * 200 + 60) / 120) / 100.0
         AS minutes_since_call,
       s.process, s.machine, s.event, s.state
FROM session_snaps s
JOIN db_processes p ON p.db_id = s.db_id AND p.snap_id = s.snap_id
                   AND p.inst_id = s.inst_id AND p.addr = s.paddr
WHERE s.sid IN (10, 20)
"""


def statement_of_sessions(t: Telemetry, sessions: DataFrame | None = None) -> DataFrame:
    """Per scope, statement address and hash: first child's text and summed disk reads.

    With ``sessions`` only the cursors of their statements are grouped.
    """
    cursors = t.sql_cursors
    if sessions is not None:
        wanted = sessions.select(
            *SNAP_SCOPE, F.col("sql_address").alias("address"), F.col("sql_hash_value").alias("hash_value")
        )
        cursors = cursors.join(wanted, [*SNAP_SCOPE, "address", "hash_value"], "left_semi")
    return (
        cursors.groupBy(*SNAP_SCOPE, "address", "hash_value")
        .agg(
            F.min_by("sql_text", "child_number").alias("sql_text"),
            F.sum("disk_reads").alias("disk_reads"),
        )
        .withColumnRenamed("address", "sql_address")
        .withColumnRenamed("hash_value", "sql_hash_value")
    )


def session_last_sql(
    spark: SparkSession, tables: "Telemetry | str", sids: list[int] | None = None
) -> DataFrame:
    """The statement each session is running or ran last (first child's text)."""
    t = as_tables(spark, tables)
    s = t.session_snaps
    if sids is not None:
        s = s.filter(_sid_filter(sids))
    return s.join(statement_of_sessions(t), SNAP_SCOPE + ["sql_address", "sql_hash_value"]).select(
        *SNAP_SCOPE, "username", "sid", "process", "status", F.col("sql_text").alias("last_sql")
    )


SESSION_LAST_SQL_SQL = """
WITH st AS (
  SELECT db_id, snap_id, inst_id, address, hash_value,
         arg_min(sql_text, child_number) AS sql_text
  FROM sql_cursors GROUP BY ALL)
SELECT s.db_id, s.snap_id, s.inst_id, s.username, s.sid, s.process, s.status,
       st.sql_text AS last_sql
FROM session_snaps s
JOIN st ON st.db_id = s.db_id AND st.snap_id = s.snap_id AND st.inst_id = s.inst_id
       AND st.address = s.sql_address AND st.hash_value = s.sql_hash_value
"""


def session_transactions(
    spark: SparkSession, tables: "Telemetry | str", sids: list[int] | None = None
) -> DataFrame:
    """Undo blocks and records used by the open transactions of sessions.

    Needs the optional ``transactions`` table.  A session's transaction is
    the row whose ``addr`` is its ``taddr`` in the same snapshot and
    instance.  Without ``sids`` every session with a transaction is listed.
    """
    t = as_tables(spark, tables)
    s = t.session_snaps.filter(F.col("taddr").isNotNull())
    if sids is not None:
        s = s.filter(F.col("sid").isin(list(sids)))
    tx = t.transactions.select(*SNAP_SCOPE, F.col("addr").alias("taddr"), "used_ublk", "used_urec")
    return s.join(tx, [*SNAP_SCOPE, "taddr"]).select(
        *SNAP_SCOPE, "username", "sid", "used_ublk", "used_urec"
    )


def session_statistics(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = "%library cache%"
) -> DataFrame:
    """Per-session statistics whose name is LIKE ``pattern``, with their class.

    Needs the optional ``session_stats`` and ``stat_names`` tables.  The
    pattern is applied to the statistic names first, so the join only
    carries the session rows of matching statistics.
    """
    t = as_tables(spark, tables)
    names = t.stat_names.filter(F.col("name").like(pattern)).select(
        "db_id", "statistic_no", "name", "class"
    )
    return t.session_stats.join(names, ["db_id", "statistic_no"]).select(
        *SNAP_SCOPE, "sid", "name", "value", "class"
    )


SESSION_STATISTICS_SQL = """
SELECT s.db_id, s.snap_id, s.inst_id, s.sid, n.stat_name AS name, s.value, n.class
FROM instance_views s JOIN database_views n ON n.db_id = s.db_id AND n.statistic_no = s.statistic_no
WHERE s.kind = 'session_stats' AND n.kind = 'stat_names' AND n.stat_name LIKE '%library cache%'
"""
