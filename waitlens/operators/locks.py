"""Library cache locks and pins: who waits, who holds, and on which object.

Waiters, lock rows, handles and sessions are all captured per snapshot and
instance, and session addresses repeat across instances and databases, so
every join matches the whole scope ``(db_id, snap_id, inst_id)``.  Many
waiters can share one hot handle; where a report counts per handle, waiters
are counted per handle first and joined as counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.functions.codes import LOCK_MODE_NAMES, LOCK_MODE_WORDS, OBJECT_TYPES
from waitlens.functions.columns import hex16, label, ratio_half_up, substr
from waitlens.sources.schemas import SNAP_SCOPE
from waitlens.sources.tables import Telemetry, as_tables
from waitlens.operators.sessions import statement_of_sessions

LIBCACHE = "library cache%"
LOCK = "library cache lock"
PIN = "library cache pin"
LOAD_LOCK = "library cache load lock"


def _waiters(t: Telemetry, pattern: str) -> DataFrame:
    """Sessions waiting now (``wait_time = 0``) on an event LIKE ``pattern``."""
    return t.session_snaps.filter((F.col("wait_time") == 0) & F.col("event").like(pattern))


def _sessions(t: Telemetry, *cols: str) -> DataFrame:
    return t.session_snaps.select(*SNAP_SCOPE, *cols)


def _locks(t: Telemetry, kind: str | None = None) -> DataFrame:
    k = t.kgl_locks
    return k if kind is None else k.filter(F.col("kgllktype") == kind)


def libcache_waiters(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = LIBCACHE
) -> DataFrame:
    """Sessions waiting now on a library cache event, with handle and pin address."""
    t = as_tables(spark, tables)
    return _waiters(t, pattern).select(
        *SNAP_SCOPE, F.col("sid").alias("waiter"), "p1raw",
        hex16("p1").alias("handle"), hex16("p2").alias("pin_addr"),
    )


LIBCACHE_WAITERS_SQL = """
SELECT db_id, snap_id, inst_id, sid AS waiter, p1raw,
       lpad(upper(hex(p1)), 16, '0') AS handle, lpad(upper(hex(p2)), 16, '0') AS pin_addr
FROM session_snaps WHERE wait_time = 0 AND event LIKE 'library cache%'
"""


def libcache_waiter_sessions(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = LIBCACHE
) -> DataFrame:
    """Library cache waiters with serial number and event."""
    t = as_tables(spark, tables)
    return _waiters(t, pattern).select(
        *SNAP_SCOPE, F.col("sid").alias("waiter"), "serial_no", "event", "p1raw",
        hex16("p1").alias("handle"), hex16("p2").alias("pin_addr"),
    )


LIBCACHE_WAITER_SESSIONS_SQL = """
SELECT db_id, snap_id, inst_id, sid AS waiter, serial_no, event, p1raw,
       lpad(upper(hex(p1)), 16, '0') AS handle, lpad(upper(hex(p2)), 16, '0') AS pin_addr
FROM session_snaps WHERE wait_time = 0 AND event LIKE 'library cache%'
"""


def libcache_pending_locks(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = LIBCACHE
) -> DataFrame:
    """Locks and pins that library cache waiters request in a mode other than the one they hold."""
    t = as_tables(spark, tables)
    waiters = _waiters(t, pattern).select(*SNAP_SCOPE, "sid", F.col("saddr").alias("kgllkuse"))
    pending = t.kgl_locks.filter((F.col("kgllkreq") != 0) & (F.col("kgllkreq") != F.col("kgllkmod")))
    handles = t.lib_handles.select(*SNAP_SCOPE, F.col("kglhdadr").alias("kgllkhdl"), "kglnaobj")
    return (
        pending.join(waiters, SNAP_SCOPE + ["kgllkuse"])
        .join(handles, SNAP_SCOPE + ["kgllkhdl"], "left")
        .select(
            *SNAP_SCOPE,
            "sid",
            F.col("kgllktype").alias("type"),
            substr("kglnaobj", 23).alias("object_name"),
            substr(label("kgllkmod", LOCK_MODE_NAMES, "Unknown"), 4).alias("held"),
            substr(label("kgllkreq", LOCK_MODE_NAMES, "Unknown"), 4).alias("req"),
            F.col("kgllkhdl").alias("lock_addr"),
        )
    )


_MODE_SQL = "CASE {} WHEN 0 THEN 'None' WHEN 1 THEN 'Null' WHEN 2 THEN 'Shar' WHEN 3 THEN 'Excl' ELSE 'Unkn' END"

LIBCACHE_PENDING_LOCKS_SQL = f"""
SELECT s.db_id, s.snap_id, s.inst_id, s.sid, k.kgllktype AS type, substr(h.kglnaobj, 1, 23) AS object_name,
       {_MODE_SQL.format("k.kgllkmod")} AS held, {_MODE_SQL.format("k.kgllkreq")} AS req,
       k.kgllkhdl AS lock_addr
FROM session_snaps s
JOIN kgl_locks k ON k.db_id = s.db_id AND k.snap_id = s.snap_id AND k.inst_id = s.inst_id AND k.kgllkuse = s.saddr
LEFT JOIN lib_handles h ON h.db_id = k.db_id AND h.snap_id = k.snap_id AND h.inst_id = k.inst_id
  AND h.kglhdadr = k.kgllkhdl
WHERE s.wait_time = 0 AND s.event LIKE 'library cache%' AND k.kgllkreq <> 0 AND k.kgllkreq <> k.kgllkmod
"""


def libcache_pending_count(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = LIBCACHE
) -> DataFrame:
    """Pending lock rows of library cache waiters per scope (0 where a scope has none).

    The figure counts lock rows, so one session with two pending locks adds two.
    """
    t = as_tables(spark, tables)
    counts = (
        libcache_pending_locks(spark, t, pattern)
        .groupBy(*SNAP_SCOPE)
        .agg(F.count(F.lit(1)).alias("total_waiting_sessions"))
    )
    scopes = t.session_snaps.select(*SNAP_SCOPE).distinct()
    return scopes.join(counts, SNAP_SCOPE, "left").select(
        *SNAP_SCOPE, F.coalesce("total_waiting_sessions", F.lit(0)).alias("total_waiting_sessions")
    )


def _pin_holders(t: Telemetry, pattern: str) -> DataFrame:
    handles = _waiters(t, pattern).select(*SNAP_SCOPE, F.col("p1raw").alias("kgllkhdl"))
    pins = _locks(t, "Pin").filter(F.col("kgllkmod") != 0).join(
        handles, SNAP_SCOPE + ["kgllkhdl"], "left_semi"
    )
    s = _sessions(t, "sid", "serial_no", F.col("saddr").alias("kgllkuse"))
    return pins.join(s, SNAP_SCOPE + ["kgllkuse"])


def libcache_pin_holders(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = LIBCACHE
) -> DataFrame:
    """Sessions holding pins on handles that library cache waiters wait for."""
    t = as_tables(spark, tables)
    return _pin_holders(t, pattern).select(
        *SNAP_SCOPE, F.col("sid").alias("holder"), "serial_no",
        F.col("kgllkuse").alias("session_addr"),
        F.col("kgllkmod").alias("held"), F.col("kgllkreq").alias("req"),
    )


LIBCACHE_PIN_HOLDERS_SQL = """
SELECT s.db_id, s.snap_id, s.inst_id, s.sid AS holder, s.serial_no, s.saddr AS session_addr,
       k.kgllkmod AS held, k.kgllkreq AS req
FROM kgl_locks k
JOIN session_snaps s ON s.db_id = k.db_id AND s.snap_id = k.snap_id AND s.inst_id = k.inst_id
                    AND s.saddr = k.kgllkuse
WHERE k.kgllktype = 'Pin' AND k.kgllkmod <> 0
  AND EXISTS (SELECT 1 FROM session_snaps w
              WHERE w.db_id = k.db_id AND w.snap_id = k.snap_id AND w.inst_id = k.inst_id
                AND w.wait_time = 0 AND w.event LIKE 'library cache%'
                AND w.p1raw = k.kgllkhdl)
"""


def libcache_holder_waits(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = LIBCACHE
) -> DataFrame:
    """What the holders of contested library cache pins are waiting for, once per session."""
    t = as_tables(spark, tables)
    holders = _pin_holders(t, pattern).select(*SNAP_SCOPE, "sid")
    return t.session_snaps.join(holders, SNAP_SCOPE + ["sid"], "left_semi").select(
        *SNAP_SCOPE, "sid", substr("event", 30).alias("event"), "wait_time"
    )


LIBCACHE_HOLDER_WAITS_SQL = """
SELECT s.db_id, s.snap_id, s.inst_id, s.sid, substr(s.event, 1, 30) AS event, s.wait_time
FROM session_snaps s
WHERE EXISTS (
  SELECT 1 FROM kgl_locks k
  WHERE k.db_id = s.db_id AND k.snap_id = s.snap_id AND k.inst_id = s.inst_id
    AND k.kgllkuse = s.saddr AND k.kgllktype = 'Pin' AND k.kgllkmod <> 0
    AND EXISTS (SELECT 1 FROM session_snaps w
                WHERE w.db_id = k.db_id AND w.snap_id = k.snap_id AND w.inst_id = k.inst_id
                  AND w.wait_time = 0 AND w.event LIKE 'library cache%'
                  AND w.p1raw = k.kgllkhdl))
"""


def libcache_blocking_pairs(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Strict waiter-holder pairs on one handle and lock type.

    A holder holds a mode above Null and requests at most Null; a waiter
    holds at most Null and requests more.  Both sides are filtered before
    the join, so only holders meet waiters.
    """
    t = as_tables(spark, tables)
    low = [0, 1]
    k = _locks(t)
    holders = k.filter(~F.col("kgllkmod").isin(low) & F.col("kgllkreq").isin(low)).select(
        *SNAP_SCOPE, "kgllktype", "kgllkhdl", F.col("kgllkuse").alias("h_use"),
        F.col("kgllkmod").alias("h_mod"),
    )
    waiters = k.filter(F.col("kgllkmod").isin(low) & ~F.col("kgllkreq").isin(low)).select(
        *SNAP_SCOPE, "kgllktype", "kgllkhdl", F.col("kgllkuse").alias("w_use"),
        F.col("kgllkreq").alias("w_req"),
    )
    hs = _sessions(t, F.col("sid").alias("holding_session"), F.col("saddr").alias("h_use"))
    ws = _sessions(t, F.col("sid").alias("waiting_session"), F.col("saddr").alias("w_use"))
    return (
        waiters.join(ws, SNAP_SCOPE + ["w_use"])
        .join(holders, SNAP_SCOPE + ["kgllktype", "kgllkhdl"])
        .join(hs, SNAP_SCOPE + ["h_use"])
        .select(
            *SNAP_SCOPE, "waiting_session", "holding_session",
            F.col("kgllktype").alias("lock_or_pin"),
            F.col("kgllkhdl").alias("address"),
            label("h_mod", LOCK_MODE_NAMES, "Unknown").alias("mode_held"),
            label("w_req", LOCK_MODE_NAMES, "Unknown").alias("mode_requested"),
        )
    )


_MODE_CASE = (
    "CASE {c} WHEN 0 THEN 'None' WHEN 1 THEN 'Null' WHEN 2 THEN 'Share' "
    "WHEN 3 THEN 'Exclusive' ELSE 'Unknown' END"
)

LIBCACHE_BLOCKING_PAIRS_SQL = f"""
SELECT w.db_id, w.snap_id, w.inst_id, ws.sid AS waiting_session, hs.sid AS holding_session,
       w.kgllktype AS lock_or_pin, w.kgllkhdl AS address,
       {_MODE_CASE.format(c="h.kgllkmod")} AS mode_held,
       {_MODE_CASE.format(c="w.kgllkreq")} AS mode_requested
FROM kgl_locks w
JOIN kgl_locks h ON h.db_id = w.db_id AND h.snap_id = w.snap_id AND h.inst_id = w.inst_id
                AND h.kgllktype = w.kgllktype AND h.kgllkhdl = w.kgllkhdl
JOIN session_snaps ws ON ws.db_id = w.db_id AND ws.snap_id = w.snap_id
                     AND ws.inst_id = w.inst_id AND ws.saddr = w.kgllkuse
JOIN session_snaps hs ON hs.db_id = h.db_id AND hs.snap_id = h.snap_id
                     AND hs.inst_id = h.inst_id AND hs.saddr = h.kgllkuse
WHERE h.kgllkmod NOT IN (0, 1) AND h.kgllkreq IN (0, 1)
  AND w.kgllkmod IN (0, 1) AND w.kgllkreq NOT IN (0, 1)
"""


def libcache_blocked_counts(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Library cache pin waits caused by each pinning session, with its own wait and statement.

    Waiters are counted per handle first, so a handle with many waiters is
    one row when it meets the pins.  Any pin counts, including fellow
    waiters'; holders must run a cached statement (matched by hash).
    """
    t = as_tables(spark, tables)
    per_handle = (
        t.session_snaps.filter(F.col("event") == PIN)
        .groupBy(*SNAP_SCOPE, F.col("p1raw").alias("kgllkhdl"))
        .agg(F.count(F.lit(1)).alias("waiters"))
    )
    pins = _locks(t, "Pin").select(*SNAP_SCOPE, "kgllkhdl", "kgllkuse")
    cursors = t.sql_cursors.select(*SNAP_SCOPE, F.col("hash_value").alias("sql_hash_value"))
    holders = t.session_snaps.join(cursors, SNAP_SCOPE + ["sql_hash_value"], "left_semi").select(
        *SNAP_SCOPE, "sid", F.col("saddr").alias("kgllkuse"),
        F.col("event").alias("h_wait"), F.col("p1raw").alias("h_p1r"),
        F.col("p2raw").alias("h_p2r"), F.col("p3raw").alias("h_p3r"),
        F.col("sql_hash_value").alias("hash_value"),
    )
    return (
        pins.join(per_handle, SNAP_SCOPE + ["kgllkhdl"])
        .join(holders, SNAP_SCOPE + ["kgllkuse"])
        .groupBy(
            *SNAP_SCOPE, "sid", F.col("kgllkhdl").alias("w_p1r"), "h_wait", "h_p1r", "h_p2r",
            "h_p3r", "hash_value",
        )
        .agg(F.sum("waiters").alias("users_blocked"))
    )


LIBCACHE_BLOCKED_COUNTS_SQL = """
SELECT s.db_id, s.snap_id, s.inst_id, s.sid, w.p1raw AS w_p1r, s.event AS h_wait,
       s.p1raw AS h_p1r, s.p2raw AS h_p2r, s.p3raw AS h_p3r, s.sql_hash_value AS hash_value,
       count(*) AS users_blocked
FROM session_snaps w
JOIN kgl_locks k ON k.db_id = w.db_id AND k.snap_id = w.snap_id AND k.inst_id = w.inst_id
                AND k.kgllktype = 'Pin' AND k.kgllkhdl = w.p1raw
JOIN session_snaps s ON s.db_id = k.db_id AND s.snap_id = k.snap_id AND s.inst_id = k.inst_id
                    AND s.saddr = k.kgllkuse
WHERE w.event = 'library cache pin'
  AND EXISTS (SELECT 1 FROM sql_cursors c
              WHERE c.db_id = s.db_id AND c.snap_id = s.snap_id AND c.inst_id = s.inst_id
                AND c.hash_value = s.sql_hash_value)
GROUP BY ALL
"""


def libcache_locked_objects(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Objects that library cache lock waiters want, with every session pinning them."""
    t = as_tables(spark, tables)
    waiters = t.session_snaps.filter(F.col("event") == LOCK).select(
        *SNAP_SCOPE, F.col("sid").alias("waiter"), F.col("p1raw").alias("kgllkhdl")
    )
    handles = t.lib_handles.select(
        *SNAP_SCOPE, F.col("kglhdadr").alias("kgllkhdl"), "kglobtyp", "kglnaobj"
    )
    pins = _locks(t, "Pin").filter(F.col("kgllkmod") != 0)
    s = _sessions(t, "sid", "serial_no", "username", F.col("saddr").alias("kgllkuse"))
    return (
        waiters.join(handles, SNAP_SCOPE + ["kgllkhdl"])
        .join(pins, SNAP_SCOPE + ["kgllkhdl"])
        .join(s, SNAP_SCOPE + ["kgllkuse"])
        .select(
            *SNAP_SCOPE, "waiter",
            label("kglobtyp", OBJECT_TYPES, "UNDEFINED").alias("object_type"),
            F.col("kglnaobj").alias("object_name"),
            F.col("kgllkmod").alias("lock_mode_held"),
            F.col("kgllkreq").alias("lock_mode_requested"),
            "sid", "serial_no", "username",
        )
    )


_OBJECT_TYPE_CASE = (
    "CASE h.kglobtyp "
    + " ".join(f"WHEN {k} THEN '{v}'" for k, v in OBJECT_TYPES.items())
    + " ELSE 'UNDEFINED' END"
)

LIBCACHE_LOCKED_OBJECTS_SQL = f"""
SELECT w.db_id, w.snap_id, w.inst_id, w.sid AS waiter, {_OBJECT_TYPE_CASE} AS object_type,
       h.kglnaobj AS object_name, k.kgllkmod AS lock_mode_held,
       k.kgllkreq AS lock_mode_requested, s.sid, s.serial_no, s.username
FROM session_snaps w
JOIN lib_handles h ON h.db_id = w.db_id AND h.snap_id = w.snap_id AND h.inst_id = w.inst_id
                  AND h.kglhdadr = w.p1raw
JOIN kgl_locks k ON k.db_id = w.db_id AND k.snap_id = w.snap_id AND k.inst_id = w.inst_id
                AND k.kgllkhdl = h.kglhdadr AND k.kgllktype = 'Pin' AND k.kgllkmod <> 0
JOIN session_snaps s ON s.db_id = k.db_id AND s.snap_id = k.snap_id AND s.inst_id = k.inst_id
                    AND s.saddr = k.kgllkuse
WHERE w.event = 'library cache lock'
"""


def libcache_waiter_sql(
    spark: SparkSession, tables: "Telemetry | str", pattern: str = "%library cache%"
) -> DataFrame:
    """Sessions in library cache waits with server process, client and statement."""
    t = as_tables(spark, tables)
    s = t.session_snaps.filter(F.col("event").like(pattern))
    p = t.db_processes.select(*SNAP_SCOPE, F.col("addr").alias("paddr"), "spid")
    return (
        s.join(p, SNAP_SCOPE + ["paddr"])
        .join(statement_of_sessions(t, s), SNAP_SCOPE + ["sql_address", "sql_hash_value"])
        .select(
            *SNAP_SCOPE, "spid", "sid", "serial_no", "status",
            ratio_half_up("last_call_et", 3600, 2).alias("hours_since_call"),
            "process", "machine", "event", "action", "module", "program", "sql_hash_value",
            "disk_reads",
            F.rpad("sql_text", 30, " ").alias("sql_text"),
        )
    )


LIBCACHE_WAITER_SQL_SQL = """
WITH st AS (
  SELECT db_id, snap_id, inst_id, address, hash_value,
         arg_min(sql_text, child_number) AS sql_text, CAST(sum(disk_reads) AS BIGINT) AS disk_reads
  FROM sql_cursors GROUP BY ALL)
SELECT s.db_id, s.snap_id, s.inst_id, p.spid, s.sid, s.serial_no, s.status,
       sign(s.last_call_et) * floor((abs(s.last_call_et) * 200 + 3600) / 7200) / 100.0
         AS hours_since_call,
       s.process, s.machine, s.event, s.action, s.module, s.program, s.sql_hash_value,
       st.disk_reads, rpad(st.sql_text, 30, ' ') AS sql_text
FROM session_snaps s
JOIN db_processes p ON p.db_id = s.db_id AND p.snap_id = s.snap_id AND p.inst_id = s.inst_id
                   AND p.addr = s.paddr
JOIN st ON st.db_id = s.db_id AND st.snap_id = s.snap_id AND st.inst_id = s.inst_id
       AND st.address = s.sql_address AND st.hash_value = s.sql_hash_value
WHERE s.event LIKE '%library cache%'
"""


def object_pins(spark: SparkSession, tables: "Telemetry | str", name: str = "order") -> DataFrame:
    """Pins on library cache objects whose name contains ``name`` in any case."""
    t = as_tables(spark, tables)
    h = t.lib_handles.filter(F.lower("kglnaobj").contains(name.lower())).select(
        *SNAP_SCOPE, F.col("kglhdadr").alias("kgllkhdl"), "kglnaobj", "kglobtyp"
    )
    s = _sessions(t, "username", F.col("saddr").alias("kgllkuse"))
    return (
        _locks(t, "Pin")
        .join(h, SNAP_SCOPE + ["kgllkhdl"])
        .join(s, SNAP_SCOPE + ["kgllkuse"])
        .select(
            *SNAP_SCOPE, F.col("kgllkmod").alias("kglpnmod"), F.col("kgllkreq").alias("kglpnreq"),
            "username", "kglnaobj", "kglobtyp",
        )
    )


OBJECT_PINS_SQL = """
SELECT k.db_id, k.snap_id, k.inst_id, k.kgllkmod AS kglpnmod, k.kgllkreq AS kglpnreq,
       s.username, h.kglnaobj, h.kglobtyp
FROM kgl_locks k
JOIN lib_handles h ON h.db_id = k.db_id AND h.snap_id = k.snap_id AND h.inst_id = k.inst_id
                  AND h.kglhdadr = k.kgllkhdl
JOIN session_snaps s ON s.db_id = k.db_id AND s.snap_id = k.snap_id AND s.inst_id = k.inst_id
                    AND s.saddr = k.kgllkuse
WHERE k.kgllktype = 'Pin' AND contains(lower(h.kglnaobj), 'order')
"""


def lock_waiter_addresses(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Session addresses of sessions waiting on a library cache lock."""
    t = as_tables(spark, tables)
    return t.session_snaps.filter(F.col("event") == LOCK).select(*SNAP_SCOPE, "sid", "saddr")


LOCK_WAITER_ADDRESSES_SQL = """
SELECT db_id, snap_id, inst_id, sid, saddr FROM session_snaps WHERE event = 'library cache lock'
"""

_SESSION_OUT = ["sid", "username", "terminal", "program"]


def _lock_partners(t: Telemetry, sessions: DataFrame, from_req, to_req) -> DataFrame:
    """Sessions with a lock row ``to_req`` on a handle that ``sessions`` lock with ``from_req``."""
    locks = _locks(t, "Lock")
    handles = (
        locks.filter(from_req)
        .join(sessions.select(*SNAP_SCOPE, F.col("saddr").alias("kgllkuse")),
              SNAP_SCOPE + ["kgllkuse"], "left_semi")
        .select(*SNAP_SCOPE, "kgllkhdl")
    )
    partners = (
        locks.filter(to_req)
        .join(handles, SNAP_SCOPE + ["kgllkhdl"], "left_semi")
        .select(*SNAP_SCOPE, F.col("kgllkuse").alias("saddr"))
    )
    return t.session_snaps.join(partners, SNAP_SCOPE + ["saddr"], "left_semi")


def lock_blockers_of(
    spark: SparkSession, tables: "Telemetry | str", blocked: DataFrame | None = None
) -> DataFrame:
    """Sessions holding library cache locks on handles that blocked sessions request.

    ``blocked`` holds scope columns and ``saddr``; by default the sessions
    waiting on a library cache lock.
    """
    t = as_tables(spark, tables)
    if blocked is None:
        blocked = lock_waiter_addresses(spark, t)
    req = F.col("kgllkreq")
    return _lock_partners(t, blocked, req > 0, req == 0).select(*SNAP_SCOPE, *_SESSION_OUT)


LOCK_BLOCKERS_OF_SQL = """
WITH blocked AS (SELECT db_id, snap_id, inst_id, saddr FROM session_snaps
                 WHERE event = 'library cache lock'),
h AS (SELECT k.db_id, k.snap_id, k.inst_id, k.kgllkhdl FROM kgl_locks k
      JOIN blocked b ON b.db_id = k.db_id AND b.snap_id = k.snap_id AND b.inst_id = k.inst_id
                    AND b.saddr = k.kgllkuse
      WHERE k.kgllktype = 'Lock' AND k.kgllkreq > 0)
SELECT s.db_id, s.snap_id, s.inst_id, s.sid, s.username, s.terminal, s.program
FROM session_snaps s
WHERE EXISTS (SELECT 1 FROM kgl_locks k JOIN h ON h.db_id = k.db_id AND h.snap_id = k.snap_id
                                           AND h.inst_id = k.inst_id AND h.kgllkhdl = k.kgllkhdl
              WHERE k.kgllktype = 'Lock' AND k.kgllkreq = 0
                AND k.db_id = s.db_id AND k.snap_id = s.snap_id AND k.inst_id = s.inst_id
                AND k.kgllkuse = s.saddr)
"""


def lock_blocked_by(
    spark: SparkSession, tables: "Telemetry | str", blockers: DataFrame | None = None
) -> DataFrame:
    """Sessions requesting library cache locks on handles that the blockers hold.

    ``blockers`` holds scope columns and ``saddr``; by default the sessions
    found by :func:`lock_blockers_of`.
    """
    t = as_tables(spark, tables)
    req = F.col("kgllkreq")
    if blockers is None:
        blockers = _lock_partners(t, lock_waiter_addresses(spark, t), req > 0, req == 0)
    return _lock_partners(t, blockers, req == 0, req > 0).select(*SNAP_SCOPE, *_SESSION_OUT)


LOCK_BLOCKED_BY_SQL = """
WITH blocked AS (SELECT db_id, snap_id, inst_id, saddr FROM session_snaps
                 WHERE event = 'library cache lock'),
h AS (SELECT k.db_id, k.snap_id, k.inst_id, k.kgllkhdl FROM kgl_locks k
      JOIN blocked b ON b.db_id = k.db_id AND b.snap_id = k.snap_id AND b.inst_id = k.inst_id
                    AND b.saddr = k.kgllkuse
      WHERE k.kgllktype = 'Lock' AND k.kgllkreq > 0),
blockers AS (
  SELECT s.db_id, s.snap_id, s.inst_id, s.saddr FROM session_snaps s
  WHERE EXISTS (SELECT 1 FROM kgl_locks k JOIN h ON h.db_id = k.db_id AND h.snap_id = k.snap_id
                                             AND h.inst_id = k.inst_id AND h.kgllkhdl = k.kgllkhdl
                WHERE k.kgllktype = 'Lock' AND k.kgllkreq = 0
                  AND k.db_id = s.db_id AND k.snap_id = s.snap_id AND k.inst_id = s.inst_id
                  AND k.kgllkuse = s.saddr)),
h2 AS (SELECT k.db_id, k.snap_id, k.inst_id, k.kgllkhdl FROM kgl_locks k
       JOIN blockers b ON b.db_id = k.db_id AND b.snap_id = k.snap_id AND b.inst_id = k.inst_id
                      AND b.saddr = k.kgllkuse
       WHERE k.kgllktype = 'Lock' AND k.kgllkreq = 0)
SELECT s.db_id, s.snap_id, s.inst_id, s.sid, s.username, s.terminal, s.program
FROM session_snaps s
WHERE EXISTS (SELECT 1 FROM kgl_locks k JOIN h2 ON h2.db_id = k.db_id AND h2.snap_id = k.snap_id
                                            AND h2.inst_id = k.inst_id AND h2.kgllkhdl = k.kgllkhdl
              WHERE k.kgllktype = 'Lock' AND k.kgllkreq > 0
                AND k.db_id = s.db_id AND k.snap_id = s.snap_id AND k.inst_id = s.inst_id
                AND k.kgllkuse = s.saddr)
"""


def pin_blocker_activity(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Each library cache waiter with every other session pinning its handle.

    Pin modes are not tested, so fellow waiters show up as blockers; the
    strict report is :func:`libcache_blocking_pairs`.
    """
    t = as_tables(spark, tables)
    waiters = t.session_snaps.filter(F.col("event").isin(PIN, LOCK, LOAD_LOCK)).select(
        *SNAP_SCOPE, F.col("sid").alias("waiter"), F.col("event").alias("wevent"),
        F.col("p1raw").alias("kgllkhdl"),
    )
    pins = _locks(t, "Pin").select(*SNAP_SCOPE, "kgllkhdl", "kgllkuse")
    s = _sessions(
        t, F.col("sid").alias("b_sid"), F.col("serial_no").alias("b_serial"),
        F.col("saddr").alias("kgllkuse"), F.col("event").alias("b_event"),
        F.col("wait_time").alias("b_wait_time"),
    )
    return (
        waiters.join(pins, SNAP_SCOPE + ["kgllkhdl"])
        .join(s, SNAP_SCOPE + ["kgllkuse"])
        .filter(F.col("b_sid") != F.col("waiter"))
        .select(
            *SNAP_SCOPE, F.col("kgllkhdl").alias("handle"), "waiter", "wevent",
            F.concat_ws(",", F.col("b_sid").cast("string"), F.col("b_serial").cast("string")).alias("blocker"),
            substr(
                F.when(F.col("b_wait_time") == 0, F.col("b_event")).otherwise(F.lit("ON CPU")), 30
            ).alias("bevent"),
        )
    )


PIN_BLOCKER_ACTIVITY_SQL = """
SELECT w.db_id, w.snap_id, w.inst_id, w.p1raw AS handle, w.sid AS waiter, w.event AS wevent,
       CAST(b.sid AS VARCHAR) || ',' || CAST(b.serial_no AS VARCHAR) AS blocker,
       substr(CASE WHEN b.wait_time = 0 THEN b.event ELSE 'ON CPU' END, 1, 30) AS bevent
FROM session_snaps w
JOIN kgl_locks k ON k.db_id = w.db_id AND k.snap_id = w.snap_id AND k.inst_id = w.inst_id
                AND k.kgllktype = 'Pin' AND k.kgllkhdl = w.p1raw
JOIN session_snaps b ON b.db_id = k.db_id AND b.snap_id = k.snap_id AND b.inst_id = k.inst_id
                    AND b.saddr = k.kgllkuse
WHERE w.event IN ('library cache pin', 'library cache lock', 'library cache load lock')
  AND b.sid <> w.sid
"""


def schema_lock_report(
    spark: SparkSession, tables: "Telemetry | str", owner: str = "APP_OWNER"
) -> DataFrame:
    """Share or exclusive library cache locks and pins on one owner's objects."""
    t = as_tables(spark, tables)
    modes = [2, 3]
    locks = _locks(t).filter(F.col("kgllkmod").isin(modes) | F.col("kgllkreq").isin(modes))
    handles = t.lib_handles.filter(F.col("kglnaown") == owner).select(
        *SNAP_SCOPE, F.col("kglhdadr").alias("kgllkhdl"), "kglobtyd", "kglnaobj"
    )
    s = _sessions(
        t, "sid", "action", "event", "seconds_in_wait", "blocking_session",
        F.col("saddr").alias("kgllkuse"),
    )
    b = _sessions(
        t, F.col("sid").alias("blocking_session"), F.col("action").alias("blocker"),
        F.lit(True).alias("blocker_found"),
    )
    return (
        locks.join(handles, SNAP_SCOPE + ["kgllkhdl"])
        .join(s, SNAP_SCOPE + ["kgllkuse"])
        .join(b, SNAP_SCOPE + ["blocking_session"], "left")
        .select(
            *SNAP_SCOPE, "sid", "action", "event", "blocker",
            F.when(F.col("blocker_found"), F.col("seconds_in_wait")).alias("blocked_duration"),
            F.col("kglobtyd").alias("object_type"),
            F.col("kglnaobj").alias("object_name"),
            F.col("kgllktype").alias("type"),
            label("kgllkmod", LOCK_MODE_WORDS).alias("mode_held"),
            label("kgllkreq", LOCK_MODE_WORDS).alias("mode_requested"),
        )
    )


_WORD_CASE = "CASE {c} WHEN 1 THEN 'null' WHEN 2 THEN 'share' WHEN 3 THEN 'exclusive' END"

SCHEMA_LOCK_REPORT_SQL = f"""
SELECT k.db_id, k.snap_id, k.inst_id, s.sid, s.action, s.event, b.action AS blocker,
       CASE WHEN b.sid IS NOT NULL THEN s.seconds_in_wait END AS blocked_duration,
       h.kglobtyd AS object_type, h.kglnaobj AS object_name, k.kgllktype AS type,
       {_WORD_CASE.format(c="k.kgllkmod")} AS mode_held,
       {_WORD_CASE.format(c="k.kgllkreq")} AS mode_requested
FROM kgl_locks k
JOIN lib_handles h ON h.db_id = k.db_id AND h.snap_id = k.snap_id AND h.inst_id = k.inst_id
                  AND h.kglhdadr = k.kgllkhdl
JOIN session_snaps s ON s.db_id = k.db_id AND s.snap_id = k.snap_id AND s.inst_id = k.inst_id
                    AND s.saddr = k.kgllkuse
LEFT JOIN session_snaps b ON b.db_id = s.db_id AND b.snap_id = s.snap_id
                         AND b.inst_id = s.inst_id AND b.sid = s.blocking_session
WHERE (k.kgllkmod IN (2, 3) OR k.kgllkreq IN (2, 3)) AND h.kglnaown = 'APP_OWNER'
"""


def pin_waiter_locks(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """For the first library cache pin waiter of each scope, its locks on requested handles."""
    t = as_tables(spark, tables)
    waiter = (
        t.session_snaps.filter(F.col("event") == PIN)
        .groupBy(*SNAP_SCOPE)
        .agg(F.min_by("saddr", "sid").alias("kgllkuse"), F.min("sid").alias("sid"))
    )
    requested = _locks(t).filter(F.col("kgllkreq") != 0).select(*SNAP_SCOPE, "kgllkhdl")
    names = t.lib_handles.select(
        *SNAP_SCOPE, F.col("kglhdadr").alias("kgllkhdl"),
        F.concat("kglnaobj", F.lit("("), "kglobtyd", F.lit(")")).alias("kglobj_name"),
    )
    return (
        _locks(t)
        .join(waiter, SNAP_SCOPE + ["kgllkuse"])
        .join(requested, SNAP_SCOPE + ["kgllkhdl"], "left_semi")
        .join(names, SNAP_SCOPE + ["kgllkhdl"], "left")
        .select(*SNAP_SCOPE, "sid", "kgllktype", "kgllkhdl", "kgllkmod", "kgllkreq", "kglobj_name")
    )


PIN_WAITER_LOCKS_SQL = """
WITH w AS (SELECT db_id, snap_id, inst_id, min(sid) AS sid, arg_min(saddr, sid) AS saddr
           FROM session_snaps WHERE event = 'library cache pin' GROUP BY ALL)
SELECT k.db_id, k.snap_id, k.inst_id, w.sid, k.kgllktype, k.kgllkhdl, k.kgllkmod, k.kgllkreq,
       h.kglnaobj || '(' || h.kglobtyd || ')' AS kglobj_name
FROM kgl_locks k
JOIN w ON w.db_id = k.db_id AND w.snap_id = k.snap_id AND w.inst_id = k.inst_id
      AND w.saddr = k.kgllkuse
LEFT JOIN lib_handles h ON h.db_id = k.db_id AND h.snap_id = k.snap_id
                       AND h.inst_id = k.inst_id AND h.kglhdadr = k.kgllkhdl
WHERE EXISTS (SELECT 1 FROM kgl_locks r
              WHERE r.db_id = k.db_id AND r.snap_id = k.snap_id AND r.inst_id = k.inst_id
                AND r.kgllkhdl = k.kgllkhdl AND r.kgllkreq <> 0)
"""


def top_pinned_objects(spark: SparkSession, tables: "Telemetry | str", n: int = 10) -> DataFrame:
    """The ``n`` most pinned library cache objects per snapshot and instance.

    A filtered ``row_number`` lets Spark cut each partition to ``n`` rows
    before the shuffle, however many handles a scope holds.
    """
    t = as_tables(spark, tables)
    order = Window.partitionBy(*SNAP_SCOPE).orderBy(F.desc("kglobt24"), F.asc("kglhdadr"))
    ranked = t.lib_handles.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.filter(F.col("rank") <= n).select(
        *SNAP_SCOPE, "rank",
        F.when(F.col("kglhdadr") == F.col("kglhdpar"), F.lit("Parent"))
        .otherwise(F.concat(F.lit("Child "), F.col("kglobt09").cast("string")))
        .alias("cursor"),
        F.col("kglhdadr").alias("address"),
        substr("kglnaobj", 20).alias("name"),
        F.col("kglnahsh").alias("hash_value"),
        F.col("kglobtyd").alias("type"),
        F.col("kglobt23").alias("locked_total"),
        F.col("kglobt24").alias("pinned_total"),
        F.col("kglhdexc").alias("executions"),
        F.col("kglhdnsp").alias("namespace"),
    )


TOP_PINNED_OBJECTS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY db_id, snap_id, inst_id
                               ORDER BY kglobt24 DESC, kglhdadr) AS rank
  FROM lib_handles)
SELECT db_id, snap_id, inst_id, CAST(rank AS BIGINT) AS rank,
       CASE WHEN kglhdadr = kglhdpar THEN 'Parent' ELSE 'Child ' || CAST(kglobt09 AS VARCHAR) END
         AS cursor,
       kglhdadr AS address, substr(kglnaobj, 1, 20) AS name, kglnahsh AS hash_value,
       kglobtyd AS type, kglobt23 AS locked_total, kglobt24 AS pinned_total,
       kglhdexc AS executions, kglhdnsp AS namespace
FROM r WHERE rank <= 10
"""
