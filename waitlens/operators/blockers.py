"""Blocking chains followed to their root blocker.

A chain is followed one hop per round: the open chains (the *frontier*) are
joined to the sessions that block someone, and each chain either ends at a
root (a blocker that is not itself blocked, or was not captured), closes a
cycle, or moves one hop on.  Chains carry the sessions they have visited, so
a cycle is found at the first repeated session; the number of rounds is the
length of the longest chain, not the number of sessions.

Each round's result is checkpointed to the shared checkpoint folder, which
cuts the lineage (a lost executor recomputes one round, not all of them) and
keeps the rounds from re-running earlier joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.times import trunc_hour
from waitlens.operators.sessions import statement_of_sessions
from waitlens.plans.session import checkpoint_root
from waitlens.sources.schemas import SNAP_SCOPE
from waitlens.sources.tables import Telemetry, as_tables


def follow_blockers(
    edges: DataFrame,
    scope: list[str],
    node_cols: list[str],
    blocker_cols: list[str],
) -> DataFrame:
    """Root blocker of every blocked node, per scope.

    ``edges`` has one row per blocked node: ``scope`` columns, the node's
    own columns and its blocker's columns in the same order.  Nodes that are
    not blocked, or have a NULL in any of these columns, end a chain just as
    missing ones do, so they need not be read.
    Returns scope, node columns, ``root_<col>`` columns, ``depth`` and
    ``in_cycle``; roots and depth are NULL for nodes whose chain cycles.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    node = F.struct(*[F.col(c) for c in node_cols])
    present = F.lit(True)
    for b in blocker_cols:
        present = present & F.col(b).isNotNull()
    blocker = F.when(
        present,
        F.struct(*[F.col(b).alias(n) for b, n in zip(blocker_cols, node_cols)]),
    )
    graph = edges.select(*scope, node.alias("node"), blocker.alias("next"))
    blocked = graph.filter(F.col("next").isNotNull())
    # Only sessions that block someone are ever looked up.
    targets = blocked.select(*scope, F.col("next").alias("node")).distinct()
    lookup = (
        graph.join(targets, scope + ["node"], "left_semi")
        .select(*scope, F.col("node").alias("cur"), "next")
        .checkpoint(eager=True)
    )
    frontier = blocked.select(
        *scope,
        F.col("node").alias("start"),
        F.col("next").alias("cur"),
        F.array(F.col("node")).alias("seen"),
        F.lit(1).cast("long").alias("depth"),
    )
    finished: list[DataFrame] = []
    while True:
        step = frontier.join(lookup, scope + ["cur"], "left").checkpoint(eager=True)
        seen = F.concat(F.col("seen"), F.array(F.col("cur")))
        at_root = F.col("next").isNull()
        loops = ~at_root & F.array_contains(seen, F.col("next"))
        finished.append(
            step.filter(at_root | loops).select(
                *scope,
                "start",
                F.when(at_root, F.col("cur")).alias("root"),
                F.when(at_root, F.col("depth")).alias("depth"),
                loops.alias("in_cycle"),
            )
        )
        frontier = step.filter(~at_root & ~loops).select(
            *scope,
            "start",
            F.col("next").alias("cur"),
            seen.alias("seen"),
            (F.col("depth") + 1).alias("depth"),
        )
        if frontier.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select(
        *scope,
        *[F.col("start")[c].alias(c) for c in node_cols],
        *[F.col("root")[c].alias(f"root_{c}") for c in node_cols],
        "depth",
        "in_cycle",
    )


def ash_root_blockers(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Root blocker of every blocked sampled session, within its own sample."""
    t = as_tables(spark, tables)
    edges = t.samples(F.col("blocking_session").isNotNull(), ["blocking_session"])
    roots = follow_blockers(
        edges, ["db_id", "inst_id", "sample_id"], ["session_id"], ["blocking_session"]
    )
    return roots.select(
        "db_id", "inst_id", "sample_id", "session_id",
        F.col("root_session_id").alias("root_session"), "depth", "in_cycle",
    )


ASH_ROOT_BLOCKERS_SQL = """
WITH RECURSIVE n AS (
  SELECT DISTINCT db_id, inst_id, sample_id, session_id, blocking_session FROM ash),
walk(db_id, inst_id, sample_id, session_id, cur, seen, depth, state) AS (
  SELECT db_id, inst_id, sample_id, session_id, blocking_session, [session_id], 1, 0
  FROM n WHERE blocking_session IS NOT NULL
  UNION ALL
  SELECT w.db_id, w.inst_id, w.sample_id, w.session_id, x.blocking_session,
         list_append(w.seen, w.cur), w.depth + 1,
         CASE WHEN list_contains(list_append(w.seen, w.cur), x.blocking_session) THEN 2 ELSE 0 END
  FROM walk w JOIN n x ON x.db_id = w.db_id AND x.inst_id = w.inst_id
                      AND x.sample_id = w.sample_id AND x.session_id = w.cur
  WHERE w.state = 0 AND x.blocking_session IS NOT NULL),
last AS (
  SELECT db_id, inst_id, sample_id, session_id, arg_max(cur, depth) AS cur,
         max(depth) AS depth, arg_max(state, depth) AS state
  FROM walk GROUP BY ALL)
SELECT db_id, inst_id, sample_id, session_id,
       CASE WHEN state = 2 THEN NULL ELSE cur END AS root_session,
       CASE WHEN state = 2 THEN NULL ELSE depth END AS depth,
       state = 2 AS in_cycle
FROM last
"""


def blocker_chain_rollup(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Root blockers per database, instance and hour, with what they hold up.

    ``blocked_sessions`` counts the distinct sessions whose chain ends at the
    root in that hour, ``blocked_samples`` the sampled waits they spent
    there, and ``max_depth`` the longest chain.  A sample belongs to the
    hour of its earliest blocked row.  Chains that cycle have no root and
    are left out.  Counts are built per session first, so a root that holds
    up many sessions never gathers their samples in one place.
    """
    t = as_tables(spark, tables)
    scope = ["db_id", "inst_id", "sample_id"]
    roots = ash_root_blockers(spark, t).filter(F.col("root_session").isNotNull())
    hours = (
        t.samples(F.col("blocking_session").isNotNull(), ["sample_time"])
        .groupBy(*scope)
        .agg(F.min("sample_time").alias("first_time"))
        .select(*scope, trunc_hour("first_time").alias("hour"))
    )
    keys = ["db_id", "inst_id", "hour", "root_session"]
    per_session = (
        roots.join(hours, scope)
        .groupBy(*keys, "session_id")
        .agg(F.count(F.lit(1)).alias("samples"), F.max("depth").alias("depth"))
    )
    return per_session.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("blocked_sessions"),
        F.sum("samples").alias("blocked_samples"),
        F.max("depth").alias("max_depth"),
    )


BLOCKER_CHAIN_ROLLUP_SQL = f"""
WITH r AS ({ASH_ROOT_BLOCKERS_SQL}),
h AS (
  SELECT db_id, inst_id, sample_id, date_trunc('hour', min(sample_time)) AS hour
  FROM ash WHERE blocking_session IS NOT NULL GROUP BY ALL)
SELECT r.db_id, r.inst_id, h.hour, r.root_session,
       count(DISTINCT r.session_id) AS blocked_sessions, count(*) AS blocked_samples,
       max(r.depth) AS max_depth
FROM r JOIN h USING (db_id, inst_id, sample_id)
WHERE r.root_session IS NOT NULL
GROUP BY ALL
"""


def session_root_blockers(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Root blocking session of every blocked captured session, across instances.

    A blocker is named by instance and session; a missing instance means
    the blocked session's own.  Chains are followed within one snapshot.
    """
    t = as_tables(spark, tables)
    edges = t.session_snaps.filter(F.col("blocking_session").isNotNull()).select(
        "db_id", "snap_id", "inst_id", "sid", "blocking_session",
        F.coalesce("blocking_instance", "inst_id").alias("blocking_inst"),
    )
    roots = follow_blockers(
        edges, ["db_id", "snap_id"], ["inst_id", "sid"], ["blocking_inst", "blocking_session"]
    )
    return roots.select(
        "db_id", "snap_id", "inst_id", "sid", "root_inst_id", "root_sid", "depth", "in_cycle"
    )


SESSION_ROOT_BLOCKERS_SQL = """
WITH RECURSIVE n AS (
  SELECT db_id, snap_id, inst_id, sid, blocking_session,
         coalesce(blocking_instance, inst_id) AS blocking_inst FROM session_snaps),
walk(db_id, snap_id, inst_id, sid, cur_inst, cur_sid, seen, depth, state) AS (
  SELECT db_id, snap_id, inst_id, sid, blocking_inst, blocking_session,
         [{'i': inst_id, 's': sid}], 1, 0
  FROM n WHERE blocking_session IS NOT NULL
  UNION ALL
  SELECT w.db_id, w.snap_id, w.inst_id, w.sid, x.blocking_inst, x.blocking_session,
         list_append(w.seen, {'i': w.cur_inst, 's': w.cur_sid}), w.depth + 1,
         CASE WHEN list_contains(list_append(w.seen, {'i': w.cur_inst, 's': w.cur_sid}),
                                 {'i': x.blocking_inst, 's': x.blocking_session})
              THEN 2 ELSE 0 END
  FROM walk w JOIN n x ON x.db_id = w.db_id AND x.snap_id = w.snap_id
                      AND x.inst_id = w.cur_inst AND x.sid = w.cur_sid
  WHERE w.state = 0 AND x.blocking_session IS NOT NULL),
last AS (
  SELECT db_id, snap_id, inst_id, sid, arg_max(cur_inst, depth) AS ci,
         arg_max(cur_sid, depth) AS cs, max(depth) AS depth, arg_max(state, depth) AS state
  FROM walk GROUP BY ALL)
SELECT db_id, snap_id, inst_id, sid,
       CASE WHEN state = 2 THEN NULL ELSE ci END AS root_inst_id,
       CASE WHEN state = 2 THEN NULL ELSE cs END AS root_sid,
       CASE WHEN state = 2 THEN NULL ELSE depth END AS depth,
       state = 2 AS in_cycle
FROM last
"""


def blocker_drilldown(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Each captured root blocker with whom it holds up, what it does and what ending it would undo.

    ``waited_s`` sums the seconds that the sessions behind the root have waited.
    What describes the root itself is NULL if it was not captured.  Sessions in a
    cycle have no root and don't count.
    """
    t = as_tables(spark, tables)
    root = ["db_id", "snap_id", "root_inst_id", "root_sid"]
    waiting = t.session_snaps.select(*SNAP_SCOPE, "sid", "seconds_in_wait")
    held_up = (
        session_root_blockers(spark, t)
        .filter(~F.col("in_cycle"))
        .join(waiting, [*SNAP_SCOPE, "sid"])
        .groupBy(*root)
        .agg(
            F.count(F.lit(1)).alias("blocked_sessions"),
            F.max("depth").alias("longest_chain"),
            F.sum("seconds_in_wait").alias("waited_s"),
        )
        .withColumnsRenamed({"root_inst_id": "inst_id", "root_sid": "sid"})
    )
    own = t.session_snaps.select(
        *SNAP_SCOPE, "sid", "username", "taddr", "sql_address", "sql_hash_value",
        F.when(F.col("wait_time") == 0, F.col("event")).otherwise("ON CPU").alias("activity"),
    )
    # Roots are few, so they come first and the larger tables meet only them.
    roots = held_up.join(own, [*SNAP_SCOPE, "sid"], "left")
    undo = t.transactions.select(*SNAP_SCOPE, F.col("addr").alias("taddr"), "used_ublk", "used_urec")
    return (
        roots.join(statement_of_sessions(t, roots), [*SNAP_SCOPE, "sql_address", "sql_hash_value"], "left")
        .join(undo, [*SNAP_SCOPE, "taddr"], "left")
        .select(
            "db_id", "snap_id", F.col("inst_id").alias("root_inst_id"), F.col("sid").alias("root_sid"),
            "blocked_sessions", "longest_chain", "waited_s", "username", "activity",
            F.col("sql_text").alias("last_sql"), "used_ublk", "used_urec",
        )
    )


BLOCKER_DRILLDOWN_SQL = f"""
WITH r AS ({SESSION_ROOT_BLOCKERS_SQL}),
b AS (
  SELECT r.db_id, r.snap_id, root_inst_id, root_sid, count(*) AS blocked_sessions, max(depth) AS longest_chain,
         sum(s.seconds_in_wait)::BIGINT AS waited_s
  FROM r JOIN session_snaps s USING (db_id, snap_id, inst_id, sid) WHERE NOT in_cycle GROUP BY ALL),
q AS (SELECT db_id, snap_id, inst_id, address, hash_value, arg_min(sql_text, child_number) AS sql_text
      FROM sql_cursors GROUP BY ALL)
SELECT b.*, s.username, if(s.wait_time = 0, s.event, if(s.sid IS NULL, NULL, 'ON CPU')) AS activity,
       q.sql_text AS last_sql, t.used_ublk, t.used_urec
FROM b
LEFT JOIN session_snaps s ON s.db_id = b.db_id AND s.snap_id = b.snap_id AND s.inst_id = b.root_inst_id AND s.sid = b.root_sid
LEFT JOIN q ON q.db_id = s.db_id AND q.snap_id = s.snap_id AND q.inst_id = s.inst_id
  AND q.address = s.sql_address AND q.hash_value = s.sql_hash_value
LEFT JOIN instance_views t ON t.kind = 'transactions' AND t.db_id = s.db_id AND t.snap_id = s.snap_id
  AND t.inst_id = s.inst_id AND t.addr = s.taddr
"""
