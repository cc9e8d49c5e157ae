"""Statements: which cost most, and which of their execution plans are slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.functions.columns import blank_to_null
from waitlens.functions.ranking import most_frequent
from waitlens.functions.times import closed_range
from waitlens.sources.tables import Telemetry, as_tables


def sql_plan_comparison(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Statements that ran under several plans, each plan's cost compared with the cheapest.

    Cursor counters are cumulative, so only the latest row of each child cursor
    and plan counts.  ``slowdown`` is a plan's time per execution over that of the
    statement's fastest plan.
    """
    counters = ["executions", "elapsed_time", "disk_reads"]
    plan = ["db_id", "sql_id", "plan_hash_value"]
    latest = (
        as_tables(spark, tables)
        .sql_cursors.groupBy(*plan, "inst_id", "child_number")
        .agg(
            F.max(F.struct("snap_id", *counters)).alias("latest"),
            F.min("snap_id").alias("first_snap"),
            F.max("snap_id").alias("last_snap"),
        )
    )
    runs = F.when(F.col("executions") > 0, F.col("executions"))
    plans = latest.groupBy(*plan).agg(
        *[F.sum(f"latest.{c}").alias(c) for c in counters],
        F.min("first_snap").alias("first_snap"),
        F.max("last_snap").alias("last_snap"),
    ).withColumns({"elapsed_us_per_exec": F.col("elapsed_time") / runs, "reads_per_exec": F.col("disk_reads") / runs})
    statement = Window.partitionBy("db_id", "sql_id")
    fastest = F.col("fastest")
    return (
        plans.withColumns(
            {"plans": F.count(F.lit(1)).over(statement), "fastest": F.min("elapsed_us_per_exec").over(statement)}
        )
        .filter(F.col("plans") > 1)
        .select(
            *plan, "executions", "elapsed_us_per_exec", "reads_per_exec",
            (F.col("elapsed_us_per_exec") / F.when(fastest > 0, fastest)).alias("slowdown"),
            "first_snap", "last_snap",
        )
    )


SQL_PLAN_COMPARISON_SQL = """
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY db_id, inst_id, sql_id, child_number, plan_hash_value
                               ORDER BY snap_id DESC) AS nth FROM sql_cursors),
p AS (
  SELECT db_id, sql_id, plan_hash_value, (sum(executions) FILTER (nth = 1))::BIGINT AS executions,
         sum(elapsed_time) FILTER (nth = 1) / nullif(sum(executions) FILTER (nth = 1), 0) AS elapsed_us_per_exec,
         sum(disk_reads) FILTER (nth = 1) / nullif(sum(executions) FILTER (nth = 1), 0) AS reads_per_exec,
         min(snap_id) AS first_snap, max(snap_id) AS last_snap
  FROM l GROUP BY ALL)
SELECT db_id, sql_id, plan_hash_value, executions, elapsed_us_per_exec, reads_per_exec,
       elapsed_us_per_exec / nullif(min(elapsed_us_per_exec) OVER s, 0) AS slowdown, first_snap, last_snap
FROM p WINDOW s AS (PARTITION BY db_id, sql_id) QUALIFY count(*) OVER s > 1
"""


def top_statements(spark: SparkSession, tables: "Telemetry | str", start=None, end=None) -> DataFrame:
    """Statements by their share of each database's samples, and where that time goes.

    ``pct`` relates to all samples of the database, also those without a
    statement.  The costliest step is the most sampled line of a plan, and the
    object is the one most sampled there.  Samples are counted per statement,
    step and object first; each further grouping only adds up these counts.
    """
    t = as_tables(spark, tables)
    statement = ["db_id", "sql_id"]
    step = ["plan_hash_value", "plan_line_id"]
    sampled_step = [f"sql_{c}" for c in step]
    counts = (
        t.samples(
            closed_range(F.col("sample_time"), start, end),
            ["sql_id", "session_state", "event", *sampled_step, "current_obj_no"],
        )
        .withColumn("sql_id", blank_to_null("sql_id"))
        .withColumnsRenamed(dict(zip(sampled_step, step)))
        .groupBy(*statement, *step, "current_obj_no", "event")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("session_state") == "ON CPU").alias("cpu"))
    )
    totals = [F.sum("n").alias("n"), F.sum("cpu").alias("cpu")]
    per_object = counts.groupBy(*statement, *step, "current_obj_no").agg(*totals)
    read_most = F.min(F.when(F.col("current_obj_no") > 0, F.struct(-F.col("n"), "current_obj_no")))
    per_step = per_object.groupBy(*statement, *step).agg(*totals, read_most["current_obj_no"].alias("object_id"))
    known_step = F.col(step[0]).isNotNull() & F.col(step[1]).isNotNull()
    per_statement = per_step.groupBy(*statement).agg(
        *totals, F.min(F.when(known_step, F.struct(-F.col("n"), *step, "object_id"))).alias("step")
    )
    database = Window.partitionBy("db_id")
    ranked = per_statement.select(
        *statement,
        # Samples without a statement take part in the total and come after all ranks.
        F.row_number()
        .over(database.orderBy(F.col("sql_id").isNull(), F.desc("n"), "sql_id"))
        .cast("long")
        .alias("rank"),
        F.col("n").alias("samples"),
        (F.lit(100.0) * F.col("n") / F.sum("n").over(database)).alias("pct"),
        F.col("cpu").alias("cpu_samples"),
        *[F.col(f"step.{c}") for c in [*step, "object_id"]],
    ).filter(F.col("sql_id").isNotNull())
    events = most_frequent(counts.filter(F.col("sql_id").isNotNull()), statement, ["event"])
    texts = t.sql_cursors.select(*statement, "sql_text").distinct().groupBy(*statement).agg(
        F.min("sql_text").alias("sql_text")
    )
    return (
        ranked.join(events, statement, "left")
        .join(texts, statement, "left")
        .join(t.db_objects.select("db_id", "object_id", "object_name"), ["db_id", "object_id"], "left")
        .select(
            *statement, "rank", "samples", "pct", "cpu_samples", F.col("event").alias("top_event"), *step,
            "object_id", "object_name", "sql_text",
        )
    )


TOP_STATEMENTS_SQL = """
WITH s AS (
  SELECT DISTINCT * REPLACE (nullif(sql_id, '') AS sql_id), sql_plan_hash_value AS plan_hash_value,
         sql_plan_line_id AS plan_line_id FROM ash),
t AS (
  SELECT db_id, sql_id, count(*) AS samples, count(*) FILTER (session_state = 'ON CPU') AS cpu_samples
  FROM s WHERE sql_id IS NOT NULL GROUP BY ALL),
e AS (
  SELECT db_id, sql_id, event FROM s WHERE event <> '' GROUP BY db_id, sql_id, event
  QUALIFY row_number() OVER (PARTITION BY db_id, sql_id ORDER BY count(*) DESC, event) = 1),
p AS (
  SELECT db_id, sql_id, plan_hash_value, plan_line_id FROM s
  WHERE plan_hash_value IS NOT NULL AND plan_line_id IS NOT NULL
  GROUP BY db_id, sql_id, plan_hash_value, plan_line_id
  QUALIFY row_number() OVER (PARTITION BY db_id, sql_id ORDER BY count(*) DESC, plan_hash_value, plan_line_id) = 1),
o AS (
  SELECT db_id, sql_id, current_obj_no AS object_id
  FROM s JOIN p USING (db_id, sql_id, plan_hash_value, plan_line_id) WHERE current_obj_no > 0
  GROUP BY db_id, sql_id, current_obj_no
  QUALIFY row_number() OVER (PARTITION BY db_id, sql_id ORDER BY count(*) DESC, current_obj_no) = 1),
c AS (SELECT db_id, sql_id, min(sql_text) AS sql_text FROM sql_cursors GROUP BY ALL),
a AS (SELECT db_id, count(*) AS n FROM s GROUP BY ALL)
SELECT db_id, sql_id, row_number() OVER (PARTITION BY db_id ORDER BY samples DESC, sql_id) AS rank, samples,
       100.0 * samples / a.n AS pct, cpu_samples, e.event AS top_event, plan_hash_value, plan_line_id, object_id,
       object_name, sql_text
FROM t JOIN a USING (db_id) LEFT JOIN e USING (db_id, sql_id) LEFT JOIN p USING (db_id, sql_id)
LEFT JOIN o USING (db_id, sql_id) LEFT JOIN c USING (db_id, sql_id) LEFT JOIN db_objects USING (db_id, object_id)
"""
