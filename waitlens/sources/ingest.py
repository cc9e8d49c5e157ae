"""Loading exports into clean stored tables.

* :func:`ingest_ash` stores session samples once per key, partitioned by
  ``db_id`` and ``sample_day``; re-running it, or feeding it extra copies or
  late rows, leaves the same table.
* :func:`validate_ash` splits samples into a valid table and a quarantine
  table with the reasons each row failed.
* :func:`upsert_session_snaps` merges delivered session snapshots by key.

Merges never rewrite history: new sample rows are appended after an
anti-join against the partitions they touch, and snapshot upserts rewrite
only the ``(db_id, snap_id)`` partitions of the delivery.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from waitlens.functions.columns import blank_to_null
from waitlens.functions.times import day_of
from waitlens.plans.session import fresh_location
from waitlens.sources.schemas import ASH, ASH_KEY, CLEAN_ASH, SESSION_SNAPS
from waitlens.sources.tables import Telemetry, as_tables

SNAP_KEY = ["db_id", "snap_id", "inst_id", "sid"]


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A stored table, or ``None`` when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def clean_samples(ash: DataFrame) -> DataFrame:
    """Empty strings to NULL and the ``sample_day`` partition column added."""
    text = {f.name for f in ASH.fields if isinstance(f.dataType, StringType)}
    return ash.select(
        *[blank_to_null(c).alias(c) if c in text else F.col(c) for c in ASH.fieldNames()],
        day_of("sample_time").alias("sample_day"),
    )


def touched_partitions(stored: DataFrame, batch: DataFrame, partition_by: list[str]) -> DataFrame:
    """The rows of ``stored`` that lie in a partition for which ``batch`` has rows.

    The partitions of the batch are written as a small table, whose known size
    lets Spark broadcast it and skip all other partitions of the store at run
    time.  Only the range of the last partition column comes to the driver; it
    already limits the folders that are listed.
    """
    spark = batch.sparkSession
    keys = batch.select(*partition_by).distinct()
    path = fresh_location(spark, "touched_partitions")
    keys.write.parquet(path)
    keys = spark.read.schema(keys.schema).parquet(path)
    first, last = keys.agg(F.min(partition_by[-1]), F.max(partition_by[-1])).first()
    within = F.col(partition_by[-1]).between(F.lit(first), F.lit(last))
    return stored.filter(within).join(keys.filter(within), partition_by, "left_semi")


def write_partitioned(df: DataFrame, partition_by: list[str]):
    """A writer that groups rows by partition before writing.

    The rebalance hint lets adaptive execution cluster rows by partition
    value (few files per partition) while splitting a partition that holds
    a large share of the rows over several tasks.
    """
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def merge_new_rows(
    spark: SparkSession,
    batch: DataFrame,
    store: str,
    schema: StructType,
    key: list[str],
    partition_by: list[str],
) -> None:
    """Append the rows of ``batch`` whose key is not stored yet.

    Copies of a row are identical, so the batch is collapsed with ``distinct``.

    Only the partitions the batch touches are read for the anti-join, so the
    cost follows the delivery, not the history.  Re-running a batch appends
    nothing, which makes the merge safe to retry.
    """
    batch = batch.select(*schema.fieldNames()).distinct()
    stored = read_stored(spark, store, schema)
    if stored is not None:
        known = touched_partitions(stored, batch, partition_by).select(*key)
        batch = batch.join(known, key, "left_anti")
    write_partitioned(batch.select(*schema.fieldNames()), partition_by).mode("append").parquet(store)


def ingest_ash(spark: SparkSession, tables: "Telemetry | str", store: str | None = None) -> DataFrame:
    """Store session samples once per (db_id, inst_id, sample_id, session_id).

    Writes to ``store`` (a new folder under the checkpoint root when not
    given), partitioned by ``db_id`` and ``sample_day``, and returns the
    stored table.
    """
    t = as_tables(spark, tables)
    store = store or fresh_location(spark, "ash_store")
    merge_new_rows(spark, clean_samples(t.ash), store, CLEAN_ASH, ASH_KEY, ["db_id", "sample_day"])
    return stored_samples(spark, store)


def stored_samples(spark: SparkSession, store: str) -> DataFrame:
    stored = spark.read.schema(CLEAN_ASH).parquet(store)
    order = ASH_KEY + ["sample_time", "sample_day"]
    rest = [c for c in ASH.fieldNames() if c not in order]
    return stored.select(*order, *rest)


# Reasons a sample row fails validation.
STATE_EVENT = "state_event"
NEGATIVE_TIME = "negative_time"
BAD_SQL_ID = "bad_sql_id"
LATE = "late"


def failed_rules(late_after_hours: int = 24) -> F.Column:
    """Array of the rules a sample row fails (empty when it passes)."""
    state, event = F.col("session_state"), F.col("event")
    waiting = state == "WAITING"
    on_cpu = state == "ON CPU"
    state_event = (
        (waiting & (event.isNull() | (event == "")))
        | (on_cpu & event.isNotNull())
        | ~F.coalesce(waiting | on_cpu, F.lit(False))
    )
    negative = (F.col("wait_time") < 0) | (F.col("time_waited") < 0)
    sql_id = F.col("sql_id")
    bad_sql = sql_id.isNotNull() & ~sql_id.rlike("^[0-9a-z]{13}\\z")
    late = F.col("exported_at") > F.col("sample_time") + F.expr(
        f"INTERVAL {int(late_after_hours)} HOURS"
    )
    checks = [(STATE_EVENT, state_event), (NEGATIVE_TIME, negative), (BAD_SQL_ID, bad_sql), (LATE, late)]
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def validate_ash(
    spark: SparkSession,
    tables: "Telemetry | str",
    valid: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Split distinct samples into a valid table and a quarantine table with reasons.

    Returns the quarantine table as stored: one row per failing row and reason.
    """
    t = as_tables(spark, tables)
    valid = valid or fresh_location(spark, "ash_valid")
    quarantine = quarantine or fresh_location(spark, "ash_quarantine")
    rows = t.ash.withColumn("reasons", failed_rules())
    passed = (
        rows.filter(F.size("reasons") == 0)
        .drop("reasons")
        .distinct()
        .withColumn("sample_day", day_of("sample_time"))
    )
    # Both tables are replaced whole, so that no row of an earlier run is left.
    whole = {"partitionOverwriteMode": "static"}
    write_partitioned(passed, ["db_id", "sample_day"]).mode("overwrite").options(**whole).parquet(valid)
    (
        rows.filter(F.size("reasons") > 0)
        .distinct()
        .select(*ASH.fieldNames(), F.explode("reasons").alias("reason"))
        .write.mode("overwrite")
        .options(**whole)
        .partitionBy("reason")
        .parquet(quarantine)
    )
    schema = StructType(ASH.fields + [StructField("reason", StringType(), True)])
    return spark.read.schema(schema).parquet(quarantine).select(*ASH_KEY, "reason")


VALIDATE_ASH_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash),
r AS (
  SELECT db_id, inst_id, sample_id, session_id, 'state_event' AS reason FROM s
  WHERE (session_state = 'WAITING' AND (event IS NULL OR event = ''))
     OR (session_state = 'ON CPU' AND event IS NOT NULL)
     OR session_state NOT IN ('WAITING', 'ON CPU') OR session_state IS NULL
  UNION ALL
  SELECT db_id, inst_id, sample_id, session_id, 'negative_time' FROM s
  WHERE wait_time < 0 OR time_waited < 0
  UNION ALL
  SELECT db_id, inst_id, sample_id, session_id, 'bad_sql_id' FROM s
  WHERE sql_id IS NOT NULL AND NOT regexp_full_match(sql_id, '[0-9a-z]{13}')
  UNION ALL
  SELECT db_id, inst_id, sample_id, session_id, 'late' FROM s
  WHERE exported_at > sample_time + INTERVAL 24 HOUR)
SELECT * FROM r
"""


def upsert_by_key(
    spark: SparkSession,
    rows: DataFrame,
    store: str,
    schema: StructType,
    key: list[str],
    partition_by: list[str],
) -> None:
    """Insert new keys and replace stored keys with ``rows`` (NULL keys match NULL).

    Of several rows with one key, one is stored.
    """
    upsert_unique_keys(spark, rows.dropDuplicates(key), store, schema, key, partition_by)


def upsert_unique_keys(
    spark: SparkSession,
    rows: DataFrame,
    store: str,
    schema: StructType,
    key: list[str],
    partition_by: list[str],
) -> None:
    """:func:`upsert_by_key` for rows that hold each key once, such as grouped counts.

    Only the partitions ``rows`` touch are rewritten.  The merged rows are
    checkpointed first, so the overwrite never reads the files it replaces;
    applying the same rows again leaves the store unchanged.
    """
    rows = rows.select(*schema.fieldNames())
    stored = read_stored(spark, store, schema)
    if stored is not None:
        old = touched_partitions(stored, rows, partition_by).alias("old")
        new = rows.select(*key).alias("new")
        same = F.lit(True)
        for k in key:
            same = same & F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}"))
        kept = old.join(new, same, "left_anti").select(*schema.fieldNames())
        rows = rows.unionByName(kept).checkpoint(eager=True)
    (
        write_partitioned(rows, partition_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(store)
    )


def upsert_session_snaps(
    spark: SparkSession,
    tables: "Telemetry | str",
    store: str | None = None,
    delivery: DataFrame | None = None,
) -> DataFrame:
    """Merge delivered session snapshots into a store keyed by (db_id, snap_id, inst_id, sid).

    New keys are inserted and stored keys are replaced by the delivered row;
    only the ``(db_id, snap_id)`` partitions of the delivery are rewritten.
    Empty ``action`` and ``module`` become NULL.  Returns the stored rows.
    """
    t = as_tables(spark, tables)
    store = store or fresh_location(spark, "session_snaps_store")
    rows = delivery if delivery is not None else t.session_snaps
    rows = rows.withColumns({"action": blank_to_null("action"), "module": blank_to_null("module")})
    upsert_by_key(spark, rows, store, SESSION_SNAPS, SNAP_KEY, ["db_id", "snap_id"])
    return spark.read.schema(SESSION_SNAPS).parquet(store).select(
        *SNAP_KEY, "serial_no", "username", "status", "module", "action", "event",
        "wait_time", "seconds_in_wait",
    )


UPSERT_SESSION_SNAPS_SQL = """
SELECT DISTINCT db_id, snap_id, inst_id, sid, serial_no, username, status,
       nullif(module, '') AS module, nullif(action, '') AS action, event, wait_time,
       seconds_in_wait
FROM session_snaps
"""

INGEST_ASH_SQL = """
SELECT DISTINCT db_id, inst_id, sample_id, session_id, sample_time,
       CAST(sample_time AS DATE) AS sample_day, session_serial_no, user_id,
       nullif(session_state, '') AS session_state, nullif(event, '') AS event,
       nullif(wait_class, '') AS wait_class, p1, p2, p3, nullif(p1text, '') AS p1text,
       nullif(p2text, '') AS p2text, nullif(p3text, '') AS p3text, wait_time, time_waited,
       nullif(sql_id, '') AS sql_id, nullif(sql_opname, '') AS sql_opname,
       sql_plan_hash_value, sql_plan_line_id, current_obj_no, current_file_no,
       current_block_no, blocking_session, blocking_session_serial_no,
       nullif(in_parse, '') AS in_parse, nullif(in_hard_parse, '') AS in_hard_parse, exported_at
FROM ash
"""
