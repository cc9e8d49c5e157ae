"""Cluster waits: which objects, blocks, statements and plan lines cause them.

All reports here count distinct session samples, so their first step is a
filtered, column-pruned read of ``ash`` (see ``Telemetry.samples``).  The
counts are pre-aggregated before any join with the object catalog, so the
catalog join sees one row per counted group rather than one per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.codes import UNDO_OBJECT_TYPES
from waitlens.functions.columns import blank_to_null, label
from waitlens.functions.times import closed_range, look_back
from waitlens.sources.tables import Telemetry, as_tables

GC_BUSY_ACQUIRE = "gc buffer busy acquire"
GC_BUSY_RELEASE = "gc buffer busy release"


def _object_match_ids(objects: DataFrame) -> DataFrame:
    """Each catalog object once under its object id and once under its segment id.

    Turns the "segment id OR object id" match into an equi-join.
    """
    ids = F.array_distinct(F.array("object_id", "data_object_id"))
    return (
        objects.select(
            "db_id", "owner", "object_name", "object_type", F.explode(ids).alias("match_id")
        )
        .filter(F.col("match_id").isNotNull())
    )


def _label_objects(joined: DataFrame, drop_unmatched: bool) -> DataFrame:
    """Undo ids get fixed labels; other ids keep the joined object's names.

    The counts are joined to the catalog once, so ``ash`` is scanned once
    for all kinds of id.  With ``drop_unmatched``, only undo ids and ids of
    1 and up that found an object are kept.
    """
    obj = F.col("c.current_obj_no")
    undo = F.coalesce(obj.isin(list(UNDO_OBJECT_TYPES)), F.lit(False))
    if drop_unmatched:
        joined = joined.filter(undo | ((obj >= 1) & F.col("o.match_id").isNotNull()))
    return joined.withColumns(
        {
            "owner": F.when(~undo, F.col("o.owner")),
            "object_name": F.when(~undo, F.col("o.object_name")),
            "object_type": F.when(undo, label(obj, UNDO_OBJECT_TYPES)).otherwise(
                F.col("o.object_type")
            ),
        }
    )


def gc_waits_by_object(
    spark: SparkSession,
    tables: "Telemetry | str",
    event: str = GC_BUSY_ACQUIRE,
    min_count: int = 2,
) -> DataFrame:
    """Objects behind one cluster wait, per instance.

    Samples whose event equals ``event.lower()`` are counted per
    ``db_id, inst_id, current_obj_no`` and kept above ``min_count``.  Ids of
    1 and up take every catalog object whose object id or segment id equals
    them (an id can name two objects; unmatched ids drop), id 0 is an undo
    header or block and -1 an undo block.  Same-named objects with equal
    counts merge, so counts are not additive across rows.
    """
    t = as_tables(spark, tables)
    counts = (
        t.samples(F.col("event") == event.lower(), ["current_obj_no"])
        .groupBy("db_id", "inst_id", "current_obj_no")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > min_count)
    )
    objects = _object_match_ids(t.db_objects).alias("o")
    c = counts.filter(F.col("current_obj_no") >= -1).alias("c")
    joined = c.join(
        objects,
        (F.col("c.db_id") == F.col("o.db_id"))
        & (F.col("c.current_obj_no") == F.col("o.match_id"))
        & (F.col("c.current_obj_no") >= 1),
        "left",
    )
    return (
        _label_objects(joined, drop_unmatched=True)
        .select("c.db_id", "c.inst_id", "owner", "object_name", "object_type", "c.cnt")
        .distinct()
    )


GC_WAITS_BY_OBJECT_SQL = """
WITH s AS (
  SELECT DISTINCT db_id, inst_id, sample_id, session_id, current_obj_no
  FROM ash WHERE event = lower('gc buffer busy acquire')),
c AS (
  SELECT db_id, inst_id, current_obj_no, count(*) AS cnt
  FROM s GROUP BY db_id, inst_id, current_obj_no HAVING count(*) > 2)
SELECT c.db_id, c.inst_id, o.owner, o.object_name, o.object_type, c.cnt
FROM c JOIN db_objects o
  ON o.db_id = c.db_id
 AND (o.data_object_id = c.current_obj_no OR o.object_id = c.current_obj_no)
WHERE c.current_obj_no >= 1
UNION
SELECT db_id, inst_id, NULL, NULL,
       CASE current_obj_no WHEN 0 THEN 'Undo Header/Undo block' ELSE 'Undo Block' END, cnt
FROM c WHERE current_obj_no IN (0, -1)
"""


def gc_waits_by_block(
    spark: SparkSession,
    tables: "Telemetry | str",
    event: str = GC_BUSY_ACQUIRE,
    min_count: int = 1,
) -> DataFrame:
    """Cluster wait samples per instance, object, file and block.

    Ids 0 and -1 are undo; any other id (NULL included) takes the catalog
    objects whose segment id equals it, or NULL names when none does.
    """
    t = as_tables(spark, tables)
    keys = ["db_id", "inst_id", "current_obj_no", "current_file_no", "current_block_no"]
    counts = (
        t.samples(F.col("event") == event.lower(), keys[2:])
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > min_count)
    )
    objects = (
        t.db_objects.select("db_id", "data_object_id", "owner", "object_name", "object_type")
        .filter(F.col("data_object_id").isNotNull())
        .withColumn("match_id", F.col("data_object_id"))
        .alias("o")
    )
    c = counts.alias("c")
    undo = F.col("c.current_obj_no").isin(list(UNDO_OBJECT_TYPES))
    joined = c.join(
        objects,
        (F.col("c.db_id") == F.col("o.db_id"))
        & (F.col("c.current_obj_no") == F.col("o.data_object_id"))
        & ~F.coalesce(undo, F.lit(False)),
        "left",
    )
    return (
        _label_objects(joined, drop_unmatched=False)
        .select(
            "c.db_id", "c.inst_id", "owner", "object_name", "object_type",
            *[f"c.{k}" for k in keys[2:]], "c.cnt",
        )
        .distinct()
    )


GC_WAITS_BY_BLOCK_SQL = """
WITH s AS (
  SELECT DISTINCT db_id, inst_id, sample_id, session_id,
         current_obj_no, current_file_no, current_block_no
  FROM ash WHERE event = lower('gc buffer busy acquire')),
c AS (
  SELECT db_id, inst_id, current_obj_no, current_file_no, current_block_no, count(*) AS cnt
  FROM s GROUP BY ALL HAVING count(*) > 1)
SELECT c.db_id, c.inst_id, o.owner, o.object_name, o.object_type,
       c.current_obj_no, c.current_file_no, c.current_block_no, c.cnt
FROM c LEFT JOIN db_objects o
  ON o.db_id = c.db_id AND o.data_object_id = c.current_obj_no
WHERE c.current_obj_no IS NULL OR c.current_obj_no NOT IN (0, -1)
UNION
SELECT db_id, inst_id, NULL, NULL,
       CASE current_obj_no WHEN 0 THEN 'Undo Header/Undo block' ELSE 'Undo Block' END,
       current_obj_no, current_file_no, current_block_no, cnt
FROM c WHERE current_obj_no IN (0, -1)
"""


def user_waits_by_sql(
    spark: SparkSession,
    tables: "Telemetry | str",
    username: str = "APP_USER",
    as_of="2024-03-29 00:00:00",
    hours: float = 672,
    min_count: int = 1,
) -> DataFrame:
    """One user's sampled activity per session, statement and event.

    Samples of the user with a statement id, in the closed window
    ``[as_of - hours, as_of]``; groups above ``min_count`` are kept.  There is
    no event filter, and samples on CPU form their own group.
    """
    t = as_tables(spark, tables)
    sql_id = blank_to_null("sql_id")
    window = look_back(F.col("sample_time"), as_of, hours * 60, closed_start=True)
    samples = t.samples(window & sql_id.isNotNull(), ["user_id", "sql_id", "event"])
    users = t.db_users.filter(F.col("username") == username).select("db_id", "user_id")
    return (
        samples.join(users, ["db_id", "user_id"], "left_semi")
        .groupBy("db_id", "inst_id", "session_id", "sql_id", "event")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > min_count)
    )


USER_WAITS_BY_SQL_SQL = """
WITH s AS (
  SELECT DISTINCT a.db_id, a.inst_id, a.sample_id, a.session_id, a.sql_id, a.event
  FROM ash a
  WHERE a.sql_id IS NOT NULL AND a.sql_id <> ''
    AND a.sample_time BETWEEN TIMESTAMP '2024-03-29 00:00:00' - INTERVAL 672 HOUR
                          AND TIMESTAMP '2024-03-29 00:00:00'
    AND EXISTS (SELECT 1 FROM db_users u
                WHERE u.db_id = a.db_id AND u.user_id = a.user_id AND u.username = 'APP_USER'))
SELECT db_id, inst_id, session_id, sql_id, event, count(*) AS cnt
FROM s GROUP BY ALL HAVING count(*) > 1
"""


def cluster_wait_hotspots(
    spark: SparkSession, tables: "Telemetry | str", start=None, end=None
) -> DataFrame:
    """Cluster-class samples per operation, event, parameters and object."""
    t = as_tables(spark, tables)
    keys = ["sql_opname", "event", "p1", "p2", "p3", "current_obj_no"]
    where = (F.col("wait_class") == "Cluster") & closed_range(F.col("sample_time"), start, end)
    return (
        t.samples(where, keys)
        .groupBy("db_id", "inst_id", *keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


CLUSTER_WAIT_HOTSPOTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash WHERE wait_class = 'Cluster')
SELECT db_id, inst_id, sql_opname, event, p1, p2, p3, current_obj_no, count(*) AS cnt
FROM s GROUP BY ALL
"""


def waits_by_plan_line(
    spark: SparkSession,
    tables: "Telemetry | str",
    event: str = GC_BUSY_ACQUIRE,
    start=None,
    end=None,
) -> DataFrame:
    """Cluster-wide count of one cluster wait per statement, plan and plan line."""
    t = as_tables(spark, tables)
    where = (
        (F.col("wait_class") == "Cluster")
        & (F.col("event") == event)
        & closed_range(F.col("sample_time"), start, end)
    )
    return (
        t.samples(where, ["sql_id", "sql_plan_hash_value", "sql_plan_line_id"])
        .withColumn("sql_id", blank_to_null("sql_id"))
        .groupBy("db_id", "sql_id", "sql_plan_hash_value", "sql_plan_line_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


WAITS_BY_PLAN_LINE_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash
           WHERE wait_class = 'Cluster' AND event = 'gc buffer busy acquire')
SELECT db_id, nullif(sql_id, '') AS sql_id, sql_plan_hash_value, sql_plan_line_id,
       count(*) AS cnt
FROM s GROUP BY ALL
"""


def gc_busy_origin(
    spark: SparkSession, tables: "Telemetry | str", start=None, end=None
) -> DataFrame:
    """Per object, busy-buffer cluster waits whose open request is local or remote.

    ``gc buffer busy acquire`` means another session of the same instance
    already asked for the block; ``gc buffer busy release`` means the request
    is on a remote instance.
    """
    t = as_tables(spark, tables)
    where = F.col("event").isin(GC_BUSY_ACQUIRE, GC_BUSY_RELEASE) & closed_range(
        F.col("sample_time"), start, end
    )
    return (
        t.samples(where, ["event", "current_obj_no"])
        .groupBy("db_id", "inst_id", "current_obj_no")
        .agg(
            F.count_if(F.col("event") == GC_BUSY_ACQUIRE).alias("local_cnt"),
            F.count_if(F.col("event") == GC_BUSY_RELEASE).alias("remote_cnt"),
        )
    )


GC_BUSY_ORIGIN_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash
           WHERE event IN ('gc buffer busy acquire', 'gc buffer busy release'))
SELECT db_id, inst_id, current_obj_no,
       count(*) FILTER (WHERE event = 'gc buffer busy acquire') AS local_cnt,
       count(*) FILTER (WHERE event = 'gc buffer busy release') AS remote_cnt
FROM s GROUP BY ALL
"""
