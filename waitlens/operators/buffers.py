"""Buffer busy waits and cache-buffers-chains latch contention.

Sample counts are aggregated before they meet the catalog or the buffer
headers, so each join sees one row per counted group.  Catalog lookups are
left joins on ``(db_id, object_id)``; ``db_objects`` holds one row per key,
so a lookup never multiplies samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.codes import BLOCK_CLASSES
from waitlens.functions.columns import blank_to_null, hex16, label, substr
from waitlens.functions.times import look_back
from waitlens.sources.schemas import SNAP_SCOPE
from waitlens.sources.tables import Telemetry, as_tables

CHAINS = "cache buffers chains"
# A block address is the file number followed by so many bits of block number.
BLOCK_BITS = 22

BUFFER_BUSY = "buffer busy waits"
CBC = "latch: cache buffers chains"


def block_type(p3: "F.Column | str") -> F.Column:
    """Block class name of ``p3``; past the class list, the undo segment it names.

    For ``p3 > 18`` the segment is ``N = ceil((p3 - 18) / 2)``: odd ``p3`` is
    its header, even ``p3`` a block of it.
    """
    p3 = F.col(p3) if isinstance(p3, str) else p3
    n = F.ceil((p3 - 18) / F.lit(2)).cast("long").cast("string")
    undo = F.when(p3 % 2 == 1, F.concat(F.lit("usn "), n, F.lit(" header"))).otherwise(
        F.concat(F.lit("usn "), n, F.lit(" block"))
    )
    return F.when(p3 > 18, undo).otherwise(label(p3, BLOCK_CLASSES))


def _names(t: Telemetry) -> DataFrame:
    return t.db_objects.select(
        "db_id", F.col("object_id").alias("current_obj_no"), "object_name", "object_type"
    )


def buffer_busy_samples(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Every buffer busy wait sample with its object and block class, when known."""
    t = as_tables(spark, tables)
    samples = t.samples(
        F.col("event") == BUFFER_BUSY, ["sample_time", "current_obj_no", "sql_id", "p3"]
    )
    return samples.join(_names(t), ["db_id", "current_obj_no"], "left").select(
        "db_id", "inst_id", "sample_id", "session_id", "sample_time",
        F.col("object_name").alias("obj"),
        F.col("object_type").alias("otype"),
        blank_to_null("sql_id").alias("sql_id"),
        label("p3", BLOCK_CLASSES).alias("class"),
    )


BLOCK_CLASS_CASE = (
    "CASE p3 "
    + " ".join(f"WHEN {k} THEN '{v}'" for k, v in BLOCK_CLASSES.items())
    + " END"
)

BUFFER_BUSY_SAMPLES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ash WHERE event = 'buffer busy waits')
SELECT s.db_id, s.inst_id, s.sample_id, s.session_id, s.sample_time,
       o.object_name AS obj, o.object_type AS otype, nullif(s.sql_id, '') AS sql_id,
       {BLOCK_CLASS_CASE} AS class
FROM s LEFT JOIN db_objects o ON o.db_id = s.db_id AND o.object_id = s.current_obj_no
"""


def buffer_busy_summary(
    spark: SparkSession,
    tables: "Telemetry | str",
    minutes: float | None = 40320,
    as_of="2024-03-29 00:00:00",
) -> DataFrame:
    """Recent buffer busy waits per object, statement, block class and file.

    With ``minutes=None`` every sample of the bundle counts.
    """
    t = as_tables(spark, tables)
    where = (F.col("event") == BUFFER_BUSY) & (F.col("session_state") == "WAITING")
    if minutes is not None:
        where = where & look_back(F.col("sample_time"), as_of, minutes)
    counts = (
        t.samples(where, ["current_obj_no", "sql_id", "p3", "p1"])
        .groupBy("db_id", "inst_id", "current_obj_no", "sql_id", "p3", "p1")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counts.join(_names(t), ["db_id", "current_obj_no"], "left").select(
        "db_id", "inst_id", "current_obj_no",
        F.coalesce("object_name", F.col("current_obj_no").cast("string")).alias("obj"),
        F.col("object_type").alias("otype"),
        "sql_id",
        block_type("p3").alias("block_type"),
        F.col("p3").alias("class_no"),
        F.col("p1").alias("file_no"),
        "cnt",
    )


BUFFER_BUSY_SUMMARY_SQL = f"""
WITH s AS (
  SELECT DISTINCT * FROM ash
  WHERE event = 'buffer busy waits' AND session_state = 'WAITING'
    AND sample_time > TIMESTAMP '2024-03-29 00:00:00' - INTERVAL 40320 MINUTE
    AND sample_time <= TIMESTAMP '2024-03-29 00:00:00'),
c AS (SELECT db_id, inst_id, current_obj_no, sql_id, p3, p1, count(*) AS cnt
      FROM s GROUP BY ALL)
SELECT c.db_id, c.inst_id, c.current_obj_no,
       coalesce(o.object_name, CAST(c.current_obj_no AS VARCHAR)) AS obj,
       o.object_type AS otype, c.sql_id,
       CASE WHEN p3 > 18 THEN
              'usn ' || CAST(CAST(ceil((p3 - 18) / 2) AS BIGINT) AS VARCHAR)
              || CASE WHEN p3 % 2 = 1 THEN ' header' ELSE ' block' END
            ELSE {BLOCK_CLASS_CASE} END AS block_type,
       c.p3 AS class_no, c.p1 AS file_no, c.cnt
FROM c LEFT JOIN db_objects o ON o.db_id = c.db_id AND o.object_id = c.current_obj_no
"""


def cbc_hot_blocks(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Cache-buffers-chains latch waits per statement, object, file and block."""
    t = as_tables(spark, tables)
    keys = ["sql_id", "current_obj_no", "current_file_no", "current_block_no"]
    counts = (
        t.samples(F.col("event") == CBC, keys)
        .withColumn("sql_id", blank_to_null("sql_id"))
        .groupBy("db_id", "inst_id", *keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counts.join(_names(t), ["db_id", "current_obj_no"], "left").select(
        "db_id", "inst_id", "sql_id", "current_obj_no",
        F.coalesce("object_name", F.col("current_obj_no").cast("string")).alias("objn"),
        substr("object_type", 10).alias("otype"),
        F.col("current_file_no").alias("fn"),
        F.col("current_block_no").alias("blockn"),
        "cnt",
    )


CBC_HOT_BLOCKS_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash WHERE event = 'latch: cache buffers chains'),
c AS (SELECT db_id, inst_id, nullif(sql_id, '') AS sql_id, current_obj_no,
             current_file_no, current_block_no, count(*) AS cnt
      FROM s GROUP BY ALL)
SELECT c.db_id, c.inst_id, c.sql_id, c.current_obj_no,
       coalesce(o.object_name, CAST(c.current_obj_no AS VARCHAR)) AS objn,
       substr(o.object_type, 1, 10) AS otype,
       c.current_file_no AS fn, c.current_block_no AS blockn, c.cnt
FROM c LEFT JOIN db_objects o ON o.db_id = c.db_id AND o.object_id = c.current_obj_no
"""


def _latch_counts(t: Telemetry) -> DataFrame:
    return (
        t.samples(F.col("event") == CBC, ["p1"])
        .groupBy("db_id", "inst_id", "p1")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("db_id", "inst_id", hex16("p1").alias("laddr"), "cnt")
    )


def cbc_latch_addresses(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Cache-buffers-chains waits per latch address (16 hex digits of ``p1``)."""
    return _latch_counts(as_tables(spark, tables))


CBC_LATCH_ADDRESSES_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash WHERE event = 'latch: cache buffers chains')
SELECT db_id, inst_id, lpad(upper(hex(p1)), 16, '0') AS laddr, count(*) AS cnt
FROM s GROUP BY db_id, inst_id, p1
"""


def latch_buffers(
    spark: SparkSession,
    tables: "Telemetry | str",
    address: str | None = None,
    min_touch: int = 5,
) -> DataFrame:
    """Often-touched buffers under one latch address (all latches when ``None``).

    Only buffers whose object is in the catalog are listed.
    """
    t = as_tables(spark, tables)
    bh = t.buffer_headers.filter(F.col("tch") > min_touch)
    if address is not None:
        bh = bh.filter(F.col("hladdr") == address.upper())
    objects = t.db_objects.select("db_id", F.col("object_id").alias("obj"), F.col("object_name").alias("name"))
    return bh.join(objects, ["db_id", "obj"]).select(
        "db_id", "snap_id", "inst_id", "name", "dbarfil", "dbablk", "tch"
    )


LATCH_BUFFERS_SQL = """
SELECT b.db_id, b.snap_id, b.inst_id, o.object_name AS name, b.dbarfil, b.dbablk, b.tch
FROM buffer_headers b JOIN db_objects o ON o.db_id = b.db_id AND o.object_id = b.obj
WHERE b.tch > 5
"""


def hot_latch_buffers(
    spark: SparkSession,
    tables: "Telemetry | str",
    min_waits: int = 5,
    min_touch: int = 5,
) -> DataFrame:
    """Often-touched buffers under latches with more than ``min_waits`` chain-latch waits."""
    t = as_tables(spark, tables)
    hot = _latch_counts(t).filter(F.col("cnt") > min_waits).select(
        "db_id", "inst_id", F.col("laddr").alias("hladdr")
    )
    bh = t.buffer_headers.filter(F.col("tch") > min_touch).join(
        hot, ["db_id", "inst_id", "hladdr"], "left_semi"
    )
    objects = t.db_objects.select("db_id", F.col("object_id").alias("obj"), F.col("object_name").alias("name"))
    return bh.join(objects, ["db_id", "obj"], "left").select(
        "db_id", "snap_id", "inst_id", "name", "file_no", "dbablk", "obj", "tch", "hladdr"
    )


HOT_LATCH_BUFFERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash WHERE event = 'latch: cache buffers chains'),
h AS (SELECT db_id, inst_id, lpad(upper(hex(p1)), 16, '0') AS laddr
      FROM s GROUP BY db_id, inst_id, p1 HAVING count(*) > 5)
SELECT b.db_id, b.snap_id, b.inst_id, o.object_name AS name, b.file_no, b.dbablk,
       b.obj, b.tch, b.hladdr
FROM buffer_headers b
LEFT JOIN db_objects o ON o.db_id = b.db_id AND o.object_id = b.obj
WHERE b.tch > 5
  AND EXISTS (SELECT 1 FROM h WHERE h.db_id = b.db_id AND h.inst_id = b.inst_id
                                AND h.laddr = b.hladdr)
"""


def latch_holder_blocks(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Blocks held under cache-buffers-chains latches while other sessions waited for the latch.

    Latches are polled again and again.  A holder and a waiter of one latch in
    the same poll make a pair, and ``cnt`` is the number of pairs for a block.  A
    block can be cached several times: ``buffers`` counts its copies under the
    latch and ``tch`` is the touch count of the busiest.  Holders of an unknown
    block and objects missing from the catalog drop.
    """
    t = as_tables(spark, tables)
    latch = [*SNAP_SCOPE, "latch_address"]
    waiting = (
        t.latch_waiters.filter(F.col("wait_event").contains(CHAINS))
        .groupBy(*latch, "poll_id")
        .agg(F.count(F.lit(1)).alias("waiters"))
    )
    held = (
        t.latch_holders.filter(F.lower("latch_name").contains(CHAINS) & (F.col("block_address") > 0))
        .join(waiting, [*latch, "poll_id"])
        .groupBy(*latch, "block_address")
        .agg(F.sum("waiters").alias("cnt"))
        .select(
            *SNAP_SCOPE, "cnt", F.col("latch_address").alias("hladdr"),
            F.shiftright("block_address", BLOCK_BITS).alias("file_no"),
            F.col("block_address").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("dbablk"),
        )
    )
    place = [*SNAP_SCOPE, "hladdr", "file_no", "dbablk"]
    cached = t.buffer_headers.groupBy(*place, "obj").agg(
        F.max("tch").alias("tch"), F.count(F.lit(1)).alias("buffers")
    )
    objects = t.db_objects.select("db_id", F.col("object_id").alias("obj"), "object_name", "object_type")
    return (
        held.join(cached, place)
        .join(objects, ["db_id", "obj"])
        .select(
            *SNAP_SCOPE, "cnt", "object_name", "object_type", "file_no", "dbablk", "obj", "tch", "buffers", "hladdr"
        )
    )


LATCH_HOLDER_BLOCKS_SQL = """
WITH pairs AS (
  SELECT h.db_id, h.snap_id, h.inst_id, h.latch_address AS hladdr, h.block_address, count(*) AS cnt
  FROM instance_views h
  JOIN instance_views w ON w.db_id = h.db_id AND w.snap_id = h.snap_id AND w.inst_id = h.inst_id
    AND w.poll_id = h.poll_id AND w.latch_address = h.latch_address
  WHERE h.kind = 'latch_holder_samples' AND h.latch_name ILIKE '%cache buffers chains%'
    AND w.kind = 'latch_waiter_samples' AND w.wait_event LIKE '%cache buffers chains%'
  GROUP BY ALL)
SELECT p.db_id, p.snap_id, p.inst_id, p.cnt, o.object_name, o.object_type, b.file_no, b.dbablk,
       b.obj, max(b.tch) AS tch, count(*) AS buffers, p.hladdr
FROM pairs p
JOIN buffer_headers b ON b.db_id = p.db_id AND b.snap_id = p.snap_id AND b.inst_id = p.inst_id
  AND b.hladdr = p.hladdr AND b.file_no * 4194304 + b.dbablk = p.block_address
JOIN db_objects o ON o.db_id = b.db_id AND o.object_id = b.obj
GROUP BY ALL
"""
