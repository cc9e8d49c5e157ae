"""Control files and storage layout: where a file lies, and which disk its reads hit.

The storage manager spreads each file over the disks of a group in *extents*,
with mirror copies on other disks.  File, disk and allocation unit numbers mean
something only within their group, so every join matches the group too.

Control file reads do not say which file they read, only the block.  Sessions
read the first copy of the control file, so :func:`waits_by_disk` takes that
unless it is given another file.  It works out the block's extent and thereby
its disk, which shows a single hot disk behind a slow control file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.columns import ratio_half_up
from waitlens.sources.tables import Telemetry, as_tables
from waitlens.sources.traces import TRACE_WAITS_SQL, trace_waits

MIB = 2**20
CONTROL_FILE_READ = "control file sequential read"
FILE = ["db_id", "group_number", "file_number"]

# Finely striped files go round-robin over so many extents, in stripes of so many bytes.
STRIPE_WIDTH = 8
STRIPE_SIZE = 128 * 1024


def _mb(size_bytes: Column) -> Column:
    return ratio_half_up(size_bytes, MIB, 2)


def control_file_sizes(control_files: DataFrame) -> DataFrame:
    """Control file copies with ``mb = block_size * file_size_blks / 2^20`` (2 places)."""
    return control_files.withColumn("mb", _mb(F.col("block_size") * F.col("file_size_blks")))


def control_section_sizes(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Record sections of each database's control file with their size in megabytes, largest first."""
    sections = as_tables(spark, tables).control_sections
    return sections.withColumn("mb", _mb(F.col("record_size") * F.col("records_total"))).orderBy(
        F.desc("mb"), "db_id", "section"
    )


CONTROL_SECTION_SIZES_SQL = """
SELECT db_id, section, record_size, records_total, records_used,
       floor(record_size * records_total / 1048576.0 * 100 + 0.5) / 100 AS mb
FROM database_views WHERE kind = 'control_sections'
"""


def storage_files(
    spark: SparkSession, tables: "Telemetry | str", file_type: str = "CONTROLFILE"
) -> DataFrame:
    """Files of one type with the name of their disk group, size, redundancy and striping."""
    t = as_tables(spark, tables)
    groups = t.storage_groups.select("db_id", "group_number", "group_name")
    files = t.storage_files.filter(F.col("type") == file_type)
    return files.join(groups, ["db_id", "group_number"], "left").select(
        *FILE, "group_name", "block_size", "blocks", "bytes", "type", "redundancy", "striped"
    )


STORAGE_FILES_SQL = """
SELECT f.db_id, f.group_number, f.file_number, g.group_name, f.block_size, f.blocks, f.bytes, f.type,
       f.redundancy, f.striped
FROM storage_views f
LEFT JOIN storage_views g ON g.kind = 'asm_groups' AND g.db_id = f.db_id AND g.group_number = f.group_number
WHERE f.kind = 'asm_files' AND f.type = 'CONTROLFILE'
"""


def storage_aliases(
    spark: SparkSession, tables: "Telemetry | str", file_type: str = "CONTROLFILE"
) -> DataFrame:
    """Names of the files of one type; a file can have several."""
    t = as_tables(spark, tables)
    typed = t.storage_files.filter(F.col("type") == file_type).select(*FILE)
    return t.storage_aliases.join(typed, FILE, "left_semi").select(*FILE, "name")


STORAGE_ALIASES_SQL = """
SELECT a.db_id, a.group_number, a.file_number, a.name
FROM storage_views a
WHERE a.kind = 'asm_aliases' AND EXISTS (
  SELECT 1 FROM storage_views f WHERE f.kind = 'asm_files' AND f.type = 'CONTROLFILE'
    AND f.db_id = a.db_id AND f.group_number = a.group_number AND f.file_number = a.file_number)
"""


def storage_disks(
    spark: SparkSession, tables: "Telemetry | str", group: int | None = None, disk: int | None = None
) -> DataFrame:
    """Disks with their paths and failure groups, optionally of one disk group or with one number."""
    disks = as_tables(spark, tables).storage_disks
    if group is not None:
        disks = disks.filter(F.col("group_number") == group)
    if disk is not None:
        disks = disks.filter(F.col("disk_number") == disk)
    return disks.select("db_id", "group_number", "disk_number", "failgroup", "path")


STORAGE_DISKS_SQL = """
SELECT db_id, group_number, disk_number, failgroup, path FROM storage_views WHERE kind = 'asm_disks'
"""


def file_extent_map(
    spark: SparkSession, tables: "Telemetry | str", name: str | None = None
) -> DataFrame:
    """Every extent copy with its file, disk, allocation unit and failure group.

    One row per extent and copy: ``type`` is ``PRIMARY`` for the copy that is
    read and ``MIRROR`` for the others.  ``name`` keeps the files that have this
    name, ignoring case.  A file with several names shows the first of them by
    code point.  A disk missing from the export leaves NULLs.
    """
    t = as_tables(spark, tables)
    names = t.storage_aliases
    if name is not None:
        names = names.filter(F.lower("name") == name.lower())
    names = names.groupBy(*FILE).agg(F.min("name").alias("name"))
    disks = t.storage_disks.select(
        "db_id", "group_number", F.col("disk_number").alias("extent_disk"), "failgroup", "path"
    )
    groups = t.storage_groups.select("db_id", "group_number", F.col("allocation_unit_size").alias("au_size"))
    return (
        t.storage_extents.join(names, FILE, "left" if name is None else "inner")
        .join(disks, ["db_id", "group_number", "extent_disk"], "left")
        .join(groups, ["db_id", "group_number"], "left")
        .select(
            "db_id",
            F.col("group_number").alias("group_no"),
            F.col("file_number").alias("file_no"),
            "name",
            F.col("extent_number").alias("extent_no"),
            F.col("copy_number").alias("copy_no"),
            F.when(F.col("copy_number") == 0, "PRIMARY").otherwise("MIRROR").alias("type"),
            F.col("extent_disk").alias("disk_no"),
            F.col("au_number").alias("au_no"),
            "au_size",
            "failgroup",
            "path",
        )
    )


FILE_EXTENT_MAP_SQL = """
WITH a AS (SELECT db_id, group_number, file_number, min(name) AS name
           FROM storage_views WHERE kind = 'asm_aliases' GROUP BY ALL)
SELECT x.db_id, x.group_number AS group_no, x.file_number AS file_no, a.name, x.extent_number AS extent_no,
       x.copy_number AS copy_no, if(x.copy_number = 0, 'PRIMARY', 'MIRROR') AS type, x.extent_disk AS disk_no,
       x.au_number AS au_no, g.allocation_unit_size AS au_size, d.failgroup, d.path
FROM storage_views x
LEFT JOIN a ON a.db_id = x.db_id AND a.group_number = x.group_number AND a.file_number = x.file_number
LEFT JOIN storage_views d ON d.kind = 'asm_disks' AND d.db_id = x.db_id AND d.group_number = x.group_number
  AND d.disk_number = x.extent_disk
LEFT JOIN storage_views g ON g.kind = 'asm_groups' AND g.db_id = x.db_id AND g.group_number = x.group_number
WHERE x.kind = 'asm_extents'
"""


def _read_files(t: Telemetry, name: str | None) -> DataFrame:
    """Per database, the file that control file reads go to, with its block size and striping."""
    if name is None:
        files = t.storage_files.filter(F.col("type") == "CONTROLFILE")
    else:
        named = t.storage_aliases.filter(F.lower("name") == name.lower()).select(*FILE)
        files = t.storage_files.join(named, FILE, "left_semi")
    first = F.min(F.struct("group_number", "file_number", "block_size", "striped")).alias("f")
    groups = t.storage_groups.select("db_id", "group_number", "allocation_unit_size")
    return files.groupBy("db_id").agg(first).select("db_id", "f.*").join(groups, ["db_id", "group_number"])


def with_extent(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """``blocks`` (``db_id, block_no``) with the file and extent that hold each block.

    Stripes go in turn to the extents of one set until their allocation units are
    full; then the next set begins.  A coarsely striped file is a set of one
    extent with stripes as large as an allocation unit.
    """
    fine = F.col("striped") == "FINE"
    return (
        blocks.join(files, "db_id")
        .withColumn("width", F.when(fine, STRIPE_WIDTH).otherwise(1))
        .withColumn("stripe_size", F.when(fine, STRIPE_SIZE).otherwise(F.col("allocation_unit_size")))
        .withColumn("stripe", F.expr("block_no * block_size div stripe_size"))
        .withColumn("set_size", F.expr("width * (allocation_unit_size div stripe_size)"))
        .withColumn("extent_number", F.expr("stripe div set_size * width + stripe % width"))
        .select(*blocks.columns, "group_number", "file_number", "extent_number")
    )


def _with_disk(t: Telemetry, blocks: DataFrame, name: str | None, how: str) -> DataFrame:
    """``blocks`` with the disk that holds the primary copy of each one's extent."""
    placed = with_extent(blocks.select("db_id", "block_no").distinct(), _read_files(t, name))
    primary = t.storage_extents.filter(F.col("copy_number") == 0).select(
        *FILE, "extent_number", F.col("extent_disk").alias("disk_number")
    )
    disks = t.storage_disks.select("db_id", "group_number", "disk_number", "path")
    found = (
        placed.join(primary, [*FILE, "extent_number"])
        .join(disks, ["db_id", "group_number", "disk_number"], "left")
        .select(
            "db_id", "block_no", F.col("group_number").alias("group_no"), F.col("disk_number").alias("disk_no"), "path"
        )
    )
    return blocks.join(found, ["db_id", "block_no"], how)


def _sampled_reads(t: Telemetry) -> DataFrame:
    """Control file read samples counted per block and statement."""
    reads = t.samples(F.col("event") == CONTROL_FILE_READ, ["p2", "sql_id"])
    return (
        reads.filter(F.col("p2").isNotNull())
        .groupBy("db_id", F.col("p2").alias("block_no"), "sql_id")
        .agg(F.count(F.lit(1)).alias("reads"))
    )


def waits_by_disk(spark: SparkSession, tables: "Telemetry | str", name: str | None = None) -> DataFrame:
    """Sampled control file reads per disk, by the primary extent of the block that was read.

    ``name`` is the file that is read, ignoring case; by default it is the first
    control file of each database.  Blocks that no extent holds drop.
    """
    t = as_tables(spark, tables)
    blocks = _sampled_reads(t).groupBy("db_id", "block_no").agg(F.sum("reads").alias("reads"))
    return (
        _with_disk(t, blocks, name, "inner")
        .groupBy("db_id", "group_no", "disk_no", "path")
        .agg(F.sum("reads").alias("cnt"))
    )


_BLOCK_DISKS_SQL = """
f AS (
  SELECT f.*, g.allocation_unit_size AS au, if(f.striped = 'FINE', 131072, g.allocation_unit_size) AS stripe_size,
         if(f.striped = 'FINE', 8, 1) AS width
  FROM (SELECT db_id, group_number, file_number, block_size, striped,
               row_number() OVER (PARTITION BY db_id ORDER BY group_number, file_number) AS nth
        FROM storage_views WHERE kind = 'asm_files' AND type = 'CONTROLFILE') f
  JOIN (SELECT db_id, group_number, allocation_unit_size FROM storage_views WHERE kind = 'asm_groups') g
    USING (db_id, group_number)
  WHERE nth = 1),
b AS (
  SELECT db_id, p2 AS block_no, count(*) AS n
  FROM (SELECT DISTINCT * FROM ash WHERE event = 'control file sequential read') GROUP BY ALL),
disk_of AS (
  SELECT x.db_id, y.block_no, x.group_number AS group_no, x.extent_disk AS disk_no, d.path
  FROM (SELECT f.*, blocks.block_no, block_no * block_size // stripe_size AS stripe
        FROM f JOIN blocks USING (db_id)) y
  JOIN storage_views x ON x.kind = 'asm_extents' AND x.copy_number = 0 AND x.db_id = y.db_id
    AND x.group_number = y.group_number AND x.file_number = y.file_number
    AND x.extent_number = stripe // (width * (au // stripe_size)) * width + stripe % width
  LEFT JOIN storage_views d ON d.kind = 'asm_disks' AND d.db_id = x.db_id AND d.group_number = x.group_number
    AND d.disk_number = x.extent_disk)
"""

WAITS_BY_DISK_SQL = f"""
WITH blocks AS (SELECT DISTINCT db_id, p2 AS block_no FROM ash WHERE event = 'control file sequential read'),
{_BLOCK_DISKS_SQL}
SELECT db_id, group_no, disk_no, path, sum(n)::BIGINT AS cnt FROM b JOIN disk_of USING (db_id, block_no) GROUP BY ALL
"""


def extent_lookup(
    spark: SparkSession, tables: "Telemetry | str", probes: DataFrame | None = None, by: str = "extent"
) -> DataFrame:
    """Resolve many probes at once between file extents and disk allocation units.

    ``by="extent"``: probes have ``db_id, group_no, file_no, extent_no`` and get
    the disk and allocation unit of each copy.  ``by="unit"``: probes have
    ``db_id, group_no, disk_no, au_no`` and get the file, extent and copy stored
    there.  Probes that lead nowhere keep NULLs; repeated ones are all answered.

    Without ``probes``, the extents that sampled control file reads fell on are
    looked up, or the units of their copies.
    """
    keys = {
        "extent": ["db_id", "group_no", "file_no", "extent_no"],
        "unit": ["db_id", "group_no", "disk_no", "au_no"],
    }
    t = as_tables(spark, tables)
    copies = t.storage_extents.select(
        "db_id",
        F.col("group_number").alias("group_no"),
        F.col("file_number").alias("file_no"),
        F.col("extent_number").alias("extent_no"),
        F.col("copy_number").alias("copy_no"),
        F.col("extent_disk").alias("disk_no"),
        F.col("au_number").alias("au_no"),
    )
    if probes is None:
        blocks = _sampled_reads(t).select("db_id", "block_no").distinct()
        probes = (
            with_extent(blocks, _read_files(t, None))
            .select(
                "db_id", F.col("group_number").alias("group_no"), F.col("file_number").alias("file_no"),
                F.col("extent_number").alias("extent_no"),
            )
            .distinct()
        )
        if by == "unit":
            probes = probes.join(copies, keys["extent"]).select(*keys["unit"])
    return probes.select(*keys[by]).join(copies, keys[by], "left").select(*copies.columns)


def control_file_hot_blocks(spark: SparkSession, tables: "Telemetry | str", name: str | None = None) -> DataFrame:
    """Control file blocks by sampled and traced reads, with their main statement and their disk.

    Samples show how often sessions were seen waiting for a block, traces how
    often and how long single sessions read it; a source that lacks the block
    counts 0.  ``top_sql_id`` is the statement with most samples, the smallest by
    code point if several have as many.  ``name`` is as in :func:`waits_by_disk`.
    """
    t = as_tables(spark, tables)
    named = F.col("sql_id").isNotNull() & (F.col("sql_id") != "")
    sampled = (
        _sampled_reads(t)
        .groupBy("db_id", "block_no")
        .agg(
            F.sum("reads").alias("sampled_waits"),
            F.min(F.when(named, F.struct((-F.col("reads")).alias("rank"), "sql_id")))["sql_id"].alias("top_sql_id"),
        )
    )
    traced = (
        trace_waits(spark, t, CONTROL_FILE_READ)
        .filter(F.col("block_no").isNotNull())
        .groupBy("db_id", "block_no")
        .agg(F.count(F.lit(1)).alias("traced_reads"), F.sum(F.coalesce("ela", F.lit(0))).alias("traced_us"))
    )
    blocks = sampled.join(traced, ["db_id", "block_no"], "full").fillna(
        0, ["sampled_waits", "traced_reads", "traced_us"]
    )
    return _with_disk(t, blocks, name, "left").select(
        "db_id", "block_no", "sampled_waits", "traced_reads", "traced_us", "top_sql_id", "group_no", "disk_no", "path"
    )


def _control_file_hot_blocks_sql(trace_waits_sql: str) -> str:
    return f"""
WITH t AS (
  SELECT db_id, block_no, count(*) AS traced_reads, sum(coalesce(ela, 0))::BIGINT AS traced_us
  FROM ({trace_waits_sql}) WHERE event = 'control file sequential read' AND block_no IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT * FROM ash WHERE event = 'control file sequential read' AND p2 IS NOT NULL),
q AS (
  SELECT db_id, p2 AS block_no, sql_id,
         row_number() OVER (PARTITION BY db_id, p2 ORDER BY count(*) DESC, sql_id) AS nth
  FROM s WHERE sql_id <> '' GROUP BY db_id, p2, sql_id),
blocks AS (SELECT DISTINCT db_id, p2 AS block_no FROM s UNION SELECT db_id, block_no FROM t),
{_BLOCK_DISKS_SQL}
SELECT db_id, block_no, coalesce(b.n, 0) AS sampled_waits, coalesce(t.traced_reads, 0) AS traced_reads,
       coalesce(t.traced_us, 0) AS traced_us, q.sql_id AS top_sql_id, group_no, disk_no, path
FROM blocks LEFT JOIN b USING (db_id, block_no) LEFT JOIN t USING (db_id, block_no)
LEFT JOIN (FROM q WHERE nth = 1) q USING (db_id, block_no) LEFT JOIN disk_of USING (db_id, block_no)
"""


CONTROL_FILE_HOT_BLOCKS_SQL = _control_file_hot_blocks_sql(TRACE_WAITS_SQL)
