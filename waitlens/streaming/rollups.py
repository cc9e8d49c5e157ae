"""Hourly wait counts kept current while samples are still arriving.

Each rollup is a Structured Streaming aggregation:

* event time is the sample's hour, turned into a ``TIMESTAMP`` read as UTC
  (watermarks need that type; reading the zone-less value as UTC keeps hours
  whole whatever the session time zone);
* a watermark of ``lateness`` (default 4 days, above the 3 days by which
  exports may trail their samples) bounds the state; copies exported twice
  are dropped within it;
* counts are emitted in update mode, and every micro-batch upserts the
  changed counts into a stored table partitioned by day, so the table
  always holds the current count per key.  A day of one database has few
  counts, so databases share the files of a day.  A replayed batch
  emits the same counts, so the upsert is idempotent, and the state store
  in the checkpoint folder means a restart never counts a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from waitlens.functions.times import day_of, trunc_hour
from waitlens.operators.buffers import BUFFER_BUSY, block_type
from waitlens.plans.session import fresh_location
from waitlens.sources.ingest import read_stored, upsert_unique_keys
from waitlens.sources.schemas import ASH, ASH_KEY
from waitlens.sources.tables import Telemetry, as_tables
from waitlens.streaming.ingest import run_to_end, stream_source

DEFAULT_LATENESS = "4 days"


def hour_event_time(ts: "Column | str") -> Column:
    """Start of the sample's hour as a ``TIMESTAMP``, reading the wall clock as UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.unix_date(c.cast("date")).cast("long")
    return F.timestamp_seconds(days * 86400 + F.hour(c) * 3600)


def hourly_counts(stream: DataFrame, where: Column, keys: list[str], lateness: str) -> DataFrame:
    """Distinct samples per hour and ``keys``, as a stateful streaming aggregation."""
    return (
        stream.filter(where)
        .withColumn("event_hour", hour_event_time("sample_time"))
        .withWatermark("event_hour", lateness)
        .dropDuplicatesWithinWatermark(ASH_KEY)
        .withColumn("window_start", trunc_hour("sample_time"))
        .groupBy("event_hour", "window_start", *keys)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .drop("event_hour")
    )


def _store_partitions(spark: SparkSession, store: str) -> list[str]:
    """Partition columns of a rollup store: the day, after the database if the store began so."""
    try:
        columns = spark.read.parquet(store).columns
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return ["window_day"]
    # Spark lists partition columns after those in the files.
    by_database = ["db_id", "window_day"]
    return by_database if columns[-2:] == by_database else ["window_day"]


def _start_rollup(
    spark: SparkSession,
    counts: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    store: str,
    schema: StructType,
    key: list[str],
    checkpoint: str,
    processing_time: str | None,
) -> StreamingQuery:
    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Spark plans a batch with state without adaptive execution, which the merge needs to
        # group its rows by partition.  So the changed counts are written first, then merged.
        changed = fresh_location(spark, "changed_counts")
        try:
            batch.write.parquet(changed)
            rows = finish(spark.read.schema(batch.schema).parquet(changed))
            rows = rows.withColumn("window_day", day_of("window_start"))
            upsert_unique_keys(
                spark, rows, store, schema, key, _store_partitions(spark, store)
            )
        finally:
            path = spark._jvm.org.apache.hadoop.fs.Path(changed)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    # A batch without samples would only clear old state, which the next samples do as well,
    # yet it reads and writes all state.  The query keeps the setting it is started with.
    no_data = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(no_data)
    spark.conf.set(no_data, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(no_data, before)


def _schema(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


GC_COUNT_KEY = ["db_id", "inst_id", "window_start", "event", "current_obj_no"]
GC_COUNT_SCHEMA = _schema(
    [
        ("db_id", LongType()), ("inst_id", LongType()), ("window_start", TimestampNTZType()),
        ("event", StringType()), ("current_obj_no", LongType()), ("owner", StringType()),
        ("object_name", StringType()), ("cnt", LongType()), ("window_day", DateType()),
    ]
)


def start_gc_waits_by_object_rollup(
    spark: SparkSession,
    source: str,
    objects: DataFrame,
    store: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly cluster-wait counts per object, named from the (static) catalog."""
    stream = stream_source(spark, source, ASH, max_files_per_trigger)
    counts = hourly_counts(
        stream, F.col("wait_class") == "Cluster", ["db_id", "inst_id", "event", "current_obj_no"],
        lateness,
    )
    names = objects.select(
        "db_id", F.col("object_id").alias("current_obj_no"), "owner", "object_name"
    ).dropDuplicates(["db_id", "current_obj_no"])

    def finish(batch: DataFrame) -> DataFrame:
        return batch.join(names, ["db_id", "current_obj_no"], "left")

    return _start_rollup(
        spark, counts, finish, store, GC_COUNT_SCHEMA, GC_COUNT_KEY, checkpoint, processing_time
    )


def gc_waits_by_object_stream(
    spark: SparkSession,
    tables: "Telemetry | str",
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the hourly cluster-wait rollup over everything exported so far; return it."""
    t = as_tables(spark, tables)
    store = store or fresh_location(spark, "gc_hourly_store")
    checkpoint = checkpoint or fresh_location(spark, "gc_hourly_checkpoint")
    run_to_end(start_gc_waits_by_object_rollup(
        spark, t.path("ash"), t.db_objects, store, checkpoint,
        max_files_per_trigger=max_files_per_trigger,
    ))
    return _read_counts(spark, store, GC_COUNT_SCHEMA).select(
        "db_id", "inst_id", "window_start", "event", "current_obj_no", "owner", "object_name",
        "cnt",
    )


GC_WAITS_BY_OBJECT_STREAM_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash WHERE wait_class = 'Cluster'),
c AS (SELECT db_id, inst_id, date_trunc('hour', sample_time) AS window_start, event,
             current_obj_no, count(*) AS cnt
      FROM s GROUP BY ALL)
SELECT c.db_id, c.inst_id, c.window_start, c.event, c.current_obj_no, o.owner, o.object_name,
       c.cnt
FROM c LEFT JOIN db_objects o ON o.db_id = c.db_id AND o.object_id = c.current_obj_no
"""

BUSY_COUNT_KEY = ["db_id", "inst_id", "window_start", "current_obj_no", "p3"]
BUSY_COUNT_SCHEMA = _schema(
    [
        ("db_id", LongType()), ("inst_id", LongType()), ("window_start", TimestampNTZType()),
        ("current_obj_no", LongType()), ("p3", LongType()), ("block_type", StringType()),
        ("cnt", LongType()), ("window_day", DateType()),
    ]
)


def start_buffer_busy_rollup(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly buffer busy wait counts per object and block class."""
    stream = stream_source(spark, source, ASH, max_files_per_trigger)
    counts = hourly_counts(
        stream, F.col("event") == BUFFER_BUSY, ["db_id", "inst_id", "current_obj_no", "p3"],
        lateness,
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn("block_type", block_type("p3"))

    return _start_rollup(
        spark, counts, finish, store, BUSY_COUNT_SCHEMA, BUSY_COUNT_KEY, checkpoint,
        processing_time,
    )


def buffer_busy_stream(
    spark: SparkSession,
    tables: "Telemetry | str",
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the hourly buffer busy rollup over everything exported so far; return it."""
    t = as_tables(spark, tables)
    store = store or fresh_location(spark, "busy_hourly_store")
    checkpoint = checkpoint or fresh_location(spark, "busy_hourly_checkpoint")
    run_to_end(start_buffer_busy_rollup(
        spark, t.path("ash"), store, checkpoint, max_files_per_trigger=max_files_per_trigger
    ))
    return _read_counts(spark, store, BUSY_COUNT_SCHEMA).select(
        "db_id", "inst_id", "window_start", "current_obj_no", "p3", "block_type", "cnt"
    )


def _read_counts(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    stored = read_stored(spark, store, schema)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored


BUFFER_BUSY_STREAM_SQL = """
WITH s AS (SELECT DISTINCT * FROM ash WHERE event = 'buffer busy waits')
SELECT db_id, inst_id, date_trunc('hour', sample_time) AS window_start, current_obj_no, p3,
       CASE WHEN p3 > 18 THEN
              'usn ' || CAST(CAST(ceil((p3 - 18) / 2) AS BIGINT) AS VARCHAR)
              || CASE WHEN p3 % 2 = 1 THEN ' header' ELSE ' block' END
            ELSE CASE p3 WHEN 1 THEN 'data block' WHEN 2 THEN 'sort block'
              WHEN 3 THEN 'save undo block' WHEN 4 THEN 'segment header'
              WHEN 5 THEN 'save undo header' WHEN 6 THEN 'free list' WHEN 7 THEN 'extent map'
              WHEN 8 THEN '1st level bmb' WHEN 9 THEN '2nd level bmb'
              WHEN 10 THEN '3rd level bmb' WHEN 11 THEN 'bitmap block'
              WHEN 12 THEN 'bitmap index block' WHEN 13 THEN 'file header block'
              WHEN 14 THEN 'unspecified' WHEN 15 THEN 'system undo header'
              WHEN 16 THEN 'system undo block' WHEN 17 THEN 'undo header'
              WHEN 18 THEN 'undo block' END END AS block_type,
       count(*) AS cnt
FROM s GROUP BY ALL
"""
