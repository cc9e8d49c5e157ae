"""Continuous ingest of exported samples and trace files.

Both jobs read new files with Structured Streaming and merge each
micro-batch into a stored table with :func:`merge_new_rows`: rows whose key
is already stored add nothing, so a batch replayed after a failure, a row
delivered twice, or a late row (stored in its own day partition) all leave
the table exactly as one clean pass would.  Progress lives in the query's
checkpoint folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from waitlens.plans.session import fresh_location
from waitlens.sources.ingest import clean_samples, merge_new_rows, stored_samples
from waitlens.sources.schemas import ASH, ASH_KEY, CLEAN_ASH, TRACE_LINES
from waitlens.sources.tables import Telemetry, as_tables
from waitlens.sources.traces import TRACE_WAITS_SQL, WAIT_FIELDS, parse_wait_lines

TRACE_KEY = ["db_id", "inst_id", "path", "line_no"]
TRACE_WAIT_COLUMNS = TRACE_KEY + ["cursor_id", "event", *WAIT_FIELDS]


def stream_source(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over ``path``, which may be a folder or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(os.path.basename(path.rstrip("/"))):
        reader = reader.option("pathGlobFilter", os.path.basename(path.rstrip("/")))
        path = os.path.dirname(path.rstrip("/"))
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def start_ash_ingest(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start merging newly exported sample files from ``source`` into ``store``."""
    stream = stream_source(spark, source, ASH, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_new_rows(
            spark, clean_samples(batch), store, CLEAN_ASH, ASH_KEY, ["db_id", "sample_day"]
        )

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=available_now)
    return writer.start()


def ingest_ash_stream(
    spark: SparkSession,
    tables: "Telemetry | str",
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the sample ingest stream over everything delivered so far; return the store."""
    t = as_tables(spark, tables)
    store = store or fresh_location(spark, "ash_stream_store")
    checkpoint = checkpoint or fresh_location(spark, "ash_stream_checkpoint")
    run_to_end(start_ash_ingest(spark, t.path("ash"), store, checkpoint,
                          max_files_per_trigger=max_files_per_trigger))
    return stored_samples(spark, store).select(
        *ASH_KEY, "sample_time", "sample_day", "event", "sql_id", "exported_at"
    )


INGEST_ASH_STREAM_SQL = """
SELECT DISTINCT db_id, inst_id, sample_id, session_id, sample_time,
       CAST(sample_time AS DATE) AS sample_day, nullif(event, '') AS event,
       nullif(sql_id, '') AS sql_id, exported_at
FROM ash
"""

TRACE_WAIT_SCHEMA = StructType(
    [f for f in TRACE_LINES.fields if f.name in TRACE_KEY]
    + [StructField("cursor_id", LongType()), StructField("event", StringType())]
    + [StructField(c, LongType()) for c in WAIT_FIELDS]
)


# Trace files are stored in so many groups per database, so that a batch meets only those of its own files.
PATH_GROUPS = 64
TRACE_STORE_SCHEMA = StructType(TRACE_WAIT_SCHEMA.fields + [StructField("path_group", LongType())])


def start_trace_ingest(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start parsing newly collected trace lines from ``source`` into a wait table."""
    stream = stream_source(spark, source, TRACE_LINES, max_files_per_trigger)
    path_group = F.pmod(F.xxhash64("path"), F.lit(PATH_GROUPS))

    def merge(batch: DataFrame, batch_id: int) -> None:
        waits = parse_wait_lines(batch).select(*TRACE_WAIT_COLUMNS, path_group.alias("path_group"))
        merge_new_rows(spark, waits, store, TRACE_STORE_SCHEMA, TRACE_KEY, ["db_id", "path_group"])

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=available_now)
    return writer.start()


def trace_ingest_stream(
    spark: SparkSession,
    tables: "Telemetry | str",
    store: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the trace ingest stream over everything collected so far; return the wait table."""
    t = as_tables(spark, tables)
    store = store or fresh_location(spark, "trace_wait_store")
    checkpoint = checkpoint or fresh_location(spark, "trace_stream_checkpoint")
    run_to_end(start_trace_ingest(spark, t.path("trace_lines"), store, checkpoint,
                            max_files_per_trigger=max_files_per_trigger))
    return spark.read.schema(TRACE_STORE_SCHEMA).parquet(store).select(*TRACE_WAIT_COLUMNS)


# The stored wait table equals one batch parse of the whole corpus.
TRACE_INGEST_STREAM_SQL = TRACE_WAITS_SQL
