"""Streaming jobs: stop, restart, re-delivery and late rows give the batch result."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from builders import make_tables
from compare import assert_same_rows
from waitlens.sources.ingest import INGEST_ASH_SQL, stored_samples
from waitlens.streaming import ingest as stream_ingest
from waitlens.streaming import rollups
from waitlens.sources.tables import Telemetry


def _deliveries(src: str, parts: int) -> list[str]:
    """Split a table into files by export time, as an exporter would deliver them."""
    out = tempfile.mkdtemp(prefix="waitlens-deliveries-")
    con = duckdb.connect()
    cuts = con.execute(
        f"SELECT quantile_disc(exported_at, [{', '.join(str(i / parts) for i in range(1, parts))}])"
        f" FROM read_parquet('{src}')"
    ).fetchone()[0]
    bounds = [None, *cuts, None]
    files = []
    for i in range(parts):
        cond = []
        if bounds[i] is not None:
            cond.append(f"exported_at > TIMESTAMP '{bounds[i]}'")
        if bounds[i + 1] is not None:
            cond.append(f"exported_at <= TIMESTAMP '{bounds[i + 1]}'")
        where = " AND ".join(cond) or "TRUE"
        path = os.path.join(out, f"part-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{src}') WHERE {where} ORDER BY exported_at) "
            f"TO '{path}' (FORMAT parquet)"
        )
        files.append(path)
    return files


def _feed(files: list[str], inbox: str) -> None:
    for f in files:
        shutil.copy(f, inbox)


def test_sample_ingest_survives_restart_and_redelivery(spark, sf001):
    files = _deliveries(os.path.join(sf001, "ash.parquet"), 4)
    inbox = tempfile.mkdtemp(prefix="waitlens-inbox-")
    store = tempfile.mkdtemp(prefix="waitlens-store-")
    ckpt = tempfile.mkdtemp(prefix="waitlens-ckpt-")
    tables = Telemetry(spark, paths={"ash": inbox})

    _feed(files[:2], inbox)
    stream_ingest.ingest_ash_stream(spark, tables, store, ckpt, max_files_per_trigger=1)
    # the job stopped; more files arrive, one of them a re-delivery of a stored file
    _feed(files[2:], inbox)
    shutil.copy(files[0], os.path.join(inbox, "redelivered.parquet"))
    stream_ingest.ingest_ash_stream(spark, tables, store, ckpt, max_files_per_trigger=1)

    stored = spark.read.parquet(store)
    assert_same_rows(stored_samples(spark, store), INGEST_ASH_SQL, sf001)
    assert stored.count() == stored.dropDuplicates(
        ["db_id", "inst_id", "sample_id", "session_id"]
    ).count()


def test_hourly_rollup_survives_restart(spark, sf001):
    files = _deliveries(os.path.join(sf001, "ash.parquet"), 3)
    inbox = tempfile.mkdtemp(prefix="waitlens-inbox-")
    store = tempfile.mkdtemp(prefix="waitlens-store-")
    ckpt = tempfile.mkdtemp(prefix="waitlens-ckpt-")
    tables = Telemetry(spark, paths={"ash": inbox, "db_objects": os.path.join(sf001, "db_objects.parquet")})
    _feed(files[:1], inbox)
    rollups.gc_waits_by_object_stream(spark, tables, store, ckpt)
    _feed(files[1:], inbox)
    got = rollups.gc_waits_by_object_stream(spark, tables, store, ckpt, max_files_per_trigger=1)
    assert_same_rows(got, rollups.GC_WAITS_BY_OBJECT_STREAM_SQL, sf001)


def _waits_on_two_days(**wait) -> list[dict]:
    """80 sampled waits, each on an object of its own."""
    return [
        dict(db_id=1, inst_id=1, sample_id=i, session_id=7, current_obj_no=i,
             sample_time=dt.datetime(2024, 3, 1 + i % 2, 10, 5), **wait)
        for i in range(80)
    ]


def _files_per_partition(store: str) -> list[int]:
    return sorted(Counter(f.parent for f in Path(store).rglob("*.parquet")).values())


def test_buffer_busy_rollup_writes_one_file_per_day(spark):
    tables = make_tables(spark, ash=_waits_on_two_days(event="buffer busy waits", p3=1))
    store = tempfile.mkdtemp(prefix="waitlens-store-")
    got = rollups.buffer_busy_stream(spark, tables, store)
    assert sorted((r.current_obj_no, r.cnt) for r in got.collect()) == [(i, 1) for i in range(80)]
    assert _files_per_partition(store) == [1, 1]


def test_cluster_wait_rollup_writes_one_file_per_day(spark):
    objects = [dict(db_id=1, object_id=i, owner="APP", object_name=f"T{i}") for i in range(40)]
    waits = _waits_on_two_days(event="gc buffer busy acquire", wait_class="Cluster")
    tables = make_tables(spark, ash=waits, db_objects=objects)
    store = tempfile.mkdtemp(prefix="waitlens-store-")
    got = rollups.gc_waits_by_object_stream(spark, tables, store)
    assert sorted((r.current_obj_no, r.object_name, r.cnt) for r in got.collect()) == [
        (i, f"T{i}" if i < 40 else None, 1) for i in range(80)
    ]
    assert _files_per_partition(store) == [1, 1]


def test_rollup_reads_its_state_only_for_new_samples(spark):
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    objects = [dict(db_id=1, object_id=i % 80, owner="APP", object_name="T") for i in range(160)]
    waits = _waits_on_two_days(event="gc buffer busy acquire", wait_class="Cluster")
    later = [w | dict(sample_id=w["sample_id"] + 80) for w in waits[:10]]
    inbox = tempfile.mkdtemp(prefix="waitlens-inbox-")
    store = tempfile.mkdtemp(prefix="waitlens-store-")
    ckpt = tempfile.mkdtemp(prefix="waitlens-ckpt-")
    catalog = make_tables(spark, db_objects=objects).path("db_objects")
    tables = Telemetry(spark, paths={"ash": inbox, "db_objects": catalog})
    for run, rows in enumerate((waits, waits[:20] + later)):
        make_tables(spark, ash=rows).ash.write.mode("append").parquet(inbox)
        got = rollups.gc_waits_by_object_stream(spark, tables, store, ckpt)
        batches = [f for f in os.listdir(os.path.join(ckpt, "commits")) if f.isdigit()]
        assert len(batches) == run + 1
    assert sorted((r.current_obj_no, r.object_name, r.cnt) for r in got.collect()) == [
        (i, "T", 2 if i < 10 else 1) for i in range(80)
    ]
    assert spark.conf.get(setting) == before


def test_rollup_databases_share_the_files_of_a_day(spark):
    waits = _waits_on_two_days(event="buffer busy waits", p3=1)
    waits += [w | dict(db_id=2) for w in waits]
    inbox = tempfile.mkdtemp(prefix="waitlens-inbox-")
    tables = Telemetry(spark, paths={"ash": inbox})
    rows = make_tables(spark, ash=waits).ash
    rows.write.mode("append").parquet(inbox)
    store = tempfile.mkdtemp(prefix="waitlens-store-")
    got = rollups.buffer_busy_stream(spark, tables, store)
    assert got.count() == 160
    assert _files_per_partition(store) == [1, 1]

    # a store that began with a folder for each database and day goes on with them
    by_database = tempfile.mkdtemp(prefix="waitlens-store-")
    spark.read.parquet(store).filter("current_obj_no < 70").write.mode("overwrite").partitionBy(
        "db_id", "window_day"
    ).parquet(by_database)
    again = rollups.buffer_busy_stream(spark, tables, by_database)
    assert sorted(again.collect()) == sorted(got.collect())
    assert len(_files_per_partition(by_database)) == 4


def test_trace_ingest_restart(spark, sf001):
    src = os.path.join(sf001, "trace_lines.parquet")
    table = pq.read_table(src)
    inbox = tempfile.mkdtemp(prefix="waitlens-inbox-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(inbox, "a.parquet"))
    store = tempfile.mkdtemp(prefix="waitlens-store-")
    ckpt = tempfile.mkdtemp(prefix="waitlens-ckpt-")
    tables = Telemetry(spark, paths={"trace_lines": inbox})
    stream_ingest.trace_ingest_stream(spark, tables, store, ckpt)
    pq.write_table(table.slice(half), os.path.join(inbox, "b.parquet"))
    pq.write_table(table.slice(half - 10, 20), os.path.join(inbox, "c.parquet"))
    got = stream_ingest.trace_ingest_stream(spark, tables, store, ckpt)
    assert_same_rows(got, stream_ingest.TRACE_INGEST_STREAM_SQL, sf001)
