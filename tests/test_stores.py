"""Stored reports and merged snapshots: partition overwrite and idempotent merges."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from builders import make_tables
from compare import assert_same_rows
from waitlens.operators import cluster as cluster_ops
from waitlens.operators import mutexes
from waitlens.plans.report_job import contention_reports
from waitlens.operators.cluster import gc_waits_by_object
from waitlens.sources import ingest
from waitlens.sources.ingest import ingest_ash, upsert_session_snaps, validate_ash
from waitlens.sources.sinks import read_report, store_report, write_report
from waitlens.sources.tables import Telemetry


def test_report_overwrites_only_written_databases(spark, sf01):
    path = tempfile.mkdtemp(prefix="waitlens-report-")
    full = store_report(spark, sf01, path)
    before = {r["db_id"]: r["n"] for r in full.groupBy("db_id").agg(F.count("*").alias("n")).collect()}
    assert len(before) >= 2
    one_db = sorted(before)[0]
    report = gc_waits_by_object(spark, sf01)
    smaller = report.filter((F.col("db_id") == one_db) & (F.col("inst_id") == 1))
    write_report(smaller, path)
    after = {
        r["db_id"]: r["n"]
        for r in read_report(spark, path, report).groupBy("db_id").agg(F.count("*").alias("n")).collect()
    }
    assert after[one_db] == smaller.count()
    for db, n in before.items():
        if db != one_db:
            assert after[db] == n


def test_ingest_again_changes_nothing(spark, sf001):
    store = tempfile.mkdtemp(prefix="waitlens-ash-")
    first = ingest_ash(spark, sf001, store).count()
    again = ingest_ash(spark, sf001, store).count()
    assert first == again


def test_upsert_replaces_rows_and_rerun_is_noop(spark, sf001):
    store = tempfile.mkdtemp(prefix="waitlens-snaps-")
    t = Telemetry(spark, sf001)
    first = upsert_session_snaps(spark, t, store)
    n = first.count()
    key = first.select("db_id", "snap_id", "inst_id", "sid").first()
    assert upsert_session_snaps(spark, t, store).count() == n
    changed = t.session_snaps.filter(
        (F.col("db_id") == key["db_id"]) & (F.col("snap_id") == key["snap_id"])
        & (F.col("inst_id") == key["inst_id"]) & (F.col("sid") == key["sid"])
    ).withColumn("status", F.lit("KILLED")).withColumn("action", F.lit(""))
    after = upsert_session_snaps(spark, t, store, delivery=changed)
    assert after.count() == n
    row = after.filter(
        (F.col("db_id") == key["db_id"]) & (F.col("snap_id") == key["snap_id"])
        & (F.col("inst_id") == key["inst_id"]) & (F.col("sid") == key["sid"])
    ).collect()
    assert len(row) == 1 and row[0]["status"] == "KILLED" and row[0]["action"] is None


def test_fleet_job_stores_each_report(spark, sf001):
    out = tempfile.mkdtemp(prefix="waitlens-job-")
    written = contention_reports(spark, sf001, out)
    like = cluster_ops.gc_waits_by_object(spark, sf001)
    assert written["gc_waits_by_object"].columns == like.columns
    assert_same_rows(written["gc_waits_by_object"],
                     cluster_ops.GC_WAITS_BY_OBJECT_SQL, sf001)
    assert_same_rows(written["cursor_pin_hourly"],
                     mutexes.CURSOR_PIN_HOURLY_SQL, sf001)
    assert os.path.isdir(os.path.join(out, "_samples"))
    whole = written["system_event_deltas"].count()
    early = contention_reports(spark, sf001, out, last_snap=300)["system_event_deltas"].count()
    later = contention_reports(spark, sf001, out, first_snap=301)["system_event_deltas"]
    assert later.filter("snap_id < 301").isEmpty()
    assert early + later.count() == whole
    # A period without any data gives empty reports, and none of the rows stored before.
    quiet = contention_reports(spark, sf001, out, start="2031-01-01", end="2031-01-02")
    assert all(report.isEmpty() for report in quiet.values())


def test_validation_again_keeps_no_old_failure(spark):
    row = {"db_id": 1, "inst_id": 1, "sample_id": 1, "session_id": 1, "session_state": "ON CPU",
           "sample_time": dt.datetime(2024, 3, 1), "exported_at": dt.datetime(2024, 3, 1)}
    valid, failed = tempfile.mkdtemp(prefix="waitlens-valid-"), tempfile.mkdtemp(prefix="waitlens-failed-")
    bad = make_tables(spark, ash=[{**row, "sql_id": "abcdefghijklm\n"}])
    assert [r.reason for r in validate_ash(spark, bad, valid, failed).collect()] == ["bad_sql_id"]
    good = make_tables(spark, ash=[{**row, "sql_id": "abcdefghijklm"}])
    assert validate_ash(spark, good, valid, failed).isEmpty()


def test_merges_leave_other_partitions_alone(spark, tmp_path):
    def snaps(*keys):
        return spark.createDataFrame([(d, s, 1, 1) for d, s in keys], "db_id long, snap_id long, inst_id long, v long")

    store, parts = str(tmp_path / "store"), ["db_id", "snap_id"]

    def files():
        return {"/".join(f.split("/")[-3:]) for f in spark.read.parquet(store).inputFiles()}

    schema = snaps((1, 1)).schema
    ingest.upsert_by_key(spark, snaps((1, 1), (1, 2), (2, 1), (2, 2)), store, schema, ["db_id", "snap_id", "inst_id"], parts)
    before = files()
    # Database 1 with snapshot 2 and database 2 with snapshot 1 are not delivered together.
    ingest.upsert_by_key(spark, snaps((1, 1), (2, 2)), store, schema, ["db_id", "snap_id", "inst_id"], parts)
    kept = before & files()
    assert {f.rsplit("/", 1)[0] for f in kept} == {"db_id=1/snap_id=2", "db_id=2/snap_id=1"}
    assert spark.read.parquet(store).count() == 4
    stored = spark.read.schema(schema).parquet(store)
    known = ingest.touched_partitions(stored, snaps((1, 2)), parts)
    assert "dynamicpruning" in known._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[:2] for r in known.select(*parts).collect()] == [(1, 2)]
    assert ingest.touched_partitions(stored, snaps((1, 2)).limit(0), parts).count() == 0
