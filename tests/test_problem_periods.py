"""Reports that find or compare problem periods, on rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import make_tables
from waitlens.operators.activity import ash_scope
from waitlens.operators.buffers import latch_holder_blocks
from waitlens.operators.blockers import blocker_drilldown
from waitlens.operators.incidents import unusual_hours, wait_incidents
from waitlens.operators.locks import libcache_pending_count, libcache_pending_locks
from waitlens.operators.statements import sql_plan_comparison
from waitlens.operators.workload import latency_shift
from waitlens.plans.report_job import contention_reports
from waitlens.plans.stored_report import differing_rows, stored_samples_report

SNAP = {"db_id": 1, "snap_id": 1, "inst_id": 1}


def waits(sample, sessions, at, event="e", sql_id="s", blocker=None, **more):
    return [
        {"db_id": 1, "inst_id": 1, "sample_id": sample, "session_id": i, "session_serial_no": 1, "sample_time": at,
         "session_state": "WAITING", "event": event, "wait_class": "c", "sql_id": sql_id, "blocking_session": blocker,
         "time_waited": 10, "wait_time": 0, "exported_at": at, **more}
        for i in range(sessions)
    ]


def test_busy_samples_join_into_incidents(spark):
    day = dt.datetime(2024, 6, 1)
    ash = waits(1, 3, day, "a", "", 9)
    ash += waits(2, 2, day + dt.timedelta(minutes=30))  # too few sessions: neither busy nor a bridge
    ash += waits(3, 4, day + dt.timedelta(hours=1), "b", None, 8)
    ash += waits(4, 3, day + dt.timedelta(hours=2, seconds=1), "z", "q")
    ash += ash[:2]  # exported twice
    rows = wait_incidents(spark, make_tables(spark, ash=ash), min_sessions=3).orderBy("started").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (day, day + dt.timedelta(hours=1), 2, 4, "b", None, 8),
        (day + dt.timedelta(hours=2, seconds=1), day + dt.timedelta(hours=2, seconds=1), 1, 3, "z", "q", None),
    ]


def test_usual_level_is_that_of_other_days(spark):
    # Six days; at 10 o'clock the event had 0, 2, 2, 0, 4 and 9 samples.
    ash, sample = [], 0
    for d, n in enumerate([0, 2, 2, 0, 4, 9]):
        sample += 1
        ash += waits(sample, n, dt.datetime(2024, 6, 1 + d, 10, 59), "e", "s")
        ash += waits(sample + 100, 1, dt.datetime(2024, 6, 1 + d, 23), "other")
    rows = unusual_hours(spark, make_tables(spark, ash=ash), min_samples=3, factor=1.5).collect()
    # Without the 9: 0 0 2 2 4, median 2.  Without the 4: 0 0 2 2 9, median 2.
    assert sorted((r.hour.day, r.samples, r.usual, r.top_sql_id) for r in rows) == [(5, 4, 2.0, "s"), (6, 9, 2.0, "s")]


def test_buckets_not_stored_count_zero(spark):
    def rows(ms, counts):
        return [{**SNAP, "snap_id": s, "event": "e", "wait_time_milli": ms, "wait_count": n} for s, n in counts.items()]

    # Snapshot 3 follows a restart: bucket 2 has no row there and starts again at 4.
    histograms = rows(1, {1: 10, 2: 15, 3: 1, 4: 1, 5: 2}) + rows(2, {2: 7, 4: 9, 5: 9}) + rows(4, {1: 5, 2: 5})
    got = latency_shift(spark, make_tables(spark, event_histograms=histograms), (1, 3), (3, 5)).orderBy("wait_time_milli")
    assert [tuple(r)[3:] for r in got.collect()] == [(1, 6, 1, 6 / 13, 0.1), (2, 7, 9, 7 / 13, 0.9)]


def test_plans_are_compared_by_their_latest_counters(spark):
    def cursor(snap, child, plan, runs, us, reads=0, sql_id="s"):
        return {**SNAP, "snap_id": snap, "sql_id": sql_id, "child_number": child, "plan_hash_value": plan,
                "executions": runs, "elapsed_time": us, "disk_reads": reads}

    cursors = [cursor(1, 0, 10, 5, 900), cursor(2, 0, 10, 10, 1000, 5), cursor(2, 1, 10, 10, 3000), cursor(3, 2, 20, 2, 1600),
               cursor(3, 3, 30, 0, 50), cursor(1, 0, 10, 1, 1, sql_id="one plan")]
    got = sql_plan_comparison(spark, make_tables(spark, sql_cursors=cursors)).orderBy("plan_hash_value")
    assert [tuple(r)[2:] for r in got.collect()] == [
        (10, 20, 200.0, 0.25, 1.0, 1, 2), (20, 2, 800.0, 0.0, 4.0, 3, 3), (30, 0, None, None, None, 3, 3)]


def test_root_blockers_are_described(spark):
    def session(sid, blocker=None, **more):
        return {**SNAP, "sid": sid, "blocking_session": blocker, "event": "enq", "wait_time": 0, "seconds_in_wait": 10 * sid,
                "sql_address": "A", "sql_hash_value": 5, "username": f"u{sid}", **more}

    tables = make_tables(
        spark,
        session_snaps=[session(1, wait_time=-1, taddr="T"), session(2, 1), session(3, 2), session(4, 99), session(5, 6), session(6, 5)],
        sql_cursors=[{**SNAP, "address": "A", "hash_value": 5, "child_number": c, "sql_text": f"text {c}"} for c in (1, 0)],
        transactions=[{**SNAP, "addr": "T", "used_ublk": 7, "used_urec": 70}],
    )
    rows = blocker_drilldown(spark, tables).orderBy("root_sid").collect()
    assert [tuple(r)[3:] for r in rows] == [
        (1, 2, 2, 50, "u1", "ON CPU", "text 0", 7, 70), (99, 1, 1, 40, None, None, None, None, None)]


def test_pending_locks_compare_mode_numbers(spark):
    def lock(kind, held, wanted, session="S1"):
        return {**SNAP, "kgllktype": kind, "kgllkhdl": "H", "kgllkuse": session, "kgllkmod": held, "kgllkreq": wanted}

    tables = make_tables(
        spark,
        session_snaps=[{**SNAP, "sid": 1, "saddr": "S1", "event": "library cache lock", "wait_time": 0},
                       {**SNAP, "sid": 2, "saddr": "S2", "event": "latch free", "wait_time": 0}],
        lib_handles=[{**SNAP, "kglhdadr": "H", "kglnaobj": "A_NAME_OF_MORE_THAN_23_CHARACTERS"}],
        # Modes 7 and 8 are both unknown, but not the same.
        kgl_locks=[lock("Lock", 0, 3), lock("Pin", 7, 8), lock("Pin", 2, 2), lock("Lock", 3, 0), lock("Lock", 0, 2, "S2"), lock("Lock", 0, 3)],
    )
    want = [("Lock", "A_NAME_OF_MORE_THAN_23_", "None", "Excl")] * 2 + [("Pin", "A_NAME_OF_MORE_THAN_23_", "Unkn", "Unkn")]
    assert sorted((r.type, r.object_name, r.held, r.req) for r in libcache_pending_locks(spark, tables).collect()) == want
    assert [r.total_waiting_sessions for r in libcache_pending_count(spark, tables).collect()] == [3]


def test_held_blocks_are_paired_within_a_poll(spark):
    block = 3 * 2**22 + 77

    def polled(poll, latch="L1", **more):
        return {**SNAP, "poll_id": poll, "latch_address": latch, **more}

    tables = make_tables(
        spark,
        latch_holders=[polled(1, latch_name="Cache Buffers Chains", block_address=block), polled(2, latch_name="cache buffers chains", block_address=block),
                       polled(3, latch_name="shared pool", block_address=block), polled(4, latch_name="cache buffers chains", block_address=0)],
        latch_waiters=[polled(p, latch, wait_event="latch: cache buffers chains") for p, latch in [(1, "L1"), (1, "L1"), (2, "L2"), (3, "L1"), (4, "L1")]]
        + [polled(1, wait_event="latch free")],
        buffer_headers=[{**SNAP, "hladdr": h, "obj": 9, "file_no": 3, "dbablk": 77, "tch": t} for h, t in [("L1", 4), ("L1", 6), ("L2", 99)]],
        db_objects=[{"db_id": 1, "object_id": 9, "object_name": "ORDERS", "object_type": "TABLE"}],
    )
    rows = latch_holder_blocks(spark, tables).collect()
    assert [(r.cnt, r.object_name, r.file_no, r.dbablk, r.tch, r.buffers, r.hladdr) for r in rows] == [(2, "ORDERS", 3, 77, 6, 2, "L1")]


def test_stored_report_reads_only_its_days(spark, sf001, tmp_path):
    report = stored_samples_report(spark, sf001, store=str(tmp_path / "s"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sample_day" in plan
    lost = report.filter(F.col("event").isNotNull())
    assert differing_rows(report, report).count() == 0 and differing_rows(lost, report).count() > 0


def test_differences_from_the_export_are_an_error(spark, tmp_path):
    noon = dt.datetime(2024, 6, 1, 12)
    store = str(tmp_path / "s")
    period = {"start": noon - dt.timedelta(days=1), "end": noon, "store": store}
    first = make_tables(spark, ash=waits(1, 2, noon, ""))
    assert [(r.event, r.samples, r.sessions) for r in stored_samples_report(spark, first, **period).collect()] == [(None, 2, 2)]
    with pytest.raises(ValueError, match="differ"):
        stored_samples_report(spark, make_tables(spark, ash=waits(2, 2, noon)), **period)


def test_every_text_column_of_a_scope_loses_empty_strings(spark):
    at = dt.datetime(2024, 6, 1)
    tables = make_tables(spark, ash=waits(1, 1, at, sql_opname="", p1text=""))
    row = ash_scope(spark, tables, start=at, columns=["sql_opname", "p1text", "event"]).first()
    assert (row.sql_opname, row.p1text, row.event) == (None, None, "e")


def test_report_job_covers_periods_after_the_example_window(spark, tmp_path):
    at = dt.datetime(2024, 6, 1)
    ash = waits(1, 5, at, "buffer busy waits", p1=1, p2=2, p3=1, current_obj_no=5)
    tables = make_tables(spark, ash=ash, row_cache_stats=[])
    reports = contention_reports(spark, tables, str(tmp_path / "out"), start="2024-06-01", end="2024-06-02")
    assert [r.cnt for r in reports["buffer_busy_summary"].collect()] == [5]
