import datetime as dt

from builders import make_tables
from waitlens.operators.blockers import (
    ash_root_blockers,
    blocker_chain_rollup,
    session_root_blockers,
)


def _sample(session, blocker, sample=1, inst=1):
    return {"db_id": 1, "inst_id": inst, "sample_id": sample, "session_id": session,
            "session_serial_no": 1, "user_id": 1, "session_state": "WAITING", "event": "x",
            "p1": 0, "p2": 0, "p3": 0, "wait_time": 0, "time_waited": 0,
            "blocking_session": blocker, "in_parse": "N", "in_hard_parse": "N"}


def test_chains_roots_and_cycles(spark):
    rows = [
        _sample(10, 20), _sample(20, 30),            # 30 not sampled: root at depth 2
        _sample(40, 50), _sample(50, None),          # 50 sampled, not blocked
        _sample(60, 60),                             # blocks itself
        _sample(70, 80), _sample(80, 70),            # two-session cycle
        _sample(90, 70),                             # leads into the cycle
        _sample(10, 20),                             # exported twice
        _sample(10, 99, sample=2),                   # other sample: 99 not sampled there
        _sample(20, 30, inst=2),                     # other instance
    ]
    t = make_tables(spark, ash=rows)
    got = {
        (r["inst_id"], r["sample_id"], r["session_id"]): (r["root_session"], r["depth"], r["in_cycle"])
        for r in ash_root_blockers(spark, t).collect()
    }
    assert got == {
        (1, 1, 10): (30, 2, False),
        (1, 1, 20): (30, 1, False),
        (1, 1, 40): (50, 1, False),
        (1, 1, 60): (None, None, True),
        (1, 1, 70): (None, None, True),
        (1, 1, 80): (None, None, True),
        (1, 1, 90): (None, None, True),
        (1, 2, 10): (99, 1, False),
        (2, 1, 20): (30, 1, False),
    }


def _session(inst, sid, blocker=None, blocker_inst=None, snap=1):
    return {"db_id": 1, "snap_id": snap, "inst_id": inst, "sid": sid, "serial_no": 1,
            "saddr": f"{sid:016X}", "paddr": "0", "machine": "m", "process": "p", "program": "x",
            "logon_time": None, "last_call_et": 0, "sql_address": "00", "sql_hash_value": 0,
            "seq_no": 1, "event": "e", "wait_class": "c", "p1": 0, "p1raw": "0", "p2": 0,
            "p2raw": "0", "p3": 0, "p3raw": "0", "wait_time": 0, "seconds_in_wait": 0,
            "state": "WAITING", "status": "ACTIVE",
            "blocking_session": blocker, "blocking_instance": blocker_inst}


def test_session_chains_cross_instances(spark):
    rows = [
        _session(1, 5, blocker=7, blocker_inst=2),   # crosses to instance 2
        _session(2, 7, blocker=9),                   # same instance when instance missing
        _session(2, 9),
        _session(1, 7),                              # same sid on instance 1 is not the blocker
        _session(1, 11, blocker=12, blocker_inst=1),
        _session(1, 12, blocker=11, blocker_inst=1),
    ]
    t = make_tables(spark, session_snaps=rows)
    got = {
        (r["inst_id"], r["sid"]): (r["root_inst_id"], r["root_sid"], r["depth"], r["in_cycle"])
        for r in session_root_blockers(spark, t).collect()
    }
    assert got == {
        (1, 5): (2, 9, 2, False),
        (2, 7): (2, 9, 1, False),
        (1, 11): (None, None, None, True),
        (1, 12): (None, None, None, True),
    }


def test_rollup_counts_sessions_and_samples_per_root_and_hour(spark):
    def at(row, hour):
        return {**row, "sample_time": dt.datetime(2024, 3, 5, hour, 15)}

    rows = [
        at(_sample(10, 20, sample=1), 9), at(_sample(20, 30, sample=1), 9),
        at(_sample(10, 20, sample=1), 9),                      # exported twice
        at(_sample(10, 30, sample=2), 9), at(_sample(11, 30, sample=2), 9),
        at(_sample(10, 30, sample=3), 10),                      # next hour
        at(_sample(60, 61, sample=3), 10), at(_sample(61, 60, sample=3), 10),  # cycle
    ]
    t = make_tables(spark, ash=rows)
    got = {
        (r["hour"].hour, r["root_session"]): (r["blocked_sessions"], r["blocked_samples"], r["max_depth"])
        for r in blocker_chain_rollup(spark, t).collect()
    }
    assert got == {(9, 30): (3, 4, 2), (10, 30): (1, 1, 1)}
