"""Reports over the tables only some exports carry, on hand-built rows."""

from builders import make_tables
from waitlens.operators.rowcache import (
    row_cache_activity,
    row_cache_hit_ratio,
    row_cache_latches,
    row_cache_lock_samples,
)
from waitlens.operators.sessions import session_statistics, session_transactions
from waitlens.operators.settings import parameter_lookup, view_definition_search


def _session(sid, taddr, inst=1, snap=1, username="APP"):
    return {"db_id": 1, "snap_id": snap, "inst_id": inst, "sid": sid, "serial_no": 1,
            "saddr": f"{sid:016X}", "paddr": "0", "taddr": taddr, "username": username}


def test_session_transactions_match_scope_and_address(spark):
    sessions = [
        _session(10, "00000000000000A1"),
        _session(11, None),                              # no open transaction
        _session(12, "00000000000000A1", inst=2),        # same address, other instance
        _session(13, "00000000000000B2", snap=2),
    ]
    tx = [
        {"db_id": 1, "snap_id": 1, "inst_id": 1, "addr": "00000000000000A1",
         "used_ublk": 4, "used_urec": 90},
        {"db_id": 1, "snap_id": 1, "inst_id": 2, "addr": "00000000000000A1",
         "used_ublk": 1, "used_urec": 2},
    ]
    t = make_tables(spark, session_snaps=sessions, transactions=tx)
    got = {(r["inst_id"], r["sid"]): (r["used_ublk"], r["used_urec"])
           for r in session_transactions(spark, t).collect()}
    assert got == {(1, 10): (4, 90), (2, 12): (1, 2)}
    only = session_transactions(spark, t, sids=[12]).collect()
    assert [(r["sid"], r["username"]) for r in only] == [(12, "APP")]


def test_session_statistics_by_name_pattern(spark):
    names = [
        {"db_id": 1, "statistic_no": 1, "name": "library cache pin hits", "class": 8},
        {"db_id": 1, "statistic_no": 2, "name": "parse count (hard)", "class": 64},
        {"db_id": 2, "statistic_no": 1, "name": "other name", "class": 1},
    ]
    stats = [
        {"db_id": 1, "snap_id": 1, "inst_id": 1, "sid": 10, "statistic_no": 1, "value": 7},
        {"db_id": 1, "snap_id": 1, "inst_id": 1, "sid": 10, "statistic_no": 2, "value": 3},
        {"db_id": 2, "snap_id": 1, "inst_id": 1, "sid": 10, "statistic_no": 1, "value": 5},
    ]
    t = make_tables(spark, session_stats=stats, stat_names=names)
    got = [(r["db_id"], r["sid"], r["name"], r["value"], r["class"])
           for r in session_statistics(spark, t).collect()]
    assert got == [(1, 10, "library cache pin hits", 7, 8)]


def test_parameter_lookup_exact_and_substring(spark):
    params = [
        {"db_id": 1, "inst_id": 1, "name": "control_file_record_keep_time", "type": "integer",
         "value": "31"},
        {"db_id": 2, "inst_id": 1, "name": "control_file_record_keep_time", "type": "integer",
         "value": "7"},
        {"db_id": 1, "inst_id": 1, "name": "control_files", "type": "string", "value": "+DATA/a"},
    ]
    t = make_tables(spark, db_parameters=params)
    exact = {(r["db_id"], r["value"]) for r in parameter_lookup(spark, t, "control_file_record_keep_time", exact=True).collect()}
    assert exact == {(1, "31"), (2, "7")}
    loose = {r["name"] for r in parameter_lookup(spark, t, name="control_file", exact=False).collect()}
    assert loose == {"control_file_record_keep_time", "control_files"}


def test_view_definition_search_ignores_case(spark):
    views = [
        {"db_id": 1, "view_name": "V_A", "view_definition": "select * from X$KCCCF"},
        {"db_id": 1, "view_name": "V_B", "view_definition": "select * from x$kcbwds"},
    ]
    t = make_tables(spark, view_definitions=views)
    assert [r["view_name"] for r in view_definition_search(spark, t).collect()] == ["V_A"]


def _cache(cache_no, parameter, gets, misses, mods, type_="PARENT", sub=None, child=1):
    return {"db_id": 1, "snap_id": 1, "inst_id": 1, "cache_no": cache_no, "type": type_,
            "subordinate_no": sub, "parameter": parameter, "gets": gets, "getmisses": misses,
            "modifications": mods, "flushes": 1, "child_no": child}


CACHES = [
    _cache(8, "dc_objects", 1000, 15, 4, child=1),
    _cache(8, "dc_object_grants", 200, 5, 0, type_="SUBORDINATE", sub=0, child=1),
    _cache(10, "dc_users", 300, 1, 0, child=2),
    _cache(10, "dc_users", 100, 1, 1, child=3),
    _cache(11, "dc_unused", 0, 0, 0, child=4),
]


def test_row_cache_hit_ratio_and_activity(spark):
    t = make_tables(spark, row_cache_stats=CACHES)
    got = {r["parameter"]: (r["gets"], r["getmisses"], r["pct_succ_gets"], r["updates"])
           for r in row_cache_hit_ratio(spark, t).collect()}
    assert got == {
        "dc_objects": (1000, 15, 98.5, 4),
        "dc_object_grants": (200, 5, 97.5, 0),
        "dc_users": (400, 2, 99.5, 1),
    }
    order = [r["gets"] for r in row_cache_activity(spark, t).collect()]
    assert order == [100, 200, 300, 1000]


def test_row_cache_latches_join_child_latches(spark):
    latches = [
        {"db_id": 1, "snap_id": 1, "inst_id": 1, "name": "row cache objects", "child_no": 1,
         "gets": 50, "misses": 2, "immediate_gets": 0},
        {"db_id": 1, "snap_id": 1, "inst_id": 1, "name": "row cache objects", "child_no": 2,
         "gets": 9, "misses": 0, "immediate_gets": 1},
        {"db_id": 1, "snap_id": 1, "inst_id": 1, "name": "cache buffers chains", "child_no": 3,
         "gets": 99, "misses": 9, "immediate_gets": 9},
    ]
    t = make_tables(spark, row_cache_stats=CACHES, latch_children=latches)
    got = [(r["parameter"], r["type"], r["subordinate_no"], r["cache_gets"], r["latch_gets"])
           for r in row_cache_latches(spark, t).collect()]
    assert got == [
        ("dc_objects", "PARENT", None, 1000, 50),
        ("dc_users", "PARENT", None, 300, 9),
        ("dc_object_grants", "SUBORDINATE", 0, 200, 50),
    ]


def test_lock_samples_take_names_from_cache_counters(spark):
    sample = {"db_id": 1, "inst_id": 1, "sample_id": 1, "session_id": 5, "session_serial_no": 1,
              "user_id": 1, "session_state": "WAITING", "event": "row cache lock", "p1": 8,
              "p2": 0, "p3": 3, "wait_time": 0, "time_waited": 0, "in_parse": "N",
              "in_hard_parse": "N"}
    t = make_tables(spark, ash=[sample], row_cache_stats=CACHES)
    rows = row_cache_lock_samples(spark, t, row_caches=t.row_cache_stats).collect()
    assert [r["row_cache"] for r in rows] == ["dc_objects"]
