import datetime as dt

from builders import make_tables
from waitlens.operators.rowcache import row_cache_lock_samples


def _sample(sample, session, p1, p3, obj=None, state="WAITING", event="row cache lock",
            minute=0):
    return {"db_id": 1, "inst_id": 1, "sample_id": sample, "session_id": session,
            "sample_time": dt.datetime(2024, 3, 5, 10, minute), "session_serial_no": 1,
            "user_id": 1, "session_state": state, "event": event, "p1": p1, "p2": 0,
            "p3": p3, "wait_time": 0, "time_waited": 0, "blocking_session": 7,
            "current_obj_no": obj, "current_file_no": 4, "current_block_no": 9,
            "sql_id": "", "in_parse": "N", "in_hard_parse": "N"}


def _rows(spark, **kw):
    return {r["sample_id"]: r.asDict() for r in row_cache_lock_samples(spark, **kw).collect()}


def test_samples_objects_and_cache_labels(spark):
    ash = [
        _sample(1, 10, p1=8, p3=3, obj=100),
        _sample(1, 10, p1=8, p3=3, obj=100),          # exported twice
        _sample(2, 11, p1=2, p3=5, obj=555, minute=30),  # object not in the catalog
        _sample(3, 12, p1=8, p3=3, state="WAITED KNOWN TIME"),
        _sample(4, 13, p1=8, p3=3, event="row cache mutex"),
    ]
    objects = [{"db_id": 1, "object_id": 100, "owner": "APP", "object_name": "ORDERS",
                "object_type": "TABLE"}]
    t = make_tables(spark, ash=ash, db_objects=objects, row_cache_stats=[{"db_id": 1, "cache_no": 2, "type": "PARENT", "parameter": "dc_two"}])
    got = _rows(spark, tables=t)
    assert set(got) == {1, 2}
    assert (got[1]["obj"], got[1]["otype"], got[1]["row_cache"], got[1]["sql_id"]) == (
        "ORDERS", "TABLE", "8", None)
    assert (got[2]["obj"], got[2]["otype"], got[2]["row_cache"], got[2]["lock_request"]) == ("555", None, "dc_two", 5)
    assert (got[1]["sid"], got[1]["bsid"], got[1]["filen"], got[1]["blockn"]) == (10, 7, 4, 9)

    # Made-up cache names: number 8 has a parent and two subordinates.
    caches = spark.createDataFrame(
        [(1, 8, "SUBORDINATE", "dc_a"), (1, 8, "PARENT", "dc_users"),
         (1, 8, "SUBORDINATE", "dc_b"), (1, 3, "PARENT", "dc_other")],
        "db_id long, cache_no long, type string, parameter string",
    )
    named = _rows(spark, tables=t, row_caches=caches)
    assert set(named) == {1, 2}
    assert named[1]["row_cache"] == "dc_users"
    assert named[2]["row_cache"] == "2"

    assert set(_rows(spark, tables=t, cache_no=2)) == {2}
    assert set(_rows(spark, tables=t, object_id=100)) == {1}
    recent = _rows(spark, tables=t, minutes=20, as_of="2024-03-05 10:40:00")
    assert set(recent) == {2}
