"""Where the time of statements goes, on samples and trace lines made up for the test."""

import datetime as dt

from builders import make_tables
from waitlens.operators.mutexes import PIN_S_WAIT_ON_X, cursor_pin_drilldown
from waitlens.operators.statements import top_statements

TEN = dt.datetime(2024, 6, 1, 10)


def sample(number, at=TEN, db_id=1, session_id=1, **more):
    return {"db_id": db_id, "inst_id": 1, "sample_id": number, "session_id": session_id, "session_serial_no": 1,
            "sample_time": at, "session_state": "WAITING", "time_waited": 10, **more}


def test_statements_rank_within_all_samples_of_a_database(spark):
    step = {"sql_plan_hash_value": 5, "sql_plan_line_id": 1}
    cpu = {"session_state": "ON CPU"}
    ash = [
        sample(1, sql_id="a", event="y", current_obj_no=10, **step),
        sample(2, sql_id="a", event="x", current_obj_no=7, **step),
        sample(3, sql_id="a", event="", current_obj_no=99, sql_plan_hash_value=4, sql_plan_line_id=9, **cpu),
        sample(4, sql_id="a", current_obj_no=99, sql_plan_hash_value=4, **cpu),
        *[sample(n, sql_id="b", **cpu) for n in range(5, 9)],
        sample(9), sample(10, sql_id=""),
        sample(1, db_id=2, sql_id="a", event="x", current_obj_no=0, **step),
    ]
    tables = make_tables(
        spark,
        ash=ash + ash[:1],  # one row exported twice
        sql_cursors=[{"db_id": 1, "snap_id": s, "inst_id": 1, "sql_id": "a", "sql_text": f"select {s}"} for s in (2, 10)],
        db_objects=[{"db_id": d, "object_id": 7, "object_name": f"T{d}"} for d in (1, 2)],
    )
    assert [tuple(r) for r in top_statements(spark, tables).orderBy("db_id", "rank").collect()] == [
        (1, "a", 1, 4, 40.0, 2, "x", 5, 1, 7, "T1", "select 10"),
        (1, "b", 2, 4, 40.0, 4, None, None, None, None, None, None),
        (2, "a", 1, 1, 100.0, 0, "x", 5, 1, None, None, None),
    ]
    later = top_statements(spark, tables, start=TEN + dt.timedelta(seconds=1))
    assert later.count() == 0


def test_cursor_pins_name_the_session_that_builds_the_cursor(spark):
    def wait(number, blocker, **more):
        return sample(number, event=PIN_S_WAIT_ON_X, sql_id="s", p2=blocker << 32 | 3, **more)

    eleven = TEN + dt.timedelta(hours=1)
    ash = [
        wait(1, 9), wait(2, 8), wait(3, 0, session_id=2), wait(4, 0, at=eleven),
        *[sample(n, session_id=8, sql_id="other", in_hard_parse="Y") for n in (5, 6)],
        sample(7, at=eleven, session_id=8, in_hard_parse="Y"),
    ]
    slept = {"db_id": 1, "inst_id": 1, "sleep_timestamp": TEN + dt.timedelta(minutes=59), "blocking_session": 8}
    sleeps = [slept | {"location": "b", "sleeps": 3}] * 2 + [slept | {"location": "a", "sleeps": 6}]
    cursors = [
        {"db_id": 1, "snap_id": snap, "inst_id": 1, "sql_id": "s", "child_number": child,
         "parse_calls": calls, "invalidations": 1}
        for snap, child, calls in [(1, 0, 50), (2, 0, 4), (2, 1, 5)]
    ]
    tables = make_tables(spark, ash=ash, mutex_sleep_history=sleeps, sql_cursors=cursors)
    rows = cursor_pin_drilldown(spark, tables).orderBy("hour").collect()
    assert [tuple(r)[3:12] for r in rows] == [
        (TEN, 3, 2, 30, 8, 2, 12, "a", 2),
        (eleven, 1, 1, 10, None, 0, 0, None, 2),
    ]
    assert [(r.parse_calls, r.invalidations) for r in rows] == [(9, 2)] * 2
