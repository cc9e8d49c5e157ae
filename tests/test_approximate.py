"""Approximate reports stay inside their stated error against exact answers."""

import math

from compare import duckdb_frame
from waitlens.operators.activity import sql_distinct_sessions, wait_latency_percentiles


def test_percentiles_within_one_percent_of_rank(spark, sf01):
    got = {
        (r["db_id"], r["inst_id"], r["event"], str(r["day"])): r
        for r in wait_latency_percentiles(spark, sf01).collect()
    }
    exact = duckdb_frame(
        """
        SELECT db_id, inst_id, event, CAST(CAST(sample_time AS DATE) AS VARCHAR) AS day,
               list_sort(list(time_waited)) AS v
        FROM (SELECT DISTINCT * FROM ash WHERE session_state = 'WAITING' AND time_waited > 0)
        GROUP BY ALL
        """,
        sf01,
    )
    assert len(exact) == len(got)
    for rec in exact.itertuples(index=False):
        row = got[(rec.db_id, rec.inst_id, rec.event, rec.day)]
        values = list(rec.v)
        n = len(values)
        assert row["waits"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in [(0.5, "p50_us"), (0.9, "p90_us"), (0.99, "p99_us")]:
            target = max(1, math.ceil(q * n))
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert row[col] in values[lo - 1:hi], (rec, col, row[col])


def test_distinct_sessions_within_five_percent(spark, sf01):
    got = {
        (r["db_id"], r["sql_id"], r["hour"]): (r["samples"], r["sessions"])
        for r in sql_distinct_sessions(spark, sf01).collect()
    }
    exact = duckdb_frame(
        """
        SELECT db_id, sql_id, date_trunc('hour', sample_time) AS hour, count(*) AS samples,
               count(DISTINCT (inst_id, session_id, session_serial_no)) AS sessions
        FROM (SELECT DISTINCT * FROM ash WHERE sql_id IS NOT NULL AND sql_id <> '')
        GROUP BY ALL
        """,
        sf01,
    )
    assert len(exact) == len(got)
    for rec in exact.itertuples(index=False):
        samples, sessions = got[(rec.db_id, rec.sql_id, rec.hour.to_pydatetime())]
        assert samples == rec.samples
        assert abs(sessions - rec.sessions) <= 0.05 * rec.sessions
