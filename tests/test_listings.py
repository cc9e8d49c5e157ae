"""Loading exported wait listings.  All lines are made up for the test."""

from builders import make_tables
from waitlens.sources.listings import HEADER, load_telemetry

GOOD = {
    '7,1,latch free,255,ff,0,3,"a, ""b"""': (7, 1, "latch free", 255, "00000000000000FF", 0, 3, 'a, "b"'),
    ' 7 , -1,  x ,,,0,-9223372036854775808, ': (7, -1, "  x ", None, None, 0, -(2**63), " "),
    "7,1,,18446744073709551615,FFFFFFFFFFFFFFFF,0,3,": (7, 1, None, -1, "F" * 16, 0, 3, None),
    "7,1,e,9223372036854775808, A ,0,3,a": (7, 1, "e", -(2**63), "000000000000000A", 0, 3, "a"),
    '"7","01",e,00000000000000000000009,0,0,3,""': (7, 1, "e", 9, "0" * 16, 0, 3, None),
    '7,1,"""",1,1,0,3,"' + 'x""' * 20_000 + '"': (7, 1, '"', 1, "0" * 15 + "1", 0, 3, 'x"' * 20_000),
}
BAD = [
    "7,1,e,1,1,0", "7,1,e,1,1,0,3,a,b", '7,1,e,1,1,0,3,a"b', '7,1,e,1,1,0,3, "a"', '7,1,e,1,1,0,3,"a',
    "####,1,e,1,1,0,3,a", "7,1,e,18446744073709551616,1,0,3,a", "7,1,e,-1,1,0,3,a", "7,1,e,1,12345678901234567,0,3,a",
    "7,1,e,1,xyz,0,3,a", ",1,e,1,1,0,3,a", "9223372036854775808,1,e,1,1,0,3,a", "7,+1,e,1,1,0,3,a", "7,1.0,e,1,1,0,3,a",
]


def lines(values, path="f"):
    return [{"db_id": 1, "snap_id": 2, "inst_id": 1, "path": path, "line_no": i, "value": v} for i, v in enumerate(values, 1)]


def test_good_lines_are_typed_and_others_set_aside(spark, tmp_path):
    store, quarantine = str(tmp_path / "good"), str(tmp_path / "bad")
    values = [HEADER, *GOOD, "", "  ", HEADER, *BAD]
    tables = make_tables(spark, export_lines=lines(values) + lines(values)[1:3])
    rows = load_telemetry(spark, tables, store, quarantine).collect()
    assert {r.line_no: tuple(r)[5:] for r in rows} == {values.index(v) + 1: want for v, want in GOOD.items()}
    assert len(rows) == len(GOOD)
    aside = spark.read.parquet(quarantine)
    assert sorted((r.line_no, r.value) for r in aside.collect()) == [(values.index(v) + 1, v) for v in BAD]

    # A repeated load adds nothing; a later file is added.
    more = make_tables(spark, export_lines=lines(values) + lines(["9,1,e,1,1,0,3,a", "cut off"], "g"))
    assert load_telemetry(spark, more, store, quarantine).count() == len(GOOD) + 1
    assert aside.select("path", "line_no").count() == len(BAD)
    assert spark.read.parquet(quarantine).count() == len(BAD) + 1


def test_every_line_is_loaded_set_aside_or_skipped(spark, sf01, tmp_path):
    good = load_telemetry(spark, sf01, str(tmp_path / "good"), str(tmp_path / "bad")).count()
    bad = spark.read.parquet(str(tmp_path / "bad")).count()
    told = spark.read.parquet(f"{sf01}/export_lines.parquet").filter(f"trim(value) not in ('', '{HEADER}')")
    assert good + bad == told.count() and good > 0 and bad > 0
