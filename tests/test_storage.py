"""Storage layout reports on a small layout that is made up for the test.

Two disk groups reuse the same file and disk numbers.  Control file 5 of group
2 is finely striped over ten extents; file 5 of group 1 is a plain data file.
"""

import pytest
from pyspark.sql import functions as F

from builders import make_tables
from waitlens.operators import storage

AU = 1024 * 1024
#: Disk of each primary extent of the control file.
PLACES = [4, 0, 3, 1, 2, 4, 1, 0, 2, 3]


@pytest.fixture(scope="module")
def layout(spark):
    def extent(group, file, number, copy, disk, unit):
        return {"db_id": 1, "group_number": group, "file_number": file, "extent_number": number,
                "copy_number": copy, "extent_disk": disk, "au_number": unit}

    def read(sample, block, sql_id="s1"):
        return {"db_id": 1, "inst_id": 1, "sample_id": sample, "session_id": 1, "p2": block, "sql_id": sql_id,
                "event": storage.CONTROL_FILE_READ, "session_state": "WAITING"}

    def file(group, number, kind, striped):
        return {"db_id": 1, "group_number": group, "file_number": number, "type": kind, "striped": striped, "block_size": 16384}

    trace = "WAIT #1: nam='control file sequential read' ela= {} file#=0 block#={} blocks=1 obj#=-1 tim=1"
    return make_tables(
        spark,
        storage_files=[file(2, 5, "CONTROLFILE", "FINE"), file(2, 6, "CONTROLFILE", "FINE"), file(1, 5, "DATAFILE", "COARSE")],
        storage_aliases=[{"db_id": 1, "name": n, "group_number": g, "file_number": f}
                         for n, g, f in [("Ctl.one", 2, 5), ("ctl.alias", 2, 5), ("data.one", 1, 5), ("ctl.two", 2, 6)]],
        storage_groups=[{"db_id": 1, "group_number": g, "group_name": f"G{g}", "allocation_unit_size": AU} for g in (1, 2)],
        storage_disks=[{"db_id": 1, "group_number": g, "disk_number": d, "failgroup": "f", "path": f"/g{g}/d{d}"}
                       for g in (1, 2) for d in range(5)],
        storage_extents=[extent(2, 5, i, 0, d, 10 + i) for i, d in enumerate(PLACES)]
        + [extent(2, 5, i, 1, (d + 1) % 5, 50 + i) for i, d in enumerate(PLACES)]
        + [extent(1, 5, i, 0, 2, 10 + i) for i in range(3)] + [extent(2, 6, 0, 0, 0, 90)],
        # Blocks 0-7 make the first stripe; 64 starts the second round, 512 the next set of extents.
        ash=[read(1, 0), read(1, 0), read(2, 7, "s2"), read(3, 8), read(4, 64, ""), read(5, 512), read(6, 512, "s0"), read(7, 99_999), read(8, 0, "s2")],
        trace_lines=[{"db_id": 1, "inst_id": 1, "path": "p", "line_no": i, "value": trace.format(*v)}
                     for i, v in enumerate([(30, 0), (12, 0), (5, 3), ("", 3)])],
    )


def test_each_extent_copy_has_one_row(spark, layout):
    rows = storage.file_extent_map(spark, layout).collect()
    assert len(rows) == 24 and len({(r.group_no, r.file_no, r.extent_no, r.copy_no) for r in rows}) == 24
    assert all(r.path == f"/g{r.group_no}/d{r.disk_no}" for r in rows)
    assert {r.name for r in rows} == {"Ctl.one", "data.one", "ctl.two"}
    control = storage.file_extent_map(spark, layout, name="CTL.ALIAS").filter("type = 'PRIMARY'").orderBy("extent_no")
    assert [r.disk_no for r in control.collect()] == PLACES


def test_extents_and_units_lead_back_to_each_other(spark, layout):
    probes = spark.createDataFrame([(1, 2, 5, 3), (1, 1, 5, 2), (1, 2, 5, 77), (1, 2, 5, 3)], "db_id long, group_no long, file_no long, extent_no long")
    found = storage.extent_lookup(spark, layout, probes)
    assert found.count() == 6
    assert [(r.extent_no, r.disk_no) for r in found.filter("group_no = 2 and copy_no is null").collect()] == [(77, None)]
    units = found.filter("disk_no is not null").distinct()
    back = storage.extent_lookup(spark, layout, units, by="unit")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, units.collect()))


def test_reads_are_counted_on_the_disk_of_their_block(spark, layout):
    got = {(r.group_no, r.disk_no, r.path): r.cnt for r in storage.waits_by_disk(spark, layout).collect()}
    # Extent 0 holds blocks 0, 7 and 64, extent 1 block 8 and extent 8 block 512.
    assert got == {(2, 4, "/g2/d4"): 4, (2, 0, "/g2/d0"): 1, (2, 2, "/g2/d2"): 2}
    plain = {r.disk_no: r.cnt for r in storage.waits_by_disk(spark, layout, name="data.one").collect()}
    assert plain == {2: 5}


def test_hot_blocks_merge_samples_and_traces(spark, layout):
    rows = {r.block_no: r for r in storage.control_file_hot_blocks(spark, layout).collect()}
    assert {b: (r.sampled_waits, r.traced_reads, r.traced_us, r.top_sql_id, r.disk_no) for b, r in rows.items()} == {
        0: (2, 2, 42, "s1", 4), 3: (0, 2, 5, None, 4), 7: (1, 0, 0, "s2", 4), 8: (1, 0, 0, "s1", 0),
        64: (1, 0, 0, None, 4), 512: (2, 0, 0, "s0", 2), 99_999: (1, 0, 0, "s1", None),
    }


def test_waits_on_disks_add_up(spark, sf01):
    blocks = storage.control_file_hot_blocks(spark, sf01).groupBy("db_id", "group_no", "disk_no").agg(F.sum("sampled_waits").alias("n"))
    per_disk = {(r.db_id, r.group_no, r.disk_no): r.n for r in blocks.filter("disk_no is not null and n > 0").collect()}
    assert per_disk == {(r.db_id, r.group_no, r.disk_no): r.cnt for r in storage.waits_by_disk(spark, sf01).collect()}


def test_sizes_in_megabytes(spark):
    files = spark.createDataFrame([(1, 8192, 1000)], "db_id long, block_size long, file_size_blks long")
    assert storage.control_file_sizes(files).first()["mb"] == 7.81
    sections = [{"db_id": 1, "section": s, "record_size": r, "records_total": n} for s, r, n in [("SMALL", 100, 1000), ("LARGE", 700, 3000)]]
    rows = storage.control_section_sizes(spark, make_tables(spark, control_sections=sections)).collect()
    assert [(r.section, r.mb) for r in rows] == [("LARGE", 2.0), ("SMALL", 0.1)]
