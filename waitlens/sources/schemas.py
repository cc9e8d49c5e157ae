"""Declared schemas of the exported telemetry tables.

Every table is read with its schema spelled out, never inferred: exports from
many databases must line up column for column, and inference over a large
export costs a full pass.  Integers are 64-bit, addresses are strings of
16 upper-case hex digits and times are zone-less.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

L = LongType()
S = StringType()
T = TimestampNTZType()


def _schema(spec: str) -> StructType:
    """Build a schema from ``name:type`` pairs; a bare name is a long."""
    kinds = {"s": S, "t": T, "l": L}
    fields = []
    for item in spec.split():
        name, _, kind = item.partition(":")
        fields.append(StructField(name, kinds[kind or "l"], True))
    return StructType(fields)


ASH = _schema(
    "db_id inst_id sample_id sample_time:t session_id session_serial_no user_id "
    "session_state:s event:s wait_class:s p1 p2 p3 p1text:s p2text:s p3text:s "
    "wait_time time_waited sql_id:s sql_opname:s sql_plan_hash_value sql_plan_line_id "
    "current_obj_no current_file_no current_block_no blocking_session "
    "blocking_session_serial_no in_parse:s in_hard_parse:s exported_at:t"
)

# The stored sample table adds the partition column ``sample_day``.
CLEAN_ASH = StructType(ASH.fields + [StructField("sample_day", DateType(), True)])

DB_OBJECTS = _schema(
    "db_id object_id data_object_id owner:s object_name:s subobject_name:s "
    "object_type:s created:t"
)

DB_USERS = _schema("db_id user_id username:s account_status:s created:t")

SESSION_SNAPS = _schema(
    "db_id snap_id inst_id sid serial_no saddr:s paddr:s taddr:s username:s status:s "
    "machine:s terminal:s program:s module:s action:s process:s logon_time:t "
    "last_call_et sql_id:s sql_address:s sql_hash_value seq_no event:s wait_class:s "
    "p1 p1raw:s p2 p2raw:s p3 p3raw:s wait_time seconds_in_wait state:s "
    "blocking_session blocking_instance"
)

DB_PROCESSES = _schema("db_id snap_id inst_id addr:s pid spid:s program:s pga_used_mem")

SQL_CURSORS = _schema(
    "db_id snap_id inst_id sql_id:s child_number address:s hash_value plan_hash_value "
    "sql_text:s sql_fulltext:s module:s parsing_schema_name:s executions parse_calls "
    "loads invalidations cpu_time elapsed_time concurrency_wait_time disk_reads "
    "last_active_time:t"
)

LIB_HANDLES = _schema(
    "db_id snap_id inst_id kglhdadr:s kglhdpar:s kglnaown:s kglnaobj:s kglnahsh "
    "kglobtyp kglobtyd:s kglobt09 kglobt23 kglobt24 kglhdexc kglhdnsp"
)

KGL_LOCKS = _schema(
    "db_id snap_id inst_id kgllktype:s kgllkhdl:s kgllkuse:s kgllkmod kgllkreq"
)

BUFFER_HEADERS = _schema(
    "db_id snap_id inst_id hladdr:s obj file_no dbarfil dbablk class state tch"
)

SYSTEM_EVENTS = _schema(
    "db_id snap_id inst_id snap_time:t event:s wait_class:s total_waits "
    "total_timeouts time_waited time_waited_micro"
)

TRACE_LINES = _schema("db_id inst_id path:s line_no value:s")

EXPORT_LINES = _schema("db_id snap_id inst_id path:s line_no value:s")

# What the lines of an exported wait listing are loaded into.
LISTED_WAITS = _schema(
    "db_id snap_id inst_id path:s line_no sid seq_no event:s p1 p1raw:s wait_time seconds_in_wait action:s"
)

MUTEX_SLEEP_HISTORY = _schema(
    "db_id inst_id mutex_identifier sleep_timestamp:t mutex_type:s gets sleeps "
    "requesting_session blocking_session location:s"
)

# Table name -> declared schema, for every table an export delivers.
SCHEMAS: dict[str, StructType] = {
    "ash": ASH,
    "db_objects": DB_OBJECTS,
    "db_users": DB_USERS,
    "session_snaps": SESSION_SNAPS,
    "db_processes": DB_PROCESSES,
    "sql_cursors": SQL_CURSORS,
    "lib_handles": LIB_HANDLES,
    "kgl_locks": KGL_LOCKS,
    "buffer_headers": BUFFER_HEADERS,
    "system_events": SYSTEM_EVENTS,
    "trace_lines": TRACE_LINES,
    "mutex_sleep_history": MUTEX_SLEEP_HISTORY,
}

TRANSACTIONS = _schema("db_id snap_id inst_id addr:s used_ublk used_urec")

SESSION_STATS = _schema("db_id snap_id inst_id sid statistic_no value")

STAT_NAMES = _schema("db_id statistic_no name:s class")

DB_PARAMETERS = _schema("db_id inst_id name:s type:s value:s")

VIEW_DEFINITIONS = _schema("db_id view_name:s view_definition:s")

ROW_CACHE_STATS = _schema(
    "db_id snap_id inst_id cache_no type:s subordinate_no parameter:s gets getmisses "
    "modifications flushes child_no"
)

LATCH_CHILDREN = _schema("db_id snap_id inst_id name:s child_no gets misses immediate_gets")

# Tables only some exports carry; the reports over them run where they are present.
OPTIONAL_SCHEMAS: dict[str, StructType] = {
    "transactions": TRANSACTIONS,
    "session_stats": SESSION_STATS,
    "stat_names": STAT_NAMES,
    "db_parameters": DB_PARAMETERS,
    "view_definitions": VIEW_DEFINITIONS,
    "row_cache_stats": ROW_CACHE_STATS,
    "latch_children": LATCH_CHILDREN,
}

OPTIONAL_SCHEMAS |= {
    "event_histograms": _schema("db_id snap_id inst_id event:s wait_time_milli wait_count"),
    "io_stats": _schema("db_id snap_id inst_id file_type:s read_bytes write_bytes"),
    "control_files": _schema("db_id status:s name:s block_size file_size_blks"),
    "export_lines": EXPORT_LINES,
    "control_sections": _schema("db_id section:s record_size records_total records_used"),
    "latch_holders": _schema("db_id snap_id inst_id poll_id sid latch_name:s latch_address:s block_address"),
    "latch_waiters": _schema("db_id snap_id inst_id poll_id sid wait_event:s latch_address:s"),
    "storage_files": _schema(
        "db_id group_number file_number block_size blocks bytes type:s redundancy:s striped:s"
    ),
    "storage_aliases": _schema("db_id name:s group_number file_number"),
    "storage_groups": _schema(
        "db_id group_number group_name:s allocation_unit_size state:s type:s total_mb free_mb"
    ),
    "storage_disks": _schema("db_id group_number disk_number failgroup:s path:s"),
    "storage_extents": _schema(
        "db_id group_number file_number extent_number copy_number extent_disk au_number"
    ),
}

# Optional tables that exports deliver as one kind of row of a shared table:
# that table, the kind, and columns that have another name there.
VIEW_KINDS: dict[str, tuple[str, str, dict[str, str]]] = {
    "transactions": ("instance_views", "transactions", {}),
    "session_stats": ("instance_views", "session_stats", {}),
    "row_cache_stats": ("instance_views", "row_cache", {}),
    "latch_children": ("instance_views", "latch_children", {"child_no": "latch_child_no"}),
    "event_histograms": ("instance_views", "event_histograms", {}),
    "io_stats": ("instance_views", "io_stats", {}),
    "stat_names": ("database_views", "stat_names", {"name": "stat_name"}),
    "db_parameters": ("database_views", "parameters", {}),
    "view_definitions": ("database_views", "view_definitions", {}),
    "control_files": ("database_views", "control_files", {}),
    "control_sections": ("database_views", "control_sections", {}),
    "latch_holders": ("instance_views", "latch_holder_samples", {}),
    "latch_waiters": ("instance_views", "latch_waiter_samples", {}),
    "storage_files": ("storage_views", "asm_files", {}),
    "storage_aliases": ("storage_views", "asm_aliases", {}),
    "storage_groups": ("storage_views", "asm_groups", {}),
    "storage_disks": ("storage_views", "asm_disks", {}),
    "storage_extents": ("storage_views", "asm_extents", {}),
}

ALL_SCHEMAS: dict[str, StructType] = {**SCHEMAS, **OPTIONAL_SCHEMAS}

# Columns that identify one row; rows equal in these columns are copies.
ASH_KEY = ["db_id", "inst_id", "sample_id", "session_id"]
SNAP_SCOPE = ["db_id", "snap_id", "inst_id"]
