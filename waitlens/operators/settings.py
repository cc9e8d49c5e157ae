"""Database settings and monitoring view definitions across a fleet.

Both read optional export tables: ``db_parameters`` (one row per setting
and instance) and ``view_definitions`` (the text behind each monitoring
view).  They answer "what is this set to everywhere" and "which views read
this structure" for many databases at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.operators.storage import control_file_sizes
from waitlens.sources.tables import Telemetry, as_tables


def parameter_lookup(
    spark: SparkSession,
    tables: "Telemetry | str",
    name: str = "control",
    exact: bool = False,
) -> DataFrame:
    """Settings whose name contains ``name`` (or, with ``exact=True``, equals it) in every database."""
    t = as_tables(spark, tables)
    match = F.col("name") == name if exact else F.col("name").contains(name)
    return t.db_parameters.filter(match).select("db_id", "inst_id", "name", "type", "value")


def view_definition_search(
    spark: SparkSession, tables: "Telemetry | str", text: str = "x$kcc"
) -> DataFrame:
    """Monitoring views whose definition contains ``text``, ignoring case."""
    t = as_tables(spark, tables)
    found = F.lower(F.col("view_definition")).contains(text.lower())
    return t.view_definitions.filter(found).select("db_id", "view_name", "view_definition")


PARAMETER_LOOKUP_SQL = """
SELECT db_id, inst_id, name, type, value
FROM database_views WHERE kind = 'parameters' AND contains(name, 'control')
"""


def control_file_copies(spark: SparkSession, tables: "Telemetry | str") -> DataFrame:
    """Control file copies of every database with their size in megabytes."""
    return control_file_sizes(as_tables(spark, tables).control_files)


CONTROL_FILE_COPIES_SQL = """
SELECT db_id, status, name, block_size, file_size_blks,
       floor(block_size * file_size_blks / 1048576.0 * 100 + 0.5) / 100 AS mb
FROM database_views WHERE kind = 'control_files'
"""
