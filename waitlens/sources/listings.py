"""Wait listings that were exported as text, loaded into a typed table.

A listing is comma-separated text.  A field may stand wholly in double quotes;
commas then belong to it and two quotes mean one.  Any other double quote, a
wrong number of fields or a field that is not what its column needs make a line
malformed.  Such lines are set aside unchanged, so that they can be mended and
loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.columns import blank_to_null
from waitlens.plans.session import fresh_location
from waitlens.sources.ingest import merge_new_rows
from waitlens.sources.schemas import EXPORT_LINES, LISTED_WAITS
from waitlens.sources.tables import Telemetry, as_tables

HEADER = "SID,SEQ#,EVENT,P1,P1RAW,WAIT_TIME,SECONDS_IN_WAIT,ACTION"
LINE_KEY = ["db_id", "path", "line_no"]

# Possessive, so that long fields neither backtrack nor recurse.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD}){{{HEADER.count(',')}}}\z"


def _unquoted(field: Column) -> Column:
    inner = F.expr("substring(field, 2, greatest(length(field) - 2, 0))")
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def whole_number(text: Column) -> Column:
    """A signed 64-bit decimal number, or NULL if ``text`` is none; spaces around it don't count."""
    text = F.trim(text)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text).try_cast("long")


def unsigned_bits(text: Column) -> Column:
    """The 64-bit pattern of a number from 0 to 2^64-1, or NULL if ``text`` is none."""
    digits = F.regexp_replace(F.trim(text), r"\A0+(?=[0-9])", "")
    number = F.when(digits.rlike(r"\A[0-9]{1,20}\z"), digits).cast("decimal(20,0)")
    half, whole = F.lit(str(2**63)).cast("decimal(20,0)"), F.lit(str(2**64)).cast("decimal(20,0)")
    return F.when(number < half, number).when(number < whole, number - whole).cast("long")


def parse_listing(lines: DataFrame) -> DataFrame:
    """Every line but blank ones and headers, with its fields and whether it is ``good``."""
    fields = F.when(
        F.col("value").rlike(_LINE),
        F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(f",({_FIELD})"), 1),
    )
    names = ["sid", "seq_no", "event", "p1", "p1raw", "wait_time", "seconds_in_wait", "action"]
    told = lines.filter((F.trim("value") != "") & (F.trim("value") != HEADER)).withColumn("fields", fields)
    for i, name in enumerate(names):
        told = told.withColumn("field", F.col("fields")[i]).withColumn(name, _unquoted(F.col("field")))
    hex_digits = F.trim("p1raw")
    numbers = ["sid", "seq_no", "wait_time", "seconds_in_wait"]
    read = told.withColumns(
        {
            **{name: whole_number(F.col(name)) for name in numbers},
            "p1": unsigned_bits(F.col("p1")),
            "p1_given": F.trim("p1") != "",
            "p1raw": F.when(hex_digits.rlike(r"\A[0-9A-Fa-f]{1,16}\z"), F.lpad(F.upper(hex_digits), 16, "0")),
            "p1raw_given": hex_digits != "",
            "event": blank_to_null("event"),
            "action": blank_to_null("action"),
        }
    )
    good = F.col("fields").isNotNull() & (F.col("p1").isNotNull() | ~F.col("p1_given"))
    good = good & (F.col("p1raw").isNotNull() | ~F.col("p1raw_given"))
    for name in numbers:
        good = good & F.col(name).isNotNull()
    return read.withColumn("good", F.coalesce(good, F.lit(False)))


def load_telemetry(
    spark: SparkSession, tables: "Telemetry | str", store: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Load exported wait listings; returns the stored table of waits.

    Good lines become typed rows in ``store``: ``p1`` keeps its 64-bit pattern,
    ``p1raw`` has 16 upper-case digits and empty fields are NULL.  Malformed lines
    go to ``quarantine`` as they are.  Both tables are partitioned by database and
    snapshot, and a line that is already there is not added again, so a load can
    be repeated after a failure.
    """
    t = as_tables(spark, tables)
    store = store or fresh_location(spark, "listed_waits")
    quarantine = quarantine or fresh_location(spark, "malformed_lines")
    lines = parse_listing(t.export_lines)
    for rows, path, schema in (
        (lines.filter("good"), store, LISTED_WAITS),
        (lines.filter("not good"), quarantine, EXPORT_LINES),
    ):
        merge_new_rows(spark, rows, path, schema, LINE_KEY, ["db_id", "snap_id"])
    return spark.read.schema(LISTED_WAITS).parquet(store).select(*LISTED_WAITS.fieldNames())
