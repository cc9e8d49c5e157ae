"""Build small telemetry folders from hand-written rows for focused tests."""

from __future__ import annotations

import os
import tempfile

from waitlens.sources.schemas import ALL_SCHEMAS, SCHEMAS
from waitlens.sources.tables import Telemetry


def write_table(spark, folder: str, name: str, rows: list[dict]) -> None:
    schema = ALL_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet")
    )


def make_tables(spark, **tables: list[dict]) -> Telemetry:
    folder = tempfile.mkdtemp(prefix="waitlens-tables-")
    for name in SCHEMAS:
        write_table(spark, folder, name, tables.get(name, []))
    for name in set(tables) - set(SCHEMAS):
        write_table(spark, folder, name, tables[name])
    own = {name: os.path.join(folder, f"{name}.parquet") for name in set(tables) - set(SCHEMAS)}
    return Telemetry(spark, folder, paths=own)
