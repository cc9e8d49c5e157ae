"""The table bundle every report reads from.

A ``Telemetry`` bundle names where each exported table lives and reads it with
its declared schema.  Reports take either a bundle or a folder path; a folder
is taken to hold one ``<table>.parquet`` file or directory per table.

Session samples (``ash``) arrive with a few rows exported twice.  Reports that
count samples go through :meth:`Telemetry.samples`, which filters and prunes
columns *before* collapsing copies, so the de-duplicating shuffle only carries
the rows and columns the report needs.  When ``ash`` points at a table written
by :func:`waitlens.sources.ingest.ingest_ash` (already one row per key,
partitioned by ``db_id`` and ``sample_day``), pass ``ash_is_clean=True`` and
the shuffle is skipped altogether.

Besides the tables every export delivers, a bundle reads the optional tables
of ``OPTIONAL_SCHEMAS`` (transactions, session statistics, parameters, view
definitions, dictionary cache and child latch counters and others), either
from their own location or out of the shared table that exports them.

``sample_range`` (closed, on ``sample_time``) and ``snap_range`` (closed, on
``snap_id``; ``None`` leaves a side open) restrict every report read through the bundle to one period.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.functions.times import closed_range, day_range
from waitlens.sources.schemas import ALL_SCHEMAS, ASH_KEY, CLEAN_ASH, VIEW_KINDS


@dataclass
class Telemetry:
    spark: SparkSession
    base: str | None = None
    paths: dict[str, str] = field(default_factory=dict)
    fmt: str = "parquet"
    ash_is_clean: bool = False
    sample_range: tuple | None = None
    snap_range: tuple[int | None, int | None] | None = None

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.base is None:
            raise ValueError(f"no location given for table {name!r}")
        return os.path.join(self.base, f"{name}.{self.fmt}")

    def table(self, name: str) -> DataFrame:
        """A table as exported, restricted to the bundle's sample and snapshot ranges."""
        schema = CLEAN_ASH if (name == "ash" and self.ash_is_clean) else ALL_SCHEMAS[name]
        if name in VIEW_KINDS and name not in self.paths:
            df = self._view(name)
        else:
            df = self.spark.read.schema(schema).format(self.fmt).load(self.path(name))
        if name == "ash" and self.sample_range is not None:
            start, end = self.sample_range
            df = df.filter(closed_range(F.col("sample_time"), start, end))
            if self.ash_is_clean:
                first, last = day_range(start, end)
                if first is not None:
                    df = df.filter(F.col("sample_day") >= F.lit(first))
                if last is not None:
                    df = df.filter(F.col("sample_day") <= F.lit(last))
        if self.snap_range is not None and "snap_id" in schema.fieldNames():
            first, last = self.snap_range
            if first is not None:
                df = df.filter(F.col("snap_id") >= first)
            if last is not None:
                df = df.filter(F.col("snap_id") <= last)
        return df

    def _view(self, name: str) -> DataFrame:
        """An optional table out of the exported table that holds it among others."""
        shared, kind, renamed = VIEW_KINDS[name]
        rows = self.spark.read.format(self.fmt).load(self.path(shared)).filter(F.col("kind") == kind)
        return rows.select(
            *[F.col(renamed.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in ALL_SCHEMAS[name].fields]
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def samples(self, where: Column | None = None, columns: list[str] | None = None) -> DataFrame:
        """Distinct ``ash`` rows matching ``where``, restricted to ``columns``.

        Copies of a row are identical, so filtering before de-duplication
        gives the same rows and lets the predicate reach the Parquet scan,
        and ``distinct`` over the key and the needed columns collapses the
        copies with a hash aggregate (de-duplicating on the key alone would
        carry every other column through a sort-based ``first``).
        """
        ash = self.ash
        if where is not None:
            ash = ash.filter(where)
        if columns is not None:
            ash = ash.select(*dict.fromkeys(ASH_KEY + list(columns)))
        if self.ash_is_clean:
            return ash
        return ash.distinct()


def as_tables(spark: SparkSession, tables: "Telemetry | str") -> Telemetry:
    """Accept a bundle or a folder of exported tables."""
    if isinstance(tables, Telemetry):
        return tables
    return Telemetry(spark, str(tables))
