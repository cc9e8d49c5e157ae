"""The most frequent values of groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def most_frequent(counts: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """One row per group with the most frequent value of each of ``columns``.

    ``counts`` holds ``by``, ``columns`` and ``n``, the rows that have these
    values; counting first keeps what is shuffled small.  NULL and empty text
    don't compete, and ties go to the smallest value, text by code point.  Groups
    in which no column has a value are missing.
    """
    text = {f.name for f in counts.schema.fields if isinstance(f.dataType, StringType)}

    def candidate(i: int, c: str) -> Column:
        value = F.col(c)
        return F.struct(
            F.lit(i).alias("column"),
            (F.when(value != "", value) if c in text else F.lit(None).cast("string")).alias("text"),
            (F.lit(None).cast("long") if c in text else value.cast("long")).alias("number"),
        )

    values = counts.select(*by, "n", F.inline(F.array(*[candidate(i, c) for i, c in enumerate(columns)])))
    totals = (
        values.filter(F.col("text").isNotNull() | F.col("number").isNotNull())
        .groupBy(*by, "column", "text", "number")
        .agg((-F.sum("n")).alias("rank"))
    )
    best = [
        F.min(F.when(F.col("column") == i, F.struct("rank", "text", "number"))).alias(f"best_{i}")
        for i in range(len(columns))
    ]
    return totals.groupBy(*by).agg(*best).select(
        *by, *[F.col(f"best_{i}")["text" if c in text else "number"].alias(c) for i, c in enumerate(columns)]
    )
