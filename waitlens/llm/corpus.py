"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.plans.session import fresh_location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` alone (a null text is empty), so that no other column can clash."""
    return docs.select(
        F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"), *more
    )


_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads the table instead of
    repeating the steps before it.  Within :func:`scratch` the table goes when
    the block ends, unless it is to ``keep``.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    if _scratch.get() is not None and not keep:
        _scratch.get().append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` makes in this block when it ends."""
    paths: list[str] = []
    token = _scratch.set(paths)
    try:
        yield
    finally:
        _scratch.reset(token)
        for name in paths:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def keep_one(docs: DataFrame, sha: Column, judged: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judged`` does not keep, and with one row of each that it keeps.

    ``judged`` has ``doc_id``, ``sha`` and ``kept``, one row for each judged
    document; ``sha`` is the same of ``docs``.  Both together name a document,
    so another text with the same ``doc_id`` is not touched.
    """
    named = judged.groupBy("doc_id", "kept", "sha").count()
    surplus = stored(named.filter("not kept or count > 1"), "surplus_documents", keep=True)
    same = docs["doc_id"].eqNullSafe(surplus["doc_id"]) & (sha == surplus["sha"])
    single = docs.join(surplus, same, "left_anti")
    repeated = surplus.filter("kept")
    if repeated.isEmpty():
        return single
    one = (
        docs.join(repeated, same, "left_semi")
        .groupBy(docs["doc_id"], sha.alias("sha"))
        .agg(F.first(F.struct(*[docs[f"`{c}`"] for c in docs.columns])).alias("row"))
    )
    return single.unionByName(one.select("row.*"))
