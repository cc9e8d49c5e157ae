"""Exact duplicates through an extendible-hash index on shared files.

Each text has a 64-bit key.  The key's leading bits are its *slot*; a small
directory maps slots to buckets.  The directory starts with one bucket and
doubles: a bucket that holds more than ``capacity`` keys splits in two by one
more bit, until it fits or ``max_depth`` bits are used up (a bucket that is
still overfull is left long).  The directory never exceeds ``2 ** max_depth``
rows, so it can be broadcast at any corpus size.

Texts are compared byte by byte where they meet: rows are grouped by bucket,
key *and* whole text, so two texts whose keys collide become two chained
entries.  Copies collapse inside each task before anything is shuffled, hence
a text that a third of all rows share costs one row per task.  The index is
written in key order, each file owning one range of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.corpus import keep_one, read_table, scratch, stored, texts

#: Everything but a single space that a run of white space can be.
_WIDE_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def one_spaced(text: Column) -> Column:
    """Each run of white space as one space."""
    return F.regexp_replace(text, _WIDE_SPACE, " ")


def _slot(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth)


def bucket_directory(keys: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """``slot -> bucket`` after doubling until no bucket exceeds ``capacity``.

    ``keys`` holds each key once.  A bucket is named by its first slot.
    """
    full = keys.groupBy(_slot(F.col("key"), max_depth).alias("slot")).agg(
        F.count(F.lit(1)).alias("n")
    )
    levels = full.select(
        "slot", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")
    ).withColumn("first", F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)"))
    fits = (
        levels.groupBy("depth", "first")
        .agg(F.sum("n").alias("n"), F.collect_list("slot").alias("slots"))
        .filter((F.col("n") <= capacity) | (F.col("depth") == max_depth))
    )
    return (
        fits.select(F.explode("slots").alias("slot"), "depth", "first")
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "first")).alias("b"))
        .select("slot", F.col("b.first").alias("bucket"))
    )


def copy_groups(docs: DataFrame, capacity: int = 1_000_000, max_depth: int = 12) -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns ``doc_id``, ``keep_id`` (smallest ``doc_id`` with an equal text
    after white space is normalised), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).  A null text is an empty one.
    Rows that repeat a ``doc_id`` are all returned, and count; a row without
    ``doc_id`` is kept only if no row of its group has one.
    """
    body = texts(docs).select("doc_id", one_spaced(F.col("text")).alias("body"))
    keyed = body.select("doc_id", F.xxhash64("body").alias("key"), "body")
    rows = stored(
        keyed.select("doc_id", "key", F.unhex(F.sha2("body", 256)).alias("sha")), "text_keys"
    )
    directory = F.broadcast(
        stored(bucket_directory(rows.select("key").distinct(), capacity, max_depth), "directory")
    )
    slot = _slot(F.col("key"), max_depth)
    placed = keyed.withColumn("slot", slot).join(directory, "slot")
    entries = (
        placed.groupBy("bucket", "key", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "key", F.unhex(F.sha2("body", 256)).alias("sha"), "keep_id", "group_size")
    )
    index = stored(
        entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"),
        "text_index",
    )
    return (
        rows.withColumn("slot", slot)
        .join(directory, "slot")
        .join(index, ["bucket", "key", "sha"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, that of the smallest ``doc_id``.

    Of rows that repeat both ``doc_id`` and text, or have no ``doc_id``, any one
    stays.  Rows that only share a ``doc_id`` are different documents.
    """
    with scratch(docs.sparkSession):
        judged = copy_groups(docs).select("doc_id", "kept", F.unhex("text_sha256").alias("sha"))
        return keep_one(docs, F.unhex(F.sha2(one_spaced(F.coalesce(docs["text"], F.lit(""))), 256)), judged)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents."""
    return copy_groups(read_table(spark, folder, "documents"))


#: What :func:`document_copies` returns.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t\n\x0B\f\r]+', ' ', 'g') AS body
  FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(body) AS text_sha256
FROM d WINDOW w AS (PARTITION BY body)
"""
