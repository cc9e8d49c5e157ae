"""How often each document enters a training mix that gives every source its share.

A source's budget is a number of words.  Whole copies of the source use up most
of it; for the rest, documents are taken in the order of a hash of their id and
text.  The hash up to which they are taken is found without sorting documents:
words are summed by source and leading hash bits, the bucket in which the budget
ends is split by the next bits, and so on.  Only that bucket is read again.

The same document has the same hash in every run, so a mix with a smaller
budget is contained in one with a larger budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.corpus import read_table, scratch, stored

#: Hash bits that split a bucket, and how often one is split. Few documents share all 48 bits.
_BITS = 16
_LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``, the words that each source gives to the mix.

    Together the sources give ``share`` times all words, in proportion to their
    weights, but each at most ``most`` times its own; what it can't give goes to
    the others in the same way.  ``weights`` repeat over the sources in order of
    code point, a missing source last.

    Filling all sources to a common level does that: ``target`` is the weight
    times the level, or the most that the source can give.  Supposing that the
    sources that are full first are full gives a level at most as high as the
    real one, and the real one if the supposition holds.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    known = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("limit"))
    )
    full_before = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full_before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_before), F.lit(0.0))
    return (
        known.withColumn("level", left / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))
    )


def _leading(bits: int) -> Column:
    """The leading bits of ``hash``."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """By source: how many whole copies it gives, and the hash bucket in which the rest of its budget ends.

    ``edge`` is that bucket, ``rest`` the words to take of it and ``edge_size`` all its words.
    """
    # A source without words is divided by 1.
    targets = targets.withColumns(
        {"budget": F.round("target").cast("long"), "one_copy": F.greatest("source_size", F.lit(1))}
    )
    bounds = targets.select(
        F.col("source").alias("from_source"),
        "source_size",
        "target",
        F.expr("budget div one_copy").alias("copies"),
        F.expr("budget % one_copy").alias("rest"),
        F.lit(0).cast("long").alias("edge"),
        F.col("source_size").alias("edge_size"),
    )
    bounds, inside = stored(bounds, "mix_bounds"), sizes
    for level in range(_LEVELS):
        known = bounds.select("from_source", "edge", "rest")
        same = F.col("source").eqNullSafe(F.col("from_source")) & (_leading(level * _BITS) == F.col("edge"))
        inside = inside.join(known, same).select("source", "hash", "size", "rest")
        if level:
            inside = stored(inside, "mix_edges")
        buckets = inside.groupBy("source", _leading((level + 1) * _BITS).alias("next_edge")).agg(
            F.sum("size").alias("bucket_size"), F.first("rest").alias("rest")
        )
        up_to = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("next_edge"))
        before = F.col("up_to") - F.col("bucket_size")
        ends = (
            buckets.withColumn("up_to", up_to)
            .filter((before <= F.col("rest")) & (F.col("rest") < F.col("up_to")))
            .select(F.col("source").alias("s"), "next_edge", "bucket_size", (F.col("rest") - before).alias("next_rest"))
        )
        # A source without words has no such bucket, and nothing to take.
        bounds = stored(
            bounds.join(ends, F.col("from_source").eqNullSafe(F.col("s")), "left").select(
                "from_source", "source_size", "target", "copies",
                F.coalesce("next_rest", F.lit(0)).alias("rest"),
                F.coalesce("next_edge", F.lit(0)).alias("edge"),
                F.coalesce("bucket_size", F.lit(0)).alias("edge_size"),
            ),
            "mix_bounds", keep=level == _LEVELS - 1,
        )
        inside = inside.drop("rest")
    return bounds


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2
) -> DataFrame:
    """How many words of each document a mix takes that brings every source to its target.

    Returns ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (of its
    source, see :func:`source_targets`), ``taken`` and ``source``.  ``taken`` is a
    multiple of ``size``, except where a source's budget ends: that document is
    also taken in part, from its beginning.  Rows that repeat ``doc_id`` and text
    are taken alike.

    A null text has no words.  Documents without a source form one of their own.
    No documents, no rows.
    """
    if not 0 < share <= most:
        raise ValueError("share must be above 0 and at most the number of repeats")
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id",
        "source",
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("size"),
        F.xxhash64("doc_id", text).alias("hash"),
    )
    with scratch(docs.sparkSession):
        sizes = stored(counted, "word_counts", keep=True)
        bounds = _thresholds(sizes.select("source", "hash", "size"), source_targets(sizes, weights, share, most))
    own = _leading(_LEVELS * _BITS)
    more = (
        F.when(own < F.col("edge"), F.col("size"))
        .when((own == F.col("edge")) & (F.col("edge_size") > 0), F.round(F.col("size") * F.col("rest") / F.col("edge_size")))
        .otherwise(0)
        .cast("long")
    )
    return sizes.join(bounds, F.col("source").eqNullSafe(F.col("from_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + more).alias("taken"), "source"
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source: one and a half times the corpus, no document more than twice."""
    return mix(read_table(spark, folder, "documents"))
