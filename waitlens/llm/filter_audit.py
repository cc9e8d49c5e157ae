"""What each quality filter of a chain removes, in every order of the filters.

A document that fails some filters survives exactly those subsets of filters
that hold none of them.  Five filters have 32 subsets, so one 32-bit word says
which subsets a document survives.  Adding up these words bit by bit gives the
number of survivors of every subset, and from those 32 numbers follows what any
filter removes at any place of any order.

The bits are added with carry-save adders: three words of one weight become one
word of that weight and one of twice the weight, for all 32 subsets at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.corpus import read_table, scratch, stored

#: Each filter is one bit of a document's ``fails``, in this order.
FILTERS = "ABCDE"
_SUBSETS = np.arange(1 << len(FILTERS), dtype=np.uint32)
#: By ``fails``: the word whose bit S is set if the document survives subset S.
SURVIVAL_WORDS = (((_SUBSETS[:, None] & _SUBSETS) == 0).astype(np.uint32) << _SUBSETS).sum(axis=1, dtype=np.uint32)


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``fails``, whose bits say which filters each document fails.

    A: fewer than 100 words.  B: fewer than 80% of the words are distinct.
    C: over 10% of the characters are capital letters A-Z.  D: one of ``#$%&*|``
    occurs.  E: a document with a smaller ``doc_id`` has the same text.

    A null text is empty and a null ``part`` is the empty string.  A document
    without ``doc_id`` does not fail E.  Repeated rows are all returned.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select(
        F.col("doc_id"),
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        text.alias("text"),
        F.regexp_extract_all(text, F.lit(r"[^ \t-\r]+"), 0).alias("words"),
    )
    n = F.size("words")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    judged = stored(
        read.select(
            "doc_id",
            "part",
            _bits(
                n < 100,
                100 * F.size(F.array_distinct("words")) < 80 * n,
                100 * capitals.cast("long") > 10 * F.length("text").cast("long"),
                F.col("text").rlike("[#$%&*|]"),
            ).alias("fails"),
            F.unhex(F.sha2("text", 256)).alias("sha"),
        ),
        "failed_filters",
    )
    # Copies collapse before they meet, and what is joined then is one row for each id.
    first = judged.groupBy("sha").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    late = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["doc_id", "sha"], "left").select(
        "doc_id", "part", (F.col("fails") + F.when(late, 16).otherwise(0)).alias("fails")
    )


def _bits(*conditions: Column) -> Column:
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carried = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n : 2 * n], words[2 * n : 3 * n]
            either = a ^ b
            carried.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * n :]])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carried), 2 * weight
    return counts


def subset_survivors(judged: DataFrame) -> DataFrame:
    """By ``part``, the documents that survive each subset of filters.

    ``judged`` holds ``part``, ``fails``, ``good`` and ``toxic`` of each document.
    Returns the arrays ``kept``, ``good_kept`` and ``toxic_kept``; place S is the
    subset whose filters are the bits of S.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            good, toxic, fails = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic", "fails"))
            group = parts.indices.to_numpy().astype(np.int64) * 4 + good * 2 + toxic
            order = np.argsort(group, kind="stable")
            groups, starts = np.unique(group[order], return_index=True)
            words = np.split(SURVIVAL_WORDS[fails[order]], starts[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    parts.dictionary.take(pa.array(groups // 4)),
                    pa.array(groups % 4 >= 2),
                    pa.array(groups % 2 == 1),
                    pa.array([positional_counts(w) for w in words[: len(groups)]], pa.list_(pa.int64())),
                ],
                ["part", "good", "toxic", "counts"],
            )

    counted = judged.select("part", "fails", "good", "toxic").mapInArrow(
        add_up, "part string, good boolean, toxic boolean, counts array<long>"
    )
    by_subset = (
        counted.select("part", "good", "toxic", F.posexplode("counts").alias("subset", "n"))
        .groupBy("part", "subset")
        .agg(
            F.sum("n").alias("kept"),
            F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good_kept"),
            F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic_kept"),
        )
    )
    rows = F.array_sort(F.collect_list(F.struct("subset", "kept", "good_kept", "toxic_kept")))
    return by_subset.groupBy("part").agg(rows.alias("s")).select("part", "s.kept", "s.good_kept", "s.toxic_kept")


def _all_steps() -> str:
    """Every step of every order: its filter, and the subsets applied before and after it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        name, applied = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": name, "step": step, "own": 1 << i, "before": applied, "after": applied | 1 << i})
            applied |= 1 << i
    return json.dumps(steps)


def _removed(kept: str) -> Column:
    return F.col(kept)[F.col("before")] - F.col(kept)[F.col("after")]


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter removes in each part of the corpus, at each step of each order.

    One row per ``part``, ``filter_order`` and ``step``.  ``kept`` and
    ``removed`` count documents after and at this step, ``redundant`` those that
    fail its filter but were gone before, ``unique_fails`` those that fail no
    other filter.  ``good_lost`` and ``toxic_lost`` are the removed documents
    labelled so; documents without a label are neither.  ``shapley`` is what the
    filter removes summed over all orders, its fair share of the loss times their number.

    No documents, no rows.  If ``labels`` repeats a ``doc_id``, any of its rows can mark it.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    with scratch(docs.sparkSession):
        judged = failed_filters(docs, part).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
        survivors = stored(subset_survivors(judged), "survivors", keep=True)

    every = F.from_json(
        F.lit(_all_steps()), "array<struct<filter_order:string,step:int,own:int,before:int,after:int>>"
    )
    everything = len(_SUBSETS) - 1
    failing = F.col("kept")[0] - F.col("kept")[F.col("own")]
    steps = survivors.select("*", F.inline(every)).select(
        "part",
        "filter_order",
        "step",
        F.col("kept")[F.col("after")].alias("kept"),
        _removed("kept").alias("removed"),
        (failing - _removed("kept")).alias("redundant"),
        (F.col("kept")[everything - F.col("own")] - F.col("kept")[everything]).alias("unique_fails"),
        _removed("good_kept").alias("good_lost"),
        _removed("toxic_kept").alias("toxic_lost"),
        "own",
    )
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over all documents, by language."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
