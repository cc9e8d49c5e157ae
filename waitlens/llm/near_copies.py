"""Documents that share most of their word n-grams (a Jaccard join).

Two sets of a given similarity differ in a bounded number of n-grams.  If each
set is cut into more parts than that, by ranges of fingerprints, some part is
the same in both.  Equal parts therefore bring together every pair that may be
similar; what they connect is a *family*, and only families are searched.  Parts
are cut by classes of set sizes, and a set that can be similar to one of the next
class is in a family of each.  So families don't chain from class to class.

Similar sets have several parts in common, not just one.  Sets in which too few
parts occur anywhere else are left out before families are formed; those that only
share a common passage thus never reach the search.

The search in a family is a T-occurrence search over inverted lists, from
n-gram to documents.  A similar document must be on at least T of a document's
lists.  All but the T - 1 longest lists are merged, which finds every
candidate, and the long ones are only probed for the candidates (DivideSkip).
Candidates that are already connected are passed over, and a large family is
searched in pairs of slices, so that no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm import recurrence as r
from waitlens.llm.corpus import keep_one, read_table, scratch, stored
from waitlens.llm.graphs import components

_LOWER = r.byte_values(np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)))


def gram_sets(block: r.Block, words: int, chosen: list[int] | None = None) -> Iterator[np.ndarray]:
    """Ascending fingerprints of each document's n-grams; a shorter text is one n-gram."""
    begin, end, owner = r.word_edges(block)
    prefixes = r.Prefixes(r.Prefixes(_LOWER[block.data]).spans(begin, end))
    grams = prefixes.runs(words)
    edges = np.searchsorted(owner, np.arange(len(block.doc_ids) + 1))
    for i in range(len(block.doc_ids)) if chosen is None else chosen:
        a, b = edges[i], edges[i + 1]
        if b - a < words:
            yield prefixes.spans(edges[i : i + 1], edges[i + 1 : i + 2])[: b - a]
        else:
            yield np.unique(grams[a : b - words + 1])


@lru_cache(maxsize=256)
def _size_class(size: int, least: Fraction) -> tuple[int, int]:
    """The class of sets of this size: its smallest size and that of the next class."""
    low = 1
    while True:
        high = max(low + 1, ceil(low / least), ceil(low * 5 / 4))
        if size < high:
            return low, high
        low = high


@lru_cache(maxsize=256)
def _parts(low: int, high: int, least: Fraction) -> tuple[np.ndarray, int, int]:
    """Where sets of a class are cut, how many equal parts similar ones have, and what size counts as small."""
    differ = int(2 * (high - 1) * (1 - least) / (1 + least))
    n = differ + 1 + differ // 5
    cuts = np.array([(i << 64) // n for i in range(1, n)], np.uint64)
    return cuts, n - differ, int(low * least / n) // 4


def part_keys(grams: np.ndarray, least: Fraction) -> list[tuple[np.ndarray, int]]:
    """Keys in the set's own size class and in the next one, and how many of them similar sets share.

    Two sets of similarity ``least`` share at least that many keys in the class of
    the larger.  A set has keys in the next class only if it can be similar to a
    set there.
    """
    if not len(grams):
        return [(grams, 1), (grams, 1)]
    low, high = _size_class(len(grams), least)
    classes = [(low, high)]
    if len(grams) >= least * high:
        classes.append(_size_class(high, least))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(r.mixed(grams.copy()))])
    keys = []
    for low, high in classes:
        cuts, equal, small = _parts(low, high, least)
        at = np.concatenate([[0], np.searchsorted(grams, cuts), [len(grams)]])
        own = sums[at[1:]] - sums[at[:-1]] + np.arange(low, low + len(at) - 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        # Small parts are often equal by chance. They are needed only if all equal parts may be small.
        large = np.diff(at) > small
        others = equal - int((~large).sum())
        # A partner may have left out its small parts, so that any number of large ones remains.
        keys.append((r.mixed(own[large]), others) if others > 0 else (r.mixed(own), 1))
    return [*keys, (grams[:0], 1)][:2]


def first_holders(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once with the smallest row that has it, and links (row, smallest row) between different rows."""
    order = np.lexsort((rows, keys))
    keys, rows = keys[order], rows[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    first = np.repeat(rows[new], np.diff(np.append(new, len(keys))))
    apart = rows != first
    return keys[new], rows[new], np.unique(np.stack([rows[apart], first[apart]]), axis=1)


def similar_sets(sets: list[np.ndarray], least: Fraction) -> list[tuple[int, int]]:
    """Links between sets of similarity ``least`` or more that connect all that such links connect."""
    sizes = np.array([len(s) for s in sets])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    # One sort numbers the n-grams and yields their lists; large arrays go as soon as they can.
    ascending = np.concatenate(sets)
    order = np.argsort(ascending, kind="stable")
    ascending = ascending[order]
    numbers = np.zeros(len(order), np.int32)
    np.cumsum(ascending[1:] != ascending[:-1], out=numbers[1:])
    del ascending
    lengths = np.bincount(numbers)
    grams = np.empty_like(numbers)
    grams[order] = numbers
    holders = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order, numbers
    starts = np.cumsum(lengths) - lengths
    group = np.arange(len(sets))
    weight = np.add.reduceat(lengths[grams], edges[:-1])
    links = []
    for x in np.argsort(-weight, kind="stable"):
        own = grams[edges[x] : edges[x + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        merged = len(own) - ceil(least * len(own)) + 1
        lists = [holders[starts[g] : starts[g] + lengths[g]] for g in own[:merged]]
        counts = np.bincount(np.concatenate(lists), minlength=len(sets))
        # A partner must be on so many lists that the long ones alone don't do.
        needed = -(-(sizes + sizes[x]) * least.numerator // (least.numerator + least.denominator))
        near = counts > np.maximum(0, needed - (len(own) - merged) - 1)
        probed = np.sort(own[merged:])
        for y in np.flatnonzero(near & (group != group[x])):
            if group[y] == group[x]:
                continue
            other = grams[edges[y] : edges[y + 1]]
            at = np.searchsorted(other, probed)
            shared = counts[y] + (other[np.minimum(at, len(other) - 1)] == probed).sum()
            if shared >= least * (sizes[x] + sizes[y] - shared):
                links.append((int(x), int(y)))
                group[group == group[y]] = group[x]
        if (group == group[0]).all():
            break
    return links


def near_copy_groups(
    docs: DataFrame, words: int = 5, similarity: str = "0.8", slice_grams: int = 1_000_000
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked if the Jaccard similarity of their sets of ``words``
    consecutive words is ``similarity`` or more (0.5 at least; a decimal, taken
    exactly).  ``component_id`` is the smallest ``doc_id`` that links lead to.
    Letters A-Z are compared without case.  Null and empty texts have no set
    and no links.  Repeated rows are all returned.
    """
    named = _stored_groups(docs, words, Fraction(similarity), slice_grams)
    least_id = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least_id, "component").select("doc_id", "n_shingles", "component_id")


def _stored_groups(docs: DataFrame, words: int, least: Fraction, slice_grams: int = 1_000_000) -> DataFrame:
    if not Fraction(1, 2) <= least <= 1:
        raise ValueError("similarity must be between 0.5 and 1")
    with scratch(docs.sparkSession):
        return stored(_groups(docs, words, least, slice_grams), "near_copies", keep=True)


#: Of each block its documents, and the keys of each document's set in two size classes.
_DESCRIBED_SQL = (
    "block long, docs array<struct<row:long,doc_id:long,n_shingles:long,whole:binary,sha:binary>>, "
    "sizes array<int>, needed array<int>, keys binary"
)
_DOC = pa.struct([*((n, pa.int64()) for n in ("row", "doc_id", "n_shingles")), ("whole", pa.binary()), ("sha", pa.binary())])
_INTS = pa.list_(pa.int32())
_DESCRIBED = pa.schema(
    [("block", pa.int64()), ("docs", pa.list_(_DOC)), ("sizes", _INTS), ("needed", _INTS), ("keys", pa.binary())]
)


def _groups(
    docs: DataFrame, words: int, least: Fraction, slice_grams: int
) -> DataFrame:
    """Of each document ``doc_id``, ``sha`` of its text, ``n_shingles`` and ``component``, the same for all that links connect."""
    blocks = r.text_blocks(docs)
    bits = r.bucket_bits(blocks)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch.slice(i, 1).to_pylist()[0]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block, docs, keys = r.Block(row), [], []
            for at, (doc_id, s) in enumerate(zip(row["doc_ids"], gram_sets(block, words))):
                text = block.data[block.starts[at] : block.ends[at]]
                docs.append(
                    {
                        "row": (block.number << 20) + at,
                        "doc_id": doc_id,
                        "n_shingles": len(s),
                        "whole": np.array([r.mixed(s.copy()).sum(), r.mixed(s + np.uint64(1)).sum()], np.uint64).tobytes(),
                        "sha": sha256(text).digest(),
                    }
                )
                keys += part_keys(s, least)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": block.number,
                        "docs": docs,
                        "sizes": [len(k) for k, _ in keys],
                        "needed": [n for _, n in keys],
                        "keys": b"".join(k.tobytes() for k, _ in keys),
                    }
                ],
                _DESCRIBED,
            )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            keys = np.unique(np.frombuffer(row["keys"], "<u8"))
            yield r.questions(row["block"], keys, np.empty(0, np.int64), bits, short=True)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shared keys of the sets that have enough of them, with the first set that has each."""
        for row in rows_of(batches):
            keys, sizes = np.frombuffer(row["keys"], "<u8"), np.array(row["sizes"], np.int64)
            _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
            shared = ((r.all_codes(row["codes"]) > 0) | (counts > 1))[which]
            # A set is one node in its own size class and another in the next.
            node = np.repeat(np.arange(len(sizes)), sizes)
            enough = np.bincount(node, shared, len(sizes)) >= np.array(row["needed"])
            sent = shared & enough[node]
            keys, first, links = first_holders(keys[sent], (row["block"] << 21) + node[sent])
            yield r.questions(0, keys, first, bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1], pa.int32()), pa.array([0], pa.int64()), pa.array([links[0].tobytes()]), pa.array([links[1].tobytes()])],
                ["bucket", "block", "keys", "tags"],
            )

    def meet(table: pa.Table) -> pa.Table:
        """Each row that sent a part, with the smallest row that sent the same."""
        keys, rows, _ = r.received(table)
        if table.column("bucket")[0].as_py() >= 0:
            pairs = first_holders(keys, rows)[2]
        else:
            pairs = np.unique(np.stack([keys.astype(np.int64), rows]), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    described = stored(blocks.mapInArrow(describe, _DESCRIBED_SQL), "gram_sets")
    rows = described.select(F.inline("docs"))
    known = stored(r.answers(described.select("block", "keys").mapInArrow(ask, r.QUESTION), r.several, short=True), "shared_parts")
    asked = described.drop("docs").join(known, "block", "left").mapInArrow(connect, r.QUESTION)
    salt = F.when(F.col("bucket") < 0, F.spark_partition_id()).otherwise(0)
    families = components(asked.groupBy("bucket", salt.alias("salt")).applyInArrow(meet, "a long, b long"))

    # Of equal sets one stands for all.
    same = stored(
        rows.filter("n_shingles > 0").groupBy("n_shingles", "whole").agg(F.min("row").alias("first")), "different_sets"
    )
    in_class = F.col("node").bitwiseAND(F.lit(1)) == 0
    families = families.select(F.shiftright("node", 1).alias("first"), "component", in_class.alias("in_class"))
    members = same.join(families, "first").select("first", "n_shingles", "component", "in_class")
    slices = (
        members.groupBy("component")
        .agg(
            F.count("*").alias("n"),
            F.max("in_class").alias("in_class"),
            F.ceil(F.sum("n_shingles") / slice_grams).cast("int").alias("slices"),
        )
        # Without a set of the class itself, all members also meet in the class before.
        .filter("n > 1 and in_class")
        .drop("in_class")
    )
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("slices") - 2)))
    placed = (
        members.join(slices, "component")
        .withColumn("own", F.pmod(F.xxhash64("first"), F.col("slices")).cast("int"))
        .select("first", "component", "own", "slices", other.alias("other"))
        .withColumn("other", F.when(F.col("slices") == 1, 0).otherwise(F.col("other") + (F.col("other") >= F.col("own")).cast("int")))
        .select(
            F.shiftright("first", 20).alias("block"),
            F.struct(
                F.col("first").bitwiseAND(F.lit((1 << 20) - 1)).alias("at"),
                "component",
                F.least("own", "other").alias("low"),
                F.greatest("own", "other").alias("high"),
            ).alias("place"),
        )
        .groupBy("block")
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block, places = r.Block(row), row["places"]
                chosen = sorted({p["at"] for p in places})
                sets = dict(zip(chosen, (s.tobytes() for s in gram_sets(block, words, chosen))))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([p["component"] for p in places], pa.int64()),
                        pa.array([p["low"] for p in places], pa.int32()),
                        pa.array([p["high"] for p in places], pa.int32()),
                        pa.array([(block.number << 20) + p["at"] for p in places], pa.int64()),
                        pa.array([sets[p["at"]] for p in places], pa.binary()),
                    ],
                    ["component", "low", "high", "row", "grams"],
                )

    def search(table: pa.Table) -> pa.Table:
        own = table.column("row").to_numpy()
        found = similar_sets([np.frombuffer(g.as_buffer(), "<u8") for g in table.column("grams")], least)
        return pa.table({"a": pa.array([own[x] for x, _ in found], pa.int64()), "b": pa.array([own[y] for _, y in found], pa.int64())})

    sets = blocks.join(placed, "block").mapInArrow(fetch, "component long, low int, high int, row long, grams binary")
    linked = components(sets.groupBy("component", "low", "high").applyInArrow(search, "a long, b long"))
    group = rows.join(same, ["n_shingles", "whole"], "left").join(linked, F.col("first") == F.col("node"), "left")
    return group.select("doc_id", "sha", "n_shingles", F.coalesce("component", "first", "row").alias("component"))


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: str = "0.8") -> DataFrame:
    """``docs`` with one document of each group of near copies (see :func:`near_copy_groups`).

    The one with the smallest ``doc_id`` stays, or if several have it, any of
    them.  Null and empty texts all stay.
    """
    named = _stored_groups(docs, words, Fraction(similarity))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "sha")
    kept = named.groupBy("component").agg(F.min(order).alias("kept"), F.count(F.lit(1)).alias("size"))
    judged = named.filter("n_shingles > 0").join(kept.filter("size > 1"), "component")
    is_kept = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("sha") == F.col("kept.sha"))
    return keep_one(docs, F.unhex(F.sha2(F.coalesce(docs["text"], F.lit("")), 256)), judged.withColumn("kept", is_kept))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their distinct 3-word sequences."""
    return near_copy_groups(read_table(spark, folder, "documents"), 3, "0.9")
