"""Documents that contain test items, found by greedy string tiling.

A test item and a document are compared as sequences of words.  The longest
stretch of words that both still have unmarked becomes a *tile* and is marked
in both, again and again, until no common stretch of ``least`` words is left.
The share of the item that tiles cover tells how much of it the document
holds, in whatever order its parts appear.

The items are taken in blocks of bounded size, and each block travels to the
documents, so texts are never shuffled and the cost of one document does not
depend on how many others hold the same passage.  A seed index of the block's
runs of ``least`` words passes over the documents that share none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.corpus import read_table, stored, texts

_WORD = re.compile(r"\w+")
_BASE, _MOD = 1_000_003, (1 << 61) - 1

Tile = tuple[int, int, int]


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _free_windows(tokens: list[int], marked: bytearray, size: int) -> Iterator[tuple[int, int]]:
    """Rolling Karp-Rabin hash and start of each unmarked window of ``size`` tokens."""
    lead = pow(_BASE, size - 1, _MOD)
    value = run = 0
    for end, token in enumerate(tokens):
        if marked[end]:
            value = run = 0
            continue
        if run == size:
            value -= tokens[end - size] * lead
            run -= 1
        value = (value * _BASE + token) % _MOD
        run += 1
        if run == size:
            yield value, end - size + 1


def tile(item: list[int], text: list[int], least: int) -> list[Tile]:
    """Greedy tiles of two token sequences, as (start in item, start in text, length).

    Of equally long matches the first in the item, then in the text, is taken.
    A match holds shorter ones, so halving finds the longest length that is left.
    """
    in_item, in_text = bytearray(len(item)), bytearray(len(text))
    tiles: list[Tile] = []
    runs = [len(list(run)) for common, run in groupby(text, set(item).__contains__) if common]

    def matches(size: int) -> Iterator[tuple[int, int]]:
        places = defaultdict(list)
        for value, start in _free_windows(item, in_item, size):
            places[value].append(start)
        for value, at in _free_windows(text, in_text, size) if places else ():
            for start in places.get(value, ()):
                if item[start : start + size] == text[at : at + size]:
                    yield start, at

    most = min(len(item), max(runs, default=0))
    while most >= least:
        # The longest match has from ``low`` to ``most`` tokens, if there is one.
        low = least - 1
        while low < most:
            middle = (low + most + 1) // 2
            low, most = (middle, most) if any(True for _ in matches(middle)) else (low, middle - 1)
        if most < least:
            break
        for start, at in sorted(matches(most)):
            if not any(in_item[start : start + most]) and not any(in_text[at : at + most]):
                in_item[start : start + most] = in_text[at : at + most] = b"\1" * most
                tiles.append((start, at, most))
        most -= 1
    return tiles


class TestItems:
    """A block of test items with its seed index."""

    def __init__(self, items: list[tuple[int, str]], least: int) -> None:
        self.least = least
        self.vocabulary: dict[str, int] = {}
        self.items = []
        self.seeds: dict[tuple[int, ...], list[int]] = defaultdict(list)
        for item_id, text in items:
            tokens = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            for i in range(len(tokens) - least + 1):
                holders = self.seeds[tuple(tokens[i : i + least])]
                if not holders or holders[-1] != len(self.items):
                    holders.append(len(self.items))
            self.items.append((item_id, tokens))

    def matches(self, text: str, coverage: float) -> list[tuple[int, float, list[Tile]]]:
        """Items of which ``text`` covers ``coverage`` or more, with their tiles."""
        known = self.vocabulary.get
        tokens = [known(w, 0) for w in words(text)]
        shared = defaultdict(set)
        run = 0
        for end, token in enumerate(tokens, 1):
            run = run + 1 if token else 0
            if run >= self.least:
                for i in self.seeds.get(tuple(tokens[end - self.least : end]), ()):
                    shared[i].update(range(end - self.least, end))
        out = []
        for i, places in shared.items():
            item_id, item = self.items[i]
            # A gap in the places gets a word of no item, so that no tile spans it.
            near: list[int] = []
            where: list[int] = []
            for p in sorted(places):
                if where and p != where[-1] + 1:
                    near.append(0)
                    where.append(-2)
                near.append(tokens[p])
                where.append(p)
            tiles = [(a, where[b], n) for a, b, n in tile(item, near, self.least)]
            share = sum(n for _, _, n in tiles) / len(item)
            if share >= coverage:
                out.append((item_id, share, tiles))
        return out


def item_blocks(benchmark: DataFrame, least: int, block_chars: int) -> Iterator[TestItems]:
    """The test items in blocks of at most ``block_chars`` characters (or one item)."""
    block, size = [], 0
    rows = benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    for item_id, text in rows.toLocalIterator():
        if block and size + len(text) > block_chars:
            yield TestItems(block, least)
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield TestItems(block, least)


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least: int = 5,
    coverage: float = 0.6,
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Pairs of a document and a test item of which it covers ``coverage`` or more.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (in words).
    Words are compared without case or punctuation.  Null and empty texts
    match nothing, nor do items shorter than ``least`` words; a repeated
    document gives repeated pairs.
    """
    spark = docs.sparkSession
    schema = (
        "doc_id long, item_id long, coverage double, "
        "tiles array<struct<item_start:int,text_start:int,length:int>>"
    )
    body = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    found = spark.createDataFrame([], schema)
    for block in item_blocks(benchmark, least, block_chars):
        found = found.unionByName(stored(body.mapInArrow(_finder(spark, block, coverage), schema), "leaks"))
    return found


def _finder(spark: SparkSession, block: TestItems, coverage: float):
    sent = spark.sparkContext.broadcast(block)
    fields = pa.struct([("item_start", pa.int32()), ("text_start", pa.int32()), ("length", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id.as_py(), item_id, share, [dict(zip(fields.names, t)) for t in tiles])
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                for item_id, share, tiles in sent.value.matches(text.as_py(), coverage)
            ]
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.float64(), pa.list_(fields)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "item_id", "coverage", "tiles"],
            )

    return find


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a test item."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that contain an item of the benchmark, one row per item."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
