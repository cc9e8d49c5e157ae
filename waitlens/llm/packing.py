"""Packing tokenised documents into fixed-length training sequences.

Harmonic packing: a piece of length ``s`` belongs to the class
``k = capacity // s``, and ``k`` pieces of one class always fit one sequence,
whatever their exact lengths.  So every worker can number its own pieces per
class, and a sequence is simply the next ``k`` numbers: no worker needs to know
what the others hold.  Only the number of pieces per worker and class is
gathered, to let the numbering go on from one worker to the next.

Documents may be cut, which removes nearly all padding: a document gives whole
sequences first, and its rest is cut to lengths that fill a sequence of their
class to within ``slack`` tokens.  What is left at the end, less than one
sequence of each class at any corpus size, is packed first-fit by length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitlens.llm.corpus import read_table, stored, texts

END_OF_TEXT = 0

#: How the vocabulary's texts are split before merging.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@lru_cache(maxsize=1)
def tokenizer(folder: str, name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, f"{name}.json"))


@lru_cache(maxsize=2)
def encoder(folder: str, name: str):
    """``text -> ids`` of the byte-level vocabulary ``name`` in ``folder``.

    The rank file gives the same ids as the tokenizer file many times faster;
    a text that spells out a special token goes to the tokenizer itself.
    """
    import tiktoken

    special = [t.content for t in tokenizer(folder, name).get_added_tokens_decoder().values()]
    # Few texts need the tokenizer itself, so it does not stay in memory for them.
    tokenizer.cache_clear()
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in f)}
    fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return tokenizer(folder, name).encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut(length: int, capacity: int, slack: int) -> list[int]:
    """Lengths to cut a document of ``length`` tokens into."""
    sizes = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        per_sequence = capacity // rest
        size = rest
        if capacity - per_sequence * rest > slack:
            size = capacity // (per_sequence + 1)
        sizes.append(size)
        rest -= size
    return sizes


_PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "worker int, per_sequence int, number long"
)


def token_pieces(
    docs: DataFrame,
    tokenizer_dir: str | None,
    vocabulary: str,
    capacity: int,
    slack: int,
    with_ids: bool,
    batch_tokens: int = 250_000,
) -> DataFrame:
    """The pieces of all documents, numbered per worker and class.

    A worker hands on its pieces whenever they hold ``batch_tokens`` tokens.
    """

    schema = _PIECE + (", ids array<int>" if with_ids else "")

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, columns)], names)

    names = [c.split()[0] for c in schema.split(", ")]
    types = {"worker": pa.int32(), "per_sequence": pa.int32(), "ids": pa.list_(pa.int32())}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary)
        worker, numbers = TaskContext.get().partitionId(), {}
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.array(encode(text.as_py()) + [END_OF_TEXT], dtype="<u4")
                start = 0
                for size in cut(len(ids), capacity, slack):
                    k = capacity // size
                    own = ids[start : start + size]
                    number = numbers.get(k, 0)
                    numbers[k] = number + 1
                    row = (doc_id, start, size, zlib.crc32(own.tobytes()), len(ids), worker, k, number)
                    rows.append(row + (own.astype("int32"),) if with_ids else row)
                    start += size
                held += len(ids)
                if held >= batch_tokens:
                    yield table(rows)
                    rows, held = [], 0
        yield table(rows)

    return texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(pieces, schema)


def _first_fit(capacity: int):
    def fill(rest: pa.Table) -> pa.Table:
        rest = rest.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        room: list[int] = []
        place = []
        for size in rest.column("length").to_pylist():
            at = next((i for i, free in enumerate(room) if free >= size), len(room))
            if at == len(room):
                room.append(capacity)
            room[at] -= size
            place.append(at)
        at = rest.schema.get_field_index("sequence_id")
        return rest.set_column(at, "sequence_id", pc.add(rest.column("sequence_id"), pa.array(place, pa.int64())))

    return fill


def pack(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    vocabulary: str = "byte_bpe_50k",
    capacity: int = 1024,
    slack: int = 16,
    with_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence; with ``with_ids`` also the piece's ``ids``.
    Each document ends with token 0, so a null or empty text is one token.
    Repeated rows are packed as often as they occur.  ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = stored(
        token_pieces(docs, tokenizer_dir, vocabulary, capacity, slack, with_ids), "token_pieces"
    )
    per_worker = pieces.groupBy("per_sequence", "worker").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("per_sequence").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_worker.withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0)))
    classes = shifts.groupBy("per_sequence").agg(
        F.expr("sum(n) div per_sequence").alias("full")
    )
    # At most `capacity` classes, so neither window below grows with the corpus.
    earlier = Window.orderBy("per_sequence").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("per_sequence").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    classes = classes.select(
        "per_sequence",
        "full",
        F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("first"),
        F.sum("full").over(whole).alias("sequences"),
    )
    numbered = (
        pieces.join(shifts.drop("n"), ["per_sequence", "worker"])
        .join(F.broadcast(classes), "per_sequence")
        .withColumn("number", F.col("number") + F.col("shift"))
        .withColumn("bin", F.expr("number div per_sequence"))
    )
    keep = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    full = numbered.filter("bin < full").select(*keep, (F.col("first") + F.col("bin")).alias("sequence_id"))
    rest = numbered.filter("bin >= full").select(*keep, F.col("sequences").alias("sequence_id"))
    rest = rest.groupBy("sequence_id").applyInArrow(_first_fit(capacity), full.schema)
    ahead = (
        Window.partitionBy("sequence_id")
        .orderBy("doc_id", "start", "ids_crc32")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = full.unionByName(rest).withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
    first = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return placed.select(*first, *["ids"] * with_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read_table(spark, folder, "documents"))
