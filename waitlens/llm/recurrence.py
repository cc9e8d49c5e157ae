"""Finding which stretches of text recur, without moving texts or single keys.

Documents are kept in *blocks* of a few megabytes.  Each block turns stretches
of its texts into 64-bit fingerprints and sends them, packed and each one once,
to the buckets that own their ranges.  A bucket sorts what it gets, compares
neighbours and answers with one small code per fingerprint.  However often a
stretch occurs, a block sends it once, so frequent ones make no bucket large.

Fingerprints of different stretches are equal with a chance near 2**-60 per
pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.corpus import stored, texts

#: Stands for a missing ``doc_id``; it is greater than every other.
NO_ID = np.iinfo(np.int64).max

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20_240).integers(1, 2**63, 256).astype(np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        x = np.full(n, base, np.uint64)
        x[:1] = 1
        out.append(np.multiply.accumulate(x, out=x))
    return out[0], out[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of ``x``, which is changed in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Prefixes:
    """Fingerprints of any stretch of a sequence of numbers."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        own = self.sums[1:]
        np.multiply(values, up[: len(values)], out=own)
        np.cumsum(own, out=own)

    def runs(self, length: int) -> np.ndarray:
        """Of every stretch of ``length`` numbers, by its start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self._down[:n])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self._down[start])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


class Block:
    """The texts of some documents, in ``doc_id`` order, as one array of bytes."""

    def __init__(self, row: dict) -> None:
        self.number = row["block"]
        self.doc_ids = np.array([NO_ID if d is None else d for d in row["doc_ids"]], np.int64)
        self.ends = np.cumsum(np.array(row["sizes"], np.int64))
        self.starts = self.ends - np.array(row["sizes"], np.int64)
        size = int(self.ends[-1])
        body = pa.decompress(row["body"], size, "zstd") if size else b""
        self.data = np.frombuffer(body, np.uint8)

    def owners(self) -> np.ndarray:
        """Of each byte, the number of its document in the block."""
        return np.repeat(np.arange(len(self.ends), dtype=np.int32), self.ends - self.starts)

    def column_ids(self) -> pa.Array:
        return pa.array(self.doc_ids, pa.int64(), mask=self.doc_ids == NO_ID)


_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def word_edges(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (no ASCII white space), and the number of its document in the block."""
    letter = np.zeros(len(block.data) + 2, bool)
    letter[1:-1] = ~_SPACES[block.data]
    starts, ends = letter[1:-1] & ~letter[:-2], letter[1:-1] & ~letter[2:]
    # Words end with their document, even if no space is before the next one.
    full = block.ends > block.starts
    starts[block.starts[full]] = letter[block.starts[full] + 1]
    ends[block.ends[full] - 1] = letter[block.ends[full]]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(block.ends, begin, side="right")


def text_blocks(docs: DataFrame, size: int = 2_000_000) -> DataFrame:
    """All texts in stored blocks of about ``size`` bytes, or one document if that is longer."""

    def packed(number: int, rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: NO_ID if r[0] is None else r[0])
        body = b"".join(r[1] for r in rows)
        return pa.RecordBatch.from_pylist(
            [
                {
                    "block": number,
                    "doc_ids": [r[0] for r in rows],
                    "sizes": [len(r[1]) for r in rows],
                    "body": pa.compress(body, "zstd", asbytes=True),
                }
            ],
            pa.schema(
                [("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("body", pa.binary())]
            ),
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, held = TaskContext.get().partitionId() << 20, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                body = text.as_buffer().to_pybytes()
                if rows and held + len(body) > size:
                    yield packed(number, rows)
                    number, rows, held = number + 1, [], 0
                rows.append((doc_id, body))
                held += len(body) + 64
        if rows:
            yield packed(number, rows)

    body = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return stored(
        body.mapInArrow(pack, "block long, doc_ids array<long>, sizes array<long>, body binary"), "text_blocks"
    )


def bucket_bits(blocks: DataFrame, bucket_bytes: int = 128_000_000) -> int:
    """Binary logarithm of the number of buckets: as many as Spark shuffles to, more if they'd be large."""
    total = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0]
    least = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, (max(least, (total or 0) // bucket_bytes) - 1).bit_length())


QUESTION = "bucket int, block long, keys binary, tags binary"


def questions(number: int, keys: np.ndarray, tags: np.ndarray, bits: int, short: bool = False) -> pa.RecordBatch:
    """Rows that carry a block's ascending ``keys`` and their ``tags`` to the buckets.

    ``short`` keys lose all but 32 bits below those that name the bucket.
    """
    owners = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.flatnonzero(np.diff(owners)) + 1
    sent = ((keys << np.uint64(bits)) >> np.uint64(32)).astype("<u4") if short else keys
    own_tags = np.split(tags, edges) if len(tags) else [tags] * (len(edges) + 1)
    # Only buckets that get keys are visited, however many there are.
    parts = [
        (int(owners[at]), number, k.tobytes(), t.tobytes())
        for at, k, t in zip(np.append(0, edges), np.split(sent, edges), own_tags)
        if len(k)
    ]
    columns = list(zip(*parts)) or [()] * 4
    types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "block", "keys", "tags"]
    )


def received(table: pa.Table, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and tags of all rows of a bucket, and where each row's keys end."""
    keys = [np.frombuffer(k.as_buffer(), "<u4" if short else "<u8") for k in table.column("keys")]
    tags = [np.frombuffer(t.as_buffer(), "<i8") for t in table.column("tags")]
    return np.concatenate(keys), np.concatenate(tags), np.cumsum([len(k) for k in keys])


def answers(asked: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray], short: bool = False) -> DataFrame:
    """``block`` and ``codes``: what ``judge`` says of each key of the block, by bucket.

    ``judge`` takes all keys and tags of a bucket and returns a small number for each.
    """

    def run(table: pa.Table) -> pa.Table:
        keys, tags, ends = received(table, short)
        codes = judge(keys, tags).astype(np.uint8)
        return pa.table(
            {
                "block": table.column("block"),
                "bucket": table.column("bucket"),
                "codes": pa.array([c.tobytes() for c in np.split(codes, ends[:-1])], pa.binary()),
            }
        )

    told = asked.groupBy("bucket").applyInArrow(run, "block long, bucket int, codes binary")
    return told.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "codes"))).alias("codes"))


def all_codes(column: list[dict] | None) -> np.ndarray:
    """The codes of a block in the order of its keys."""
    return np.frombuffer(b"".join(c["codes"] for c in column or ()), np.uint8)


def several(keys: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """1 for keys that more than one block sent."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def covered(marks: np.ndarray, length: int) -> np.ndarray:
    """Which places stretches of ``length`` cover that start at the marked ones."""
    steps = np.zeros(len(marks) + length + 1, np.int32)
    at = np.flatnonzero(marks)
    steps[at] += 1
    steps[at + length] -= 1
    return np.cumsum(steps)[: len(marks)] > 0
