"""Vectors as short codes: one codebook entry for each quarter of a vector.

Everything is computed in whole numbers, so that codes do not depend on how the
rows are spread.  Codebooks are small (``entries`` times the vector) and go to
every task; tasks send back sums, never vectors.

The nearest entry is found by Orchard's search.  Every entry has a list of all
others, nearest first.  A search reads the list of its current entry; as soon as
another entry is nearer to the vector, it goes on in that one's list.  It ends
where the list is farther from the current entry than twice the vector is: by
the triangle inequality nothing beyond can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.corpus import read_table, stored

PARTS = 4
#: How many neighbours a search reads at a time.
_STRIDE = 128


class Codebook:
    """Entries that vectors are compared with, and each one's neighbours by distance."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries.astype(np.float64)
        n = len(entries)
        norms = (self.entries**2).sum(axis=1)
        apart = norms[:, None] + norms - 2 * self.entries @ self.entries.T
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)
        # A rank is distance * n + index: ties go to the lower index.
        self._index_ranks = norms * n + np.arange(n)
        self._scaled = -2 * n * self.entries.T

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the entry nearest to each vector."""
        n = len(self.entries)
        own = (vectors**2).sum(axis=1) * n
        rank = own + self._index_ranks[0] + vectors @ self._scaled[:, 0]
        visited = np.zeros((len(vectors), n), bool)
        searching = np.arange(len(vectors))
        while len(searching):
            current = (rank[searching] % n).astype(np.int64)
            order = np.argsort(current, kind="stable")
            edges = np.flatnonzero(np.diff(current[order])) + 1
            moved = [searching[:0]]
            for rows in np.split(searching[order], edges):
                moved += self._read_list(int(rank[rows[0]] % n), rows, vectors, own, rank, visited)
            searching = np.concatenate(moved)
        return (rank % n).astype(np.int64), (rank // n).astype(np.int64)

    def _read_list(
        self, entry: int, rows: np.ndarray, vectors: np.ndarray, own: np.ndarray, rank: np.ndarray, visited: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Read the list of ``entry`` for the vectors at ``rows``; yields those that found a nearer entry."""
        n = len(self.entries)
        for start in range(0, n, _STRIDE):
            rows = rows[self.apart[entry, start] <= 4 * (rank[rows] // n)]
            if not len(rows):
                return
            near = self.neighbours[entry, start : start + _STRIDE]
            places = np.ix_(rows, near)
            if visited[places].all():
                continue
            visited[places] = True
            best = (vectors[rows] @ self._scaled[:, near] + self._index_ranks[near]).min(axis=1) + own[rows]
            nearer = best < rank[rows]
            rank[rows[nearer]] = best[nearer]
            yield rows[nearer]
            rows = rows[~nearer]


def whole_vectors(column: pa.Array, length: int, entries: int) -> np.ndarray:
    """``floor(1024 * x)`` of each component, as one row for each vector.

    Shorter vectors end in zeros, and longer ones are cut to ``length``.
    Components are clipped where sums would not be exact any more, which is
    beyond 180 for vectors of 1,024 components.
    """
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if not (sizes == length).all():
        at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        inside = at < length
        padded = np.zeros((len(sizes), length))
        padded[np.repeat(np.arange(len(sizes)), sizes)[inside], at[inside]] = values[inside]
        values = padded
    limit = isqrt(2**51 // (entries * max(1, -(-length // PARTS))))
    return np.clip(np.floor(values.reshape(len(sizes), length) * 1024), -limit, limit)


def _quarters(vectors: np.ndarray) -> list[np.ndarray]:
    return [np.ascontiguousarray(q) for q in np.array_split(vectors, PARTS, axis=1)]


def _improved(kept: DataFrame, codebooks: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    entries, widths = len(codebooks[0]), [c.shape[1] for c in codebooks]
    ends = np.cumsum([entries * (w + 1) for w in widths])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks]
        sums = [np.zeros((entries, w + 1), np.int64) for w in widths]
        for batch in batches:
            for book, total, part in zip(books, sums, _quarters(whole_vectors(batch.column(0), length, entries))):
                index = book.nearest(part)[0]
                used, starts = np.unique(np.sort(index), return_index=True)
                if len(used):
                    rows = part[np.argsort(index, kind="stable")].astype(np.int64)
                    total[used, :-1] += np.add.reduceat(rows, starts, axis=0) if rows.shape[1] else 0
                    total[:, -1] += np.bincount(index, minlength=entries)
        flat = np.concatenate([s.ravel() for s in sums])
        cells = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(flat[cells])], ["cell", "total"])

    totals = np.zeros(ends[-1], np.int64)
    # At most one row for each component of the codebooks.
    for row in kept.select("embedding").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        totals[row[0]] = row[1]
    out = []
    for book, width, cells in zip(codebooks, widths, np.split(totals, ends[:-1])):
        cells = cells.reshape(entries, width + 1)
        mean = cells[:, :-1] // np.maximum(1, cells[:, -1:])
        out.append(np.where(cells[:, -1:] > 0, mean, book))
    return out


def learn_codebooks(kept: DataFrame, entries: int = 256, rounds: int = 4) -> tuple[list[np.ndarray], int]:
    """Codebooks for each quarter of the vectors, and the length of a vector.

    They start as the vectors with the smallest ``vec_id`` and are improved over
    all vectors in each round.
    """
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    column = first.column(0).combine_chunks() if first.num_rows else pa.array([], pa.list_(pa.float32()))
    length = len(column[0]) if len(column) else 0
    codebooks = [q.astype(np.int64) for q in _quarters(whole_vectors(column, length, entries))]
    for _ in range(rounds if len(column) else 0):
        codebooks = _improved(kept, codebooks, length)
    return codebooks, length


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, entries: int = 256, rounds: int = 4) -> DataFrame:
    """``vec_id``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every usable vector.

    ``code`` names the nearest entry of each quarter in two hex digits (so
    ``entries`` is 256 at most), and ``error`` is the squared distance to them.
    ``label_error`` sums it over all vectors with the same ``label``; those
    without one count together.

    Vectors that are null or hold null, infinite or not-a-number components are
    left out.  Repeated rows are all returned.  The shortest code book has as
    many entries as there are vectors.  No vectors, no rows.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "embedding", "label").filter(usable)
    codebooks, length = learn_codebooks(kept, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(c) for c in codebooks] if len(codebooks[0]) else []
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _quarters(whole_vectors(batch.column("embedding"), length, len(codebooks[0])))
            found = [book.nearest(part) for book, part in zip(books, parts)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    pa.array([row.tobytes().hex() for row in codes], pa.string()),
                    pa.array(sum(error for _, error in found), pa.int64()),
                ],
                ["vec_id", "label", "code", "error"],
            )

    types = {f.name: f.dataType.simpleString() for f in kept.schema.fields}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"
    coded = stored(kept.mapInArrow(encode, schema), "codes", keep=True)
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors", keep=True)
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress(read_table(spark, folder, "embeddings"))
