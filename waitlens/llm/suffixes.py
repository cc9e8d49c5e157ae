"""Removing byte strings that occur more than once anywhere in a corpus.

The suffixes of a text that are looked at start at sampled places: in each
window of ``length`` bytes, the place whose *leading token*, the next third or
so of the window, has the smallest fingerprint.  Equal windows so choose equal
places.  Ranges of leading tokens are spread over buckets.  Each bucket sorts
its suffixes by leading token and then by the whole stretch of text whose
windows chose the place, and compares neighbours:

* a leading token that stands alone: no window around it recurs;
* all stretches equal: every window around it recurs;
* stretches differ, which happens where repeated text begins or ends: their
  windows are looked up one by one, in the same way.

A leading token belongs to one range whole, so no match crosses the border of
two buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm import recurrence as r
from waitlens.llm.corpus import read_table

ALONE, ALIKE, MIXED = 0, 1, 2


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    more = width - span
    return np.minimum(values[:-more], values[more:]) if more else values


class Suffixes:
    """The sampled suffixes of a block and the windows that chose each."""

    def __init__(self, block: r.Block, length: int) -> None:
        token = length // 3 + 2
        self.length = length
        self.prefixes = r.Prefixes(r.byte_values(block.data))
        none = np.empty(0, np.int64)
        self.first, self.last, self.keys, self.tags = none, none, none.astype(np.uint64), none
        if len(block.data) >= length:
            tokens = self.prefixes.runs(token)
            order = (tokens & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(tokens), dtype=np.uint64)
            chosen = _sliding_least(order, length - token + 1) & np.uint64(0xFFFFFFFF)
            owner = block.owners()
            at = np.flatnonzero(owner[: len(chosen)] == owner[length - 1 :])
            if len(at):
                new = np.concatenate([[True], (np.diff(at) > 1) | (chosen[at[1:]] != chosen[at[:-1]])])
                self.first = at[new]
                self.last = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]
                # The least token of a window is small; mixing spreads the keys over all buckets.
                self.keys = r.mixed(tokens[chosen[self.first].astype(np.int64)])
                self.tags = self.prefixes.spans(self.first, self.last + length).view(np.int64)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Of each different suffix its first number, by key and tag, and of each suffix which it is."""
        order = np.lexsort((self.tags, self.keys))
        keys, tags = self.keys[order], self.tags[order]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (tags[1:] != tags[:-1])])[: len(keys)]
        which = np.empty(len(keys), np.int64)
        which[order] = np.cumsum(new) - 1
        return order[new], which

    def states(self, codes: np.ndarray) -> np.ndarray:
        """The code of each suffix, copies in the same block included."""
        _, which = self.distinct()
        codes = np.where((codes == ALONE) & (np.bincount(which, minlength=len(codes)) > 1), ALIKE, codes)
        return codes[which]

    def open_windows(self, states: np.ndarray) -> tuple[np.ndarray, ...]:
        """Starts of the windows to look up; their keys once, and of each which key it has, and how often."""
        mixed = np.flatnonzero(states == MIXED)
        sizes = self.last[mixed] - self.first[mixed] + 1
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[mixed] - (ends - sizes), sizes)
        return at, *np.unique(self.prefixes.spans(at, at + self.length), return_inverse=True, return_counts=True)


def _compare_suffixes(keys: np.ndarray, tags: np.ndarray) -> np.ndarray:
    order = np.lexsort((tags, keys))
    keys, tags = keys[order], tags[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(first, len(keys)))
    # In a sorted group all tags are equal if the first and the last are.
    alike = tags[first] == tags[first + sizes - 1]
    codes = np.where(sizes == 1, ALONE, np.where(alike, ALIKE, MIXED))
    out = np.empty(len(keys), np.uint8)
    out[order] = np.repeat(codes, sizes)
    return out


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Texts without the bytes covered by a string of ``length`` bytes that starts anywhere else too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal runs
    removed) and ``body``, the remaining bytes, which may cut a character in
    two.  Every copy is removed, the first one too, and copies may overlap or
    lie in one document; no string crosses documents.  Null texts are empty.
    Each row is a document, so a row that is repeated loses its text.
    """
    if length < 12:
        raise ValueError("length must be at least 12 bytes")
    blocks = r.text_blocks(docs)
    bits = r.bucket_bits(blocks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[r.Block, Suffixes, dict]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = r.Block(row)
                yield block, Suffixes(block, length), row

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, _ in rows(batches):
            once, _ = found.distinct()
            yield r.questions(block.number, found.keys[once], found.tags[once], bits)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, row in rows(batches):
            _, keys, _, _ = found.open_windows(found.states(r.all_codes(row["codes"])))
            yield r.questions(block.number, keys, np.empty(0, np.int64), bits)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found, row in rows(batches):
            states = found.states(r.all_codes(row["codes"]))
            steps = np.zeros(len(block.data) + 1, np.int32)
            alike = states == ALIKE
            np.add.at(steps, found.first[alike], 1)
            np.add.at(steps, found.last[alike] + length, -1)
            at, _, which, counts = found.open_windows(states)
            at = at[((r.all_codes(row["elsewhere"]) > 0) | (counts > 1))[which]] if len(at) else at
            np.add.at(steps, at, 1)
            np.add.at(steps, at + length, -1)
            gone = np.cumsum(steps)[:-1] > 0
            out, removed, spans = [], [], []
            for a, b in zip(block.starts, block.ends):
                own = gone[a:b]
                removed.append(int(own.sum()))
                spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()) if removed[-1] else 0)
                out.append((block.data[a:b][~own] if removed[-1] else block.data[a:b]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    block.column_ids(),
                    pa.array(block.ends - block.starts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.int64()),
                    pa.array(out, pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "body"],
            )

    first = r.stored(r.answers(blocks.mapInArrow(suffixes, r.QUESTION), _compare_suffixes), "suffix_codes")
    known = blocks.join(first, "block", "left")
    second = r.stored(r.answers(known.mapInArrow(windows, r.QUESTION), r.several), "window_codes")
    judged = known.join(second.withColumnRenamed("codes", "elsewhere"), "block", "left")
    return judged.mapInArrow(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, body binary")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without strings of 200 bytes or more that recur."""
    found = without_repeated_strings(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("body", 256).alias("kept_sha256"))
