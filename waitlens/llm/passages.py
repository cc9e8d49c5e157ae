"""Removing passages that an earlier document already has.

A *window* is a fixed number of consecutive words.  Windows are not looked up
one by one: only shorter *anchors* that start at places of a difference cover
are.  The cover holds 3 of every 7 places, chosen so that for any two places
some step below 7 leads from both to covered ones; two equal windows, wherever
they lie, therefore share an anchor that both documents looked up.  Around the
anchors that recur, and nowhere else, matches are then extended to whole
windows, and each window is compared with those of smaller ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm import recurrence as r
from waitlens.llm.corpus import read_table

PERIOD, COVER = 7, (0, 1, 3)

class Words:
    """The words of a block: fingerprints of windows and anchors, by first word."""

    def __init__(self, block: r.Block, window: int) -> None:
        begin, end, self.owner = r.word_edges(block)
        words = r.Prefixes(r.byte_values(block.data)).spans(begin, end)
        self.windows = self._inside(r.Prefixes(words), window)
        self.anchors = self._inside(r.Prefixes(words), window - PERIOD + 1)
        self.places = np.flatnonzero(self.anchors[1] & np.isin(np.arange(len(self.anchors[1])) % PERIOD, COVER))

    def _inside(self, words: r.Prefixes, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint of each stretch, and whether one document holds all of it."""
        found = words.runs(length)
        return found, self.owner[: len(found)] == self.owner[length - 1 :][: len(found)]

    def anchor_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.unique(self.anchors[0][self.places], return_inverse=True, return_counts=True)

    def candidates(self, codes: np.ndarray) -> np.ndarray:
        """Windows with an anchor that recurs."""
        keys, which, counts = self.anchor_keys()
        recurs = np.zeros(len(self.owner) + PERIOD + 1, np.int32)
        recurs[self.places + 1] = ((codes > 0) | (counts > 1))[which]
        upto = np.cumsum(recurs)
        values, whole = self.windows
        n = len(values)
        return np.flatnonzero(whole & (upto[PERIOD : n + PERIOD] > upto[:n]))


def _smaller_elsewhere(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """1 where an equal key has a smaller owner."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    least = np.repeat(owners[first], np.diff(np.append(first, len(keys))))
    out = np.zeros(len(keys), bool)
    out[order] = least < owners
    return out


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Texts without the words covered by a window that an earlier document also has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by one space.  Words are runs of characters other than ASCII white
    space.  Windows are compared as they are in the input, so it does not
    matter what else is removed.  Null and empty texts have no words.  Rows
    with the same ``doc_id`` never shorten each other; a row without
    ``doc_id`` comes after all others.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    blocks = r.text_blocks(docs)
    bits = r.bucket_bits(blocks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[r.Block, Words, dict]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = r.Block(row)
                yield block, Words(block, window), row

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, _ in rows(batches):
            keys, _, _ = words.anchor_keys()
            yield r.questions(block.number, keys, np.empty(0, np.int64), bits, short=True)

    def window_keys(block: r.Block, words: Words, row: dict) -> tuple[np.ndarray, ...]:
        """Places of the candidates; their keys once; of each key the first place, and of each place its key."""
        at = words.candidates(r.all_codes(row["codes"]))
        return at, *np.unique(words.windows[0][at], return_index=True, return_inverse=True)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, row in rows(batches):
            at, keys, first, _ = window_keys(block, words, row)
            yield r.questions(block.number, keys, block.doc_ids[words.owner[at[first]]], bits)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, row in rows(batches):
            at, keys, first, which = window_keys(block, words, row)
            owners = block.doc_ids[words.owner[at]]
            earlier = r.all_codes(row["earlier"]) > 0
            marks = np.zeros(len(words.owner), bool)
            marks[at] = earlier[which] | (owners[first][which] < owners) if len(at) else False
            gone = r.covered(marks, window)
            edges = np.searchsorted(words.owner, np.arange(len(block.doc_ids) + 1))
            out = []
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                own = block.data[block.starts[i] : block.ends[i]].tobytes().split()
                stay = ~gone[a:b]
                out.append(b" ".join(own if stay.all() else compress(own, stay)))
            removed = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays(
                [
                    block.column_ids(),
                    pa.array(np.diff(edges), pa.int64()),
                    pa.array(np.diff(removed[edges]), pa.int64()),
                    pa.array(out, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    recurring = r.stored(r.answers(blocks.mapInArrow(anchors, r.QUESTION), r.several, short=True), "anchor_codes")
    known = blocks.join(recurring, "block", "left")
    earlier = r.stored(r.answers(known.mapInArrow(windows, r.QUESTION), _smaller_elsewhere), "window_codes")
    judged = known.join(earlier.withColumnRenamed("codes", "earlier"), "block", "left")
    return judged.mapInArrow(kept, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 13 words or more that an earlier one has."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
