"""Toxicity of texts by a weighted lexicon.

The lexicon is learned from labelled documents: word beginnings that a far
larger share of toxic texts than of clean ones holds, weighted by how much
larger.  A text counts once, however long it is and however many copies it has.
Texts are folded first, so that look-alike letters and digits put in
place of letters don't hide a word, and scanned once by an Aho-Corasick
automaton that holds all entries together with phrases in which an entry is
harmless.  A text's score grows with the weight found per word of text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.corpus import read_table, scratch, stored, texts

#: Letters of other alphabets that look like the Latin letters below them.
_LOOK_ALIKE = (
    "авсԁеһніјкӏмоприѕтухѵԝαεικνορτυχ",
    "abcdehhijklmonpustyxvwaeikvoptux",
)
#: Digits and signs written for letters.
_SIGNS = ("0134578@$", "oieastbas")

#: Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("clown fish", "clownfish", "trash can", "pathetic fallacy", "loser bracket", "pond scum")

_WORD = re.compile(r"\w+")
_FOLD = str.maketrans({a: b for pair in (_LOOK_ALIKE, _SIGNS) for a, b in zip(*pair)})


def fold(text: str) -> str:
    """Lower case, with look-alike letters, digits and signs as the letters they stand for."""
    return text.lower().translate(_FOLD)


def beginnings(word: str, least: int = 4, most: int = 12) -> list[str]:
    return [word[:n] for n in range(least, min(most, len(word)) + 1)]


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    #: Of the logistic function that turns a text's features into a score.
    model: list[float] = field(default_factory=lambda: [0.0, 0.0, 0.0])

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            out.add_word(entry, (len(entry), weight))
        for phrase in map(fold, self.exceptions):
            out.add_word(phrase, (len(phrase), None))
        if len(out):
            out.make_automaton()
        return out

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    def features(self, text: str) -> tuple[float, float]:
        """Weight per word of text, and total weight, both damped."""
        text = fold(text)
        hits, harmless = [], []
        for last, (size, weight) in self.automaton.iter(text) if len(self.automaton) else ():
            start = last - size + 1
            if start and text[start - 1].isalnum():
                continue
            if weight is None:
                harmless.append((start, last))
            else:
                hits.append((start, last, weight))
        if harmless:
            hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b in harmless)]
        total = sum(h[2] for h in hits)
        length = text.count(" ") + text.count("\n") + 1
        return log(1 + 100 * total / (length + 10)), log(1 + total)

    def score(self, text: str) -> float:
        a, b, c = self.model
        density, total = self.features(text)
        return float(1 / (1 + np.exp(-(a + b * density + c * total))))


def _counter(count: Callable[[str], Counter]):
    """Sum ``count(text)`` over the texts of each label and partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column("toxic"), batch.column("text")):
                sums[toxic.as_py()].update(count(text.as_py()))
        for toxic, own in enumerate(sums):
            keys, values = list(own), list(own.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([toxic] * len(keys), pa.int32()), pa.array(values, pa.int64())],
                ["entry", "toxic", "n"],
            )

    return run


def _word_starts(text: str) -> Counter:
    """One for each word beginning in the text, and for the text itself under the empty one."""
    return Counter({"", *(start for word in set(_WORD.findall(fold(text))) for start in beginnings(word))})


def learn_entries(sample: DataFrame, ratio: float, least_share: float) -> dict[str, float]:
    """Word beginnings that ``ratio`` times as large a share of toxic texts holds as of clean ones.

    ``sample`` has each text once.  At least ``least_share`` of the toxic texts,
    and three, hold an entry.
    """
    counts = (
        sample.mapInArrow(_counter(_word_starts), "entry string, toxic int, n long")
        .groupBy("entry")
        .agg(
            F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
            F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"),
        )
    )
    counts = stored(counts, "word_beginnings")
    total = counts.filter("entry = ''").first()
    if total is None or not total.toxic:
        return {}
    least = max(3, least_share * total.toxic)
    rate = (F.col("toxic") / total.toxic) / ((F.col("clean") + 1) / (total.clean + 1))
    rows = counts.filter((F.col("entry") != "") & (F.col("toxic") >= least) & (rate >= ratio)).select(
        "entry", "toxic", F.log(rate).alias("weight")
    )
    found = {r.entry: (r.toxic, r.weight) for r in rows.collect()}
    # Of beginnings that occur together the longest is the word; what only goes on from one is spare.
    whole = {e for e in found if not any(x[:-1] == e and found[x][0] >= 0.95 * found[e][0] for x in found)}
    return {
        e: found[e][1] for e in whole if not any(e[:n] in whole for n in range(1, len(e)))
    }


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1e-2) -> list[float]:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w.tolist()


def for_training() -> F.Column:
    """Documents that labels may be learned from; the others are held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 != 0


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    ratio: float = 8.0,
    least_share: float = 0.02,
    exceptions: tuple[str, ...] = EXCEPTIONS,
) -> Lexicon:
    """Learn entries, weights and scale from labelled documents that aren't held out.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id, and copies among them count as one.  Without toxic examples every
    text scores low.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .filter(for_training() & F.col("toxic").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    with scratch(docs.sparkSession):
        labelled = texts(docs).join(F.broadcast(chosen), "doc_id")
        sample = stored(labelled.select("toxic", "text").distinct(), "toxicity_sample")
        lexicon = Lexicon(learn_entries(sample, ratio, least_share), exceptions)

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.array([lexicon.features(t.as_py()) for t in batch.column("text")]).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic"), pa.array(rows[:, 0]), pa.array(rows[:, 1])],
                    ["toxic", "density", "total"],
                )

        known = sample.mapInArrow(features, "toxic int, density double, total double")
        rows = np.array(known.collect(), dtype=float).reshape(-1, 3)
        lexicon.model = (
            fit_logistic(rows[:, 1:], rows[:, 0]) if lexicon.weights else [-3.0, 0.0, 0.0]
        )
    return lexicon


def _scores(lexicon: Lexicon, batch: pa.RecordBatch) -> np.ndarray:
    return np.array([lexicon.score(t.as_py() or "") for t in batch.column("text")], dtype=float)


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every document.

    Null and empty texts score as texts without any entry.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_scores(lexicon, batch))], ["doc_id", "score"]
            )

    body = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return body.mapInArrow(run, "doc_id long, score double").select(
        "doc_id",
        (~for_training()).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more; all columns are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(lexicon, batch) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels."""
    docs = read_table(spark, folder, "documents")
    return toxicity(docs, learn_lexicon(docs, read_table(spark, folder, "labels")))
