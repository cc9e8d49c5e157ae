"""Passage and string removal against brute-force versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from waitlens.llm import recurrence as r
from waitlens.llm.passages import without_repeats
from waitlens.llm.suffixes import Suffixes, without_repeated_strings

SCHEMA = "doc_id long, text string, n_words int"


def corpus(seed: int) -> list[tuple]:
    """Texts of few different words that share passages of many lengths."""
    rng = random.Random(seed)
    words = ["a", "bb", "été", "dd", "e", "ß", "gg", "x=1"]
    shared = [" ".join(rng.choices(words, k=n)) for n in (11, 12, 13, 14, 20, 60, 90)]
    docs = []
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(5)):
            parts.append(rng.choice(shared) if rng.random() < 0.6 else " ".join(rng.choices(words, k=rng.randrange(40))))
            parts.append(rng.choice([" ", "\n", "\t ", ""]))
        docs.append((i, "".join(parts), 0))
    docs += [(60, "", 0), (61, None, 0), (62, docs[7][1], 0), (62, docs[7][1], 0), (None, docs[7][1], 0)]
    docs += [(63, "=" * 700, 0), (64, " ".join(["a"] * 300), 0), (65, "y" * 199, 0), (66, "y" * 199, 0)]
    return docs


@pytest.mark.parametrize("seed", [1, 2])
def test_earlier_passages_go(spark, seed):
    docs = corpus(seed)
    rank = lambda d: float("inf") if d is None else d
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in docs]
    first = {}
    for (d, _, _), words in zip(docs, split):
        for i in range(len(words) - 12):
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, float("inf")), rank(d))
    want = []
    for (d, _, _), words in zip(docs, split):
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < rank(d):
                gone.update(range(i, i + 13))
        want.append((d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = without_repeats(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert any(0 < w[2] < w[1] for w in want)


@pytest.mark.parametrize("length", [12, 50, 200])
def test_recurring_strings_go(spark, length):
    docs = corpus(length)
    bodies = [(t or "").encode() for _, t, _ in docs]
    seen = defaultdict(int)
    for body in bodies:
        for i in range(len(body) - length + 1):
            seen[body[i : i + length]] += 1
    want = []
    for (d, _, _), body in zip(docs, bodies):
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if seen[body[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = len(re.findall(b"\1+", gone))
        want.append((d, len(body), sum(gone), spans, bytes(b for b, g in zip(body, gone) if not g)))
    got = without_repeated_strings(spark.createDataFrame(docs, SCHEMA).repartition(5), length).collect()
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.body)) for r in got]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert without_repeats(none).count() == 0
    assert without_repeated_strings(none).count() == 0


def test_suffix_keys_spread_over_buckets():
    rng = np.random.default_rng(4)
    body = rng.integers(97, 123, 400_000).astype(np.uint8).tobytes()
    block = r.Block({"block": 0, "doc_ids": [1], "sizes": [len(body)], "body": pa.compress(body, "zstd", asbytes=True)})
    counts = np.bincount((Suffixes(block, 200).keys >> np.uint64(58)).astype(int), minlength=64)
    assert counts.max() < 2 * counts.mean()


def test_only_buckets_with_keys_are_asked():
    keys = np.sort(np.random.default_rng(5).integers(0, 2**64, 1000, dtype=np.uint64))
    for bits in (1, 8, 18):
        asked = r.questions(3, keys, keys.view(np.int64), bits).to_pylist()
        assert b"".join(a["keys"] for a in asked) == keys.tobytes() == b"".join(a["tags"] for a in asked)
        for a in asked:
            own = np.frombuffer(a["keys"], "<u8")
            assert len(own) and (own >> np.uint64(64 - bits) == a["bucket"]).all()
    assert r.questions(3, keys[:0], keys[:0].view(np.int64), 8).num_rows == 0
