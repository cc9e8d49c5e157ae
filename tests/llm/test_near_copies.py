"""The Jaccard join against comparing all pairs."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from waitlens.llm.near_copies import drop_near_copies, near_copy_groups, part_keys, similar_sets

SCHEMA = "doc_id long, text string, component long"


def grams(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}


def corpus(seed):
    rng = random.Random(seed)
    docs = []
    for _ in range(25):
        base = [rng.choice("the of and to in that is was it on").upper() + str(rng.randrange(30)) for _ in range(rng.choice([2, 9, 12, 40, 100, 300]))]
        for _ in range(rng.randrange(1, 9)):
            words = list(base)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                words[rng.randrange(len(words))] = "new" + str(rng.randrange(100))
            docs.append(rng.choice([" ", "\n"]).join(words))
    rng.shuffle(docs)
    rows = [(i, t, 0) for i, t in enumerate(docs)]
    return rows + [(900, None, 0), (901, "", 0), (902, " \n", 0), (903, docs[0].lower(), 0), (903, docs[0].lower(), 0), (None, docs[1], 0)]


@pytest.mark.parametrize("seed,n,least,size", [(1, 3, "0.9", 4_000_000), (2, 5, "0.8", 4_000_000), (3, 3, "0.9", 300), (4, 3, "0.7", 300)])
def test_groups_equal_those_of_all_pairs(spark, seed, n, least, size):
    rows = corpus(seed)
    sets = [grams(t, n) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and both >= Fraction(least) * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group]
    want = sorted(str((r[0], len(s), i)) for r, s, i in zip(rows, sets, ids))
    got = near_copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(4), n, least, size).collect()
    assert sorted(str(tuple(r)) for r in got) == want


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(5)
    for least in (Fraction("0.9"), Fraction("0.8")):
        for size in (9, 10, 11, 30, 57, 200, 999):
            for _ in range(40):
                a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
                swapped = int(len(a) * (1 - least) / (1 + least))
                b = np.unique(np.concatenate([rng.permutation(a)[swapped:], rng.integers(0, 2**63, swapped).astype(np.uint64)]))
                own, other = part_keys(a, least), part_keys(b, least)
                # In one of the classes both have as many keys in common as either needs.
                assert any(
                    len(np.intersect1d(x, y)) >= max(n, m) for x, n in own for y, m in other if len(x) and len(y)
                )
                assert similar_sets([a, b], least) == [(0, 1)]


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(3, text, 1), (1, text + " x", 1), (2, "other", 1), (4, None, 1)], SCHEMA)
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == [1, 2, 4]
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_other_texts_with_the_same_id_stay(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text), (2, text + " x"), (2, "only here"), (None, text + " y"), (None, "nor here"), (1, text), (None, None), (None, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(3)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == sorted(
        str(r) for r in [(1, text), (2, "only here"), (None, "nor here"), (None, None), (None, "")]
    )
