"""Filter interactions against filters applied one after another.  All texts are made up for the test."""

import re
from itertools import permutations

import numpy as np

from waitlens.llm.filter_audit import document_filter_interactions, filter_interactions, positional_counts

DOCS = "doc_id long, text string, lang string, part int, fails int, good string"


def applied_in_turn(docs, marks):
    """Every column of every step, with each filter really applied in each order."""
    fails = []
    for doc_id, text, *_ in docs:
        t = text or ""
        words = re.findall(r"[^ \t-\r]+", t)
        smaller = any((u or "") == t and d is not None and doc_id is not None and d < doc_id for d, u, *_ in docs)
        fails.append({
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            "D": bool(re.search("[#$%&*|]", t)),
            "E": smaller,
        })
    out = {}
    for part in {d[2] or "" for d in docs}:
        own = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left) - len(gone), len(gone), sum(fails[i][f] for i in own if i not in left),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in own),
                    sum(marks.get(docs[i][0], (0, 0))[0] == 1 for i in gone),
                    sum(marks.get(docs[i][0], (0, 0))[1] == 1 for i in gone),
                ]
                left = [i for i in left if not fails[i][f]]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_equals_filters_applied_in_turn(spark):
    long = " ".join(f"word{i}" for i in range(120))
    texts = [long, long, long + " #", "A B C", "same " * 150, long.upper(), None, "", " \t\n", "é" * 300, long + " é x", "SHOUT " * 200 + "%", "x " * 5000]
    docs = [(i, t, ["de", "en", None, ""][i % 4]) for i, t in enumerate(texts * 3)]
    docs += [(5, "A B C", "de"), (5, "A B C", "de"), (None, long, "en"), (None, "only | here", "xx")]
    marks = {i: (i % 2, i % 3 == 0) for i in range(0, 30, 1)}
    table = spark.createDataFrame([(*d, 1, 1, "x") for d in docs], DOCS).repartition(4)
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in marks.items()] + [(77, None, None)], "doc_id long, quality int, toxic int")
    got = filter_interactions(table, labels)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in got.collect()} == applied_in_turn(docs, marks)
    assert got.count() == 600 * len({d[2] or "" for d in docs})
    assert filter_interactions(table.limit(0), labels).count() == 0


def test_removed_documents_add_up(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = document_filter_interactions(spark, sf001).groupBy("part", "filter_order").agg({"removed": "sum", "kept": "min"})
    sizes = {r.lang or "": r["count"] for r in docs.groupBy("lang").count().collect()}
    assert all(r["sum(removed)"] + r["min(kept)"] == sizes[r.part] for r in rows.collect())


def test_bits_are_counted_by_place():
    words = np.random.default_rng(3).integers(0, 2**32, 12_345, dtype=np.uint32)
    for n in (0, 1, 2, 3, 4, 100, len(words)):
        want = [int(((words[:n] >> np.uint32(b)) & 1).sum()) for b in range(32)]
        assert positional_counts(words[:n]).tolist() == want
