"""Vector codes against a plain version that compares every vector with every entry."""

import hashlib
from collections import Counter

import numpy as np

from waitlens.llm.vector_codes import Codebook, compress


def plain_codes(rows, entries, rounds):
    kept = [(i, np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int), label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    if not kept:
        return []
    parts = [np.stack([v for _, v, _ in kept])[:, q::1][:, : len(kept[0][1]) // 4] for q in range(0, len(kept[0][1]), len(kept[0][1]) // 4)]
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:entries]
    books = [p[first] for p in parts]

    def nearest(p, book):
        far = ((p[:, None] - book) ** 2).sum(-1)
        return far.argmin(1), far.min(1)

    for _ in range(rounds):
        for p, book in zip(parts, books):
            own = nearest(p, book)[0]
            for e in set(own.tolist()):
                book[e] = p[own == e].sum(0) // (own == e).sum()
    found = [nearest(p, book) for p, book in zip(parts, books)]
    error = sum(f[1] for f in found).tolist()
    by_label = Counter()
    for (_, _, label), e in zip(kept, error):
        by_label[label] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    return [(i, "".join(f"{f[0][n]:02x}" for f in found), error[n], by_label[label], digest) for n, (i, _, label) in enumerate(kept)]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, label int, code int, error string").repartition(3)


def test_codes_equal_plain_comparison(spark):
    rng = np.random.default_rng(8)
    rows = [(i * 3, (rng.normal(size=16) / 8).tolist(), [None, 1, 2][i % 3]) for i in range(700)]
    # Copies of one vector, and coarse ones with many equal distances.
    rows += [(9000 + i, [0.25] * 16, 7) for i in range(400)]
    rows += [(5000 + i, (rng.integers(-2, 3, 16) / 1024).tolist(), 3) for i in range(200)]
    odd = [(1, None, 1), (2, [None] * 16, 1), (4, [float("nan")] * 16, 1), (5, [0.1] * 15 + [float("inf")], 1)]
    for entries, rounds in ((256, 4), (7, 2)):
        got = compress(table(spark, rows + odd), entries, rounds)
        assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        assert sorted(map(tuple, got.collect())) == sorted(plain_codes(rows, entries, rounds))


def test_few_and_odd_vectors(spark):
    few = [(2, [0.5] * 8, None), (1, [-0.5] * 8, None)]
    assert sorted(map(tuple, compress(table(spark, few)).collect())) == sorted(plain_codes(few, 256, 4))
    assert compress(table(spark, [(1, None, 1)])).count() == 0
    assert compress(table(spark, few).limit(0)).count() == 0
    ragged = few + [(3, [0.5] * 4, None), (4, [], 1), (5, [0.5] * 12, 2), (6, [3e38] * 8, 3), (None, [0.5] * 8, 3), (2, [0.5] * 8, None)]
    assert compress(table(spark, ragged)).count() == 8


def test_search_reads_only_part_of_the_lists():
    rng = np.random.default_rng(2)
    entries = rng.integers(-500, 500, (256, 2))
    vectors = rng.integers(-500, 500, (3000, 2)).astype(float)
    index, error = Codebook(entries).nearest(vectors)
    far = ((vectors[:, None] - entries) ** 2).sum(-1)
    assert (index == far.argmin(1)).all() and (error == far.min(1)).all()
