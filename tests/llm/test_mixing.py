"""Source mixes against targets worked out by repeated sharing.  All texts are made up for the test."""

from collections import defaultdict

from waitlens.llm.mixing import document_mix, mix

SCHEMA = "doc_id long, text string, source string, size int, hash int, target string"


def shared_again(sizes, weights, share, most):
    """Targets by the wording: stop full sources and share their excess until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, full = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set()
    while left > 1e-9 and len(full) < len(names):
        total = sum(weight[s] for s in names if s not in full)
        for s in names:
            if s not in full:
                target[s] += left * weight[s] / total
        left = 0.0
        for s in names:
            if s not in full and target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                full.add(s)
    return target


def check(rows, weights=(3, 1, 2), share=1.5, most=2):
    sizes, taken, ids = defaultdict(int), defaultdict(int), defaultdict(list)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        ids[r.source].append((r.doc_id, r.size))
        assert 0 <= r.taken <= most * r.size
    want = shared_again(sizes, weights, share, most)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 1
    assert sum(r.taken % r.size > 0 for r in rows if r.size) <= len(sizes)


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (i % 37), ["a", "B", "é", "😀", None, ""][min(5, i % 9)]) for i in range(3000)]
    rows += [(9000, "long " * 50_000, "z"), (9001, None, "empty"), (9002, "", "empty"), (9003, "one\x0bor two", "y")]
    docs = spark.createDataFrame([(*r, 1, 1, "x") for r in rows], SCHEMA).repartition(5)
    got = mix(docs).collect()
    assert len(got) == len(rows)
    check(got)
    again = mix(docs.repartition(2)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    check(mix(docs, weights=(1,), share=0.3).collect(), (1,), 0.3)
    assert mix(docs.limit(0)).count() == 0
    assert [r.taken for r in mix(docs.filter("source = 'empty'")).collect()] == [0, 0]


def test_smaller_mix_is_part_of_a_larger_one(spark):
    rows = [(i, "w " * (i % 11 + 1), "s") for i in range(2000)]
    docs = spark.createDataFrame([(*r, 1, 1, "x") for r in rows], SCHEMA)
    small, large = ({r.doc_id: r.taken for r in mix(docs, share=s).collect()} for s in (0.2, 0.4))
    assert all(small[i] <= large[i] for i in small)


def test_repeated_rows_are_taken_alike(spark):
    docs = spark.createDataFrame([(1, "a b c d", "s", 1, 1, "x")] * 10 + [(None, "a b", None, 1, 1, "x")] * 4, SCHEMA)
    taken = {(r.doc_id, r.taken) for r in mix(docs).collect()}
    assert len(taken) == 2


def test_given_documents(spark, sf01):
    check(document_mix(spark, sf01).collect())
