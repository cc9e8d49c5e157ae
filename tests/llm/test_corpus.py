"""Exact copies, secrets, packing, test items and toxicity against plain versions.

All secrets and insults are made up for the test.
"""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from compare import assert_same_rows
from waitlens.llm.decontaminate import leaks, tile
from waitlens.llm.exact import DOCUMENT_COPIES_SQL, copy_groups, document_copies, drop_copies
from waitlens.llm.packing import pack
from waitlens.llm.secrets import find_secrets, document_secrets
from waitlens.llm.toxicity import Lexicon, document_toxicity, drop_toxic, fold, learn_lexicon

SCHEMA = "doc_id long, text string, body int, key int"


def docs_of(spark, rows):
    return spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copies_equal_reference_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(document_copies(spark, path), DOCUMENT_COPIES_SQL, path)


def test_copies_with_few_keys_to_a_bucket(spark):
    rows = [(i, f"text {i % 40}" + "\t\n"[i % 2]) for i in range(200)] + [(500, None), (501, ""), (502, " "), (502, " ")]
    want = defaultdict(list)
    for d, t in rows:
        want[re.sub(r"[ \t-\r]+", " ", t or "")].append(d)
    got = copy_groups(docs_of(spark, rows), capacity=3, max_depth=5).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == sorted(
        (d, min(g), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in want.items() for d in g
    )
    assert drop_copies(docs_of(spark, rows)).count() == 42
    assert copy_groups(docs_of(spark, rows).limit(0)).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, " b"), (None, "b"), (2, "c"), (3, "c"), (3, "only here"), (None, "c")]
    kept = drop_copies(docs_of(spark, rows))
    assert kept.columns == ["doc_id", "text", "body", "key"]
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, " b"), (0, "b"), (1, "a"), (2, "c"), (3, "only here")]


def plain_secrets(text):
    found = []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end(), "assign")] * (len(m[2]) >= 8)
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


def test_base_secrets_equal_plain_patterns(spark, tmp_path):
    rng = random.Random(4)
    bits = ["password", "Token", "API_KEY", "=", ": ", '"', "'", " ", "abcd1234", "é😀", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "\n", "x"]
    rows = [(i, "".join(rng.choices(bits, k=rng.randrange(25)))) for i in range(3000)]
    rows += [(9000, None), (9001, ""), (9001, "secret=abcdefgh1"), (None, "secret=abcdefgh1")]
    folder = str(tmp_path)
    docs_of(spark, rows).write.parquet(f"{folder}/documents.parquet")
    got = sorted((str(r.doc_id), r.base_sha256, r.n_assign + r.n_access + r.n_hex) for r in document_secrets(spark, folder).collect())
    want = [(str(d), plain_secrets(t or "")) for d, t in rows]
    assert got == sorted((d, hashlib.sha256(",".join(s).encode()).hexdigest(), len(s)) for d, s in want)


def test_many_secrets_in_one_text(spark, tmp_path):
    text = " ".join(f"token=abcdefgh{i} token=short" for i in range(40_000))
    docs_of(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    row = document_secrets(spark, str(tmp_path)).first()
    assert row.n_assign == 40_000 and row.spans.split(",") == plain_secrets(text)


def test_ledger_scans_each_text_once(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = docs_of(spark, [(1, "token=abcdefgh99"), (2, "token=abcdefgh99"), (3, "none")])
    assert sum(bool(r.found) for r in find_secrets(first, ledger).collect()) == 2
    size = spark.read.parquet(ledger).count()
    again = docs_of(spark, [(7, "token=abcdefgh99"), (8, "none")])
    assert [bool(r.found) for r in find_secrets(again, ledger).orderBy("doc_id").collect()] == [True, False]
    assert spark.read.parquet(ledger).count() == size


def test_packing_loses_no_token(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "été", "<|endoftext|>", "12", "\n"], k=rng.choice([0, 3, 40, 700, 2500])))) for i in range(150)]
    rows += [(900, None), (901, ""), (901, ""), (None, "x")]
    pieces = pack(docs_of(spark, rows), with_ids=True).collect()
    slow = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {d: slow.encode(t or "", add_special_tokens=False).ids + [0] for d, t in rows}
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids)
        own[p.doc_id].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    for d, ids in want.items():
        joined = [i for _, part in sorted(own[d]) for i in part]
        assert joined == (ids if d != 901 else ids * 2)
    total = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
        total += end
    assert total / len(sequences) > 0.9 * 1024
    assert pack(docs_of(spark, rows).limit(0)).count() == 0


def test_reordered_items_are_found(spark):
    item = [f"w{i}" for i in range(40)]
    mixed = item[20:] + ["and"] + item[:20]
    rows = [(1, "x " * 50 + " ".join(item) + " y"), (2, "a " + " ".join(mixed).upper() + "!"), (3, " ".join(item[:20])), (4, None), (5, ""), (2, " ".join(item))]
    bench = spark.createDataFrame([(7, " ".join(item), 1), (8, None, 1), (9, "", 1), (10, "too short", 1)], "item_id long, text string, doc_id int")
    got = leaks(docs_of(spark, rows), bench).collect()
    assert sorted((r.doc_id, r.item_id, round(r.coverage, 3)) for r in got) == [(1, 7, 1.0), (2, 7, 1.0), (2, 7, 1.0)]
    assert leaks(docs_of(spark, rows), bench.limit(0)).count() == 0
    assert tile([1, 2, 3, 4, 5, 6], [4, 5, 6, 9, 1, 2, 3], 3) == [(0, 4, 3), (3, 0, 3)]


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == r.toxic for r in rows) >= 0.96 * len(rows)


def test_long_and_copied_texts_weigh_no_more_than_others(spark):
    # Made-up words stand for insults and for the plain words of single documents.
    rows = [(i, f"you grumph {i}") for i in range(20)] + [(20, "longish " * 200_000)]
    rows += [(i, "copied text") for i in range(21, 321)]
    clean = [(i, f"hello you {i}") for i in range(400, 600)]
    labels = spark.createDataFrame([(i, int(i < 400)) for i, _ in rows + clean], "doc_id long, toxic int")
    lexicon = learn_lexicon(docs_of(spark, rows + clean), labels)
    assert set(lexicon.weights) == {"grumph"}


def test_folding_and_exceptions(spark):
    lexicon = Lexicon({"grumph": 5.0}, exceptions=("grumph fish",), model=[-3.0, 1.0, 1.0])
    assert fold("GRUМPН") == "grumph" and fold("1d10t") == "idiot"
    assert lexicon.score("a grumph fish") == lexicon.score("") < 0.5 < lexicon.score("you GRUМPН")
    kept = drop_toxic(docs_of(spark, [(1, "you grumph"), (2, None), (3, "")]), lexicon)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3] and kept.columns == ["doc_id", "text", "body", "key"]


def test_large_ids_beside_missing_ones_are_kept(spark):
    ids = [2**60 + 1, 2**60 + 3, None]
    pieces = pack(docs_of(spark, [(i, "a b") for i in ids]).coalesce(1)).collect()
    assert sorted(str(p.doc_id) for p in pieces) == sorted(map(str, ids))


def greedy_tiles(item, text, least):
    """Every length in turn, each match compared token by token."""
    tiles, a_used, b_used = [], set(), set()
    for size in range(min(len(item), len(text)), least - 1, -1):
        for a in range(len(item) - size + 1):
            for b in range(len(text) - size + 1):
                own, other = set(range(a, a + size)), set(range(b, b + size))
                if item[a : a + size] == text[b : b + size] and not own & a_used and not other & b_used:
                    tiles.append((a, b, size))
                    a_used |= own
                    b_used |= other
    return tiles


def test_tiles_equal_those_of_every_length_in_turn():
    rng = random.Random(6)
    for _ in range(300):
        item, text = ([rng.randrange(1, 4) for _ in range(rng.randrange(25))] for _ in range(2))
        assert tile(item, text, 3) == greedy_tiles(item, text, 3)
