"""Personal data against the plain patterns, and a context that teaches new values.

All addresses and numbers are made up for the test.
"""

import random
import re

from waitlens.llm.personal import find_personal_data, other_codes, passes_luhn, seed_spans


def plain(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


def test_seeds_equal_plain_patterns():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    rng = random.Random(3)
    bits = ["a", "b.c", "@", ".", "-", "+", " ", "1", "25", "300", "é", "4111111111111111", "x@y.z", "_", "10.0.0.1", "+1 (555) 010-9999"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randrange(14)))
        assert seed_spans(text) == plain(text), text


def test_contexts_find_values_without_a_pattern(spark):
    rows = [(i, f"Hello. Customer mail: person{i}@example.com thanks", 0) for i in range(20)]
    rows += [(50, "é Customer mail: someone1234(at)example bye", 0), (51, "order code: 12345678", 0), (52, None, 0), (53, "", 0)]
    rows += [(50, "no data", 0), (None, "x@y.zz", 0)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind int")).collect()
    assert len(found) == len(rows)
    assert [(r.doc_id, tuple(s)) for r in found for s in r.learned] == [(50, ("email", 17, 39))]
    assert sum(len(r.seeds) for r in found) == 21
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_label_teaches_whatever_stands_before_it(spark):
    rows = [(i, f"word{'abcdefghij'[i]} phone: +49 30 555{i:04d}") for i in range(10)]
    rows += [(20, "reach us phone: 030 5550 1234, bye"), (21, "phone: " + "1234 5678 " * 5), (22, "built in 2019 2020 2021")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    learned = {r.doc_id: [tuple(s) for s in r.learned] for r in found if r.learned}
    assert learned == {20: [("phone", 16, 29)]}


def test_digit_groups_in_a_very_long_text():
    text = "12 " * 200_000 + "34" + "." * 200_000 + "x " + "1-" * 200_000 + "a"
    assert len(list(other_codes(text, []))) == 1
