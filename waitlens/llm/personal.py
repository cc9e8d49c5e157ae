"""Personal data in texts, found by patterns and by the contexts that patterns teach.

Plain patterns find the seeds: e-mail and IP addresses, card and phone numbers.
A label before a seed (``phone:``), or else the two words before it, are a *context*.  Contexts and the values that
follow them form a graph, on which scores are passed back and forth: a context
is as sure of a kind as the values after it are, and a value as sure as the
contexts before it together.  Values that look like identifiers but fit no
pattern are reported where a sure context precedes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.corpus import read_table, stored, texts

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Groups of two digits or more with a space between them, or a word with a digit or an at sign.
_CODE = re.compile(
    r"(?<!\S)(?:[0-9][0-9/-]+(?: [0-9][0-9/-]+)+(?=[.,;:!?]*+(?!\S))|[^\s0-9@]*+[0-9@]\S*)"
)
_WORD = re.compile(r"\S+")
_EDGE = "\"'()[]{}<>.,;:!?"

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part and a domain, from one at sign to the next."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def seed_spans(text: str) -> list[Span]:
    """Kind, start and end of all values that fit a pattern, by kind and start."""
    found = [("email", *x) for x in emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _digits(text: str) -> int:
    return sum(c in "0123456789" for c in text)


def _codes(text: str) -> Iterator[re.Match]:
    """Matches of ``_CODE``; groups with over 19 digits together are a list of numbers, so each is its own."""
    for m in _CODE.finditer(text):
        if " " in m[0] and _digits(m[0]) > 19:
            yield from _WORD.finditer(text, *m.span())
        else:
            yield m


def other_codes(text: str, seeds: list[Span]) -> Iterator[tuple[int, int]]:
    """Codes of 6 characters or more with an at sign or 4 digits that no seed touches."""
    taken = sorted((a, b) for _, a, b in seeds)
    i = 0
    for m in _codes(text):
        start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGE))
        end = start + len(m[0].strip(_EDGE))
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i < len(taken) and taken[i][0] < end:
            continue
        word = text[start:end]
        if len(word) >= 6 and ("@" in word or _digits(word) >= 4):
            yield start, end


def context(text: str, start: int) -> str:
    """The label that ends before ``start`` or else the two words there, without case; 80 characters at most."""
    words = text[max(0, start - 80) : start].lower().split()[-2:]
    labelled = words and len(words[-1]) > 1 and words[-1][-1] in ":="
    return words[-1] if labelled else " ".join(words)


_MENTION = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("context", pa.string()), ("value", pa.string())]
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        out = []
        for text in batch.column("text"):
            text = text.as_py()
            seeds = seed_spans(text)
            spans = seeds + [(None, *x) for x in other_codes(text, seeds)]
            out.append(
                [{"kind": k, "start": a, "end": b, "context": context(text, a), "value": text[a:b]} for k, a, b in spans]
            )
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(row, row + len(out)), pa.int64()), batch.column("doc_id"), pa.array(out, pa.list_(_MENTION))],
            ["row", "doc_id", "mentions"],
        )
        row += len(out)


def sure_contexts(mentions: DataFrame, least_values: int = 5, confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """``context`` and ``kind`` where ``confidence`` of ``least_values`` or more different values are of that kind."""
    pairs = stored(mentions.filter("context <> ''").select("context", "value", "kind").distinct(), "contexts")
    sizes = pairs.groupBy("context").agg(F.countDistinct("value").alias("n")).filter(F.col("n") >= least_values)
    seeds = pairs.filter("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    values, sure = seeds, None
    for _ in range(rounds):
        scores = (
            pairs.select("context", "value").distinct().join(values, "value")
            .groupBy("context", "kind").agg(F.sum("score").alias("total"))
        )
        sure = stored(
            scores.join(sizes, "context")
            .select("context", "kind", (F.col("total") / F.col("n")).alias("score"))
            .filter(F.col("score") >= confidence / 2),
            "context_scores",
        )
        learned = (
            pairs.filter("kind is null").select("context", "value").join(sure, "context")
            .groupBy("value", "kind")
            .agg((1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))).alias("score"))
        )
        values = seeds.unionByName(learned)
    return sure.filter(F.col("score") >= confidence).select("context", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``seeds`` and ``learned`` spans (kind, start, end) of every document.

    Places count characters from 0, the end is exclusive.  A null or empty text
    has none.  Repeated rows are all returned.
    """
    body = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = (
        "row long, doc_id long, mentions array<struct<kind:string,start:bigint,end:bigint,context:string,value:string>>"
    )
    found = stored(body.mapInArrow(_scan, schema), "mentions")
    each = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    learned = (
        each.filter("kind is null").drop("kind").join(sure_contexts(each), "context")
        .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("learned"))
    )
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    seeds = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(m["kind"], m["start"], m["end"]))
    return found.join(learned, "row", "left").select(
        "doc_id", seeds.cast(spans).alias("seeds"), F.coalesce("learned", F.array()).cast(spans).alias("learned")
    )


def _joined(spans: Column) -> Column:
    rank = F.array(*[F.lit(k) for k in KINDS])
    order = F.array_sort(
        F.transform(spans, lambda s: F.struct(F.array_position(rank, s["kind"]).alias("rank"), s["start"], s["end"], s["kind"]))
    )
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts of what fits the patterns, and all places."""
    found = find_personal_data(read_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(_joined(F.col("seeds")), 256).alias("base_sha256"),
        _joined(F.concat("seeds", "learned")).alias("spans"),
    )
