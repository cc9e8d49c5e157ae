"""Secrets in every version of every text, scanned once per content.

Texts are content-addressed: a *blob* is the SHA-256 of a text, however many
paths or versions hold it.  A ledger on shared storage records which blob was
scanned with which version of which rule and what was found.  A run scans only
the (blob, rule version) pairs the ledger lacks and then joins the findings
back to all paths, so copies and unchanged history cost nothing, and raising a
rule's version re-scans with that rule alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.corpus import read_table, stored, texts
from waitlens.plans.session import fresh_location


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if ``group`` of it has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # Bounding the run in the pattern spares a match for every short run of a text.
    Rule("hex", r"[0-9a-f]{32,}", least=32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
)

_SPANS = "array<struct<start:bigint,end:bigint>>"


def match_spans(text: Column, rule: Rule) -> Column:
    """Start and end (in characters, end exclusive) of the rule's matches in ``text``.

    The text between the matches and the matches themselves come from two
    passes with the same pattern; adding up their lengths gives the places.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x).cast("long"))
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    steps = F.arrays_zip(
        between.alias("gap"),
        F.transform(whole, lambda x: F.length(x).cast("long")).alias("size"),
        F.transform(judged, lambda x: F.length(x) >= rule.least).alias("good"),
    )
    good = F.filter(_with_ends(steps), lambda x: x["good"])
    spans = F.transform(good, lambda x: F.struct((x["end"] - x["size"]).alias("start"), x["end"].alias("end")))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array()).cast(_SPANS)


def _with_ends(steps: Column) -> Column:
    """``size`` and ``good`` of each step, and where it ends: the sum of all gaps and sizes so far.

    The reach of each sum doubles from pass to pass, so a text with n matches
    takes n log n steps.
    """

    def step(end: Column, x: Column) -> Column:
        return F.struct(end.alias("end"), x["size"].alias("size"), x["good"].alias("good"))

    def double(sums: Column, reach: Column) -> Column:
        further = F.transform(
            sums, lambda x, i: step(x["end"] + F.coalesce(F.get(sums, i - reach)["end"], F.lit(0)), x)
        )
        return F.when(reach < F.size(sums), further).otherwise(sums)

    own = F.transform(steps, lambda x: step(x["gap"] + F.coalesce(x["size"], F.lit(0)), x))
    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), own, double)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Scanned (blob, rule, version) with the spans found; empty before the first run."""
    schema = f"blob binary, kind string, version int, spans {_SPANS}"
    try:
        return spark.read.schema(schema).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_new_blobs(docs: DataFrame, refs: DataFrame, ledger: str, rules: tuple[Rule, ...]) -> None:
    """Scan what the ledger lacks and append it there.

    ``refs`` holds ``doc_id`` and ``blob`` of each document.
    """
    spark = docs.sparkSession
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    due = (
        refs.groupBy("blob")
        .agg(F.min("doc_id").alias("holder"))
        .select("blob", "holder", F.explode(wanted).alias("rule"))
        .select("blob", "holder", "rule.kind", "rule.version")
        .join(read_ledger(spark, ledger), ["blob", "kind", "version"], "left_anti")
        .groupBy("blob", "holder")
        .agg(F.collect_set("kind").alias("due"))
    )
    body = texts(docs).withColumn("content", F.unhex(F.sha2("text", 256)))
    scanned = body.join(
        due,
        (body["content"] == due["blob"]) & body["doc_id"].eqNullSafe(due["holder"]),
    ).select(
        "blob",
        F.explode(
            F.array(
                *[
                    F.when(
                        F.array_contains("due", r.kind),
                        F.struct(
                            F.lit(r.kind).alias("kind"),
                            F.lit(r.version).alias("version"),
                            match_spans(F.col("text"), r).alias("spans"),
                        ),
                    )
                    for r in rules
                ]
            )
        ).alias("found"),
    )
    scanned.filter("found is not null").select("blob", "found.*").write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``kind``, ``start`` and ``end`` of every secret, for every document.

    Documents without a finding have one row with nulls.  ``ledger`` is the
    folder of the ledger to go on with; without it the run starts a new one.
    A null text is an empty one.
    """
    spark = docs.sparkSession
    ledger = ledger or fresh_location(spark, "secret_ledger")
    refs = stored(texts(docs).select("doc_id", F.unhex(F.sha2("text", 256)).alias("blob")), "blob_refs")
    scan_new_blobs(docs, refs, ledger, rules)
    current = F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(r.version))])
    per_blob = (
        read_ledger(spark, ledger)
        .filter((F.size("spans") > 0) & (current[F.col("kind")] == F.col("version")))
        .dropDuplicates(["blob", "kind"])
        .groupBy("blob")
        .agg(F.collect_list(F.struct("kind", "spans")).alias("found"))
    )
    return refs.join(per_blob, "blob", "left").select("doc_id", "found")


def _joined(found: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, by start and then kind, comma-joined."""
    order = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    chosen = F.filter(found, lambda x: x["kind"].isin(kinds))
    flat = F.flatten(
        F.transform(
            chosen,
            lambda x: F.transform(
                x["spans"],
                lambda s: F.struct(
                    s["start"].alias("start"), order[x["kind"]].alias("rank"),
                    s["end"].alias("end"), x["kind"].alias("kind"),
                ),
            ),
        )
    )
    return F.array_join(
        F.transform(F.array_sort(flat), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts per base kind and the places found."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = ["assign", "access", "hex"]
    hits = F.coalesce("found", F.array().cast(f"array<struct<kind:string,spans:{_SPANS}>>"))

    def count(kind: str) -> Column:
        own = F.filter(hits, lambda x: x["kind"] == kind)
        return F.coalesce(F.size(F.get(own, F.lit(0))["spans"]), F.lit(0)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in base],
        F.sha2(_joined(hits, base), 256).alias("base_sha256"),
        _joined(hits, [r.kind for r in RULES]).alias("spans"),
    )
