"""Secrets in text, found once for every distinct content and rule version.

A ledger remembers which contents were scanned by which version of which rule, and what
was found. Contents are addressed by their SHA-256, so a text that many documents or
versions share is scanned once, and a later run scans only new contents, or all of them
by new rule versions alone. Findings are joined back to every document by its content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm.corpus import table
from claustro.llm.hashing import text_slices


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches, left to right without overlap, count if `group` has at least `least` characters."""

    kind: str
    version: int
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


#: The first three are the base rules; their order breaks ties between findings that start together.
RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 24),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", 1, r"[a-z][a-z0-9+.-]{1,15}://[^\s/:@]{1,64}:[^\s/:@]{1,64}@[^\s/@]+"),
)

FINDING = "array<struct<rule:string,start:int,end:int>>"


def find(text: str, rules: list[Rule], patterns: list[re.Pattern]) -> list[tuple[str, int, int]]:
    """The rules' findings in one text, as rule version, start and end in code points."""
    found = []
    for rule, pattern in zip(rules, patterns):
        for m in pattern.finditer(text):
            start, end = m.span(rule.group)
            if end - start >= rule.least:
                found.append((rule.label, *m.span()))
    return found


def _scan(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {r.label: (r, re.compile(r.pattern, re.ASCII | re.IGNORECASE if r.any_case else re.ASCII)) for r in rules}
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in text_slices(batches, "text"):
            found = []
            for text, due in zip(batch.column("text").to_pylist(), batch.column("scanned").to_pylist()):
                own = [known[x] for x in due]
                found.append([dict(zip(("rule", "start", "end"), f)) for f in find(text, [r for r, _ in own], [p for _, p in own])])
            yield pa.RecordBatch.from_arrays([batch.column("blob"), batch.column("scanned"), pa.array(found, kind)],
                                             ["blob", "scanned", "findings"])

    return run


def blob_of(text: Column) -> Column:
    """The address of a content; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Ledger rows for what the ledger does not hold yet: (blob, scanned, findings).

    scanned lists the rule versions applied in this run. Append the rows to the ledger
    to have later runs skip them. Without a ledger every distinct content is scanned.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    every = F.array(*[F.lit(r.label) for r in rules])
    blobs = docs.select(blob_of(F.col(text_col)).alias("blob"), text.alias("text"))
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
        every = F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))
    due = blobs.select("blob", "text", every.alias("scanned")).where(F.size("scanned") > 0).dropDuplicates(["blob"])
    return due.mapInArrow(_scan(rules), f"blob binary, scanned array<string>, findings {FINDING}")


def findings_by_document(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Each document's findings (id, findings), in order of start and then of rule; an empty list where there are none.

    The ledger must hold the documents' contents. Only findings of the rule versions in
    `rules` count: those of a version since replaced stay in the ledger, but are not
    reported. Null text counts as empty. Documents that repeat are each reported.
    """
    facts = F.create_map(*[x for k, r in enumerate(rules) for x in (F.lit(r.label), F.struct(F.lit(k).alias("rank"), F.lit(r.kind).alias("kind")))])
    found = (ledger.where(F.size("findings") > 0).select("blob", F.explode("findings").alias("f"))
             .select("blob", "f", facts[F.col("f.rule")].alias("rule")).where("rule is not null")
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
                 F.col("f.start").alias("start"), F.col("rule.rank").alias("rank"), F.col("f.end").alias("end"),
                 F.col("rule.kind").alias("kind")))).alias("findings")))
    return (docs.select(id_col, blob_of(F.col(text_col)).alias("blob")).join(found, "blob", "left")
            .select(id_col, F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)).alias("findings")))


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many secrets of each base kind its text holds, and where all findings are."""
    docs = table(spark, data_dir, "documents")
    found = findings_by_document(docs, scan_new(docs))
    base = F.filter("findings", lambda f: f.rank < 3)
    joined = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("findings")).alias("spans"))
