"""Secrets in text, found once per distinct content and kept in a ledger.

Every version of a document is addressed by the SHA-256 of its text. The ledger, a folder of Parquet files, says for
each pair of content and rule version what was found. A run scans only the pairs that the ledger does not hold yet,
adds them, and joins the findings back to all documents that ever held the content. So copies are scanned once,
and a later run over a grown history scans only what is new.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnslens.llm.spans import count_kind, match_spans, matches_of, no_spans, spans_text
from dnslens.session import materialize, scratch_path


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and the least number of characters in one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    needs: str | None = field(default=None)

    def valid(self, match: Column) -> Column:
        value = match if self.group == 0 else F.regexp_extract(match, self.pattern, self.group)
        return F.length(value) >= self.least


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, least=12),
    SecretRule("access", "AKIA[A-Z0-9]+", least=18, needs="AKIA"),
    # Shorter runs are dropped anyway and no match can begin inside one, so the pattern itself asks for the length.
    SecretRule("hex", "[0-9a-f]{16,}+", least=16),
)
MORE_RULES = (
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,32}PRIVATE KEY-----)?",
               least=60, needs="PRIVATE KEY-----"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", needs="eyJ"),
)


def rule_version(rules: tuple[SecretRule, ...]) -> str:
    """A short name that changes whenever a rule does."""
    return sha256(repr(rules).encode()).hexdigest()[:16]


def scan(texts: DataFrame, text: str, rules: tuple[SecretRule, ...], into: str) -> DataFrame:
    """Adds the column `into`: spans of all rules, ordered by start, then by the order of the rules."""
    found = texts.withColumns({f"{into}_{r.kind}": matches_of(F.col(text), r.pattern, r.needs) for r in rules})
    spans = F.concat(*(match_spans(F.col(text), F.col(f"{into}_{r.kind}"), r.pattern, r.kind, i, r.valid)
                       for i, r in enumerate(rules)))
    return found.withColumn(into, F.array_sort(spans)).drop(*(f"{into}_{r.kind}" for r in rules))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger's rows (blob, rules, spans), or None where nothing was written yet."""
    try:
        return spark.read.parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def scan_history(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = BASE_RULES + MORE_RULES,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, blob (the content's address) and spans.

    A null text counts as empty; a null key stays null. Contents that the ledger lacks for these rules are scanned
    and appended to it. A run that fails midway leaves the ledger as it was.
    """
    spark, version = docs.sparkSession, rule_version(rules)
    body = F.coalesce(F.col(text), F.lit(""))
    blobs = (docs.select(body.alias("body")).withColumn("blob", F.unhex(F.sha2("body", 256)))
             .groupBy("blob").agg(F.first("body").alias("body")))
    known = read_ledger(spark, ledger)
    if known is not None:
        blobs = blobs.join(known.filter(F.col("rules") == version).select("blob"), "blob", "left_anti")
    (scan(blobs, "body", rules, "spans").select("blob", F.lit(version).alias("rules"), "spans")
     .write.mode("append").parquet(ledger))
    # Contents without findings need no join partner. As a table of its own, Spark may split a content with very many copies.
    found = materialize(spark.read.parquet(ledger).filter((F.col("rules") == version) & (F.size("spans") > 0))
                        .select("blob", "spans").dropDuplicates(["blob"]))
    paths = docs.select(F.col(key), F.unhex(F.sha2(body, 256)).alias("blob"))
    return (paths.join(found, "blob", "left")
            .select(key, "blob", F.coalesce("spans", no_spans()).alias("spans")))


def secret_report(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """One row per document: how many secrets of each base kind, their digest, and all spans as text.

    Without a ledger of its own, a run starts an empty one in the shared checkpoint folder.
    """
    base = [r.kind for r in BASE_RULES]
    found = scan_history(docs, ledger or scratch_path(docs.sparkSession, "secret-ledger"))
    return found.select(
        "doc_id", *(count_kind(F.col("spans"), k).alias(f"n_{k}") for k in base),
        F.sha2(spans_text(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))
