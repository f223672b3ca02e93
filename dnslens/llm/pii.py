"""Personal data in text: format rules, and boosted trees that judge what the rules leave open.

Four kinds are always found by rule: email addresses, IPv4 addresses, payment card numbers (by checksum) and
international phone numbers. Generators with high recall propose further spans, which may overlap: addresses written
with "at" and "dot", local phone numbers, long numbers and dotted numbers. Boosted trees score each proposal from its
format and the text around it. They learn from the corpus itself: spans that a rule of their kind confirms are known to be
personal data, all others are unlabelled. No feature shows what only the rule asks for, such as a country code, so the
score tells how much a proposal resembles the confirmed ones, not whether the rule finds it. What scores as high as a wanted
share of the confirmed spans in held-out documents is added.

Everything runs as built-in Spark functions. Only a table of feature values and counts, whose size depends on the
number of feature values and not on the data, reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnslens.llm.boosting import BoostedTrees, Cell, fit, threshold_keeping
from dnslens.llm.columns import put_back, set_aside
from dnslens.llm.spans import count_kind, match_spans, matches_of, spans_text

KINDS = ("email", "ip", "card", "phone")

# A run of characters is entered only at its start or where the last match ended; possessive quantifiers never step
# back. Both leave the matches as they are and keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?+[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Generators of proposals; each is one of KINDS in the result.
AT, DOT = r"(?:@| ?\[at\] ?| ?\(at\) ?)", r"(?:\.| ?\[dot\] ?| ?\(dot\) ?)"
PROPOSALS = {
    "email": rf"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?![0-9.])",
    "card": r"(?<![0-9])[0-9]{4}+(?:[ .-]?+[0-9]{4}+){2}[ .-]?+[0-9]{1,7}+(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3} ?)?+\(?[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
}
# Words that announce personal data, for each kind, in the languages of the corpus.
CUES = {
    "email": "mail|contact|kontakt|contacto|write|adresse",
    "ip": r"\bip\b|address|host|server",
    "card": "card|karte|carte|tarjeta|visa|credit|payment",
    "phone": "phone|call|tel|fax|mobil|ruf",
}
CONTEXT = 24
FEATURES = ("generator", "digits", "cue", "left", "right")


def luhn(number: Column) -> Column:
    """Whether the digits of a number pass the Luhn checksum."""
    doubled = F.transform(
        F.split(F.reverse(F.translate(number, " .-", "")), ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
            (c.cast("int") * 2).cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid_card(match: Column) -> Column:
    return F.when(F.length(F.translate(match, " .-", "")).between(13, 19), luhn(match)).otherwise(False)


def valid_ip(match: Column) -> Column:
    return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")


def valid_phone(match: Column) -> Column:
    return F.length(F.translate(match, "+ ().-", "")).between(9, 15)


def rule_spans(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Adds the column `into`: the spans found by rule, ordered by kind and start."""
    rules = {"email": (EMAIL, "@", lambda m: F.lit(True)), "ip": (IP, ".", valid_ip),
             "card": (CARD, None, valid_card), "phone": (PHONE, "+", valid_phone)}
    found = docs.withColumns({f"{into}_{k}": matches_of(F.col(text), p, needs) for k, (p, needs, _) in rules.items()})
    return (found.withColumn(into, F.concat(*(
        match_spans(F.col(text), F.col(f"{into}_{k}"), p, k, KINDS.index(k), valid)
        for k, (p, _, valid) in rules.items())))
        .drop(*(f"{into}_{k}" for k in rules)))


def proposal_spans(docs: DataFrame, text: str, rules: str, into: str) -> DataFrame:
    """Adds the column `into`: proposed spans, each with its features, whether a rule of its kind confirms it, and whether
    it lies in any rule's span. Card numbers with a wrong checksum and impossible IP addresses are not proposed."""
    valid = {"ip": valid_ip, "card": valid_card}
    found = docs.withColumns({f"{into}_{k}": matches_of(F.col(text), p, {"ip": "."}.get(k))
                              for k, p in PROPOSALS.items()})
    spans = found.withColumn(into, F.concat(*(
        match_spans(F.col(text), F.col(f"{into}_{k}"), p, k, KINDS.index(k), valid.get(k, lambda m: F.lit(True)))
        for k, p in PROPOSALS.items()))).drop(*(f"{into}_{k}" for k in PROPOSALS))

    def described(s: Column) -> Column:
        value = F.substring(F.col(text), s["start"] + 1, s["end"] - s["start"])
        before = F.lower(F.substring(F.col(text), F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1,
                                     F.least(s["start"], F.lit(CONTEXT))))
        # A country code is what the rule for phone numbers asks for, so it counts neither as digits nor as text before.
        before = F.when(s["kind"] == "phone", F.regexp_replace(before, r"\+[0-9]{0,3}[ ./-]?$", "")).otherwise(before)
        after = F.substring(F.col(text), s["end"] + 1, 2)
        cue = F.lit(0)
        for k, words in CUES.items():
            cue = F.when((s["kind"] == k) & before.rlike(words), 1).otherwise(cue)
        digits = F.length(F.regexp_replace(F.regexp_replace(value, r"^\+[0-9]{1,3} ?", ""), "[^0-9]", ""))
        inside = F.filter(rules, lambda r: (r["start"] <= s["start"]) & (r["end"] >= s["end"]))
        return F.struct(
            *(s[x].alias(x) for x in ("start", "rank", "end", "kind")),
            s["rank"].alias("generator"),
            F.when(s["kind"] == "phone", digits).otherwise(0).alias("digits"),
            cue.alias("cue"),
            # 2: a letter or digit adjoins; 1: one follows a sign that adjoins; 0: the span stands alone.
            F.when(before.rlike(r"[\p{L}\p{N}]$"), 2).when(before.rlike(r"[\p{L}\p{N}][^\s:=\p{L}\p{N}]$"), 1)
            .otherwise(0).alias("left"),
            F.when(after.rlike(r"^[\p{L}\p{N}]"), 2).when(after.rlike(r"^[^\s\p{L}\p{N}][\p{L}\p{N}]"), 1)
            .otherwise(0).alias("right"),
            F.exists(inside, lambda r: r["kind"] == s["kind"]).alias("confirmed"),
            (F.size(inside) > 0).alias("covered"))

    return spans.withColumn(into, F.transform(F.col(into), described))


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees over FEATURES, and the score from which each kind's proposals are selected."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_proposals(docs: DataFrame, text: str = "text", kept: float = 0.95) -> PiiModel:
    """Learns from all proposals in the documents which ones are personal data.

    A fifth of the documents, by hash of the text, is held out to set the thresholds: each kind's keeps at least the share
    `kept` of its confirmed spans there, or of those in the other documents if there are none. Of a kind without any
    confirmed span the model selects nothing.
    """
    body = docs.select(F.coalesce(F.col(text), F.lit("")).alias("body"))
    proposed = proposal_spans(rule_spans(body, "body", "rules"), "body", "rules", "proposed")
    counts = (proposed.select((F.pmod(F.xxhash64("body"), F.lit(5)) == 0).alias("held"), F.explode("proposed").alias("p"))
              .groupBy("held", *(F.col(f"p.{x}").alias(x) for x in FEATURES))
              .agg(F.count("*").alias("rows"), F.count_if("p.confirmed").alias("positive"))
              .collect())
    cells = {held: [Cell(tuple(r[x] for x in FEATURES), r["rows"], r["positive"])
                    for r in sorted(counts) if r["held"] == held] for held in (False, True)}
    trees = fit(cells[False])

    def confirmed(held: bool, rank: int) -> list[Cell]:
        return [c for c in cells[held] if c.features[0] == rank and c.positive]

    return PiiModel(trees, {k: threshold_keeping(trees, confirmed(True, i) or confirmed(False, i), kept)
                            for i, k in enumerate(KINDS)})


def find_pii(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Every input row with two more columns: pii_rules, the spans found by rule, and pii, which adds the selected
    proposals that lie in no rule's span. Both are ordered by kind and start; a null text counts as empty.
    """
    full = rule_spans(docs.withColumn("pii_text", F.coalesce(F.col(text), F.lit(""))), "pii_text", "pii_rules")
    full = proposal_spans(full, "pii_text", "pii_rules", "pii_proposed")

    def selected(s: Column) -> Column:
        least = F.lit(1.1)
        for k, score in model.thresholds.items():
            least = F.when(s["kind"] == k, score).otherwise(least)
        # Words that announce personal data never count against a proposal.
        scores = [model.trees.expression([cue if x == "cue" else s[x] for x in FEATURES]) for cue in (s["cue"], F.lit(0))]
        return ~s["covered"] & (F.greatest(*scores) >= least)

    added = F.transform(F.filter("pii_proposed", selected),
                        lambda s: F.struct(*(s[x].alias(x) for x in ("start", "rank", "end", "kind"))))
    by_kind = F.expr("""transform(array_sort(transform(pii, s -> struct(s.rank, s.start, s.end, s.kind))),
                                  s -> struct(s.start, s.rank, s.end, s.kind))""")
    return (full.withColumn("pii", F.when(F.size("pii_proposed") > 0, F.concat("pii_rules", added))
                            .otherwise(F.col("pii_rules")))
            .withColumn("pii", F.when(F.size("pii") > 1, by_kind).otherwise(F.col("pii")))
            .drop("pii_text", "pii_proposed"))


def redact(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """The documents with each span replaced by its kind, such as [EMAIL]. Overlapping spans become one, named by the
    first. Null texts stay null; n_chars, where present, follows the new text."""
    found = find_pii(set_aside(docs, text), model)
    body = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(seen: Column, s: Column) -> Column:
        part = F.concat(F.substring(body, seen["at"] + 1, s["start"] - seen["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= seen["at"], F.array_append(seen["parts"], part))
                        .otherwise(seen["parts"]).alias("parts"))

    rest = F.aggregate(F.array_sort("pii"), start, step, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(body, s["at"] + 1, F.length(body))))
    out = found.select("row", F.size("pii").alias("n"), F.when(F.size("pii") > 0, rest).otherwise(body).alias("text"))
    length = {"n_chars": F.when(F.col("n") > 0, F.length("text").cast("long")).otherwise(F.col("row")["n_chars"])} if "n_chars" in docs.columns else {}
    return put_back(out, docs.columns, text, **length)


def pii_report(docs: DataFrame, kept: float = 0.95) -> DataFrame:
    """One row per document: how many spans of each kind the rules found, their digest, and all spans as text."""
    model = fit_proposals(docs, kept=kept)
    found = find_pii(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id", *(count_kind(F.col("pii_rules"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(spans_text(F.col("pii_rules")), 256).alias("base_sha256"), spans_text(F.col("pii")).alias("spans"))
