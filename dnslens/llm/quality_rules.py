"""Rules that tell prose from junk: plain counts, and how far a text's make-up lies from that of its language.

Each text has two histograms: one over classes of characters, one over the commonest words of its language. Their
references are the mean shares in all documents of the language that pass the plain counts. A text is rejected if its
Jensen-Shannon divergence from a reference, less what chance alone gives a text of its length, is too large. Texts of
few words and languages of few documents are judged by the plain counts alone.
"""

from __future__ import annotations

import math


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnslens.operators.joins import join_small
from dnslens.session import materialize

SPACE = " \t\n\x0b\x0c\r"
SPLIT = "[ \\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
SENTENCE_SIGNS = ".,;:!?'\"()-"
DIGITS = "0123456789"
WINDOW = 5
CLASSES = 6
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20

# The commonest words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "was", "for", "on", "with", "as", "are", "be", "at", "by", "this", "from"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "sur", "au", "plus", "pas"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "no", "una", "su", "al", "es"],
}

# Divergences lie between 0 and 1. Texts with fewer words have no verdict by divergence.
MOST_CLASS_DIVERGENCE, MOST_WORD_DIVERGENCE, LEAST_JUDGED_WORDS = 0.06, 0.05, 40
# A reference is the mean of at least so many documents.
LEAST_DOCUMENTS = 20
# References of more languages than this are joined by a shuffle instead of a broadcast.
MOST_BROADCAST_LANGUAGES = 10_000


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _placed(windows: Column) -> Column:
    """Hash and place of all windows, equal ones side by side; null where no window occurs twice."""
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                  F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))


def _repeated_words(placed: Column) -> Column:
    """Words inside windows that occur twice or more."""
    def repeated(w: Column, i: Column) -> Column:
        return (F.get(placed, i + 1)["h"] == w["h"]) | F.coalesce(F.get(placed, i - 1)["h"] == w["h"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter(placed, repeated), lambda w: w["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(s["end"], i)).alias("n")),
        lambda s: s["n"])
    return F.when(placed.isNotNull(), covered).otherwise(F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(trimmed, SPLIT))


def text_counts(docs: DataFrame, common: dict[str, list[str]] | None = None) -> DataFrame:
    """doc_id and lang of each document with its counts; no other column of docs is read but text.

    classes counts letters but capitals, capitals, digits, sentence signs, other signs and white space; common counts
    each common word of the language in lower case, then all other words, and is null for languages without a list.
    """
    common = common or COMMON_WORDS
    lists = F.create_map(*[x for lang, words in common.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))])
    known = sorted({w for words in common.values() for w in words})
    text = F.col("text")
    rows = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumns({
        "words": _words(text),
        "lines": F.when(F.contains(text, F.lit("\n")), F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")),
        "listed": F.try_element_at(lists, F.col("lang")),
        "capitals": F.length(F.regexp_replace(text, "\\P{Lu}++", "")),
        # What is neither letter nor white space: a small part of prose.
        "signs": F.regexp_replace(text, "[\\p{L}\\p{M}\\s]++", ""),
    })
    n, signs = F.size("words"), F.col("signs")
    rows = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    rows = rows.withColumns({
        "windows": F.when(n >= WINDOW, F.transform(
            F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))),
        "heard": F.filter("words", lambda w: w.isin(known)),
        "word_chars": F.length(F.array_join("words", "")),
        "digits": _count_of(signs, DIGITS), "sentence": _count_of(signs, SENTENCE_SIGNS),
    })
    rows = rows.withColumns({
        "placed": _placed(F.col("windows")),
        "counted": F.transform("listed", lambda w: F.size("heard") - F.size(F.array_remove("heard", w))),
    })
    length = F.length(text)
    classes = {"letters": F.col("word_chars") - F.col("capitals") - F.length(signs), "capitals": F.col("capitals"), "digits": F.col("digits"),
               "sentence": F.col("sentence"), "other": F.length(signs) - F.col("digits") - F.col("sentence"),
               "spaces": length - F.col("word_chars")}
    return rows.select(
        "doc_id", "lang", n.cast("long").alias("n_words"), F.col("word_chars").cast("long").alias("word_chars"),
        _count_of(signs, SYMBOLS).cast("long").alias("n_symbols"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("placed")).cast("long").alias("n_repeat_words"),
        F.array(*classes.values()).alias("classes"),
        F.concat("counted", F.array(n - F.aggregate("counted", F.lit(0), lambda a, b: a + b))).alias("common"))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.transform(counts, lambda c: F.coalesce(F.try_divide(c, total), F.lit(0.0)))


def references(counts: DataFrame) -> DataFrame:
    """Mean shares of the documents that pass the plain counts, of each language with enough of them: lang, class_shares
    and word_shares."""
    shares = (counts.filter(~F.col("base_failed"))
              .select("lang", F.posexplode(F.concat(_shares(F.col("classes")), F.coalesce(_shares(F.col("common")), F.array())))))
    means = shares.groupBy("lang", "pos").agg(F.avg("col").alias("mean"), F.count("col").alias("n"))
    listed = means.filter(F.col("n") >= LEAST_DOCUMENTS).groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "mean"))), lambda x: x["mean"]).alias("all"))
    rest = F.slice("all", CLASSES + 1, F.greatest(F.size("all") - CLASSES, F.lit(0)))
    return listed.select("lang", F.slice("all", 1, CLASSES).alias("class_shares"), F.when(F.size("all") > CLASSES, rest).alias("word_shares"))


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon divergence, in bits, of a histogram from reference shares, less its expected value by chance."""
    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    terms = F.zip_with(_shares(counts), reference, lambda p, q: (term(p, q) + term(q, p)) / 2)
    chance = F.try_divide(F.size(counts) - 1, 8 * math.log(2) * total)
    return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) - chance


def judge_texts(docs: DataFrame, common: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per document: the columns of text_counts, base_failed, class_divergence, word_divergence and kept.

    A null text has no words, and so fails. A null language is a language of its own. Divergences are null where there is no
    reference, and then decide nothing. common lists the words to count in each language, COMMON_WORDS by default; other
    languages are judged by their classes of characters alone.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counts = materialize(text_counts(docs, common).withColumn("base_failed", failed))
    known = materialize(references(counts)).withColumnRenamed("lang", "known_lang")
    judged = join_small(counts, known, F.col("lang").eqNullSafe(F.col("known_lang")), "left", MOST_BROADCAST_LANGUAGES)
    judged = judged.withColumns({"class_divergence": divergence(F.col("classes"), F.col("class_shares")),
                                 "word_divergence": divergence(F.col("common"), F.col("word_shares"))})
    strange = (F.coalesce(F.col("class_divergence") > MOST_CLASS_DIVERGENCE, F.lit(False))
               | F.coalesce(F.col("word_divergence") > MOST_WORD_DIVERGENCE, F.lit(False)))
    kept = ~F.col("base_failed") & ~((F.col("n_words") >= LEAST_JUDGED_WORDS) & strange)
    return judged.withColumn("kept", kept).drop("known_lang", "class_shares", "word_shares")


def rules_report(docs: DataFrame) -> DataFrame:
    """The counts and the verdict of each document, without its histograms."""
    return judge_texts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                                    "class_divergence", "word_divergence")
