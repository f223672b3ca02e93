"""Allow and block rules for URLs, looked up in cascades of Bloom filters.

A Bloom filter over the listed rules also accepts some keys that are not listed. The keys that occur in the corpus are
known, so the wrongly accepted ones can be listed too: a second filter holds them, a third holds the rules that the
second accepts wrongly, and so on until no mistake is left. The first filter that lacks a key then tells exactly, for
every key of the corpus, whether it is a rule. Judging a URL needs no join: the filters, whose size follows the number
of rules and not the corpus, are constants of the query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnslens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Up to this many rules per verdict become constants of a few dozen megabytes at most; longer lists are joined.
MOST_CONSTANT_RULES = 2_000_000
HASHES = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host is what stands between the first :// and the next /, ? or #, with A-Z in lower case; the path follows
    it up to the next ? or #. Both are empty for a null url or one without ://.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*+", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1))


@dataclass(frozen=True)
class Reach:
    """The most host labels and path directories that any rule has; no URL needs more candidates."""

    labels: int
    directories: int


def candidates(host: Column, path: Column, reach: Reach) -> Column:
    """Every rule that could fit a URL, longest first: suffixes of the host with directories that begin the path."""
    def up_to(n: Column, most: int) -> Column:
        return F.when(n > 0, F.sequence(F.lit(1), F.least(n, F.lit(most)))).otherwise(F.expr("cast(array() as array<int>)"))

    def count(text: Column, char: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))

    labels = up_to(F.when(host != "", count(host, ".") + 1).otherwise(0), reach.labels)
    directories = up_to(count(path, "/"), reach.directories)
    def suffix(k: Column) -> Column:
        return F.call_function("substring_index", host, F.lit("."), -k)

    def beginning(k: Column) -> Column:
        return F.concat(F.call_function("substring_index", path, F.lit("/"), k), F.lit("/"))

    pairs = F.flatten(F.transform(labels, lambda i: F.transform(directories, lambda j: F.struct(
        (-F.length(suffix(i)) - F.length(beginning(j))).alias("size"), (-F.length(suffix(i))).alias("host"),
        F.concat(suffix(i), beginning(j)).alias("key")))))
    return F.transform(F.array_sort(pairs), lambda p: p["key"])


@dataclass(frozen=True)
class Level:
    """One Bloom filter as 64-bit words."""

    words: tuple[int, ...]
    seed: int

    def accepts(self, key: Column) -> Column:
        """Whether the filter holds the key, or takes it for one that it holds."""
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(at: Column) -> Column:
            return F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1

        return reduce(lambda a, b: a & b, (is_set(p) for p in places(key, self.seed, len(self.words))))


def places(key: Column, seed: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed + i)), F.lit(64 * words)) for i in range(HASHES)]


def build_level(keys: DataFrame, count: int, seed: int) -> Level:
    """A filter over the column key, with a size for `count` keys and about 0.4 % of wrong answers."""
    words = 1 + math.ceil(count * HASHES / math.log(2)) // 64
    at = F.explode(F.array(*places(F.col("key"), seed, words)))
    found = (keys.select(at.alias("at")).groupBy(F.floor(F.col("at") / 64).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).collect())
    held = {r["word"]: r["bits"] for r in found}
    return Level(tuple(held.get(w, 0) for w in range(words)), seed)


@dataclass(frozen=True)
class Cascade:
    """Exact membership of the listed keys, for every key of the corpus it was built over."""

    levels: tuple[Level, ...]

    def holds(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.accepts(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame, seed: int = 0) -> Cascade:
    """listed and universe have one column, key, without repeats. An empty list gives a cascade that holds nothing."""
    held, other = listed, universe.join(listed, "key", "left_anti")
    levels: list[Level] = []
    count = held.count()
    while count:
        levels.append(build_level(held, count, seed + HASHES * len(levels)))
        wrong = materialize(other.filter(levels[-1].accepts(F.col("key"))))
        held, other, count = wrong, held, wrong.count()
    return Cascade(tuple(levels))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every page with its host, path, rule and verdict; columns of these names are replaced.

    rules has the columns rule, a host and a path that begins and ends with a slash (example.net/en/), and verdict,
    allow or block. A rule fits its host and all subdomains where the URL's path starts with its own. The longest
    fitting rule decides; of equally long ones that with the longer host, and block where a rule has both verdicts.
    Where none fits, rule is null and the verdict is the default.
    """
    host, path = host_and_path(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    rules = rules.filter("rule IS NOT NULL")
    size = rules.agg(F.max(F.expr("length(substring_index(rule, '/', 1)) - length(replace(substring_index(rule, '/', 1), '.', '')) + 1")),
                     F.max(F.expr("length(rule) - length(replace(rule, '/', ''))")), F.count("*"),
                     F.count_if(~F.col("rule").rlike("^[^/]+/(.*/)?$"))).first()
    if size[3]:
        raise ValueError(f"{size[3]} rules are not a host with a path that ends with a slash")
    if not size[2]:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = candidates(F.col("host"), F.col("path"), Reach(size[0], size[1]))
    if size[2] > MOST_CONSTANT_RULES:
        return _judge_by_join(judged, rules, keys, default)
    universe = materialize(judged.select(F.explode(keys).alias("key")).distinct())
    block, allow = (build_cascade(rules.filter(F.col("verdict") == v).select(F.col("rule").alias("key")).distinct(), universe)
                    for v in ("block", "allow"))
    fitting = F.transform(keys, lambda k: F.struct(
        k.alias("rule"), F.when(block.holds(k), "block").when(allow.holds(k), "allow").alias("verdict")))
    first = F.get(F.filter(fitting, lambda f: f["verdict"].isNotNull()), F.lit(0))
    return (judged.withColumn("rule", first)
            .withColumns({"rule": F.col("rule.rule"), "verdict": F.coalesce("rule.verdict", F.lit(default))}))


def _judge_by_join(judged: DataFrame, rules: DataFrame, keys: Column, default: str) -> DataFrame:
    """The same result for a list too long to be a constant."""
    decided = (judged.select("host", "path").distinct().select("host", "path", F.posexplode(keys).alias("at", "rule"))
               .join(rules.groupBy("rule").agg(F.max("verdict").alias("verdict")), "rule")
               .groupBy("host", "path").agg(F.min(F.struct("at", "rule", "verdict")).alias("best")))
    return (judged.drop("rule", "verdict").join(decided, ["host", "path"], "left")
            .withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
            .select(*judged.drop("rule", "verdict").columns, "rule", "verdict"))


def url_verdicts(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every page."""
    return judge_urls(pages.select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def crawl_rules(spark: SparkSession) -> DataFrame:
    """The rules of the crawl: all of .net is blocked but the English part of example.net, and so on."""
    return spark.sql("""SELECT * FROM VALUES ('net/', 'block'), ('example.net/en/', 'allow'),
                        ('example.com/de/', 'block'), ('org/fr/', 'allow') AS rules(rule, verdict)""")
