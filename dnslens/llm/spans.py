"""Positions of pattern matches in text, with built-in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def no_spans() -> Column:
    return F.expr(f"cast(array() as array<{SPAN}>)")


def match_spans(text: Column, matches: Column, pattern: str, kind: str, rank: int,
                valid: Callable[[Column], Column]) -> Column:
    """Spans of the valid matches of a pattern, in order, as an array of SPAN.

    matches holds regexp_extract_all(text, pattern, 0), computed in an earlier projection. Positions count code
    points, the end is exclusive. The text between the matches comes from splitting by the same pattern, so
    running sums of both lengths give every position in one walk.
    """
    steps = F.zip_with(F.transform(F.split(text, pattern, -1), F.length), matches,
                       lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"))
        keep = x["found"].isNotNull() & valid(x["found"])
        return F.struct(end.alias("at"),
                        F.when(keep, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))
    return F.when(F.size(matches) > 0, F.aggregate(steps, start, step, lambda s: s["spans"])).otherwise(no_spans())


def matches_of(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All matches of a pattern; texts without the substring `needs` skip the search."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needs is None:
        return found
    return F.when(F.contains(text, F.lit(needs)), found).otherwise(F.expr("cast(array() as array<string>)"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)
