"""Places of pattern matches in whole texts, as Spark column expressions.

A span is a struct (start, rank, kind, end, match): code points, end exclusive.
``rank`` orders kinds that begin at the same place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,kind:string,end:int,match:string>>"


def find_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches of a Java pattern that never matches nothing.

    Spark returns matches without their places, but the pieces between them
    too, and the lengths of both add up to the places. Null has no matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(found.alias("match"), between.alias("piece")), lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def digits(match: Column) -> Column:
    """The digits of a match."""
    return F.regexp_replace(match, "[^0-9]", "")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start and rank, joined by commas."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """Put ``<KIND>`` in place of each span; a span that overlaps an earlier one joins it."""

    def add(state: Column, span: Column) -> Column:
        piece = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], piece, tag)).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def rest(s: Column) -> Column:
        return F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(F.sort_array(spans), start, add, rest)).otherwise(text)
