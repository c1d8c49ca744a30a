"""Regular-expression matches with their positions, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:long,end:long,kind:int,value:string>>"
#: Matches whose lengths are summed at once.
BLOCK = 128


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def find_spans(text: Column, pattern: str, kind: int, keep: Callable[[Column, Column], Column], group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` that ``keep(match, group)`` accepts, as ``SPAN``.

    Positions count code points, the end is exclusive. The pattern must not match the empty string.

    A match ends after all gaps and matches up to it. Their lengths are summed for whole blocks first, so time grows with the matches, not
    with their square.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else None

    def spans(found: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(found["m"]) - 1) / BLOCK)), lambda k: _total(F.slice(found["sizes"], k * BLOCK + 1, BLOCK)))
        return bind(blocks, lambda sums: bind(F.transform(sums, lambda _, k: _total(F.slice(sums, F.lit(1), k))), lambda before: placed(found, before)))

    def placed(found: Column, before: Column) -> Column:
        def span(match: Column, k: Column) -> Column:
            block = F.floor(k / BLOCK).cast("int")
            end = before[block] + _total(F.slice(found["sizes"], block * BLOCK + 1, k % BLOCK + 1))
            kept = keep(match, match if groups is None else found["g"][k])
            return F.when(kept, bind(end, lambda e: F.struct((e - F.length(match)).alias("start"), e.alias("end"), F.lit(kind).alias("kind"), match.alias("value"))))

        return F.filter(F.transform(found["m"], span), lambda s: s.isNotNull()).cast(SPAN)

    def with_sizes(m: Column) -> Column:
        sizes = F.zip_with(m, F.split(text, pattern, -1), lambda a, gap: F.coalesce(F.length(a), F.lit(0)) + F.length(gap))
        return F.struct(m.alias("m"), sizes.alias("sizes"), *([] if groups is None else [groups.alias("g")]))

    return F.when(text.rlike(pattern), bind(bind(matches, with_sizes), spans)).otherwise(F.array().cast(SPAN))


def replace_matches(text: Column, pattern: str, keep: Callable[[Column], Column], by: str | Callable[[Column], Column]) -> Column:
    """``text`` with every match that ``keep`` accepts replaced by ``by``, or by what it makes of the match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    swapped = F.transform(matches, lambda m: F.when(keep(m), by(m) if callable(by) else F.lit(by)).otherwise(m))
    pieces = F.zip_with(F.split(text, pattern, -1), swapped, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(ordered, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
