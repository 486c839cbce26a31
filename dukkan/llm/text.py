"""Column expressions over document texts that several jobs share; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITE}]++"

SPAN = "struct<start:int,end:int,value:string,before:string>"
_BLOCK = 256  # matches whose running lengths are summed in one go; sums of whole blocks come first


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def match_spans(text: Column, pattern: str, context: int = 0) -> Column:
    """All leftmost non-overlapping matches as an array of (start, end, value, before), in code points.

    ``before`` holds the last ``context`` words between a match and the one before it.
    These gaps and the matches give all lengths, whose running sums are the offsets. The
    sums are taken over blocks, so the work stays close to linear in long texts.
    """
    last_words = rf"(?<![^{WHITE}])(?:{WORD}[{WHITE}]*+){{1,{context}}}\z"

    def sized(found: Column) -> Column:
        pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("value"))
        return F.transform(
            pairs,
            lambda p: F.struct(
                F.char_length(p["gap"]).alias("gap"),
                F.char_length(p["value"]).alias("length"),
                p["value"].alias("value"),
                (F.regexp_extract(p["gap"], last_words, 0) if context else F.lit("")).alias("before"),
            ),
        )

    empty = F.array().cast(f"array<{SPAN}>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return bind(found, lambda f: F.when(F.size(f) > 0, bind(sized(f), _running_offsets)).otherwise(empty))


def _running_offsets(sized: Column) -> Column:
    state = f"struct<at:int,done:array<{SPAN}>>"

    def place(acc, match):
        start = acc["at"] + match["gap"]
        end = start + match["length"]
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"), match["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(acc["done"], F.array(span)).alias("done"))

    def shift(placed: Column) -> Column:
        starts = F.aggregate(
            placed,
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
            lambda acc, p: F.struct((acc["at"] + p["at"]).alias("at"), F.concat(acc["starts"], F.array(acc["at"])).alias("starts")),
        )["starts"]
        moved = lambda m, by: F.struct(
            (m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["value"].alias("value"), m["before"].alias("before")
        )
        return F.flatten(F.zip_with(placed, starts, lambda p, by: F.transform(p["done"], lambda m: moved(m, by))))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(sized) - 1) / _BLOCK).cast("int")),
        lambda b: F.slice(sized, b * _BLOCK + 1, F.lit(_BLOCK)),
    )
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("done")).cast(state)
    return bind(F.transform(blocks, lambda block: F.aggregate(block, zero, place)), shift)


FINDING = "struct<start:int,rank:int,kind:string,end:int,value:string,before:string>"


def findings(spans: Column, kind: str, rank: int) -> Column:
    """Spans as findings of one kind; sorted findings are ordered by start, then rank."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before"),
        ),
    )


def span_list(found: Column) -> Column:
    """``kind:start:end`` of findings, by start, then rank, joined by commas."""
    parts = F.transform(
        F.sort_array(found), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    )
    return F.array_join(parts, ",")


def count_kind(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
