"""Find secrets and tell live credentials from copied examples by who owns them.

Assigned passwords and tokens, access keys and long hex strings are candidates, and
so are other long mixed strings. A value that many sources hold, or many different texts of
one source, is an example that everyone copies; one that stays in few places looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukkan.llm.text import FINDING, findings, match_spans
from dukkan.sources.sinks import materialize

ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?+\x20*+[:=]\x20*+[\"']?+([A-Za-z0-9+/_.=-]++)"
)
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
# A string of 20 characters or more that stands alone; values mix digits and letters of both cases.
MIXED = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

MOST_OWNERS = 2  # a live credential belongs to so many sources at most
MOST_TEXTS = 10  # and is in so many different texts of each at most


def secret_candidates(text: Column) -> Column:
    """All candidates of a text as findings; kinds assign, access and hex are the base, ``value`` the rest."""
    empty = F.array().cast(f"array<{FINDING}>")
    assigned = F.filter(match_spans(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 8)
    mixed = F.filter(
        match_spans(text, MIXED),
        lambda s: F.regexp_like(s["value"], F.lit("[0-9]")) & F.regexp_like(s["value"], F.lit("[a-z]")) & F.regexp_like(s["value"], F.lit("[A-Z]")),
    )
    return F.concat(
        F.when(F.regexp_like(text, F.lit("[:=]")), findings(assigned, "assign", 0)).otherwise(empty),
        F.when(F.contains(text, F.lit("AKIA")), findings(match_spans(text, ACCESS), "access", 1)).otherwise(empty),
        F.when(F.regexp_like(text, F.lit("[0-9a-f]{32}")), findings(match_spans(text, HEX), "hex", 2)).otherwise(empty),
        F.when(F.regexp_like(text, F.lit("[0-9]")), findings(mixed, "value", 3)).otherwise(empty),
    )


def _secret(found: Column) -> Column:
    """The secret itself: of an assignment, what is assigned."""
    return F.when(found["kind"] == "assign", F.regexp_extract(found["value"], ASSIGN, 1)).otherwise(found["value"])


def find_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Add ``secrets``, an array of findings with the number of owners and places of each value, and ``live``.

    Owners are the values of column ``owner``; a place is a different text. A text that
    several owners have counts once, for the first of them. ``value`` findings are left out where they overlap a
    base finding or are not live. Null texts count as empty. Equal texts of one owner
    have equal findings, so repeated rows and ids need no care. Other columns stay;
    a column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    held = docs.select(F.col(owner).alias("owner"), F.xxhash64("text").alias("text_hash"), secret_candidates(F.coalesce("text", F.lit(""))).alias("found"))
    candidates = materialize(
        held.select("owner", "text_hash", F.explode("found").alias("f"))
        .select("owner", "text_hash", "f", F.xxhash64(_secret(F.col("f"))).alias("value_hash"))
        .distinct(),
        "secrets",
    )
    # One row per value and text first, so that a value held everywhere is counted in parts.
    spread = (
        candidates.groupBy("value_hash", "text_hash").agg(F.min("owner").alias("owner"))
        .groupBy("value_hash", "owner").agg(F.count(F.lit(1)).alias("places"))
        .groupBy("value_hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("places").alias("places"), F.max("places").alias("most"))
        .withColumn("live", (F.col("owners") <= MOST_OWNERS) & (F.col("most") <= MOST_TEXTS))
    )
    columns = ["start", "rank", "kind", "end", "value"]
    judged = (
        candidates.select("text_hash", "f", "value_hash").distinct()
        .join(spread, "value_hash")
        .groupBy("text_hash")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*[F.col("f")[c].alias(c) for c in columns], "owners", "places", "live"))
            ).alias("secrets")
        )
    )
    overlaps = lambda all_found, s: F.exists(all_found, lambda b: (b["rank"] < 3) & (b["start"] < s["end"]) & (b["end"] > s["start"]))
    kept = F.filter("secrets", lambda s: (s["rank"] < 3) | (s["live"] & ~overlaps(F.col("secrets"), s)))
    found = materialize(judged.select(F.col("text_hash").alias("_found_in"), kept.alias("secrets")), "judged")
    none = F.array().cast(found.schema["secrets"].dataType)
    return (
        docs.withColumn("_text_hash", F.xxhash64("text"))
        .join(found, F.col("_text_hash") == F.col("_found_in"), "left")
        .withColumn("secrets", F.coalesce("secrets", none))
        .drop("_text_hash", "_found_in")
    )
