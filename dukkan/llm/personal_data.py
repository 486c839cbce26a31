"""Find personal data: identifiers of known form, and others that stand in the same contexts.

E-mail and IP addresses, card and phone numbers are seeds. The words in front of
them become lexical patterns. Patterns and the values that follow them form a graph
in which confidence moves from seeds to patterns and on to new values, until no
value gains any; values that confident patterns introduce are personal data as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukkan.llm.text import FINDING, WHITE, bind, findings, match_spans
from dukkan.sources.sinks import materialize, release

KINDS = ("email", "ip", "card", "phone")

# Possessive forms of the plain patterns: the same matches, in linear time and without recursion.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# What a context may introduce: a run of whole digit groups with single spaces between them, or a word with a digit.
_GROUP = rf"[+(]*+[0-9]++(?:[()./-]++[0-9]++)*+\)?+(?=\p{{Punct}}*+(?:[{WHITE}]|\z))"
MENTION = rf"(?<![^{WHITE}])(?:{_GROUP}(?:\x20{_GROUP})*+|[^{WHITE}0-9]*+[0-9][^{WHITE}]*+)"

LEAST_SEEDS = 3.0  # confidence that a pattern must gather from different known values
LEAST_CONFIDENCE = 0.6  # of patterns, as a share of their values, and of new values
LEAST_DIGITS = 4  # a new identifier has so many digits at least, and they are half of it


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total, i):
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def known_identifiers(text: Column) -> Column:
    """All e-mail and IP addresses, card and phone numbers of a text, as an array of findings."""
    empty = F.array().cast(f"array<{FINDING}>")
    has_digit = F.regexp_like(text, F.lit("[0-9]"))
    emails = F.when(F.contains(text, F.lit("@")), findings(match_spans(text, EMAIL), "email", 0)).otherwise(empty)
    ips = F.filter(match_spans(text, IP), lambda s: F.regexp_like(s["value"], F.lit(rf"^{_BYTE}(\.{_BYTE}){{3}}$")))
    cards = F.filter(
        match_spans(text, CARD),
        lambda s: bind(_digits(s["value"]), lambda d: F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(False)),
    )
    phones = F.filter(match_spans(text, PHONE), lambda s: F.length(_digits(s["value"])).between(10, 15))
    numbers = F.concat(findings(ips, "ip", 1), findings(cards, "card", 2))
    return F.concat(
        emails,
        F.when(has_digit, numbers).otherwise(empty),
        F.when(F.regexp_like(text, F.lit(r"\+[0-9]")), findings(phones, "phone", 3)).otherwise(empty),
    )


def _mentions(text: Column, known: Column) -> Column:
    """Numbers and words with digits, each with the kind of the known identifier that starts in it, if any."""

    def describe(m):
        inside = F.filter(known, lambda k: (k["start"] < m["end"]) & (k["end"] > m["start"]))
        words = F.filter(F.split(F.lower(m["before"]), rf"[{WHITE}]+"), lambda w: w != "")
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.coalesce(F.get(inside, F.lit(0))["value"], F.regexp_replace(m["value"], r"[\p{Punct}]+$", "")).alias("value"),
            F.get(inside, F.lit(0))["kind"].alias("kind"),
            words.alias("context"),
        )

    return F.transform(match_spans(text, MENTION, context=2), describe)


def _looks_like_number(value: Column) -> Column:
    digits = F.length(_digits(value))
    return (digits >= LEAST_DIGITS) & (2 * digits >= F.length(value))


def discovered_identifiers(docs: DataFrame) -> DataFrame:
    """Identifiers that only their context gives away: one row per text hash with its findings.

    Reads the column ``text``. A value counts once per pattern, however often it is
    repeated. Confidence is kept in hundredths and never falls, so it comes to rest.
    Texts without discoveries have no row.
    """
    texts = docs.where(F.regexp_like("text", F.lit("[0-9]"))).select("text", F.xxhash64("text").alias("text_hash"))
    mentions = materialize(
        texts.withColumn("_known", known_identifiers(F.col("text")))
        .select("text_hash", F.explode(_mentions(F.col("text"), F.col("_known"))).alias("m"))
        .where(F.size("m.context") > 0)
        .select("text_hash", "m.*")
        .distinct(),
        "mentions",
    )
    pairs = F.array(F.concat_ws(" ", "context"), F.element_at("context", -1))
    edges = (
        mentions.select(F.explode(F.array_distinct(pairs)).alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg(F.max("kind").alias("kind"))
        .withColumn("belief", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
        .withColumn("seed", F.col("kind").isNotNull())
    )
    edges, growing = materialize(edges, "patterns"), True
    while growing:
        support = F.array_max(
            F.array(*[F.struct(F.sum(F.when(F.col("kind") == k, F.col("belief")).otherwise(0.0)).alias("s"), F.lit(k).alias("k")) for k in KINDS])
        )
        good = (
            edges.groupBy("pattern")
            .agg(support.alias("best"), F.count(F.lit(1)).alias("n"))
            .select("pattern", F.col("best.k").alias("new_kind"), F.col("best.s").alias("support"), (F.col("best.s") / F.col("n")).alias("sure"))
            .where((F.col("support") >= LEAST_SEEDS) & (F.col("sure") >= LEAST_CONFIDENCE))
        )
        doubt = F.log(F.greatest(F.lit(1e-6), 1 - F.col("sure")))
        new = (
            edges.where(~F.col("seed") & _looks_like_number(F.col("value")))
            .join(good, "pattern")
            .groupBy("value")
            .agg(F.round(1 - F.exp(F.sum(doubt)), 2).alias("new_belief"), F.max_by("new_kind", F.struct("sure", "new_kind")).alias("new_kind"))
            .where(F.col("new_belief") >= LEAST_CONFIDENCE)
        )
        moved = edges.join(new, "value", "left").select(
            "pattern",
            "value",
            F.when(F.col("seed"), F.col("kind")).otherwise(F.coalesce("new_kind", "kind")).alias("kind"),
            F.when(F.col("seed"), 1.0).otherwise(F.greatest("belief", F.coalesce("new_belief", F.lit(0.0)))).alias("belief"),
            "seed",
            F.coalesce(F.col("new_belief") > F.col("belief"), F.lit(False)).alias("grown"),
        )
        moved = materialize(moved, "patterns")
        release(edges)
        edges, growing = moved, not moved.where("grown").isEmpty()
    known = materialize(edges.where(~F.col("seed") & (F.col("belief") > 0)).groupBy("value").agg(F.max("kind").alias("new_kind")), "found")
    finding = F.struct(
        F.col("start"),
        (F.array_position(F.array(*map(F.lit, KINDS)), F.col("new_kind")) - 1).cast("int").alias("rank"),
        F.col("new_kind").alias("kind"),
        (F.col("start") + F.char_length("value")).alias("end"),
        F.col("value"),
        F.lit("").alias("before"),
    )
    return materialize(
        mentions.where(F.col("kind").isNull())
        .join(known, "value")
        .groupBy("text_hash")
        .agg(F.collect_list(finding).cast(f"array<{FINDING}>").alias("discovered")),
        "discovered",
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``identifiers`` (known forms) and ``discovered`` (by context) to each document.

    Both are arrays of (start, rank, kind, end, value, before), in code points. Null
    texts count as empty and have none. Equal texts have equal findings, so repeated
    rows and repeated ids need no care. Other columns stay; columns of these two
    names are replaced.
    """
    docs = docs.drop("identifiers", "discovered")
    found = discovered_identifiers(docs).withColumnRenamed("text_hash", "_found_in")
    return (
        docs.withColumn("identifiers", known_identifiers(F.coalesce("text", F.lit(""))))
        .withColumn("_text_hash", F.xxhash64("text"))
        .join(found, F.col("_text_hash") == F.col("_found_in"), "left")
        .withColumn("discovered", F.coalesce("discovered", F.array().cast(f"array<{FINDING}>")))
        .drop("_text_hash", "_found_in")
    )


def redact(text: Column, found: Column) -> Column:
    """A text with its findings replaced by ``<KIND>``; of overlapping findings the first one names the gap."""

    def cut(state, s):
        start = F.greatest(s["start"], state["at"])
        name = F.when(s["start"] >= state["at"], F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")
        kept = F.substr(text, state["at"] + 1, start - state["at"])
        return F.struct(F.greatest(s["end"], state["at"]).alias("at"), F.concat(state["parts"], F.array(F.concat(kept, name))).alias("parts"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.char_length(text)))
    return F.when(F.size(found) > 0, bind(F.aggregate(F.sort_array(found), zero, cut), whole)).otherwise(text)
