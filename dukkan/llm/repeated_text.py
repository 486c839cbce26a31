"""Remove long byte strings that occur more than once anywhere in the corpus.

Prefix-free parsing: the smallest rolling hash in each window triggers a cut, which
depends on the window's own bytes only. The phrases between cuts overlap by one
window less a byte, so each window lies in exactly one phrase, and equal windows lie
at the same distance from equal triggers. Equal phrases are one dictionary entry.
Only dictionary entries that share the surroundings of a trigger with another entry
can hold a repeated window that the entry itself doesn't show; the suffixes of these
entries are put in order, and equal neighbours are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dukkan.llm.bitmap import Bitmap
from dukkan.llm.rolling import StretchHash, mix
from dukkan.sources.sinks import materialize, release

LENGTH = 200  # bytes of a string that must not occur twice
TRIGGER = 16  # bytes under a rolling hash
_SIDE = (LENGTH - TRIGGER + 1) // 2
GROUP = 12  # suffixes that are compared as one before each on its own

_SALT = np.array([0x5851F42D4C957F2D, 0x14057B7EF767814F], np.uint64)


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every run of ``size``, from running minima of blocks in both directions."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - size + 1], ahead[size - 1 : n])


class Phrases:
    """The phrases of a byte string: windows first..last share a trigger; ``name`` is the phrase's hash.

    ``left`` and ``right`` are hashes of the trigger with the bytes before or after
    it; 0 where no window of the phrase reaches so far. Every window holds one of them.
    """

    def __init__(self, data: np.ndarray):
        self.hash = StretchHash(data)
        n = len(data) - LENGTH + 1
        if n <= 0:
            self.first = self.last = self.trigger = np.zeros(0, np.int64)
            self.name = self.left = self.right = np.zeros(0, np.uint64)
            return
        grams = self.hash.windows(TRIGGER)
        place = np.arange(len(grams), dtype=np.uint64)
        low = _window_minimum((grams >> np.uint64(32) << np.uint64(32)) | place, LENGTH - TRIGGER + 1)
        trigger = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        self.last = np.append(self.first[1:], n) - 1
        self.trigger = at = trigger[self.first]
        self.name = self.hash.stretch(self.first, self.last + LENGTH)
        self.left, self.right = np.zeros((2, len(at)), np.uint64)
        far = self.first <= at - _SIDE
        self.left[far] = mix(self.hash.stretch(at[far] - _SIDE, at[far] + TRIGGER) ^ _SALT[0])
        far = self.last >= at + TRIGGER + _SIDE - LENGTH
        self.right[far] = mix(self.hash.stretch(at[far], at[far] + TRIGGER + _SIDE) ^ _SALT[1])


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _batch(columns: dict) -> pa.RecordBatch:
    arrays = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)) for a in arrays], list(columns))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of all triggers, with how often they occur."""
    for batch in batches:
        found = [Phrases(_bytes(text)) for text in batch["text"].to_pylist()]
        sides = np.concatenate([np.zeros(0, np.uint64), *(side[side != 0] for f in found for side in (f.left, f.right))])
        yield _batch(dict(zip(("side", "times"), ([x] for x in np.unique(sides, return_counts=True)), strict=True)))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {k: [] for k in ("text_hash", "phrase", "times", "left", "right")}
        for key, text in zip(batch["text_hash"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found = Phrases(_bytes(text))
            names, where, times = np.unique(found.name, return_index=True, return_counts=True)
            for k, v in zip(out, (np.full(len(names), key), names, times, found.left[where], found.right[where]), strict=True):
                out[k].append(v)
        yield _batch(out)


def _repeat(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value as often as ``sizes`` says, and a count from 0 within each."""
    return np.repeat(values, sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the wanted phrases of each text, in groups by their distance to the trigger.

    ``core`` is the hash of what all possible windows of the group have in common,
    ``whole`` of all that this phrase's windows of the group cover.
    """
    for batch in batches:
        out = {k: [] for k in ("phrase", "offset", "core", "whole")}
        values, sizes = [], []
        for text, wanted in zip(batch["text"].to_pylist(), batch["wanted"], strict=True):
            found = Phrases(_bytes(text))
            names, where = np.unique(found.name, return_index=True)
            where = where[np.isin(names.view(np.int64), wanted.values.to_numpy())]
            near, far = found.trigger[where] - found.last[where], found.trigger[where] - found.first[where]
            where, step = _repeat(where, far // GROUP - near // GROUP + 1)
            at, first, last = found.trigger[where], found.first[where], found.last[where]
            group = (at - last) // GROUP + step
            low, high = np.maximum(at - last, group * GROUP), np.minimum(at - first, group * GROUP + GROUP - 1)
            core = at - group * GROUP
            place = (high * 1024 + low).astype(np.uint64)
            rows = (
                found.name[where],
                at - high - first,
                mix(found.hash.stretch(core, core + LENGTH - GROUP + 1) + group.astype(np.uint64) * _SALT[0]),
                mix(found.hash.stretch(at - high, at - low + LENGTH) + place * _SALT[1]),
            )
            for k, v in zip(out, rows, strict=True):
                out[k].append(v)
            start, step = _repeat(at - high, high - low + 1)
            values.append(found.hash.stretch(start + step, start + step + LENGTH))
            sizes.append(high - low + 1)
        table = _batch(out)
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        windows = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).view(np.int64)))
        yield pa.RecordBatch.from_arrays([*table.columns, windows], [*table.schema.names, "windows"])


def repeated_phrases(docs: DataFrame) -> DataFrame:
    """What repeats in each text: (text_hash, whole, part), where ``whole`` lists phrases whose windows all
    repeat and ``part`` lists single windows as (phrase, offset). Texts without repeats have no row."""
    texts = docs.where(F.octet_length("text") >= LENGTH).select(F.xxhash64("text").alias("text_hash"), "text")
    # A repeated window holds the left or right surroundings of a trigger, so these occur twice. Only phrases
    # with such surroundings can matter; the others, which are most, are never stored.
    sides = texts.mapInArrow(_anchors, "side long, times long").groupBy("side").agg(F.sum("times").alias("times"))
    twice = materialize(sides.where("times > 1").select("side"), "anchors")
    known = Bitmap(twice)
    parsed = texts.mapInArrow(_parse, "text_hash long, phrase long, times long, left long, right long")
    parsed = known.mark(known.mark(parsed, "left", "_left"), "right", "_right").where("_left OR _right").drop("_left", "_right")
    parsed = materialize(parsed, "phrases")
    dictionary = parsed.groupBy("phrase").agg(
        F.sum("times").alias("times"), F.min("text_hash").alias("home"), F.first("left").alias("left"), F.first("right").alias("right")
    )
    dictionary = materialize(dictionary, "dictionary")
    sides = dictionary.select("phrase", "home", "times", F.explode(F.array("left", "right")).alias("side")).where("side <> 0")
    # Where all entries around a trigger repeat as a whole, there is nothing left to find out.
    shared = sides.groupBy("side").agg(F.count(F.lit(1)).alias("n"), F.min("times").alias("least")).where("n > 1 and least = 1").select("side")
    open_entries = sides.join(shared, "side").select("home", "phrase").distinct()
    wanted = materialize(open_entries.groupBy("home").agg(F.collect_list("phrase").alias("wanted")), "wanted")

    # Copies of a text give the same rows again, which the comparisons of least and greatest ignore.
    homes = texts.join(wanted, F.col("text_hash") == F.col("home")).select("text", "wanted")
    kind = "phrase long, offset long, core long, whole long, windows array<long>"
    groups = materialize(homes.mapInArrow(_suffixes, kind), "suffixes")

    def differing(key: str, other: str) -> DataFrame:
        """The groups whose ``key`` comes with several values of ``other``. The rest are left out before the join."""
        keys = groups.groupBy(key).agg(F.min(other).alias("lo"), F.max(other).alias("hi")).where("lo <> hi").select(key)
        keys = materialize(keys, "keys")
        return Bitmap(keys).mark(groups, key, "_likely").where("_likely").drop("_likely").join(keys, key)

    each = F.sequence(F.col("offset"), F.col("offset") + F.size("windows") - 1)
    covered = differing("whole", "phrase").select("phrase", F.explode(each).alias("offset"))
    single = differing("core", "whole").select("phrase", "offset", "whole", F.posexplode("windows").alias("i", "window"))
    twice = single.groupBy("window").agg(F.min("whole").alias("lo"), F.max("whole").alias("hi")).where("lo <> hi").select("window")
    single = single.join(twice, "window").select("phrase", (F.col("offset") + F.col("i")).alias("offset"))
    parts = covered.unionByName(single).groupBy("phrase").agg(F.collect_set("offset").alias("offsets"))
    status = (
        dictionary.where("times > 1")
        .select("phrase", F.lit(None).cast("array<long>").alias("offsets"))
        .unionByName(parts.join(dictionary.where("times > 1").select("phrase"), "phrase", "left_anti"))
    )
    repeats = materialize(status, "repeats")
    release(dictionary, wanted, groups, twice)
    return (
        parsed.select("text_hash", "phrase").distinct()
        .join(repeats, "phrase")
        .groupBy("text_hash")
        .agg(
            F.collect_list(F.when(F.col("offsets").isNull(), F.col("phrase"))).alias("whole"),
            F.collect_list(F.when(F.col("offsets").isNotNull(), F.struct("phrase", "offsets"))).alias("part"),
        )
    )


def repeated_spans(data: np.ndarray, whole: np.ndarray, part: dict[int, list[int]]) -> np.ndarray:
    """Maximal covered runs (start, end) of a byte string, given what repeats in it."""
    if not len(whole) and not part:
        return np.zeros((0, 2), np.int64)
    found = Phrases(data)
    names = found.name.view(np.int64)
    cover = np.zeros(len(data) + 1, np.int64)
    hit = np.isin(names, whole)
    np.add.at(cover, found.first[hit], 1)
    np.add.at(cover, found.last[hit] + LENGTH, -1)
    for i in np.flatnonzero(np.isin(names, list(part))).tolist():
        starts = found.first[i] + np.array(part[int(names[i])])
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + LENGTH, -1)
    inside = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add ``repeats`` and ``kept`` to each document: repeated byte spans, and the UTF-8 bytes outside them.

    A byte is removed if it lies in a string of 200 bytes that also starts anywhere
    else, in this or another document; repeated rows are other documents, so both
    copies go. Null texts are empty. Other columns stay; columns of these two names
    are replaced.
    """
    docs = docs.drop("repeats", "kept")
    found = repeated_phrases(docs).withColumnsRenamed({"text_hash": "_found_in", "whole": "_whole", "part": "_part"})
    joined = docs.withColumn("_text_hash", F.xxhash64("text")).join(found, F.col("_text_hash") == F.col("_found_in"), "left")
    span = StructType().add("start", "long").add("end", "long")
    schema = StructType([*docs.schema.fields]).add("repeats", ArrayType(span)).add("kept", "binary")
    names, at = docs.columns, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans, kept = [], []
            for text, whole, part in zip(batch.column(at).to_pylist(), batch["_whole"], batch["_part"], strict=True):
                data = _bytes(text)
                names_whole = whole.values.to_numpy() if whole.is_valid else np.zeros(0, np.int64)
                partial = {p["phrase"]: p["offsets"] for p in part.as_py() or []}
                runs = repeated_spans(data, names_whole, partial)
                stay = np.concatenate([[0], runs.ravel(), [len(data)]]).reshape(-1, 2)
                raw = data.tobytes()
                kept.append(b"".join(raw[a:b] for a, b in stay.tolist()))
                spans.append([{"start": a, "end": b} for a, b in runs.tolist()])
            columns = [batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind), pa.array(kept, pa.binary())], [*names, "repeats", "kept"])

    return joined.select(*docs.columns, "_whole", "_part").mapInArrow(cut, schema)
