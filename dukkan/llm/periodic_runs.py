"""Find stretches of text that repeat with a fixed period, by block convolution.

A run of period q repeats at least four times. At the scale B, the power of two with
B <= q < 2B, it holds two neighbouring blocks of B words that occur again exactly q words later.
For every block the sums of squared differences to all places B to 2B - 1 words later are
one convolution, computed as a number-theoretic transform modulo a prime. Where the sum is
zero, the distance is a seed, and neighbouring seeds of equal distance are extended word by
word to the whole run. The extension compares the words themselves, so a sum that is only a
multiple of the prime does no harm.

A block can only occur again if each of its words does so within 2B words. This leaves
few blocks of ordinary prose for the transform. Blocks inside a run of a smaller period are
left out too, since all their distances are multiples of that period.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

PRIME, ROOT, TWOS = 2013265921, 31, 27  # 15 * 2^27 + 1 and a generator of its multiplicative group
REPEATS = 4  # least length of a run in periods
LEAST_WORDS = 6  # least length of a run in words
_CELLS = 1 << 20  # numbers transformed at a time
_WORDS = 1 << 17  # words of short texts that are searched together
_TEXTS = 1024  # texts split into words at a time


@cache
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """Powers of the root of unity of order 2 * half."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    powers = np.ones(1, np.int64)
    step = pow(root, -1, PRIME) if inverse else root
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(step, len(powers), PRIME) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result is in bit-reversed order."""
    n = rows.shape[1]
    half = n // 2
    while half:
        pairs = rows.reshape(-1, 2, half)
        low, high = pairs[:, 0], pairs[:, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME * _twiddles(half, False) % PRIME], 1).reshape(-1, n)
        half //= 2
    return rows


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given in bit-reversed order."""
    n = rows.shape[1]
    half = 1
    while half < n:
        pairs = rows.reshape(-1, 2, half)
        low, high = pairs[:, 0], pairs[:, 1] * _twiddles(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], 1).reshape(-1, n)
        half *= 2
    return rows * pow(n, -1, PRIME) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo the prime, of each block with every place of its window.

    Windows are twice as long as blocks; a block of B words has the places 0 to B - 1.
    """
    size = blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, 0], turned[:, size + 1 :] = blocks[:, 0], blocks[:, :0:-1]
    products = inverse_transform(transform(turned) * transform(windows) % PRIME)[:, :size]
    sums = np.zeros((len(windows), 2 * size + 1), np.int64)
    # Squares are reduced first, so a sum of up to 2^31 of them fits.
    np.cumsum(windows * windows % PRIME, axis=1, out=sums[:, 1:])
    own = (blocks * blocks % PRIME).sum(1, keepdims=True)
    return (own + sums[:, size : 2 * size] - sums[:, :size] - 2 * products) % PRIME


def _seeds(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and distances of the given blocks' exact occurrences in the words that follow."""
    numbers, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, _CELLS // (2 * size))
    for i in range(0, len(blocks), step):
        part = blocks[i : i + step]
        place = part[:, None] * size + np.arange(3 * size)
        near = words[place]
        block, distance = np.nonzero(squared_differences(near[:, :size], near[:, size:]) == 0)
        numbers.append(part[block])
        distances.append(distance + size)
    return np.concatenate(numbers), np.concatenate(distances)


def _matching(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, in the direction ``step``, equal the words ``distance`` later."""
    count, width = 0, 64
    while True:
        ends = sorted((at + step * count, at + step * (count + width)))
        low, high = (ends[0], ends[1]) if step > 0 else (ends[0] + 1, ends[1] + 1)
        low, high = max(low, 0), min(high, len(words) - distance)
        if low >= high:
            return count
        same = (words[low:high] == words[low + distance : high + distance])[::step]
        if not same.all():
            return count + int(same.argmin())
        count, width = count + high - low, 2 * width


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a list of small whole numbers, by start, then period."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n)  # words until the same one comes again
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    # Behind the end stand words that occur once each.
    longest = n // REPEATS
    padded = np.concatenate([words, int(words.max(initial=0)) + 1 + np.arange(4 * max(1, longest))]) % PRIME
    found: dict[tuple[int, int], int] = {}
    ends = np.zeros(n + 1, np.int64)  # how far runs of smaller scales reach that begin here or before
    size = 1
    while size <= longest:
        blocks = np.flatnonzero(again[: n // size] < 2 * size)
        again = np.maximum(again[0::2][: len(again) // 2], again[1::2])  # from blocks to blocks of twice the size
        if len(blocks) and found:
            np.maximum.accumulate(ends, out=ends)
            blocks = blocks[ends[blocks * size] < np.minimum((blocks + 3) * size, n)]
        beside = np.isin(blocks + 1, blocks) | np.isin(blocks - 1, blocks)
        numbers, distances = _seeds(padded, blocks[beside], size)
        new = ends[numbers * size] < (numbers + 1) * size + distances
        numbers, distances = numbers[new], distances[new]
        order = np.lexsort((numbers, distances))
        numbers, distances = numbers[order], distances[order]
        follows = (numbers[1:] == numbers[:-1] + 1) & (distances[1:] == distances[:-1])
        first = np.flatnonzero(follows & ~np.concatenate([[False], follows[:-1]])) if len(follows) else []
        new = []
        for i in first:
            at, period = int(numbers[i]) * size, int(distances[i])
            start = at - _matching(words, at - 1, period, -1)
            length = at + _matching(words, at, period, 1) + period - start
            if length >= max(LEAST_WORDS, REPEATS * period) and (start, length) not in found:
                found[start, length] = period
                new.append((start, length))
        for start, length in new:
            ends[start] = max(ends[start], start + length)
        size *= 2
    return sorted((start, length, period) for (start, length), period in found.items())


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most repeats; of equal ones the first, then the one of the smallest period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words but those that lie in a run behind its first period."""
    cover = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        cover[start + period] += 1
        cover[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()] if runs else words)


def _search(texts: list[bytes | None]) -> Iterator[tuple[list, tuple | None, bytes]]:
    """Runs, strongest run and collapsed text of each text. Short texts are searched together."""
    split = [(text or b"").split() for text in texts]  # bytes are split at ASCII white space only
    start = 0
    while start < len(split):
        end, held = start, 0
        while end < len(split) and (end == start or held + len(split[end]) <= _WORDS):
            held += len(split[end]) + 1
            end += 1
        # A word with a space stands behind each text; no other word equals it, so no run crosses it.
        flat = [w for i in range(start, end) for w in (*split[i], b" %d" % i)]
        starts = np.cumsum([0] + [len(split[i]) + 1 for i in range(start, end)])
        runs = [[] for _ in range(start, end)]
        for at, length, period in find_runs(pa.array(flat, pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)):
            i = int(np.searchsorted(starts, at, "right")) - 1
            runs[i].append((at - int(starts[i]), length, period))
        for words, own in zip(split[start:end], runs, strict=True):
            yield own, _strongest(own), _collapsed(words, own)
        start = end


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add the periodic runs of each text, and the text with each run cut to its first period.

    Words are what stands between ASCII white space. A run is a longest possible stretch of
    words that equal the words one period later; it has at least four periods and six words, and
    no smaller period. Adds ``runs`` (start, length, period; in words, by start, then
    period), ``strongest`` (the run with the most repeats; null without runs) and
    ``collapsed`` (words joined by one space; a word goes if it lies in any run behind its
    first period). Null and empty texts have no runs and collapse to an empty text.
    Repeated rows are treated alike. Other columns stay; columns of these names are replaced.
    """
    docs = docs.drop("runs", "strongest", "collapsed")
    run = StructType().add("start", "long").add("length", "long").add("period", "long")
    schema = StructType([*docs.schema.fields]).add("runs", ArrayType(run)).add("strongest", run).add("collapsed", "string")
    names, at = docs.columns, docs.columns.index("text")
    kind = pa.struct([(f.name, pa.int64()) for f in run])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, _TEXTS):
                batch = whole.slice(i, _TEXTS)
                found = _search(batch.column(at).cast(pa.large_binary()).to_pylist())
                runs, strongest, texts = zip(*found, strict=True)
                named = lambda r: r and dict(zip(run.names, r, strict=True))
                columns = [
                    pa.array([[named(r) for r in own] for own in runs], pa.list_(kind)),
                    pa.array([named(r) for r in strongest], kind),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*names, "runs", "strongest", "collapsed"])
        _twiddles.cache_clear()

    return docs.mapInArrow(search, schema)
