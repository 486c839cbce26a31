"""Pack tokenized documents into training sequences of fixed length.

Whole windows of long documents are sequences of their own. The remainders are
combined by minimum bin slack: each sequence starts with the longest remainder,
and a subset-sum over the other lengths, kept as a bitset, picks those that come
closest to the free space. Spark tokenizes and packs each partition on its own.
"""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)

# Remainders are packed in groups of so many tokens, which bounds a task's memory.
GROUP_TOKENS = 4_000_000
# Words whose ids a worker remembers.
CACHE_WORDS = 200_000
_LIST = 500  # words encoded in one call
SLICE_BYTES = 4_000_000  # text encoded in one go
_PLAIN = r"^[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}]+$"  # Latin letters whose lower case is one letter

_ASCII_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, word by word with a cache.

    Valid for tokenizers that drop white space before splitting words, so that
    words are encoded independently; a run of letters and the ASCII marks after it
    are independent too.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Lower-case Latin letters pass normalisation unchanged and are one piece each, so
        # lists of such words need only be split at spaces.
        plain = json.loads(definition) | {"normalizer": None}
        steps = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        plain["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": steps}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        suffix = plain["model"].get("end_of_word_suffix")
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        for i in range(0, len(words), _LIST):
            part = words[i : i + _LIST]
            for word, code in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
                self.known[word] = np.array(code.ids, "<u4").tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        for i in range(0, len(words), _LIST):
            part = words[i : i + _LIST]
            ids = np.array(self.plain.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self.word_ends[ids]) + 1)).tolist()
            if len(ends) != len(part):
                self._learn(part)
                continue
            raw = ids.tobytes()
            self.known.update(zip(part, map(raw.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))

    def _ids_of(self, pieces: list[str], plain: list[bool]) -> list[bytes]:
        """The ids of each piece; unknown ones are learnt first, plain ones as a list."""
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        new = [(piece, easy) for piece, easy in zip(pieces, plain, strict=True) if piece not in self.known]
        self._learn_plain([piece for piece, easy in new if easy])
        self._learn([piece for piece, easy in new if not easy])
        return [self.known[piece] for piece in pieces]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text.

        Arrow splits texts into words and different words into a stem and the marks behind it. Each different
        stem is looked up once, and numpy puts the ids in order.
        """
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        whole = words.dictionary
        stem = pc.ascii_rtrim(whole, characters=_ASCII_MARKS)
        plain = pc.match_substring_regex(stem, _PLAIN)
        stems = pc.if_else(plain, pc.utf8_lower(stem), whole)
        first, second = stems.dictionary_encode(), _tails(whole, pc.if_else(plain, stem, whole)).dictionary_encode()
        easy = np.zeros(len(first.dictionary), bool)
        easy[first.indices.to_numpy()] = plain.to_numpy(zero_copy_only=False)
        known = self._ids_of(first.dictionary.to_pylist(), easy.tolist()) + self._ids_of(second.dictionary.to_pylist(), [False] * len(second.dictionary))

        ids = np.frombuffer(b"".join(known), "<u4")
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts = np.cumsum(sizes) - sizes
        pieces = np.stack([first.indices.to_numpy(), second.indices.to_numpy() + len(first.dictionary)], 1)[words.indices.to_numpy()].ravel()
        ends = np.concatenate([[0], np.cumsum(sizes[pieces])])
        place = np.repeat(starts[pieces] - ends[:-1], sizes[pieces])
        place += np.arange(ends[-1])
        joined = ids[place].tobytes()
        bounds = (4 * ends[2 * np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]).tolist()
        return [joined[i:j] for i, j in zip(bounds, bounds[1:], strict=False)]


def _tails(whole: pa.StringArray, heads: pa.StringArray) -> pa.Array:
    """What follows the given head in each text."""
    starts = np.frombuffer(whole.buffers()[1], np.int32)[whole.offset : whole.offset + len(whole) + 1]
    cuts = np.empty(2 * len(whole) + 1, np.int32)
    cuts[::2], cuts[1::2] = starts, starts[:-1] + pc.binary_length(heads).to_numpy()
    parts = pa.StringArray.from_buffers(2 * len(whole), pa.py_buffer(cuts), whole.buffers()[2])
    return parts.take(pa.array(np.arange(1, 2 * len(whole), 2)))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES of text each, or one longer text."""
    reach = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
    edges = np.flatnonzero(np.concatenate([[True], reach[1:] != reach[:-1], [True]])) if len(reach) else []
    for i, j in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(i, j - i)


def fill_window(lengths: list[int], counts: dict[int, int], space: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``space``.

    ``lengths`` is sorted. Bit s of ``reach`` says that the sum s can be made; the
    states before each step allow the counts to be traced back.
    """
    mask, goal = (1 << (space + 1)) - 1, 1 << space
    reach, steps = 1, []
    for i in range(bisect_right(lengths, space) - 1, -1, -1):
        length, left, take = lengths[i], min(counts[lengths[i]], space // lengths[i]), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left -= take
            take *= 2
        if reach & goal:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += take
            total -= length * take
    return taken


def pack_pieces(pieces: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Sequences of (doc_id, start, doc_tokens, ids) pieces, each shorter than the window.

    Where no choice fills a window, one more piece is cut to do so; only the last
    sequence can stay short.
    """
    by_length: dict[int, list] = defaultdict(list)
    for piece in pieces:
        by_length[len(piece[3]) // 4].append(piece)
    counts = {n: len(group) for n, group in by_length.items()}
    lengths = sorted(counts)

    def pop(n):
        counts[n] -= 1
        if not counts[n]:
            lengths.remove(n)
        return by_length[n].pop()

    def put(piece):
        n = len(piece[3]) // 4
        if not counts.get(n):
            insort(lengths, n)
        counts[n] = counts.get(n, 0) + 1
        by_length[n].append(piece)

    while lengths:
        sequence = [pop(lengths[-1])]
        space = window - len(sequence[0][3]) // 4
        for n, k in fill_window(lengths, counts, space).items():
            sequence += [pop(n) for _ in range(k)]
            space -= n * k
        if space and lengths:  # every piece left is longer than the space
            doc_id, start, tokens, ids = pop(lengths[-1])
            sequence.append((doc_id, start, tokens, ids[: 4 * space]))
            put((doc_id, start + space, tokens, ids[4 * space :]))
        yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``window`` tokens.

    ``tokenizer`` is the content of a tokenizer definition file whose splitting
    drops white space. Each document ends with ``end_id``; null texts count as
    empty, so every row has at least one piece. Repeated rows are packed each on
    their own. Returns one row per piece: doc_id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset within the sequence, and
    ``ids`` (little-endian 32-bit integers).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _encoders:
            _encoders[key] = WordEncoder(shared.value)
        encoder, number = _encoders[key], TaskContext.get().partitionId() << 33
        rows, rest, held = [], [], 0

        def place(sequence):
            nonlocal number
            at = 0
            for doc_id, start, tokens, ids in sequence:
                n = len(ids) // 4
                rows.append((doc_id, start, n, tokens, number, at, ids))
                at += n
            number += 1

        def flush():
            columns = zip(*rows, strict=True)
            types = [pa.int64()] * 6 + [pa.binary()]
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )
            rows.clear()
            return batch

        for batch in chain.from_iterable(map(_slices, batches)):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                ids += end
                tokens = len(ids) // 4
                whole = tokens - tokens % window
                for start in range(0, whole, window):
                    place([(doc_id, start, tokens, ids[4 * start : 4 * (start + window)])])
                if whole < tokens:
                    rest.append((doc_id, whole, tokens, ids[4 * whole :]))
                    held += tokens - whole
                if held >= GROUP_TOKENS:
                    for sequence in pack_pieces(rest, window):
                        place(sequence)
                    rest, held = [], 0
                if len(rows) >= 2048:
                    yield flush()
        for sequence in pack_pieces(rest, window):
            place(sequence)
            if len(rows) >= 2048:
                yield flush()
        if rows:
            yield flush()
        # The worker may serve other jobs next, so it gives its memory back.
        encoder.known = {}
        pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, PIECE_SCHEMA)
