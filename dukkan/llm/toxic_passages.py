"""Find toxic passages as maximum-scoring segments of token log-odds.

Every word has a log-odds score for toxic against clean texts, smoothed by
Dirichlet priors that back off from the word to its first letters. One pass over a
text finds all maximal scoring segments. An extreme-value distribution says how
likely such a segment is in a clean text of that length, and the evidence of all
segments gives the document's probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.llm.samples import training_sample

TRAINING_TEXTS = 24_000  # labelled texts that the model is fitted on, at most
PREFIXES = (4, 5)  # letters that unseen words are judged by
PRIOR_STRENGTH = 4.0  # pseudo-texts behind each back-off estimate
DRIFT = 0.2  # taken off every score, so that ordinary text runs downhill
LEAST_TEXTS = 3  # pieces seen in fewer texts are left to their back-off
NO_EVIDENCE = 0.001  # toxicity of all texts if nobody has labelled any
SIGNIFICANCE = 0.01  # chance of a reported passage in a clean text

_LETTERS = re.compile(r"[^\W\d_]+")


class WordScores(dict):
    """Scores of known words; others get that of their longest known prefix and are remembered."""

    def __init__(self, words: dict[str, float], prefixes: dict[str, float], default: float):
        super().__init__(words)
        self.prefixes, self.default, self.room = prefixes, default, 500_000

    def __missing__(self, word: str) -> float:
        score = self.default
        for n in reversed(PREFIXES):
            if len(word) > n and word[:n] in self.prefixes:
                score = self.prefixes[word[:n]]
                break
        if self.room > 0:
            self.room -= 1
            self[word] = score
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) in one linear scan.

    Each candidate keeps the running sum before and after it and a link to the
    nearest earlier candidate that began lower, so no candidate is searched twice.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, float(sums[i]), float(sums[i + 1])
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, low, link = found[j][0], found[j][2], found[j][4]
            del found[j:]
            j = link
        found.append((start, i + 1, low, high, j))
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value parameters of clean text, and the final calibration."""

    words: dict[str, float]
    prefixes: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def segments(self, text: str, table: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
        words = _LETTERS.findall(text.lower())
        scores = np.fromiter(map(table.__getitem__, words), float, len(words))
        # A word said again at once tells nothing new.
        again = [False, *(a == b for a, b in pairwise(words))]
        scores[np.array(again[: len(words)], bool) & (scores > 0)] = -DRIFT
        return len(words), maximal_segments(scores)

    def surprise(self, n_words: int, score: float) -> float:
        """-ln of the expected number of such segments in a clean text; at least 0."""
        return max(0.0, self.decay * score - math.log(max(1.0, self.scale * n_words)))

    def probability(self, evidence: float) -> float:
        """Probability of a text with this much evidence, which counts by its logarithm.

        Evidence grows with every toxic passage. Taken as it is, a few texts full of
        them would set the slope, and two toxic words in a short text would not do.
        """
        return 1.0 / (1.0 + math.exp(-max(-50.0, min(50.0, self.slope * math.log1p(evidence) + self.offset))))


def _piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            words = set(_LETTERS.findall(text.lower()))
            pieces = {(0, w) for w in words} | {(n, w[:n]) for n in PREFIXES for w in words if len(w) > n}
            seen.update(pieces)
            if label:
                toxic.update(pieces)
    keys = list(seen)
    yield pa.RecordBatch.from_pydict(
        {
            "kind": pa.array([k for k, _ in keys], pa.int32()),
            "piece": pa.array([p for _, p in keys], pa.string()),
            "seen": pa.array([seen[k] for k in keys], pa.int64()),
            "toxic": pa.array([toxic[k] for k in keys], pa.int64()),
        }
    )


def _logit(p: float) -> float:
    return math.log(p) - math.log1p(-p)


def _piece_scores(counts: list, base: float) -> tuple[dict, dict, np.ndarray, np.ndarray]:
    """Log-odds of words and prefixes, each drawn to its shorter prefix; clean counts and scores of the words."""
    rates: dict[tuple[int, str], float] = {}
    for kind in (*PREFIXES, 0):
        shorter = {n: i for i, n in enumerate(PREFIXES)}.get(kind, len(PREFIXES))
        for row in (r for r in counts if r["kind"] == kind):
            prior = next((rates[n, row["piece"][:n]] for n in reversed(PREFIXES[:shorter]) if (n, row["piece"][:n]) in rates), base)
            rates[kind, row["piece"]] = (row["toxic"] + PRIOR_STRENGTH * prior) / (row["seen"] + PRIOR_STRENGTH)
    score = {k: _logit(p) - _logit(base) - DRIFT for k, p in rates.items()}
    clean = [(r["seen"] - r["toxic"], score[0, r["piece"]]) for r in counts if r["kind"] == 0]
    prefixes = {p: s for (kind, p), s in score.items() if kind}
    words = {w: s for (kind, w), s in score.items() if not kind and (s > 0 or any(prefixes.get(w[:n], -1) > 0 for n in PREFIXES))}
    pairs = np.array(clean or [(0, 0.0)], float)
    return words, {p: s for p, s in prefixes.items() if s > 0}, pairs[:, 0], pairs[:, 1]


def _decay(counts: np.ndarray, scores: np.ndarray) -> float:
    """The positive root of E[exp(decay * score)] = 1 over clean words."""
    share = counts / max(1.0, counts.sum())
    low, high = 0.0, 8.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(np.minimum(60, middle * scores)) < 1 else (low, middle)
    return max(0.05, low)


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic fit of labels on the logarithm of evidence, with softened labels so that it stays finite."""
    toxic, clean = labels.sum(), (1 - labels).sum()
    goal = np.where(labels > 0, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    x = np.stack([np.log1p(evidence), np.ones_like(evidence)], 1)
    w = np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - goal) + 1e-3 * w)
        w = w - np.clip(step, -2, 2)
    return max(0.0, float(w[0])), float(w[1])


def fit_toxicity(labelled: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on at most about ``limit`` different texts of a table (text, label 0 or 1).

    One half gives the word scores, the other the calibration. Without both labels
    the model gives every text the share of toxic texts; without any label, nothing is toxic.
    """
    sample = training_sample(labelled, limit)
    totals = {r["label"]: r["n"] for r in sample.where("part = 0").groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    base = (toxic + 1) / (toxic + clean + 2) if toxic or clean else NO_EVIDENCE
    if not toxic or not clean:
        return ToxicityModel({}, {}, slope=0.0, offset=_logit(base))
    counts = (
        sample.where("part = 0")
        .select("text", "label")
        .mapInArrow(_piece_counts, "kind int, piece string, seen long, toxic long")
        .groupBy("kind", "piece")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .where(F.col("seen") >= LEAST_TEXTS)
        .collect()
    )
    words, prefixes, clean_counts, clean_scores = _piece_scores(counts, base)
    model = ToxicityModel(words, prefixes, decay=_decay(clean_counts, clean_scores))

    held = _segment_table(sample.where("part = 1").select("text", "label"), model).toPandas()
    if not len(held):
        return model
    best = np.array([max(s, default=0.0) for s in held["scores"]])
    calm = held["label"].to_numpy() == 0
    n = np.maximum(1, held["n_words"].to_numpy())
    model.scale = float(calm.sum() / max(1e-9, (n * np.exp(-model.decay * best))[calm].sum())) if calm.any() else 1.0
    evidence = np.array([sum(model.surprise(k, s) for s in scores) for k, scores in zip(n, held["scores"], strict=True)])
    model.slope, model.offset = _calibrate(evidence, held["label"].to_numpy(float))
    return model


def _segment_table(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model = shared.value
        table = WordScores(model.words, model.prefixes, -DRIFT)
        for batch in batches:
            found = [model.segments(t, table) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "label": batch["label"],
                    "n_words": pa.array([n for n, _ in found], pa.int64()),
                    "scores": pa.array([[s for *_, s in segments] for _, segments in found], pa.list_(pa.float64())),
                }
            )

    return texts.mapInArrow(run, "label int, n_words long, scores array<double>")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to each document; its other columns stay.

    Passages are (start, end, score, chance): code points of the text, and the
    expected number of such passages in a clean text of that length. Null and empty
    texts have no evidence and get the lowest probability. Columns of these names
    in the input are replaced.
    """
    docs = docs.drop("toxicity", "toxic_passages")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def passages(text, n_words, segments, model):
        telling = [(a, b, s, model.surprise(n_words, s)) for a, b, s in segments]
        telling = [x for x in telling if x[3] >= -math.log(SIGNIFICANCE)]
        if not telling:
            return []
        # Lower-casing can lengthen a text, so words are found again in the text itself.
        at = [m.span() for m in _LETTERS.finditer(text)]
        last = len(at) - 1
        return [
            {"start": at[min(a, last)][0], "end": at[min(b - 1, last)][1], "score": s, "chance": math.exp(-e)}
            for a, b, s, e in telling
        ]

    kind = "struct<toxicity:double,toxic_passages:array<struct<start:int,end:int,score:double,chance:double>>>"

    @F.pandas_udf(kind)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        table = WordScores(model.words, model.prefixes, -DRIFT)
        for texts in batches:
            rows = []
            for text in texts:
                n, segments = model.segments(text, table)
                rows.append((model.probability(sum(model.surprise(n, s) for *_, s in segments)), passages(text, n, segments, model)))
            yield pd.DataFrame(rows, columns=["toxicity", "toxic_passages"])

    return (
        docs.withColumn("_judged", judge(F.coalesce("text", F.lit(""))))
        .withColumns({"toxicity": F.col("_judged.toxicity"), "toxic_passages": F.col("_judged.toxic_passages")})
        .drop("_judged")
    )
