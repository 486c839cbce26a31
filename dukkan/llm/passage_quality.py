"""Judge the quality of documents by attention over their passages.

Only whole documents have labels, so this is multiple-instance learning: every
passage is encoded, gated attention weighs the passages, and the weighted sum gives
the document's probability. Encoder and attention are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.llm.samples import training_sample

TRAINING_TEXTS = 12_000  # labelled texts that the model is fitted on, at most
PASSAGE_WORDS = 100
HIDDEN, GATE = 32, 16
FEATURES = 128 + 16 + 5


def passage_features(text: str) -> np.ndarray:
    """One row per passage of 100 words: character shares and how words repeat; at least one row."""
    words = text.split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), np.float32)
    for i in range(0, len(words), PASSAGE_WORDS):
        part, row = words[i : i + PASSAGE_WORDS], rows[i // PASSAGE_WORDS]
        data = np.frombuffer(" ".join(part).encode("utf-8", "replace"), np.uint8)
        counts = np.bincount(data, minlength=256)
        row[:128] = counts[:128]
        row[128:144] = counts[128:].reshape(16, 8).sum(1)
        row[:144] = np.sqrt(row[:144] / len(data))
        row[144] = len(set(part)) / len(part)
        row[145] = sum(a == b for a, b in zip(part, part[1:], strict=False)) / len(part)
        row[146] = min(2.0, len(data) / len(part) / 10)
        row[147] = counts[65:91].sum() / len(data)
        row[148] = len(part) / PASSAGE_WORDS
    return rows


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and output layer; ``starts`` marks each document's first passage."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = {
            "encode": draw.normal(0, 0.15, (FEATURES, HIDDEN)),
            "encode_bias": np.zeros(HIDDEN),
            "signal": draw.normal(0, 0.2, (HIDDEN, GATE)),
            "gate": draw.normal(0, 0.2, (HIDDEN, GATE)),
            "attend": draw.normal(0, 0.2, GATE),
            "out": draw.normal(0, 0.2, HIDDEN),
            "out_bias": np.zeros(1),
        }

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict:
        w = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        hidden = np.maximum(0, x @ w["encode"] + w["encode_bias"])
        signal, gate = np.tanh(hidden @ w["signal"]), _sigmoid(hidden @ w["gate"])
        energy = (signal * gate) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        attention = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        score = _sigmoid(pooled @ w["out"] + w["out_bias"])
        return {"sizes": sizes, "hidden": hidden, "signal": signal, "gate": gate, "attention": attention, "pooled": pooled, "score": score}

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean log loss over documents."""
        w, f = self.weights, self.forward(x, starts)
        miss = (f["score"] - labels) / len(labels)
        pooled = np.repeat(miss[:, None] * w["out"], f["sizes"], axis=0)
        pull = (f["hidden"] * pooled).sum(1)
        mean = np.repeat(np.add.reduceat(f["attention"] * pull, starts), f["sizes"])
        energy = f["attention"] * (pull - mean)
        product = energy[:, None] * w["attend"]
        signal = product * f["gate"] * (1 - f["signal"] ** 2)
        gate = product * f["signal"] * f["gate"] * (1 - f["gate"])
        hidden = f["attention"][:, None] * pooled + signal @ w["signal"].T + gate @ w["gate"].T
        hidden *= f["hidden"] > 0
        return {
            "encode": x.T @ hidden,
            "encode_bias": hidden.sum(0),
            "signal": f["hidden"].T @ signal,
            "gate": f["hidden"].T @ gate,
            "attend": (f["signal"] * f["gate"]).T @ energy,
            "out": f["pooled"].T @ miss,
            "out_bias": np.array([miss.sum()]),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.005, seed: int = 7):
        """Adam over shuffled batches of documents."""
        draw, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = draw.permutation(len(bags))
            for i in range(0, len(order), batch):
                chosen = [bags[j] for j in order[i : i + batch]]
                starts = np.cumsum([0, *map(len, chosen[:-1])])
                step += 1
                for k, g in self.gradients(np.concatenate(chosen).astype(np.float32), starts, labels[order[i : i + batch]]).items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def fit_quality(labelled: DataFrame, limit: int = TRAINING_TEXTS) -> AttentionModel:
    """Fit on at most about ``limit`` different texts of a table (text, label 0 or 1).

    Spark turns the texts into the features of all their passages; only those reach the
    driver. Without labelled texts the model is untrained.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [passage_features(text).astype(np.float16).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "passages": pa.array(data, pa.binary())})

    sample = training_sample(labelled, limit).select("text", "label").mapInArrow(encode, "label int, passages binary").toPandas()
    model = AttentionModel()
    if len(sample):
        sample = sample.sort_values(["label", "passages"])
        bags = [np.frombuffer(b, np.float16).reshape(-1, FEATURES) for b in sample["passages"]]
        model.fit(bags, sample["label"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add ``quality`` (0 to 1) to each document, from all its passages; its other columns stay.

    ``telling_passage`` is the number, from 0, of the passage with the highest
    weight. Null and empty texts are one empty passage. Columns of these names in
    the input are replaced.
    """
    docs = docs.drop("quality", "telling_passage")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("quality double, telling_passage int")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for i in range(0, len(texts), 256):
                bags = [passage_features(t) for t in texts[i : i + 256]]
                starts = np.cumsum([0, *map(len, bags[:-1])])
                found = shared.value.forward(np.concatenate(bags), starts)
                ends = np.append(starts[1:], len(found["attention"]))
                top = [int(found["attention"][a:b].argmax()) for a, b in zip(starts, ends, strict=True)]
                rows.append(pd.DataFrame({"quality": found["score"], "telling_passage": top}))
            yield pd.concat(rows) if rows else pd.DataFrame({"quality": [], "telling_passage": []})

    return (
        docs.withColumn("_judged", judge(F.coalesce("text", F.lit(""))))
        .withColumns({"quality": F.col("_judged.quality"), "telling_passage": F.col("_judged.telling_passage")})
        .drop("_judged")
    )
