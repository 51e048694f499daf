"""Linear text models over hashed word n-grams.

A text becomes a sparse vector over ``2**BITS`` hashed features: its distinct
words, word pairs, and pairs of word forms ("small word, word with a stop"), so
that unseen words still say something. Logistic regression is trained with
follow-the-regularised-leader (FTRL-proximal) updates and a score is the
sparse dot product of weights and features.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import WordHashes, sequence_hashes

BITS = 20
SHARD_ROWS = 10_000  # larger samples are fitted side by side in parts, then averaged
_PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
# Small and non-ASCII letters become "a", capitals "A", digits "0"; the rest stays.
_KINDS = bytes(97 if 97 <= b <= 122 or b > 127 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))


class FormHashes(WordHashes):
    """Word to the hash of its form: the kinds of its first character and its
    last three."""

    def __missing__(self, word: bytes) -> int:
        form = (word[:1] + word[-3:]).translate(_KINDS)
        value = self[form] if form != word else WordHashes.__missing__(self, word)
        if len(self) < self.limit:
            self[word] = value
        return value


class NgramFeatures:
    """Turns texts into arrays of distinct feature numbers: words, word pairs
    and pairs of word forms."""

    def __init__(self):
        self.words, self.forms = WordHashes(), FormHashes()

    def of(self, text: str) -> np.ndarray:
        tokens = text.encode("utf-8", "replace").split()
        words, forms = self.words.of(tokens), self.forms.of(tokens)
        # A word said twice running is a form of its own.
        forms[1:][words[1:] == words[:-1]] = 1
        return _numbers(np.concatenate([words, sequence_hashes(words, 2), sequence_hashes(forms, 2)]))


class WordFeatures:
    """The same for single words without case and outer punctuation."""

    def __init__(self):
        self.words = WordHashes()

    def of(self, text: str) -> np.ndarray:
        return _numbers(self.words.of([w.strip(_PUNCTUATION) for w in text.lower().encode("utf-8", "replace").split()]))


def _numbers(hashes: np.ndarray) -> np.ndarray:
    return np.unique((hashes >> np.uint64(64 - BITS)).astype(np.int32))


def strength(features: np.ndarray) -> float:
    """The value of each feature of a text. The fourth root lies between
    telling whether a feature occurs and telling its share of the text."""
    return len(features) ** -0.25 if len(features) else 0.0


def logistic(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


class Ftrl:
    """Logistic regression with per-coordinate FTRL-proximal updates.

    ``extra`` dense inputs, such as other models' probabilities, follow the
    hashed features and a constant. Higher ``l1`` keeps fewer features.
    """

    def __init__(self, extra: int = 0, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.2, l2: float = 0.1):
        self.size = 2**BITS + 1 + extra
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(self.size), np.zeros(self.size)

    def _at(self, i) -> np.ndarray:
        z = self.z[i]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(self.n[i])) / self.alpha + self.l2))

    def update(self, features: np.ndarray, dense: np.ndarray, label: int) -> None:
        i = np.concatenate([features, np.arange(2**BITS, self.size)])
        x = np.concatenate([np.full(len(features), strength(features)), [1.0], dense])
        w = self._at(i)
        g = (logistic(w @ x) - label) * x
        n = self.n[i]
        self.z[i] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[i] = n + g * g

    def fit(self, texts: list[np.ndarray], dense: np.ndarray, labels: np.ndarray, passes: int = 3) -> np.ndarray:
        """Learn from all texts ``passes`` times and return the weights."""
        order = np.random.default_rng(0)
        for _ in range(passes):
            for i in order.permutation(len(texts)):
                self.update(texts[i], dense[i], labels[i])
        return self._at(slice(None))


def probability(weights: np.ndarray, features: np.ndarray, dense: np.ndarray) -> float:
    """The model's probability of label 1: a sparse dot product."""
    return float(logistic(weights[features].sum() * strength(features) + weights[2**BITS] + weights[2**BITS + 1 :] @ dense))


def training_sample(labels: DataFrame, documents: DataFrame, id_col: str, text_col: str, label_cols: list[str], max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled texts, chosen by a hash of their id.

    Rows with a null id or label are left out; a null text is empty. Returns
    text, the label columns and ``shard``, which deals the rows out evenly.
    """
    chosen = labels.select(F.col(id_col).alias("_id"), *[F.col(c).cast("int").alias(c) for c in label_cols]).dropna()
    shards = max(1, -(-min(chosen.count(), max_rows) // SHARD_ROWS))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    texts = documents.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The sample has no more than max_rows small rows, so it fits every executor.
    return texts.join(F.broadcast(chosen), "_id").select("text", *label_cols, F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(shards)).alias("shard"))


def fit_shards(sample: DataFrame, fit: Callable[[pd.DataFrame], list[np.ndarray]]) -> list[np.ndarray] | None:
    """Fit the models on each shard of the sample in a task of its own and
    average their weights. None if there are no rows."""

    def weights(rows: pd.DataFrame) -> pd.DataFrame:
        models = fit(rows.sort_values(list(rows.columns)).reset_index(drop=True))
        return pd.DataFrame({"model": range(len(models)), "weights": [zlib.compress(m.astype(np.float32).tobytes(), 1) for m in models]})

    found = sample.groupBy("shard").applyInPandas(weights, "model int, weights binary").collect()
    by_model: dict[int, list[np.ndarray]] = {}
    for row in found:
        by_model.setdefault(row.model, []).append(np.frombuffer(zlib.decompress(row.weights), np.float32))
    return [np.mean(by_model[m], axis=0) for m in sorted(by_model)] or None
