"""Score texts for toxicity by the character n-grams they contain.

Every n-gram of the training texts is evidence: the log of how much more often toxic than other texts
contain it, however rare it is. How far to trust evidence of each strength is learned by logistic
regression on texts that took no part in the counts, since an n-gram seen once fits its own text
perfectly and tells little about others. Scoring reads whole texts and needs only the resulting
weights, one table of fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 20
SIZES = (4, 6)
MAX_ROWS = 12_000
FOLDS = 10
LEVELS = (-3, -2, -1, 0, 1, 1.5, 2, 2.5, 3, 4, 6, 9)  # in standard errors


def ngram_slots(text: str | None) -> np.ndarray:
    """A slot of the weight table for every character n-gram of the text, repeats included.

    A text is read in lower case with a space at both ends; code points are hashed, not bytes.
    """
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = points * np.uint32(2654435761)
    slots = []
    for n in SIZES:
        if len(points) >= n:
            h = np.full(len(points) - n + 1, n, np.uint32)
            for k in range(n):
                h = h * np.uint32(0x01000193) + points[k : len(points) - n + 1 + k]
                h ^= h >> np.uint32(15)
            slots.append(h >> np.uint32(32 - BITS))
    return np.concatenate(slots) if slots else np.empty(0, np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # one per slot, 0 for n-grams that tell nothing
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; the share learned for no evidence if it is empty."""
        slots = ngram_slots(text)
        telling = np.unique(slots[self.weights[slots] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[telling].sum(), -40, 40))))


def _evidence(counts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log ratio, the same in standard errors, and the level of strength, for every slot.

    ``counts`` holds how many of the ``rows`` of either label contain each n-gram; one imagined text
    of average toxicity is added, so that an n-gram never seen tells nothing.
    """
    share = (rows + 1) / (rows.sum() + 2)
    clean, toxic = counts + share[:, None]
    ratio = np.log(toxic / (rows[1] + 1)) - np.log(clean / (rows[0] + 1))
    ratio[counts.sum(axis=0) == 0] = 0
    errors = ratio / np.sqrt(1 / toxic + 1 / clean)
    return ratio, errors, np.digitize(errors, LEVELS)


def _trust(sums: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method: a factor for each column of ``sums``, and the bias.

    What is learned for a level is its difference to the next weaker one, so that evidence stronger
    than any in ``sums`` is trusted like the strongest there.
    """
    side, far = np.digitize(np.arange(len(LEVELS) + 1), [LEVELS.index(0) + 1]), np.arange(len(LEVELS) + 1)
    beyond = (side[:, None] == side) & np.where(side == 1, far[:, None] >= far, far[:, None] <= far)
    steps = np.kron(np.eye(2), beyond)
    sums = sums @ steps
    scale = sums.std(axis=0) + 1e-9
    x = np.column_stack([sums / scale, np.ones(len(labels))])
    pull = np.append(np.full(sums.shape[1], 0.1), 1e-9)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (p - labels) + pull * w)
    return steps @ (w[:-1] / scale), float(w[-1])


def fit(texts: list[str | None], labels: np.ndarray) -> ToxicityModel:
    """Learn from texts in memory, labelled 0 or 1; with one class only, the model says its share."""
    labels = np.asarray(labels, np.int64)
    rows = np.bincount(labels, minlength=2)
    if not rows.all():
        prior = (rows[1] + 0.5) / (len(labels) + 1)
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(prior / (1 - prior))))
    # Copies of a text share a fold, so none is judged by its own copy.
    fold = np.array([zlib.crc32((t or "").encode("utf-8", "surrogatepass")) % FOLDS for t in texts])
    found = [np.unique(ngram_slots(t)) for t in texts]
    counts = np.zeros((FOLDS, 2, 1 << BITS), np.float32)
    for slots, k, label in zip(found, fold, labels, strict=True):
        counts[k, label, slots] += 1
    total = counts.sum(axis=0)
    levels = len(LEVELS) + 1
    sums = np.zeros((len(texts), 2 * levels))
    for k in range(FOLDS):
        ratio, errors, level = _evidence(total - counts[k], np.bincount(labels[fold != k], minlength=2))
        for i in np.flatnonzero(fold == k):
            at = level[found[i]]
            sums[i] = np.append(np.bincount(at, ratio[found[i]], levels), np.bincount(at, errors[found[i]], levels))
    trust, bias = _trust(sums, labels)
    ratio, errors, level = _evidence(total, rows)
    return ToxicityModel((trust[level] * ratio + trust[levels + level] * errors).astype(np.float32), bias)


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = MAX_ROWS, seed: int = 5
) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, drawn by a seeded hash of their id.

    The bound keeps the training set in the driver's memory at any size of the corpus. The sample is
    drawn from the labels alone, so only the ids drawn travel to the documents. Rows without a label take
    no part.
    """
    named = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).alias("label"))
    drawn = named.orderBy(F.xxhash64(F.lit(seed), "id"), "id", "label").limit(max_rows)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id")
    sample = texts.toArrow().sort_by([("id", "ascending"), ("text", "ascending"), ("label", "ascending")])
    return fit(sample["text"].to_pylist(), sample["label"].to_numpy())


def toxicity(docs: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """The model's score for every text, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 MB, fixed by BITS

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return scored(text)
