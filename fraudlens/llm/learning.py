"""What the text classifiers share: a bounded labelled sample and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that a classifier is fitted on at most.
SAMPLE_ROWS = 6000
# Of a longer text so many characters are used, in pieces from all over it.
SAMPLE_CHARS, SAMPLE_PIECES = 40_000, 20


def fold(column: str, count: int) -> Column:
    """The fold of an id: CRC-32 of its decimal text, modulo ``count``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % count


def spread_pieces(column: str) -> Column:
    """The text, or if it is longer than ``SAMPLE_CHARS``, ``SAMPLE_PIECES`` pieces of it at equal distances, its beginning and end among them."""
    size = SAMPLE_CHARS // SAMPLE_PIECES
    starts = [F.floor((F.length(column) - size) * i / (SAMPLE_PIECES - 1)) + 1 for i in range(SAMPLE_PIECES)]
    pieces = [F.substring(F.col(column), start.cast("int"), F.lit(size)) for start in starts]
    return F.when(F.length(column) <= SAMPLE_CHARS, F.col(column)).otherwise(F.concat(*pieces))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` documents, chosen by the hash of their ids.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other
    than 0 and 1, and null texts, are not used. Texts are cut as in ``spread_pieces``.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    texts = docs.select("doc_id", spread_pieces("text").alias("text")).where(F.col("text").isNotNull())
    # At most `rows` ids, so the broadcast is small whatever the tables' sizes.
    found = texts.join(F.broadcast(chosen), "doc_id").select("text", "label").limit(rows).collect()
    found.sort()
    return [r.text for r in found], np.array([r.label for r in found], dtype=np.float64)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float, penalty: np.ndarray | None = None) -> np.ndarray:
    """Weights and, last, intercept of a logistic regression by Newton's method.

    ``penalty`` adds the quadratic form ``w' penalty w / 2`` to the loss.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    w[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    quadratic = np.eye(len(w)) * ridge
    quadratic[-1, -1] = 1e-6
    if penalty is not None:
        quadratic[:-1, :-1] += penalty

    def loss(v: np.ndarray) -> float:
        z = x @ v
        return float(np.logaddexp(0, z).sum() - y @ z + v @ quadratic @ v / 2)

    now = loss(w)
    for _ in range(30):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + quadratic, x.T @ (p - y) + quadratic @ w)
        size = 1.0
        while (then := loss(w - size * step)) > now and size > 1e-6:
            size /= 2
        w, gain, now = w - size * step, now - then, then
        if gain < 1e-6 * abs(now):
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
