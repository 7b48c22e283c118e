"""Toxicity classifier whose score does not hang on who is mentioned.

A logistic regression over words and word beginnings learns from labelled
texts. Where a labelled text mentions a group of people, two copies are made: one
with the mention swapped for another group of the same kind, one without it. The
fit is penalised for the squared change of the score between the text and each
copy. The first makes all groups weigh the same, the second makes them weigh
nothing, so a term that is merely common in toxic text does not count and neutral
mentions are not reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from fraudlens.llm.learning import fit_logistic, labelled_sample, sigmoid
from fraudlens.llm.schema import added
from fraudlens.llm.text import Texts, chunks, mix, span_hashes, words

# Terms of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
FEATURES = 200
PREFIXES = (4, 6, 8)  # bytes of a word's beginning
COUNTS = (1, 2, 4, 8)  # a feature tells that its word comes at least so often
FEWEST = 5  # labelled texts that a feature must occur in
SWAP_WEIGHT = 100.0
FIT_BYTES = 1 << 20  # of labelled text looked at together while fitting


def _occurrences(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and word beginning, punctuation aside."""
    texts = texts.lowered()
    w, data = words(texts), texts.data
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    starts, ends = w.starts.copy(), w.ends.copy()
    for _ in range(3):
        starts += (starts < ends - 1) & ~letter[np.minimum(starts, len(data) - 1)]
        ends -= (starts < ends - 1) & ~letter[np.maximum(ends - 1, 0)]
    owner = w.owner()
    hashes = [span_hashes(data, starts, ends)]
    owners = [owner]
    for size in PREFIXES:
        long = ends - starts >= size
        hashes.append(mix(span_hashes(data, starts[long], starts[long] + size), np.uint64(size)))
        owners.append(owner[long])
    return np.concatenate(owners), np.concatenate(hashes)


def _counted(owner: np.ndarray, slot: np.ndarray, slots: int, texts: int) -> np.ndarray:
    """For each text and slot how often it occurs."""
    return np.bincount(owner * slots + slot, minlength=texts * slots).reshape(texts, slots)


@dataclass
class ToxicityModel:
    """Hashes of the words that count, in order, with a weight for each of ``COUNTS``."""

    known: np.ndarray
    weights: np.ndarray

    def features(self, texts: Texts) -> np.ndarray:
        owner, hashes = _occurrences(texts)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hit = self.known[at] == hashes
        counts = _counted(owner[hit], at[hit], len(self.known), len(texts))
        return np.hstack([counts >= c for c in COUNTS]).astype(np.float32)

    def scores(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.features(texts) @ self.weights[:-1] + self.weights[-1])


_FOLLOWING = {a: b for line in IDENTITY_TERMS for a, b in zip(line, line[1:] + line[:1], strict=True)}


def counterfactuals(text: str) -> list[str]:
    """The text with every group mention replaced by the next term of its line, and with none; nothing without a mention."""
    changed = re.sub(r"\w+", lambda m: _FOLLOWING.get(m[0].lower(), m[0]), text)
    return [changed, re.sub(r"\w+", lambda m: "" if m[0].lower() in _FOLLOWING else m[0], text)] if changed != text else []


def _all(texts: list[str]) -> Texts:
    return next(chunks(pa.array(texts, pa.large_string()), 1 << 60))


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel | None:
    """A model from labelled texts, 1 being toxic; None if only one kind is there or no word tells them apart."""
    toxic = labels.sum()
    if not toxic or toxic == len(labels):
        return None
    column = pa.array(texts, pa.large_string())
    owners, found = [], []
    for part in chunks(column, FIT_BYTES):
        owner, hashes = _occurrences(part)
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
        owners.append((owner[fresh] + part.first).astype(np.int32))
        found.append(hashes[fresh])
    known, slot = np.unique(np.concatenate(found), return_inverse=True)
    positive = np.bincount(slot, labels[np.concatenate(owners)], len(known))
    total = np.bincount(slot, minlength=len(known))
    expected = total * toxic / len(labels)
    surprise = (positive - expected) / np.sqrt(expected + 1)
    surprise[total < FEWEST] = 0
    best = np.argsort(-surprise, kind="stable")[:FEATURES]
    model = ToxicityModel(np.sort(known[best[surprise[best] > 2]]), np.zeros(0))
    if not len(model.known):
        return None
    pairs = [(t, c) for t in texts for c in counterfactuals(t)]
    penalty = None
    if pairs:
        change = model.features(_all([t for t, _ in pairs])) - model.features(_all([s for _, s in pairs]))
        penalty = SWAP_WEIGHT * (change.T @ change).astype(np.float64)
    features = np.vstack([model.features(part) for part in chunks(column, FIT_BYTES)])
    model.weights = fit_logistic(features.astype(np.float64), labels, ridge=1.0, penalty=penalty)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """Add ``score``, the probability that a document is toxic, to the columns of ``docs``.

    ``labels`` has ``doc_id`` and a column ``label`` with 1 for toxic and 0
    otherwise. At most ``learning.SAMPLE_ROWS`` labelled documents are used to
    fit; every whole text is scored. Null and empty texts get the score of a
    text without any telling word. If there is nothing to learn from, every
    score is 0.5. A column ``score`` of ``docs`` is replaced.
    """
    model = fit(*labelled_sample(docs, labels, label))
    docs = docs.drop("score")
    schema = added(docs, DoubleType(), "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in chunks(batch.column("text"), 2 << 20):
                scores.append(model.scores(texts) if model else np.full(len(texts), 0.5))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)
