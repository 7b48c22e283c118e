"""Quality classifier that compares how well text compresses.

Two zstandard dictionaries are built, one from labelled good text and one from
bad text. Text resembling one kind becomes smaller with that kind's
dictionary, so the normalised difference of the two compressed sizes tells
them apart. Logistic regression on labelled texts that no dictionary has seen
turns it, with the size itself, into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from fraudlens.llm.learning import fit_logistic, labelled_sample, sigmoid
from fraudlens.llm.schema import added
from fraudlens.llm.text import chunks

DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 600  # of the pieces that a dictionary is built from
PIECE = 1000  # text is compressed in pieces of so many bytes, so that long texts are still compared with the dictionary
LEVEL = 3
FRAME = 4  # bytes that every compressed piece has besides its content


@dataclass
class QualityModel:
    """Two dictionaries (bad, good) and the weights of the calibration."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def features(self, texts: list[memoryview]) -> np.ndarray:
        """Per text: the normalised size difference, the size per byte, and their products."""
        tools = []
        for raw in self.dictionaries:
            d = zstandard.ZstdCompressionDict(raw)
            d.precompute_compress(level=LEVEL)
            tools.append(zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False).compress)
        bad_tool, good_tool = tools
        out = np.zeros((len(texts), 2))
        for i, text in enumerate(texts):
            pieces = [text[a : a + PIECE] for a in range(0, len(text), PIECE)]
            if pieces:
                bad = sum(len(bad_tool(p)) for p in pieces) - FRAME * len(pieces)
                good = sum(len(good_tool(p)) for p in pieces) - FRAME * len(pieces)
                out[i] = (bad - good) / max(1, bad + good), min(2.0, good / len(text))
        difference, density = 10 * out[:, 0], out[:, 1]
        thin = np.exp(-8 * density)
        return np.stack([difference, density, thin, difference * density, difference * thin, difference**2], axis=1)

    def scores(self, texts: list[memoryview]) -> np.ndarray:
        return sigmoid(self.features(texts) @ self.weights[:-1] + self.weights[-1])


def fit(texts: list[str], labels: np.ndarray) -> QualityModel | None:
    """A model from labelled texts, 1 being good; None if either kind is too rare to build a dictionary."""
    raw = [t.encode() for t in texts]
    first = np.arange(len(raw)) % 2 == 0  # dictionaries from one half, calibration on the other
    dictionaries = []
    for kind in (0, 1):
        own = [t for t, y, f in zip(raw, labels, first, strict=True) if f and y == kind]
        pieces = [t[a : a + SAMPLE_BYTES] for t in own for a in range(0, len(t), SAMPLE_BYTES)]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes())
        except (zstandard.ZstdError, ValueError):
            return None
    model = QualityModel((dictionaries[0], dictionaries[1]), np.zeros(7))
    other = np.flatnonzero(~first)
    model.weights = fit_logistic(model.features([memoryview(raw[i]) for i in other]), labels[other], ridge=0.01)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Add ``score``, the probability that a document is good, to the columns of ``docs``.

    ``labels`` has ``doc_id`` and a column ``label`` with 1 for good and 0 for
    bad. At most ``learning.SAMPLE_ROWS`` labelled documents are used to fit;
    every whole text is scored. Null and empty texts are scored like each
    other. If the labels hold too few documents of either kind to learn from,
    every score is 0.5. A column ``score`` of ``docs`` is replaced.
    """
    model = fit(*labelled_sample(docs, labels, label))
    docs = docs.drop("score")
    schema = added(docs, DoubleType(), "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in chunks(batch.column("text")):
                raw = memoryview(texts.data.tobytes())
                parts = [raw[a:b] for a, b in zip(texts.starts.tolist(), texts.ends.tolist(), strict=True)]
                scores.append(model.scores(parts) if model else np.full(len(parts), 0.5))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)
