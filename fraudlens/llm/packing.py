"""Pack tokenised documents into fixed-length training sequences, in order.

Documents are laid end to end and the stream is cut into windows of at most
``length`` tokens. Where to cut is chosen by dynamic programming over document,
sentence and (where sentences are long) word boundaries: a window costs its
padding, a cut costs nothing between documents, little between sentences and
more inside one. The best earlier cut for a padded window is the minimum of a
sliding range, which a monotone queue gives in constant time.

Windows whose length is a power of two are stored without padding, so they
cost no more than their opening and cuts.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fraudlens.llm.pieces import PieceTable
from fraudlens.llm.text import chunks

# Costs in tokens of padding: opening one more sequence, and the two kinds of cut inside a document.
OPENING, BETWEEN_SENTENCES, INSIDE_SENTENCE = 16, 1, 6
# Sentences longer than this many tokens may be cut between words, about so far apart.
LONG_SENTENCE, WORD_STEP = 96, 24
# Text laid end to end at once; its last sequence cannot borrow from the next stretch.
STRETCH_BYTES = 4 << 20
SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> np.ndarray:
    """Ends of the windows that cost least.

    ``places`` are the rising token positions where a cut is allowed, with 0
    first and the stream's end last, no two further apart than ``length``;
    ``penalties`` are what a cut there costs. A window of n tokens costs
    ``OPENING`` and its padding: ``length - n``, or none when n is a power of two.
    """
    free: list[list[int]] = [[] for _ in places]  # earlier places at a distance that needs no padding
    size = 1
    while size <= length:
        at = np.searchsorted(places, places - size)
        for j in np.flatnonzero((places >= size) & (places[np.minimum(at, len(places) - 1)] == places - size)).tolist():
            free[j].append(int(at[j]))
        size *= 2
    where, cost = places.tolist(), penalties.tolist()
    best, back = [0.0] * len(where), [0] * len(where)  # cost of the cheapest windows up to a place, its own cut included
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])  # rising cost plus position
    for j in range(1, len(where)):
        end = where[j]
        while where[queue[0][1]] < end - length:
            queue.popleft()
        least, i = queue[0]
        least += length - end
        for k in free[j]:
            if best[k] < least:
                least, i = best[k], k
        best[j], back[j] = least + cost[j] + OPENING, i
        key = best[j] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(where[j])
        j = back[j]
    return np.array(cuts[::-1], dtype=np.int64)


def allowed_cuts(docs: np.ndarray, sentences: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a cut is allowed and their penalties, from the ends of documents, sentences and words.

    Words count inside long sentences only. Within one window of the stream's
    end, and inside words that are themselves very long, every token may end a
    window.
    """
    total = int(docs[-1])
    allowed = np.zeros(total + 1, bool)
    allowed[0] = allowed[docs] = allowed[sentences] = True
    places = np.flatnonzero(allowed)
    sizes = np.diff(places)
    inside = words[sizes[np.minimum(np.searchsorted(places, words, side="left") - 1, len(sizes) - 1)] > LONG_SENTENCE]
    if len(inside):
        allowed[inside[np.append(True, inside[1:] // WORD_STEP != inside[:-1] // WORD_STEP)]] = True
    allowed[max(0, total - length) :] = True
    places = np.flatnonzero(allowed)
    for g in np.flatnonzero(np.diff(places) > length):
        allowed[places[g] : places[g + 1]] = True
    places = np.flatnonzero(allowed)
    penalties = np.full(len(places), INSIDE_SENTENCE)
    penalties[np.searchsorted(places, sentences)] = BETWEEN_SENTENCES
    penalties[np.searchsorted(places, docs)] = 0
    return places, penalties


_tables: dict[str, PieceTable] = {}


def _table(path: str) -> PieceTable:
    if path not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        token_bytes = None
        if isinstance(library.pre_tokenizer, ByteLevel) and library.normalizer is None:
            # A byte-level token has one character for each byte; added tokens are written as they are.
            token_bytes = np.zeros(library.get_vocab_size(), np.int64)
            for token, i in library.get_vocab(with_added_tokens=False).items():
                token_bytes[i] = len(token)
            for i, token in library.get_added_tokens_decoder().items():
                token_bytes[i] = len(token.content.encode())
        _tables[path] = PieceTable(lambda pieces: [e.ids for e in library.encode_batch_fast(pieces, add_special_tokens=False)], token_bytes)
    return _tables[path]


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``length`` tokens holding every document's ids, then ``end_id``, in order.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is just ``end_id``. Repeated rows are packed as often as they
    come. An empty table gives no rows.

    One row per piece of a document: where it starts in the document, its
    length, its ``ids`` as little-endian unsigned 32-bit integers one after
    another, the document's tokens, and its sequence and offset there. ``sequence_id``
    is unique, not gapless. Each task packs the rows it reads, so nothing is
    shuffled; a stretch of ``STRETCH_BYTES`` of text ends with the only sequence that
    cannot borrow from the next.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for texts in chunks(batch.column("text"), STRETCH_BYTES):
                ids, sizes, starts, bounds = table.ids(texts)
                # Token positions in the stream, where each text is followed by its end id.
                after = np.cumsum(sizes)
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                in_text = np.diff(np.concatenate([[0], after])[bounds])
                ends = np.cumsum(in_text + 1)
                stream = np.full(ends[-1], end_id, "<u4")
                text_token = np.ones(len(stream), bool)
                text_token[ends - 1] = False
                stream[text_token] = ids
                word_ends = after + owner
                last = texts.data[np.append(starts[1:], len(texts.data)) - 1] if len(starts) else starts
                newline = np.append(texts.data[starts[1:]] == 10, False) if len(starts) else starts
                sentence = np.isin(last, np.frombuffer(b".!?", np.uint8)) | newline
                inner = np.append(owner[1:] == owner[:-1], False) if len(owner) else owner.astype(bool)
                places, penalties = allowed_cuts(ends, word_ends[sentence & inner], word_ends[inner], length)
                cuts = choose_cuts(places, penalties, length)

                stops = np.union1d(cuts, ends)
                begins = np.append(0, stops[:-1])
                doc = np.searchsorted(ends, stops)
                window = np.searchsorted(cuts, stops)
                first = ends[doc] - in_text[doc] - 1
                raw = stream.tobytes()
                pieces = [raw[4 * a : 4 * b] for a, b in zip(begins.tolist(), stops.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.first, len(texts)).take(pa.array(doc)),
                        pa.array(begins - first),
                        pa.array(stops - begins),
                        pa.array(pieces, pa.binary()),
                        pa.array(in_text[doc] + 1),
                        pa.array(sequence + window),
                        pa.array(begins - np.append(0, cuts[:-1])[window]),
                    ],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
                sequence += len(cuts)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
