"""Exact byte-pair encoding by backtracking over longest matches, and decoding.

``Encoder`` reads a vocabulary file of the tokenizers library. Instead of
replaying merges it walks each word once: an Aho-Corasick automaton finds the
longest token at every position, and a token is accepted after another only if
merging the two texts together would leave both whole. The only sequence in
which all neighbours agree is the one the merges give, so a dead end is left
by trying the next shorter token. Agreement of a pair is computed once and
kept in a table.

``Decoder`` copies token texts out of one buffer by an offset table.

``encode`` and ``decode`` apply them to tables.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType
from tokenizers import Tokenizer

from fraudlens.llm.pieces import PieceTable
from fraudlens.llm.schema import added
from fraudlens.llm.text import chunks, release_memory

NEVER = 1 << 60
# Words whose ids an encoder keeps; a full table is started anew.
KEPT_WORDS = 300_000
# Pairs of tokens whose agreement an encoder keeps; likewise.
KEPT_PAIRS = 1_000_000
# Ids decoded at once; bounds the memory of a task's arrays.
DECODED_AT_ONCE = 1 << 19


class Encoder:
    """Byte-pair encoder for a vocabulary file with ``merges`` and, optionally, a word-end suffix.

    Text normalisation, special tokens and the split into words follow the
    file's own settings. Model options that change merging (dropout, byte
    fallback, unknown tokens, continuing prefixes) are refused.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError(f"{path}: only plain byte-pair models are supported")
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError(f"{path}: added tokens must match literally")
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("|".join(map(re.escape, longest_first))) if longest_first else None
        vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        # The suffix becomes one private character, so that no token matches inside it.
        self.end = "\ue000" if suffix else ""
        own = (lambda t: t[: -len(suffix)] + self.end if t.endswith(suffix) and len(t) > len(suffix) else t) if suffix else (lambda t: t)
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(pairs):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.rank[left, right] = rank
            self.halves.setdefault(whole, (left, right, rank))
        self.automaton = ahocorasick.Automaton()
        reachable = [(own(t), i) for t, i in vocab.items() if t not in self.special and (i in self.halves or len(own(t)) - own(t).endswith(self.end or "\0") == 1)]
        self.shorter: dict[int, int] = {}
        by_text = dict(reachable)
        for t, i in reachable:
            self.automaton.add_word(t, (len(t), i))
            self.shorter[i] = next((by_text[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in by_text), -1)
        self.automaton.make_automaton()
        self.length = {i: len(t) for t, i in reachable}
        self.agree: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}

    def compatible(self, a: int, b: int) -> bool:
        """Would merging the joined texts of two tokens give just these two tokens?

        Both tokens are taken apart along their common border. A merge across
        the border happens if its rank comes before the next merge on either
        side; at equal rank the pair further left goes first.
        """
        known = self.agree.get((a, b))
        if known is None:
            left, right = [(NEVER, a)], [(NEVER, b)]  # border symbols and the rank that absorbs them
            while left[-1][1] in self.halves:
                _, part, rank = self.halves[left[-1][1]]
                left.append((rank, part))
            while right[-1][1] in self.halves:
                part, _, rank = self.halves[right[-1][1]]
                right.append((rank, part))
            known = True
            while known:
                (until_a, x), (until_b, y) = left[-1], right[-1]
                cross = self.rank.get((x, y), NEVER)
                if cross < until_a and cross <= until_b and cross != NEVER:
                    known = False
                elif len(left) == len(right) == 1:
                    break
                elif until_a <= until_b:
                    left.pop()
                else:
                    right.pop()
            if len(self.agree) >= KEPT_PAIRS:
                self.agree.clear()
            self.agree[a, b] = known
        return known

    def word(self, text: str) -> list[int]:
        """Ids of one word as the splitter gives it."""
        text += self.end
        longest = [-1] * len(text)
        for end, (size, token) in self.automaton.iter(text):
            longest[end - size + 1] = token  # later matches at a position are longer
        if self.end and longest[-1] >= 0:
            longest[-1] = -1
        out: list[int] = []
        dead = bytearray(len(text) + 1)
        at, token, size = 0, longest[0], len(text)
        while at < size:
            while token >= 0 and (dead[at + self.length[token]] or (out and not self.compatible(out[-1], token))):
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at += self.length[token]
                token = longest[at] if at < size else -1
            elif out:
                dead[at] = 1
                token = out.pop()
                at -= self.length[token]
                token = self.shorter[token]
            else:
                raise ValueError(f"no encoding for {text!r}")
        return out

    def plain(self, text: str) -> list[int]:
        """Ids of text without special tokens."""
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        out: list[int] = []
        for w, _ in self.splitter.pre_tokenize_str(text):
            ids = self.words.get(w)
            if ids is None:
                if len(self.words) >= KEPT_WORDS:
                    self.words.clear()
                ids = self.words[w] = self.word(w)
            out += ids
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens become their ids."""
        out: list[int] = []
        at = 0
        if self.special_pattern is not None:
            for hit in self.special_pattern.finditer(text):
                out += self.plain(text[at : hit.start()])
                out.append(self.special[hit[0]])
                at = hit.end()
        return out + self.plain(text[at:])


class Decoder:
    """Token texts of a vocabulary file, by id.

    Files that name a decoder of their own are refused: their tokens are not
    plain text joined by spaces.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec.get("decoder"):
            raise ValueError(f"{path}: only files without a decoder are supported")
        pairs = [*spec["model"]["vocab"].items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]
        texts = [b""] * (1 + max(i for _, i in pairs))
        for t, i in pairs:
            texts[i] = t.encode()
        self.sizes = np.array([len(t) for t in texts])
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token texts of each id range joined by one space: all bytes, and their bounds per range."""
        sizes = self.sizes[ids]
        spaced = sizes + 1
        at = np.concatenate([[0], np.cumsum(spaced)])
        out = np.full(at[-1], 32, np.uint8)
        # Bytes of token k go to at[k]..; the space after it stays.
        source = np.repeat(self.offsets[ids] - at[:-1], spaced) + np.arange(at[-1])
        kept = np.ones(at[-1], bool)
        kept[at[1:] - 1] = False
        out[kept] = self.buffer[source[kept]]
        return out, at[bounds]


_encoders: dict[str, PieceTable] = {}
_decoders: dict[str, Decoder] = {}


def _encoder(path: str) -> PieceTable:
    """One encoder and piece table for each Python worker."""
    if path not in _encoders:
        encoder = Encoder(path)
        _encoders[path] = PieceTable(lambda pieces: [encoder.encode(p) for p in pieces])
    return _encoders[path]


def _decoder(path: str) -> Decoder:
    if path not in _decoders:
        _decoders[path] = Decoder(path)
    return _decoders[path]


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens and ``ids``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and has no tokens; repeated rows give repeated
    results. ``tokenizer`` is a vocabulary file present on every machine.
    ``ids`` holds little-endian unsigned 32-bit integers one after another. No
    shuffle is needed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _encoder(tokenizer)
        for batch in batches:
            for texts in chunks(batch.column("text"), 2 << 20):
                ids, sizes, _, bounds = table.ids(texts)
                bounds = np.concatenate([[0], np.cumsum(sizes)])[bounds]
                raw = ids.astype("<u4").tobytes()
                own = [raw[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(np.diff(bounds)), pa.array(own, pa.binary())],
                    ["doc_id", "n_tokens", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text``, what the ``ids`` of every row stand for, to the columns of ``encoded``.

    ``ids`` is a column as ``encode`` gives it; null ids are decoded like none,
    to an empty text. A column ``text`` of ``encoded`` is replaced.
    """
    encoded = encoded.drop("text")
    schema = added(encoded, StringType(), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(tokenizer)
        for batch in batches:
            column = batch.column("ids").fill_null(b"")
            ends = np.cumsum(pc.binary_length(column).to_numpy().astype(np.int64)) // 4
            first = 0
            while first < len(column):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + DECODED_AT_ONCE, side="right")))
                release_memory()
                ids = np.frombuffer(b"".join(column.slice(first, last - first).to_pylist()), "<u4")
                data, at = decoder.decode(ids, np.append(before, ends[first:last]) - before)
                raw = data.tobytes()
                texts = [raw[a : max(a, b - 1)].decode() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, pa.array(texts, pa.string())], schema.names)
                first = last

    return encoded.mapInArrow(run, schema)
