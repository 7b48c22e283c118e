"""Encode each distinct piece of text once and look the rest up.

Byte-pair encoders never merge across the start of white space that follows a
visible character, so a text can be cut there and its pieces encoded on their
own. Natural text repeats its pieces, which makes a table of encoded pieces
several times cheaper than encoding every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from fraudlens.llm.text import _SPACE, Texts, ragged, span_hashes

# Pieces kept by one Python worker; about 40 bytes each. A full table is started anew.
TABLE_PIECES = 1_500_000
# Pieces handed to the encoder at once: encoders return objects of about a kilobyte for each.
ENCODED_AT_ONCE = 4096


def cut(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of the pieces, and for text ``i`` its piece range ``bounds[i]:bounds[i + 1]``.

    A piece starts at white space whose preceding byte is a visible ASCII
    character; together the pieces hold every byte of every text once.
    """
    data = texts.data
    start = np.zeros(len(data) + 1, dtype=bool)
    visible = (data > 32) & (data < 127)
    start[1:-1] = visible[:-1] & _SPACE[data[1:]]
    start[texts.starts[texts.ends > texts.starts]] = True
    starts = np.flatnonzero(start[:-1])
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return starts, ends, np.append(np.searchsorted(starts, texts.starts), len(starts))


class PieceTable:
    """Token ids of the pieces seen so far, by the hash of their bytes.

    ``encode`` gives the ids of each of several texts. With ``token_bytes``, the number of
    bytes that each id stands for, new pieces are encoded as one text, which
    saves the library an object for each, and its ids are dealt out by length.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: np.ndarray | None = None, limit: int = TABLE_PIECES):
        self.encode, self.token_bytes, self.limit = encode, token_bytes, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.values = np.zeros(0, np.uint32)

    def _one_by_one(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = self.encode([data[s:e].tobytes().decode() for s, e in zip(starts.tolist(), ends.tolist(), strict=True)])
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        return np.fromiter((x for ids in found for x in ids), np.uint32, int(sizes.sum())), sizes

    def _together(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that begin with white space and end with a visible ASCII character, so that their joint text is cut between them too."""
        ids = np.array(self.encode([data[ragged(starts, ends - starts)].tobytes().decode()])[0], np.uint32)
        after, wanted = np.cumsum(self.token_bytes[ids]), np.cumsum(ends - starts)
        last = np.searchsorted(after, wanted)
        if last[-1] >= len(after) or (after[last] != wanted).any():
            return self._one_by_one(data, starts, ends)
        return ids, np.diff(last, prepend=-1).astype(np.int32)

    def _add(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces; their ``keys`` are in order."""
        joint = np.zeros(len(keys), bool)
        if self.token_bytes is not None:
            last = data[ends - 1]
            joint = _SPACE[data[starts]] & (last > 32) & (last < 127)
        sizes, at, parts, total = np.zeros(len(keys), np.int32), np.zeros(len(keys), np.int64), [], len(self.values)
        for chosen, encode in ((np.flatnonzero(joint), self._together), (np.flatnonzero(~joint), self._one_by_one)):
            for a in range(0, len(chosen), ENCODED_AT_ONCE):
                some = chosen[a : a + ENCODED_AT_ONCE]
                ids, sizes[some] = encode(data, starts[some], ends[some])
                at[some] = total + np.cumsum(sizes[some]) - sizes[some]
                total += len(ids)
                parts.append(ids)
        self.values = np.concatenate([self.values, *parts])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")  # merges the two sorted stretches
        self.keys, self.at, self.sizes = keys[order], np.concatenate([self.at, at])[order], np.concatenate([self.sizes, sizes])[order]

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts one after another, ids per piece, the pieces' starts and their ranges per text."""
        starts, ends, bounds = cut(texts)
        keys, first, inverse = np.unique(span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != keys if len(self.keys) else np.ones(len(keys), bool))
        if len(new):
            self._add(keys[new], texts.data, starts[first[new]], ends[first[new]])
            at = np.searchsorted(self.keys, keys)
        at = at[inverse]
        sizes = self.sizes[at]
        return self.values[ragged(self.at[at], sizes)], sizes, starts, bounds
