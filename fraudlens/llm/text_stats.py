"""Counts that describe a text, for many texts at once."""

from __future__ import annotations

import numpy as np

from fraudlens.llm.text import Texts, _SPACE, covered, mix, repeated, span_hashes, window_starts, windows, words

SYMBOLS = b"#*$%&|<>"
MARKS = b".,;:!?"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_short_words")


def _flags(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[np.frombuffer(chars, np.uint8)] = True
    return out


_SYMBOL, _MARK = _flags(SYMBOLS), _flags(MARKS)
_UPPER = _flags(bytes(range(65, 91)))


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text.

    word_chars are code points in words; n_dup_lines are lines with a word that
    equal an earlier line of the text; n_repeat_words are words in a three-word
    window that occurs again in the text; n_upper counts A-Z, n_short_words
    words of up to three bytes.
    """
    w = words(texts)
    count, data, owner = len(texts), texts.data, w.owner()

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[texts.ends] - sums[texts.starts]

    # Lines end at a newline or with their text, and are compared within it.
    newlines = np.flatnonzero(data == 10)
    begins = np.union1d(newlines + 1, texts.starts)
    begins = begins[begins < len(data)]
    line_owner = np.searchsorted(texts.starts, begins, side="right") - 1
    ends = np.minimum(np.append(newlines, len(data))[np.searchsorted(newlines, begins)], texts.ends[line_owner])
    full = np.searchsorted(w.starts, begins) < np.searchsorted(w.starts, ends)
    begins, ends, line_owner = begins[full], ends[full], line_owner[full]
    _, later = repeated(mix(span_hashes(data, begins, ends), line_owner.astype(np.uint64)))

    at = window_starts(w.bounds, 3)
    many, _ = repeated(mix(windows(w.hashes, 3)[at], owner[at].astype(np.uint64)))
    again = covered(at[many], 3, len(owner))

    return {
        "n_words": np.diff(w.bounds),
        "word_chars": per_text(~_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_owner[later], minlength=count),
        "n_repeat_words": np.bincount(owner[again], minlength=count),
        "n_upper": per_text(_UPPER[data]),
        "n_marks": per_text(_MARK[data]),
        "n_short_words": np.bincount(owner[w.ends - w.starts <= 3], minlength=count),
    }
