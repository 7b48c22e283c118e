"""One-permutation MinHash fingerprints, as plain column expressions.

Every run of five words is hashed once. The top bits of a hash pick one of
``BINS`` bins and each bin keeps its smallest hash. An empty bin borrows from a
full one; which one is drawn evenly among the full bins by a hash of the two bin
numbers, so two texts with the same full bins borrow alike. Of each bin the low
``8`` bits are stored. Two bins agree with the probability of the texts' Jaccard
similarity, or by chance once in 256 times, which ``likeness`` corrects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 128
SHINGLE = 5
_BIN_SHIFT = 64 - 7
_CHANCE = 1 / 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, _BIN_SHIFT)


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run."""

    def runs(words: Column) -> Column:
        ends = F.sequence(F.lit(0), F.size(words) - SHINGLE)
        run = F.transform(ends, lambda i: F.xxhash64(*(words[i + k] for k in range(SHINGLE))))
        return F.when(F.size(words) < SHINGLE, F.array(F.xxhash64(words))).otherwise(run)

    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), "[ \t-\r]+")
    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _smallest(hashes: Column) -> Column:
    """The smallest hash of every bin that has any."""
    return _let(
        F.sort_array(hashes),
        lambda s: F.filter(s, lambda x, i: (i == 0) | (_bin(x) != _bin(s[F.greatest(i - 1, F.lit(0))]))),
    )


def _filled(full: Column) -> Column:
    """Bin number times 256 plus the stored bits, for every bin in order."""
    low = F.lit(255).cast("bigint")
    own = F.transform(full, lambda x: _bin(x) * 256 + x.bitwiseAND(low))
    empty = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")), F.transform(full, _bin))

    def borrow(b: Column) -> Column:
        # The draw fills all bits but the lowest eight, which carry the lender's bits.
        drawn = F.transform(full, lambda x: F.xxhash64(b, _bin(x)).bitwiseAND(F.lit(-256).cast("bigint")).bitwiseOR(x.bitwiseAND(low)))
        return b * 256 + F.array_min(drawn).bitwiseAND(low)

    return F.sort_array(F.concat(own, F.transform(empty, borrow)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text: two hexadecimal digits for each of ``BINS`` bins.

    Null, empty and blank texts share one fingerprint. Words are compared
    unchanged; texts with the same words have the same fingerprint.
    """
    bins = _let(_smallest(_shingles(F.coalesce(text, F.lit("")))), _filled)
    return F.array_join(F.transform(bins, lambda x: F.lpad(F.hex(x % 256), 2, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints; null if one is null."""
    places = F.sequence(F.lit(1), F.lit(2 * BINS - 1), F.lit(2))
    equal = F.size(F.filter(places, lambda i: F.substring(a, i, 2) == F.substring(b, i, 2)))
    corrected = (equal / BINS - _CHANCE) / (1 - _CHANCE)
    return F.when(a == b, F.lit(1.0)).when(a != b, F.greatest(corrected, F.lit(0.0)))
