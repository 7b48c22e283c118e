"""Signatures that any two sufficiently similar sets share.

Sets are grouped into bands of similar size. Within a band, two sets whose
Jaccard similarity reaches the threshold differ in a bounded number K of
elements. The element domain is dealt by hash into more than K / 2 partitions,
so in at least one of them the two sets differ in one element at most. Each
partition has three parts, and every subset of two of them gives a signature,
a hash of the set's elements there: one element can spoil only two of the
three subsets. A signature thus covers more elements than a part that no
difference may touch, and matches fewer unrelated sets. A subset that is nearly
empty would match many; such subsets are left out, and a set with so many of
them that the guarantee could fail is dealt again by another hash.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from fraudlens.llm.text import mix, ragged

BAND_RATIO = 1.3
PARTS = 3  # of a partition; its subsets are those that leave one part out
SPARE = 0.2  # further partitions, as a share of those needed, so that thin subsets can be left out
DEALS = 6  # after so many deals every subset counts, however thin


@cache
def bands(percent: int, largest: int) -> np.ndarray:
    """Rows (smallest size, largest size, K, partitions, least), rising, up to sets of ``largest`` elements.

    Subsets with fewer than ``least`` elements give no signature. That is 2 where the
    band's smallest sets have few partitions with so thin a subset, and else 1.

    ``percent`` is the Jaccard threshold. Sets that would have to be equal to
    reach it are in no band.
    """
    out, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_RATIO))
        differ = high * (100 - percent) // percent
        if differ:
            spoilt = differ // 2
            partitions = spoilt + 1 + int(np.ceil(SPARE * spoilt))
            mean = low * (PARTS - 1) / (PARTS * partitions)
            thin = PARTS * partitions * (1 + mean) * np.exp(-mean)
            out.append((low, high, differ, partitions, 2 if thin < 0.7 * (partitions - spoilt) else 1))
        low = high + 1
    return np.array(out or [(1 << 60, 1 << 60, 1, 2, 1)], dtype=np.int64)


def signatures(elements: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every set and the number of the set each belongs to.

    Set ``i`` holds the distinct hashes ``elements[bounds[i]:bounds[i + 1]]``. A
    set belongs to the band of its size, and also to every lower one whose largest
    sets can be similar to it.
    """
    sizes = np.diff(bounds)
    table = bands(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(table[:, 0], sizes, side="right") - 1
    member = np.flatnonzero(own >= 0)
    owners, joined = [member], [own[member]]
    while len(owners[-1]):
        below, next_lower = owners[-1], joined[-1] - 1
        near = (next_lower >= 0) & (100 * table[next_lower, 1] >= percent * sizes[below])
        owners.append(below[near])
        joined.append(next_lower[near])
    owner, band = np.concatenate(owners), np.concatenate(joined)
    found, whose = [], []
    for deal in range(DEALS):
        if not len(owner):
            break
        partitions, spoilt = table[band, 3], table[band, 2] // 2
        parts = partitions * PARTS
        first = np.cumsum(parts) - parts
        count = sizes[owner]
        e = elements[ragged(bounds[owner], count)]
        dealt = mix(e, np.uint64(deal + 1))
        part = ((dealt >> np.uint64(32)) * np.repeat(parts, count).astype(np.uint64)) >> np.uint64(32)
        slot = np.repeat(first, count) + part.astype(np.int64)
        total = int(parts.sum())
        held = np.bincount(slot, minlength=total)
        order = np.argsort(slot.astype(np.int32) if total < 1 << 31 else slot, kind="stable")
        content = np.zeros(total, np.uint64)
        full = np.flatnonzero(held)
        content[full] = np.add.reduceat(mix(dealt, np.uint64(77))[order], (np.cumsum(held) - held)[full])
        # What a partition holds without one of its parts, for each of them.
        held, content = held.reshape(-1, PARTS), content.reshape(-1, PARTS)
        held, content = held.sum(axis=1, keepdims=True) - held, content.sum(axis=1, keepdims=True) - content
        line = np.repeat(np.arange(len(owner)), partitions)
        place = np.arange(total).reshape(-1, PARTS) - first[line][:, None]
        thin = held < table[band, 4][line][:, None]
        use = np.ones_like(thin) if deal == DEALS - 1 else ~thin
        label = (np.uint64(deal) << np.uint64(56)) | (band[line].astype(np.uint64) << np.uint64(40))[:, None] | place.astype(np.uint64)
        found.append(mix(content, label)[use])
        whose.append(np.broadcast_to(owner[line][:, None], use.shape)[use])
        # In all but K / 2 partitions a subset agrees; if not more than so many have a thin one, a full one may be missing.
        again = np.bincount(line[thin.any(axis=1)], minlength=len(owner)) >= partitions - spoilt
        owner, band = owner[again], band[again]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(whose)
