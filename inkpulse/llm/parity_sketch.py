"""Block signatures of parity sketches for set-similarity joins.

Hashing every shingle of a set to one bit of a very wide bit vector and
XOR-ing the bits gives a parity sketch: the Hamming distance of two sketches
is never larger than the symmetric difference of the sets. Sets whose Jaccard
similarity reaches a threshold differ in at most D shingles, so of k > D equal
blocks of their sketches at least k - D are identical (pigeonhole principle).
The sketch is never stored: each block is represented by the XOR of 64-bit
words drawn for its set bits, a linear hash of the block.

D grows with the set size, so sets are compared per size band: a set signs
its own band and every larger band a partner may belong to.

Blocks that hold at most one shingle say little: many unrelated sets agree on
them. A set signs such blocks only if it has so many of them that they might
be all it shares with a partner, and then under another name, since a partner
without that many is found through the other blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from inkpulse.llm.words import mix

BAND_RATIO = 1.5


@dataclass(frozen=True)
class Threshold:
    """Sets link when 100 * intersection >= percent * union."""

    percent: int

    def most_different(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Largest symmetric difference of linked sets of sizes a and b."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def largest_partner(self, a: np.ndarray) -> np.ndarray:
        return 100 * a // self.percent

    @property
    def spare(self) -> float:
        """Extra blocks, as a share of the blocks needed, so that blocks with at most one shingle are rarely decisive."""
        per_block = (100 + self.percent) / (2 * (100 - self.percent))
        for share in np.arange(0.05, 0.5, 0.05):
            load = (1 - share) * per_block
            if math.exp(-load) * (1 + load) <= 0.6 * share:
                return float(share)
        return 0.5


def band_tops(largest: int) -> np.ndarray:
    """Largest set size of every size band up to one that holds `largest`."""
    tops = [4]
    while tops[-1] < largest:
        tops.append(int(tops[-1] * BAND_RATIO))
    return np.array(tops, dtype=np.int64)


def signatures(shingles: np.ndarray, begin: np.ndarray, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every set, and where each set's begin.

    shingles holds the sorted distinct 64-bit hashes of all sets, one set after
    the other; begin has one entry more than there are sets. Two different sets
    that link share a signature; equal sets have the same ones. Sets too small
    to link with any different set have none.
    """
    sizes = np.diff(begin)
    tops = band_tops(int(threshold.largest_partner(sizes.max(initial=1))))
    own = np.searchsorted(tops, sizes)
    farthest = np.searchsorted(tops, threshold.largest_partner(sizes))
    found, owners = [], []
    for step in range(int((farthest - own).max(initial=0)) + 1):
        chosen = np.flatnonzero((own + step <= farthest) & (sizes > 0))
        band = own[chosen] + step
        partner = np.minimum(tops[band], threshold.largest_partner(sizes[chosen]))
        differ = threshold.most_different(sizes[chosen], partner)
        chosen, band, differ = (x[differ > 0] for x in (chosen, band, differ))
        if not len(chosen):
            continue
        need = threshold.most_different(tops[band], tops[band]) + 1
        blocks = np.ceil(need / (1 - threshold.spare)).astype(np.int64)
        words, counts, base = _block_words(shingles, begin, chosen, blocks)
        set_of = np.repeat(np.arange(len(chosen)), blocks)
        low = counts <= 1
        lows = np.bincount(set_of[low], minlength=len(chosen))
        weak = lows >= blocks - differ
        keep = ~low | weak[set_of]
        number = np.arange(len(words)) - base[set_of]
        name = (band[set_of] * 2 + low).astype(np.uint64) << np.uint64(40) | number.astype(np.uint64)
        found.append(mix(words ^ mix(name + np.uint64(1)))[keep])
        owners.append(chosen[set_of[keep]])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(sizes) + 1, np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    counts = np.bincount(owner, minlength=len(sizes))
    return np.concatenate(found)[order], np.concatenate(([0], np.cumsum(counts)))


def _block_words(shingles: np.ndarray, begin: np.ndarray, chosen: np.ndarray,
                 blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """XOR word and number of shingles of each block of the chosen sets, and each set's first block."""
    sizes = np.diff(begin)[chosen]
    base = np.cumsum(blocks) - blocks
    set_of = np.repeat(np.arange(len(chosen)), sizes)
    at = np.arange(len(set_of)) - (np.cumsum(sizes) - sizes)[set_of] + begin[chosen][set_of]
    hashes = shingles[at]
    # Hashes are sorted within a set, so the shingles of a block stand together.
    block = base[set_of] + ((hashes >> np.uint64(32)) * blocks[set_of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.diff(block, prepend=-1))
    words = np.zeros(int(blocks.sum()), dtype=np.uint64)
    if len(edges):
        words[block[edges]] = np.bitwise_xor.reduceat(mix(hashes), edges)
    return words, np.bincount(block, minlength=len(words)), base
