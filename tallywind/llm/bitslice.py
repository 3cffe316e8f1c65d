"""Bit-sliced comparison of fingerprints.

Plane k holds bit k of every fingerprint, one lane of a Python integer for each, so one
bitwise operation works on all lanes. Differences are added up in carry-save counters, also
one lane per fingerprint, which start so high that a lane overflows with the first
difference beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LANES = 4096


def planes(values: np.ndarray) -> list[int]:
    """The bit planes of the uint64 ``values``, without those in which all agree."""
    varying = int(np.bitwise_or.reduce(values ^ values[0]))
    return [int.from_bytes(np.packbits((values >> np.uint64(k) & np.uint64(1)).astype(np.uint8),
                                       bitorder="little").tobytes(), "little") if varying >> k & 1 else None
            for k in range(64)]


def within(block: list[int | None], first: int, query: int, alive: int, radius: int) -> int:
    """The lanes of ``alive`` whose fingerprint differs from ``query`` in at most ``radius`` bits.

    ``first`` is the fingerprint of the block's lane 0: where all lanes agree, it alone tells
    whether they differ from the query.
    """
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [alive if start >> b & 1 else 0 for b in range(width)]
    for k, plane in enumerate(block):
        bit = query >> k & 1
        if plane is None:
            if first >> k & 1 == bit:
                continue
            carry = alive
        else:
            carry = (plane ^ alive if bit else plane) & alive
        for b in range(width):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        alive &= ~carry
        if not alive:  # every lane of the block is beyond the radius
            return 0
    return alive


def lanes(mask: int) -> Iterator[int]:
    while mask:
        low = mask & -mask
        yield low.bit_length() - 1
        mask ^= low


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (place, place of the group's first) that join what chains of near fingerprints join.

    ``values`` are distinct. Each is compared once with those not yet reached, block by block,
    so no more links come out than there are values.
    """
    blocks = [(at, values[at:at + LANES]) for at in range(0, len(values), LANES)]
    sliced = [(at, planes(part), int(part[0])) for at, part in blocks]
    unseen = [(1 << len(part)) - 1 for _, part in blocks]
    links = []
    for root in range(len(values)):
        if not unseen[root // LANES] >> root % LANES & 1:
            continue
        unseen[root // LANES] ^= 1 << root % LANES
        queue = [root]
        while queue:
            query = int(values[queue.pop()])
            for n, (at, block, first) in enumerate(sliced):
                if unseen[n] and (near := within(block, first, query, unseen[n], radius)):
                    unseen[n] ^= near
                    found = [at + lane for lane in lanes(near)]
                    queue += found
                    links += [(place, root) for place in found]
    return links
