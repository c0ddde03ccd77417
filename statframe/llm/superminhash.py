"""SuperMinHash signatures (Ertl, 2017) of many sets at once.

Every element visits the signature's slots in an order of its own, one slot
per step, and offers the value ``step + fraction``; a slot keeps the least
offer. Because an element's offers differ in their steps, its slots are
correlated in a way that lowers the variance of the similarity estimate below
that of independent hash functions. A set is done as soon as no later step can
lower any of its slots: after one or two steps for large sets.
"""

from __future__ import annotations

import numpy as np

from .shingles import mix

_STEP = 0xD1342543DE82EF95


def signatures(elements: np.ndarray, at: np.ndarray, slots: int = 128) -> np.ndarray:
    """One row of ``slots`` 64-bit values per set; ``at`` holds where each set
    begins in ``elements``. ``slots`` is a power of two up to 128.

    The step fills the top 8 bits, the fraction the rest. An element's order is
    the affine permutation ``a * step + b`` modulo ``slots`` with odd ``a``. An
    empty set keeps the greatest value in every slot.
    """
    if slots & (slots - 1) or not 0 < slots <= 128:
        raise ValueError("slots must be a power of two up to 128")
    least = np.full((len(at) - 1, slots), np.iinfo(np.uint64).max, np.uint64)
    flat = least.reshape(-1)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = mix(elements ^ np.uint64(_STEP))
    a, b = order | np.uint64(1), order >> np.uint64(32)
    for step in range(slots):
        if not len(owner):
            break
        slot = (a * np.uint64(step) + b) & np.uint64(slots - 1)
        offer = (mix(elements + np.uint64((step + 1) * _STEP % (1 << 64))) >> np.uint64(8)) | np.uint64(step << 56)
        np.minimum.at(flat, owner * slots + slot.astype(np.int64), offer)
        open_ = (least.max(axis=1) >> np.uint64(56)) > np.uint64(step)
        going = open_[owner]
        if not going.all():
            owner, elements, a, b = owner[going], elements[going], a[going], b[going]
    return least


def band_keys(least: np.ndarray, rows: int) -> np.ndarray:
    """Hash every ``rows`` neighbouring slots, with their place, to one key."""
    groups = least.reshape(len(least), -1, rows)
    keys = np.broadcast_to(np.arange(1, groups.shape[1] + 1, dtype=np.uint64), groups.shape[:2])
    for k in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + groups[:, :, k])
    return keys
