"""BagMinHash: signatures whose registers agree with a probability equal to the weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np

from payledger.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(item: np.ndarray, weight: np.ndarray, bag: np.ndarray, bags: int, size: int) -> np.ndarray:
    """One row of ``size`` registers per bag of weighted items; bags without items have zeros.

    ``item`` holds 64-bit keys, distinct within a bag, ``weight`` whole numbers from 1, ``bag`` the bag
    of each item. The weight axis is cut at the powers of two. Each piece of it is a Poisson process
    in time with a rate equal to its length; every point falls on one register and one place of the
    piece, and counts if that place lies below the item's weight. A register keeps its earliest
    point. Only points before a time by which all registers are probably filled are made; bags with
    an empty register are done again with four times that time.
    """
    out = np.zeros((bags, size), np.uint64)
    total = np.bincount(bag, weight, bags)
    limit = np.where(total > 0, size * (np.log(size) + 4) / np.maximum(total, 1), 0)
    todo = np.flatnonzero(total > 0)
    levels = np.frexp(weight - 0.5)[1].clip(0) + 1  # pieces [0,1), [1,2), [2,4), ... up to the weight
    part = np.repeat(np.arange(len(item)), levels)
    level = np.arange(len(part)) - np.repeat(np.cumsum(levels) - levels, levels)
    seed = mix(item[part] + _STEP * (level + 1).astype(np.uint64))
    low, width = np.where(level > 0, 2.0 ** (level - 1), 0), np.where(level > 1, 2.0 ** (level - 1), 1)
    owner, most = bag[part], weight[part]
    while len(todo):
        chosen = np.zeros(bags, bool)
        chosen[todo] = True
        live = np.flatnonzero(chosen[owner])
        time, made, width_now = np.zeros(len(live)), 0, 1
        found = []
        while len(live):
            count = np.arange(made + 1, made + width_now + 1, dtype=np.uint64)
            point = mix(seed[live, None] ^ (count * _STEP))
            wait = -np.log(((point >> np.uint64(11)) + 1.0) * 2.0**-53) / width[live, None]
            when = time[:, None] + np.cumsum(wait, 1)
            row, col = np.nonzero(when <= limit[owner[live], None])
            if len(row):
                p, at = mix(point[row, col]), live[row]
                place = low[at] + width[at] * ((p >> np.uint64(40)) * 2.0**-24)
                below = place < most[at]
                register = (p & np.uint64(0xFFFFFFFF)) % np.uint64(size)
                found.append((when[row, col][below], (owner[at] * size + register.astype(np.int64))[below], p[below]))
            time = when[:, -1]
            more = time <= limit[owner[live]]
            live, time, made = live[more], time[more], made + width_now
            width_now = min(width_now * 2, 64)
        when, slot, value = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0),) * 3
        order = np.argsort(-when, kind="stable")  # the earliest point is written last
        flat, filled = out.reshape(-1), np.zeros(bags * size, bool)
        flat[slot[order].astype(np.int64)] = value[order]
        filled[slot.astype(np.int64)] = True
        todo = todo[~filled.reshape(bags, size)[todo].all(1)]
        limit[todo] *= 4
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` registers; keys of different bands differ."""
    bands = signature.reshape(len(signature), -1, rows)
    key = np.tile(np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * _STEP, (len(signature), 1))
    for i in range(rows):
        key = mix(key ^ bands[:, :, i])
    return key
