"""Hashed word shingles and their weighted min-hash sketches, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Odd multipliers that spread bits over 64-bit words.
MIX = np.uint64(0x9E3779B97F4A7C15)
STIR = np.uint64(0xBF58476D1CE4E5B9)
BASE = 0x100000001B3


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * STIR
    x = (x ^ (x >> np.uint64(27))) * MIX
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """The first powers of an odd number modulo 2^64, by doubling."""
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        step = np.uint64(pow(base, done, 1 << 64))
        out[done:2 * done] = out[:min(done, count - done)] * step
        done *= 2
    return out


def portions(texts: list[str], most_bytes: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of texts of up to ``most_bytes``; a longer text stands alone."""
    start, held = 0, 0
    for k, text in enumerate(texts):
        if k > start and held + len(text) > most_bytes:
            yield start, k
            start, held = k, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def weighted_shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (number of the text, hash, count).

    Words are lower-case and stand between ASCII white space.  A text of fewer
    words than ``width`` is one shingle; a text without words has none.
    """
    data = np.frombuffer(" ".join(["", *(t.lower().replace("\0", " ") + "\0" for t in texts), ""]).encode(), np.uint8)
    space = (data == 32) | (data < 14) & (data > 8) | (data == 0)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0)
    up = powers(BASE, len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)])
    down = powers(pow(BASE, -1, 1 << 64), len(data))
    words = mixed((sums[ends] - sums[starts]) * down[starts])
    owner = np.searchsorted(np.flatnonzero(data == 0), starts)
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    place = np.arange(len(words)) - first[owner]
    heads = np.flatnonzero((place <= counts[owner] - width) | (place == 0))
    shingles = np.zeros(len(heads), np.uint64)
    for k in range(width):
        inside = place[heads] + k < counts[owner[heads]]
        next_word = words[np.minimum(heads + k, len(words) - 1)]
        shingles = mixed(shingles + np.where(inside, next_word, np.uint64(0)) + MIX)
    owner = owner[heads]
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])])
    at = np.flatnonzero(new)
    return owner[at], shingles[at], np.diff(np.append(at, len(owner))).astype(float)


def prob_min_hash(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, texts: int,
                  registers: int) -> np.ndarray:
    """Sketch texts so that registers agree as often as their weights overlap.

    Every item sends out arrivals of a Poisson process whose rate is its weight;
    each falls into a random register, which keeps the item that came first.  An
    item stops as soon as its next arrival is later than what all registers of
    its text hold.  Rows of texts without items stay 0.
    """
    earliest = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    time, state = np.zeros(len(items)), items.copy()
    while len(items):
        state = mixed(state + MIX)
        time = time - np.log((state >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54) / weights
        slot = owner * registers + (mixed(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        first = earliest[slot] == time
        holder[slot[first]] = items[first]
        latest = earliest.reshape(texts, registers).max(1)
        going = time < latest[owner]
        owner, items, weights = owner[going], items[going], weights[going]
        time, state = time[going], state[going]
    return holder.reshape(texts, registers)
