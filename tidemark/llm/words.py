"""Words of many texts at once, cut out of their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\v\f\r"
# Lower case for A-Z alone; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_flags(characters: bytes) -> np.ndarray:
    """A table that is true for some bytes."""
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, a space behind each, and where each text starts."""
    encoded = [text.encode() for text in texts]
    starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])[:-1]
    return np.frombuffer(b" ".join([*encoded, b""]), np.uint8), starts


def cut(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The runs of bytes marked ``inside`` and the number of the text that each is in."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    first, stop = edges[::2], edges[1::2]
    borders = np.concatenate([[0], np.cumsum(stop - first)])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(borders), pa.py_buffer(data[inside])])
    return words, np.searchsorted(starts, first, side="right") - 1
