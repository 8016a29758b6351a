"""Hashes of the words of many texts at once, as numpy arrays.

Texts are UTF-8 bytes. In UTF-8 every byte of a non-ASCII character is 0x80 or
higher, so a 256-entry translation table can lower-case A-Z and turn separators
into spaces without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np


def _table(is_separator) -> bytes:
    return bytes(32 if is_separator(b) else b + 32 if 65 <= b <= 90 else b for b in range(256))


# Words are runs without ASCII white space.
BLANKS = _table(lambda b: b == 32 or 9 <= b <= 13)
# Words are runs of ASCII letters, digits and non-ASCII characters.
LETTERS = _table(lambda b: not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128))

CHUNK_BYTES = 1 << 20
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def chunks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """Cut a list of texts into runs of about a megabyte; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        text = text or b""
        if run and size + len(text) > CHUNK_BYTES:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def word_hashes(texts: list[bytes], table: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes in order, and bounds: text i has ``hashes[bounds[i]:bounds[i + 1]]``."""
    joined = np.frombuffer(b" ".join(texts).translate(table) + b" ", np.uint8)
    inside = np.zeros(len(joined) + 1, np.int8)
    inside[1:] = joined != 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(21, int(len(joined)).bit_length()))
    total = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[: len(joined)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return hashes, np.searchsorted(starts, offsets)
