"""Hashes of every word of a batch of texts, computed on whole byte buffers.

A word is a run of bytes that are not separators. Separators are ASCII, so
UTF-8 bytes can be classified one by one. Each word gets a 64-bit hash of its
bytes; numpy does the work for all texts of a batch at once, without a Python
step per word.
"""

from __future__ import annotations

import functools

import numpy as np

SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALNUM = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C17
_STEP = 1 << 17


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on every other."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(_STEP, _BASE, np.uint64))
        down = np.cumprod(np.full(_STEP, pow(_BASE, -1, 1 << 64), np.uint64))
    return up, down


@functools.cache
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it belongs to a word, and its value with A-Z lower-cased."""
    inside = np.ones(256, bool)
    lower = bytes(range(256)).lower()
    inside[[b for b in range(256) if lower[b] in separators]] = False
    values = mix(np.frombuffer(lower, np.uint8).astype(np.uint64) + np.uint64(1))
    values[~inside] = 0
    return inside, values


def word_hashes(texts: list[str | None], separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """(hash per word, first word per text and the total): texts are lower-cased in A-Z only.

    Null and empty texts have no words. Lone surrogates are encoded as they are.
    """
    hashes, counts, pending, size = [], [], [], 0
    for text in [*texts, None]:
        raw = text.encode("utf-8", "surrogatepass") if text else b""
        if pending and (size + len(raw) >= _STEP or len(counts) + len(pending) == len(texts)):
            h, n = _of_buffer(pending, separators)
            hashes.append(h)
            counts.extend(n)
            pending, size = [], 0
        pending.append(raw)
        size += len(raw) + 1
    offsets = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))]).astype(np.int64)
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), offsets


def _of_buffer(raws: list[bytes], separators: bytes) -> tuple[np.ndarray, list[int]]:
    """Hashes of the words of some texts, and how many each text has."""
    data = np.frombuffer(b" ".join(raws) + b" ", np.uint8)
    inside, values = _tables(separators)
    edge = np.diff(inside[data].view(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    ends_of_texts = np.cumsum([len(r) + 1 for r in raws])
    counts = np.diff(np.searchsorted(starts, ends_of_texts), prepend=0).tolist()
    if len(data) <= _STEP:
        up, down = _powers()
    else:  # one very long text
        up = np.cumprod(np.full(len(data), _BASE, np.uint64))
        down = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
    total = np.cumsum(values[data] * up[: len(data)])
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mix((total[ends - 1] - before) * down[starts] + (ends - starts).astype(np.uint64)), counts
