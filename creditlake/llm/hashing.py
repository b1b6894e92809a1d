"""XXH64 of many byte spans at once, and word spans of a batch of texts."""

from __future__ import annotations

import numpy as np

#: The five multipliers of XXH64.
PRIMES = tuple(
    np.uint64(p)
    for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _mixed(state: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return _turned(state + lane * PRIMES[1], 31) * PRIMES[0]


def xxh64_spans(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Unsigned 64-bit XXH64 of ``data[starts[i]:ends[i]]`` for every i."""
    p1, p2, p3, p4, p5 = PRIMES
    padded = data + bytes(8)
    one = np.frombuffer(padded, np.uint8)
    four = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    at, left = starts.astype(np.int64), (ends - starts).astype(np.int64)
    length, start = left.astype(np.uint64), np.uint64(seed)
    with np.errstate(over="ignore"):
        out = np.full(len(at), start + p5, np.uint64)
        if len(some := np.flatnonzero(left >= 32)):
            lanes = [np.full(len(some), v, np.uint64) for v in (start + p1 + p2, start + p2, start, start - p1)]
            stripes = left[some] // 32
            for stripe in range(int(stripes.max())):
                on = np.flatnonzero(stripes > stripe)
                for k, lane in enumerate(lanes):
                    lane[on] = _mixed(lane[on], eight[at[some[on]] + 32 * stripe + 8 * k])
            h = sum((_turned(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18))), np.uint64(0))
            for lane in lanes:
                h = (h ^ _mixed(np.uint64(0), lane)) * p1 + p4
            out[some] = h
            at[some] += 32 * stripes
            left[some] %= 32
        out += length
        while len(some := np.flatnonzero(left >= 8)):
            out[some] = _turned(out[some] ^ _mixed(np.uint64(0), eight[at[some]]), 27) * p1 + p4
            at[some] += 8
            left[some] -= 8
        some = np.flatnonzero(left >= 4)
        out[some] = _turned(out[some] ^ (four[at[some]].astype(np.uint64) * p1), 23) * p2 + p3
        at[some] += 4
        left[some] -= 4
        while len(some := np.flatnonzero(left > 0)):
            out[some] = _turned(out[some] ^ (one[at[some]].astype(np.uint64) * p5), 11) * p1
            at[some] += 1
            left[some] -= 1
        out = (out ^ (out >> np.uint64(33))) * p2
        out = (out ^ (out >> np.uint64(29))) * p3
        return out ^ (out >> np.uint64(32))


def in_chunks(texts: list[bytes], size: int = 1 << 18):
    """Consecutive slices of ``texts`` holding about ``size`` bytes, one text at least."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > size:
            yield texts[first:i]
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield texts[first:]


def word_spans(joined: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts whose words are joined by one space.

    Returns the texts as one string, each word's start and end in it, and each text's
    number of words.
    """
    data = b" ".join(x for x in joined if x)
    if not data:
        return data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(joined), np.int64)
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    counts = np.fromiter((x.count(b" ") + 1 if x else 0 for x in joined), np.int64, len(joined))
    return data, np.concatenate(([0], spaces + 1)), np.concatenate((spaces, [len(data)])), counts
