"""Hashed word shingles of many texts at once, as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
#: Texts are hashed in groups of about so many characters; a longer text is a group of its own.
GROUP = 1 << 19
#: Bits of a shingle's hash; those above number the text in its group.
HASH_BITS = 44
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MASK = np.uint64((1 << HASH_BITS) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def groups(texts: list[str | None]) -> Iterator[list[str]]:
    """``texts`` in order, a null one as empty, in groups of bounded length."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1]) + 1
        if size >= GROUP:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and the number of its text."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, after = edges[::2], edges[1::2]
    # Powers of an odd base have inverses, so sums over any stretch come from running totals.
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    totals = np.concatenate(([np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers, dtype=np.uint64)))
    inverse = np.full(len(data), np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    return mix((totals[after] - totals[first]) * inverse[first]), np.searchsorted(ends, first, side="right")


def shingle_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, shingle hash) keys in order, and how often each occurs.

    A text of one to four words has one shingle, all its words; one without words has none.
    """
    words, owner = word_hashes(texts)
    if not len(words):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = np.bincount(owner, minlength=len(texts))
    first = np.concatenate(([0], np.cumsum(count)[:-1]))
    start = np.concatenate((np.flatnonzero(owner[:-WORDS + 1] == owner[WORDS - 1:]) if len(words) >= WORDS
                            else np.empty(0, np.int64), first[(count > 0) & (count < WORDS)]))
    total = np.zeros(len(start), np.uint64)
    for k in range(WORDS):
        at = np.minimum(start + k, len(words) - 1)
        total = mix(total + np.where(owner[at] == owner[start], words[at], np.uint64(k)) + np.uint64(k))
    keys = np.sort((owner[start].astype(np.uint64) << np.uint64(HASH_BITS)) | (total & _MASK))
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[new], np.diff(np.append(new, len(keys)))


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and shingle hashes of ``keys``."""
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & _MASK


def jaccard(left: list[str], right: list[str]) -> np.ndarray:
    """Share of common shingles among all distinct shingles of each pair of texts."""
    a, b = shingle_keys(left)[0], shingle_keys(right)[0]
    both = np.bincount(split_keys(np.intersect1d(a, b, assume_unique=True))[0], minlength=len(left))
    either = (np.bincount(split_keys(a)[0], minlength=len(left))
              + np.bincount(split_keys(b)[0], minlength=len(left)) - both)
    return both / np.maximum(either, 1)
