"""Context-triggered piecewise hashes of texts and their likeness.

A rolling hash over seven bytes decides where a text is cut, so cuts move
with the content: an edit changes the chunks around it and no others. Each
chunk gives one character of a signature. The block size, a power of two, sets
the mean chunk length and grows with the text, but is halved while a text that
repeats itself has too few cuts; a fingerprint holds the
signatures of a block size and of the next larger one, so that texts of
different length can be compared. Likeness is one less the edit distance as
a share of the longer signature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.llm.common import let

#: Characters of a signature at most; the last one then covers all that remains.
LENGTH = 64
#: Block sizes aim at so many characters, or at least at half as many.
MEAN_LENGTH = 48
#: A shorter signature says too little; its block size is halved, down to 1.
LEAST_LENGTH = 32
REPEATS = 3
WINDOW = 7
#: Signatures of unrelated texts agree by chance here and there, but not this long.
COMMON_RUN = 7
_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_FACTORS = np.random.default_rng(7).integers(1 << 31, size=WINDOW, dtype=np.uint32) * 2 + 1


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Hash of the seven bytes that end at each position."""
    values = data.astype(np.uint32) + np.uint32(1)
    total = values * _FACTORS[0]
    for k in range(1, min(WINDOW, len(values))):
        total[k:] += values[:-k] * _FACTORS[k]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x2C1B3C6D)
    total ^= total >> np.uint32(13)
    return total


def _signature(hashes: np.ndarray, block: int) -> str:
    """One character per chunk; of equal chunks in a row only the first ``REPEATS`` count."""
    ends = np.flatnonzero((hashes & np.uint32(block - 1)) == block - 1) + 1
    starts = np.concatenate(([0], ends))
    chunks = np.add.reduceat(hashes, starts[starts < len(hashes)], dtype=np.uint32)
    if len(chunks) > REPEATS:
        repeated = np.ones(len(chunks) - REPEATS, bool)
        for k in range(REPEATS):
            repeated &= chunks[k:len(chunks) - REPEATS + k] == chunks[REPEATS:]
        chunks = np.concatenate((chunks[:REPEATS], chunks[REPEATS:][~repeated]))
    if len(chunks) > LENGTH:
        chunks = np.append(chunks[:LENGTH - 1], np.add.reduce(chunks[LENGTH - 1:], dtype=np.uint32))
    return _ALPHABET[(chunks * np.uint32(0x9E3779B1)) >> np.uint32(26)].tobytes().decode()


def fingerprint_bytes(data: np.ndarray) -> str:
    """``block size:signature:signature at twice the block size``; ``1::`` for no bytes."""
    if not len(data):
        return "1::"
    hashes = rolling_hash(data)
    block = 1
    while block * MEAN_LENGTH < len(data):
        block *= 2
    small, large = _signature(hashes, block), _signature(hashes, 2 * block)
    while len(small) < LEAST_LENGTH and block > 1:
        block //= 2
        small, large = _signature(hashes, block), small
    return f"{block}:{small}:{large}"


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of each text; a null text counts as empty, equal texts have equal ones."""
    text = text.cast(pa.large_string()).fill_null("")
    _, offsets, data = text.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return pa.array([fingerprint_bytes(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)],
                    pa.string())


def _alike(a: Column, b: Column) -> Column:
    """Likeness of two signatures, 0 unless they share a run of characters."""
    shorter = F.least(F.length(a), F.length(b))
    run = F.greatest(F.lit(1), F.least(F.lit(COMMON_RUN), F.floor(shorter / 3).cast("int")))
    shared = let(run, lambda r: F.exists(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(a) - r + 1)),
        lambda i: F.contains(b, F.substring(a, i, r))))
    return F.when(a == b, 1.0).when((shorter > 0) & shared, 1 - F.levenshtein(a, b)
                                    / F.greatest(F.length(a), F.length(b))).otherwise(0.0)


def likeness(left: Column, right: Column) -> Column:
    """Likeness of two fingerprints, 0 to 1; 0 where no block size is common to them."""
    def compare(p: Column) -> Column:
        a, b = p["a"], p["b"]
        size = lambda x: F.get(x, F.lit(0)).cast("long")
        small, large = (lambda x: F.get(x, F.lit(1))), (lambda x: F.get(x, F.lit(2)))
        return (F.when(size(a) == size(b), F.greatest(_alike(small(a), small(b)),
                                                      _alike(large(a), large(b))))
                .when(size(a) == 2 * size(b), _alike(small(a), large(b)))
                .when(size(b) == 2 * size(a), _alike(large(a), small(b)))
                .otherwise(0.0))

    return F.when(left == right, 1.0).otherwise(
        let(F.struct(F.split(left, ":").alias("a"), F.split(right, ":").alias("b")), compare))
