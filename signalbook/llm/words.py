"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of characters other than space and the control characters tab to carriage return.
All texts of a batch are laid end to end as UTF-8, so each step is one numpy operation over the
batch. Two different words share a hash with a chance of about 2**-64 per pair; the hash depends
on nothing but the bytes, so tasks, runs and machines agree.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(2718)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table asked for so far is kept."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[int(base)] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``values[start:end]`` of 64-bit symbol values, equal wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_ODD, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes."""
    return span_hashes(_BYTE_VALUES[data], starts, ends)


def joined(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray, bytes]:
    """The UTF-8 bytes of all texts, each followed by a line feed; where each begins; the bytes object.

    Null texts are empty. ``lower`` maps A-Z to a-z and nothing else.
    """
    parts = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    begins = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=begins[1:])
    data = b"\n".join(parts) + b"\n" if parts else b""
    data = data.lower() if lower else data
    return np.frombuffer(data, np.uint8), begins, data


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the joined bytes begins and ends."""
    edge = np.diff(SPACE[data].view(np.int8), prepend=np.int8(1))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge[1:] == 1) + 1


def hashed_words(texts: Sequence[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the offsets at which each text's words begin."""
    data, begins, _ = joined(texts, lower)
    starts, ends = word_spans(data)
    hashes = byte_hashes(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)
    return hashes, np.searchsorted(starts, begins)


def release_memory() -> None:
    """Give freed memory back to the system: workers live on after a task and would keep what it used."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def text_slices(column: pa.Array, most_bytes: int = 500_000) -> Iterator[tuple[slice, list[str | None]]]:
    """The texts of an Arrow column, a run of whole texts of at most ``most_bytes`` at a time.

    A longer text stands alone. This bounds the working arrays of a task.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = sizes[start - 1] if start else 0
        stop = max(int(np.searchsorted(sizes, before + most_bytes, side="right")), start + 1)
        yield slice(start, stop), column.slice(start, stop - start).to_pylist()
        start = stop
    release_memory()
