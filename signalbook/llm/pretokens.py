"""Splitting texts into the units within which a byte-level BPE vocabulary merges.

The split is a finite-state machine over character kinds (letter, number, white space, other, and
what an apostrophe or a space is followed by). A batch of texts is cut into equal chunks. For every
chunk the machine runs from all states at once, which gives the chunk's state map; a parallel prefix
scan composes the maps, so each chunk learns its true start state and is run once more from there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import regex

from signalbook.llm.words import mix, span_hashes

LETTER, NUMBER, OTHER, SPACES, LAST_SPACE, GLUED_SPACE, SHORT_SUFFIX, LONG_SUFFIX, CUT = range(9)
#: States: what the unit read so far can take up. The last three lie inside and after 's, 're and the like.
START, IN_LETTERS, IN_NUMBER, IN_OTHER, IN_SPACES, AFTER_GLUED, ONE_LEFT, TWO_LEFT, SUFFIX_DONE = range(9)
CHUNK = 256


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a unit begins, for each (kind, state)."""
    then, begins = np.zeros((9, 9), np.uint8), np.ones((9, 9), bool)
    for kind, state in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBER), (OTHER, IN_OTHER), (SPACES, IN_SPACES)):
        then[kind] = state
        begins[kind, state] = False
        if kind != SPACES:
            begins[kind, AFTER_GLUED] = False
    then[LETTER, TWO_LEFT], then[LETTER, ONE_LEFT] = ONE_LEFT, SUFFIX_DONE
    begins[LETTER, [TWO_LEFT, ONE_LEFT]] = False
    then[LAST_SPACE], then[GLUED_SPACE] = IN_SPACES, AFTER_GLUED
    for kind, state in ((SHORT_SUFFIX, ONE_LEFT), (LONG_SUFFIX, TWO_LEFT)):
        then[kind] = state
        then[kind, [IN_OTHER, AFTER_GLUED]] = IN_OTHER
        begins[kind, [IN_OTHER, AFTER_GLUED]] = False
    then[CUT] = START
    return then.ravel(), begins.ravel()


NEXT, BEGINS = _machine()


@lru_cache(1)
def char_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACES or OTHER for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):
        chars = "".join(map(chr, range(first, last)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACES, r"\s+")):
            for m in regex.finditer(pattern, chars):
                kinds[first + m.start() : first + m.end()] = kind
    return kinds


def _kinds(chars: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Kinds with the look-ahead that the machine needs folded in."""
    kinds = char_kinds()[chars]
    space = kinds == SPACES
    last = np.flatnonzero(space[:-1] & ~space[1:])
    kinds[last] = np.where(chars[last] == 0x20, GLUED_SPACE, LAST_SPACE)
    padded = np.concatenate([chars, np.zeros(2, chars.dtype)])
    quote = np.flatnonzero(chars == ord("'"))
    one, two = padded[quote + 1], padded[quote + 2]
    kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    pair = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    kinds[quote[pair]] = LONG_SUFFIX
    kinds[cuts] = CUT
    return kinds


def _unit_starts(kinds: np.ndarray) -> np.ndarray:
    n = len(kinds)
    rows = -(-n // CHUNK)
    steps = np.full(rows * CHUNK, CUT, np.uint16)
    steps[:n] = kinds
    steps = np.ascontiguousarray(steps.reshape(rows, CHUNK).T) * np.uint16(9)
    maps = np.tile(np.arange(9, dtype=np.uint8), (rows, 1))
    for step in steps:
        maps = NEXT[step[:, None] + maps]
    reach = 1
    while reach < rows:  # afterwards row k maps the first state to the one after chunk k
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    state = np.concatenate([[START], maps[:-1, START]]).astype(np.uint8)
    begins = np.empty((CHUNK, rows), bool)
    for k, step in enumerate(steps):
        at = step + state
        begins[k] = BEGINS[at]
        state = NEXT[at]
    return begins.T.ravel()[:n]


def unit_edges(text: bytes, cuts: np.ndarray, whole: Sequence[tuple[int, int]] = ()) -> np.ndarray:
    """Where each unit of UTF-8 text begins, told from the bytes next to each edge.

    The bytes at ``cuts`` end the texts and are units of their own, and so are the spans in ``whole``. These are the
    units of :func:`distinct_units`. No state is carried along, which is cheaper where only the edges are wanted.
    """
    data = np.frombuffer(text, np.uint8)
    kinds = np.frombuffer(bytearray(text.translate(char_kinds()[:256].tobytes())), np.uint8)
    high = np.flatnonzero(data >= 0x80)
    if len(high):  # all bytes of a longer character are of its kind
        codes = np.frombuffer(text.translate(None, bytes(range(0x80))).decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds[high] = char_kinds()[codes][np.cumsum(data[high] >= 0xC0) - 1]
    kinds[cuts] = CUT
    for a, b in whole:
        kinds[a:b] = CUT
    starting = np.ones(len(data), bool)
    np.not_equal(kinds[1:], kinds[:-1], out=starting[1:])
    last = np.flatnonzero((kinds[:-1] == SPACES) & (kinds[1:] < SPACES))  # white space in front of something else
    while (inside := data[last] & 0xC0 == 0x80).any():
        last = last - inside
    starting[last] = True
    starting[last[data[last] == 0x20] + 1] = False
    quote = np.flatnonzero(data == ord("'"))
    quote = quote[starting[quote] & (kinds[quote] == OTHER) & (kinds[quote + 1] == LETTER)]
    one, two = data[quote + 1], np.where(kinds[quote + 2] == LETTER, data[quote + 2], 0)
    short = np.isin(one, list(b"stmd"))
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    starting[quote[short | long] + 1] = False
    starting[quote[short] + 2] = starting[quote[long] + 3] = True
    starting[cuts] = True
    for a, b in whole:
        starting[a], starting[a + 1 : b], starting[b] = True, False, True
    return np.flatnonzero(starting)


def distinct_units(texts: Sequence[str | None], specials: Sequence[str] = ()) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct units of all texts, the index of each unit in order, and where each text's units begin.

    Strings in ``specials`` found inside a text are units of their own.
    """
    parts, begins, at, marks = [], [], 0, []
    pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None
    for text in texts:
        begins.append(at)
        text = text or ""
        if pattern and any(s in text for s in specials):
            for k, part in enumerate(pattern.split(text)):
                marks += [(at, at + len(part))] if k % 2 else []
                parts.append(part)
                at += len(part) + 1
        else:
            parts.append(text)
            at += len(text) + 1
    if not parts:
        return [], np.zeros(0, np.int64), np.zeros(1, np.int64)
    whole = "\n".join(parts) + "\n"
    chars = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
    cuts = np.cumsum([len(p) + 1 for p in parts]) - 1
    starting = _unit_starts(_kinds(chars, cuts))
    starting[cuts] = True
    for a, b in marks:
        starting[a], starting[a + 1 : b] = True, False
    edges = np.flatnonzero(starting)
    ends = np.append(edges[1:], len(chars))
    real = np.ones(len(edges), bool)
    real[np.searchsorted(edges, cuts)] = False
    starts, ends = edges[real], ends[real]
    keys = span_hashes(mix(chars.astype(np.uint64) + np.uint64(1)), starts, ends)
    found, which = np.unique(keys, return_inverse=True)
    first = np.empty(len(found), np.int64)
    first[which] = np.arange(len(which))  # any occurrence will do
    units = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    return units, which, np.searchsorted(starts, [*begins, at])
