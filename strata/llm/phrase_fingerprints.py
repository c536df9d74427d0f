"""Fingerprints of texts by locally consistent parsing.

A text is parsed into phrases, the phrases into longer phrases, and so on. Where a
phrase ends is decided by deterministic coin tossing: each symbol is compared with the one before it,
and the lowest bit in which they differ, with its value, becomes its label. Done
``TOSSES`` times, this leaves labels below six that still differ between neighbours,
and a phrase begins at each peak among them. So only a few symbols around a place decide how it is
cut: equal passages have equal phrases inside, wherever they stand.

Each phrase is named by a hash of its symbols, which are the names of the level
below. A text's fingerprint holds the smallest names of one level, from
which the share of text that two documents have in common is estimated.

All texts of a batch are parsed at once with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import mix, text_bytes

#: Parsing steps. Phrases grow about threefold with each, to some 25 bytes.
LEVELS = 3
#: Names in a fingerprint; estimates are off by about 1 / sqrt(NAMES).
NAMES = 64
#: Rounds of coin tossing: 64-bit symbols come down to 128, 14, 8 and 6 labels.
TOSSES = 4

_PIECE = 1 << 17  # bytes parsed at a time; longer texts are cut at multiples of it
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: An odd factor for each place in a phrase.
_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64) * _M1) | np.uint64(1)


def _name(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run of symbols, in which their order counts."""
    place = np.arange(len(symbols), dtype=np.int32) - np.repeat(starts.astype(np.int32), np.diff(np.append(starts, len(symbols))))
    return mix(np.add.reduceat(symbols * _WEIGHTS[place % len(_WEIGHTS)], starts) + _M1)


def _firsts(offsets: np.ndarray, n: int) -> np.ndarray:
    first = np.zeros(n, bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return first


def _runs(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of one symbol, as that symbol and its length, with the offsets of the texts: repeats have nothing to toss with."""
    begins = _firsts(offsets, len(symbols))
    begins[1:] |= symbols[1:] != symbols[:-1]
    starts = np.flatnonzero(begins)
    return symbols[starts], np.diff(np.append(starts, len(symbols))), np.searchsorted(starts, offsets)


def _phrases(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where phrases start. Neighbours in a text must differ."""
    first = _firsts(offsets, len(symbols))
    one, labels = symbols.dtype.type(1), symbols
    for _ in range(TOSSES):
        differs = np.empty_like(labels)
        differs[1:] = labels[1:] ^ labels[:-1]
        differs[first] = one  # a text's first symbol is told by its lowest bit
        bit = np.bitwise_count((differs & -differs) - one).astype(labels.dtype)
        labels = bit + bit + ((labels >> bit) & one)
    peak = first.copy()
    peak[1:-1] |= (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:]) & ~first[2:]
    peak[1:][first[:-1]] = first[1:][first[:-1]]  # no phrase of a single symbol at the start
    return np.flatnonzero(peak)


def _parse(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases of all texts in a row, and the offsets of the texts."""
    runs, length, offsets = _runs(symbols, offsets)
    if symbols.dtype == np.uint8:
        # Bytes are tossed in 16 bits, which is much faster; their names have the whole length.
        starts = _phrases(runs + np.minimum(length - 1, 255).astype(np.uint16) * np.uint16(256), offsets)
        names = runs + (length.astype(np.uint64) << np.uint64(8))
    else:
        names = np.where(length > 1, mix(runs + length.astype(np.uint64) * _M2), runs)
        starts = _phrases(names, offsets)
    return _name(names, starts), np.searchsorted(starts, offsets)


def phrase_names(texts: pa.Array, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """The names of all phrases of the texts at one level, in text order, and the n + 1 offsets of the texts. NULL is empty."""
    data, offsets = text_bytes(texts)
    names, counts = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
    # Texts are cut at fixed places of their own, so equal texts are cut alike.
    sizes = np.diff(offsets)
    pieces = -(-sizes // _PIECE)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    begins = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * _PIECE
    ends = np.minimum(begins + _PIECE, offsets[owner + 1])
    a = 0
    while a < len(owner):
        b = max(a + 1, int(np.searchsorted(ends, begins[a] + _PIECE, "right")))
        symbols = data[begins[a] : ends[b - 1]]
        places = np.append(begins[a:b], ends[b - 1]) - begins[a]
        for _ in range(levels):
            symbols, places = _parse(symbols, places)
        names.append(symbols)
        np.add.at(counts, owner[a:b], np.diff(places))
        a = b
    return np.concatenate(names), np.concatenate([[0], np.cumsum(counts)])


def fingerprints(texts: pa.Array) -> pa.Array:
    """The ``NAMES`` smallest phrase names of each text, ascending, as eight hex digits each; an empty text has none."""
    names, offsets = phrase_names(texts)
    short = (names >> np.uint64(32)).astype(">u4")
    prints = [np.unique(short[a:b])[:NAMES].tobytes().hex() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return pa.array(prints, pa.string())


def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The estimated share of phrases that two texts have in common, from 0 to 1, by their fingerprints.

    Equal texts give 1, two empty ones as well. A third of a text replaced gives about two thirds.
    """
    shares = []
    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True):
        if a == b:
            shares.append(1.0)
            continue
        x, y = (np.frombuffer(bytes.fromhex(p or ""), ">u4") for p in (a, b))
        # The smallest names of both together are a fair sample of all their phrases.
        sample = np.union1d(x, y)[: NAMES if NAMES in (len(x), len(y)) else None]
        both = len(np.intersect1d(np.intersect1d(x, y), sample))
        shares.append(2 * both / (len(sample) + both))
    return pa.array(shares, pa.float64())


#: The two as column functions.
fingerprint = F.arrow_udf(fingerprints, T.StringType())
fingerprint_likeness = F.arrow_udf(likeness, T.DoubleType())
