"""Hashes of words and word shingles, computed for whole Arrow batches with numpy.

Words are the runs of bytes other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``), with A-Z lower-cased. Equal words have equal
64-bit hashes in every process, so hashes can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Words in a shingle, unless a caller asks for another length.
SHINGLE_WORDS = 5

_PIECE = 1 << 22  # bytes hashed at a time, which bounds the temporary arrays
_LONG_WORD = 64  # longer words are hashed one by one

_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_IN_WORD = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))
_LETTERS = (_BYTE >= 128) | ((_BYTE >= 97) & (_BYTE <= 122))  # in lower case
#: Masks that keep the first n bytes of eight, little-endian.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * _M2
    h = (h ^ (h >> np.uint64(27))) * _M3
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``_PIECE`` bytes that end behind white space, so that no word is cut."""
    start = 0
    while start < len(data):
        end = min(start + _PIECE, len(data))
        while end < len(data) and _IN_WORD[data[end - 1]]:
            ahead = np.flatnonzero(~_IN_WORD[data[end : end + 4096]])
            end = end + int(ahead[0]) + 1 if len(ahead) else min(end + 4096, len(data))
        yield start, end
        start = end


def _word_runs(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the texts in lower case, each with its place and with where its words begin and how long they are."""
    filled = offsets[:-1][np.diff(offsets) > 0]
    for a, b in _pieces(data):
        raw = _LOWER[data[a:b]]
        inside = in_word[raw]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = filled[np.searchsorted(filled, a, "right") : np.searchsorted(filled, b)] - a  # texts that begin inside
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        begin = np.flatnonzero(first)
        yield a, raw, begin, np.flatnonzero(last) + 1 - begin


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and the n + 1 word offsets of the texts."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, raw, begin, size in _word_runs(data, offsets, _IN_WORD):
        hashes.append(_hash_runs(raw, begin, size))
        starts.append(begin + a)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def stem_hashes(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the short words and of the first 4, 5, 6 and 8 bytes of all words, with the numbers of their texts.

    Here words are runs of letters: ASCII signs and digits part them, too.
    """
    for a, raw, begin, size in _word_runs(data, offsets, _LETTERS):
        eights = np.ndarray(len(raw) + 1, "<u8", np.concatenate([raw, np.zeros(8, np.uint8)]), strides=(1,))
        owner, heads = np.searchsorted(offsets, begin + a, "right") - 1, eights[begin]
        short = size <= 8
        yield mix((heads[short] & _KEEP[size[short]]) * _M1), owner[short]
        for k in (4, 5, 6, 8):
            long = size >= k
            yield mix((heads[long] & _KEEP[k]) * _M1 + np.uint64(k)), owner[long]


def _hash_runs(raw: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each byte run, eight bytes at a time for all runs at once."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))
    out = size.astype(np.uint64) * _M1
    out = mix(out ^ (eights[begin] & _KEEP[np.minimum(size, 8)]))
    at, rows = 8, np.flatnonzero((size > 8) & (size <= _LONG_WORD))
    while len(rows):
        lane = eights[begin[rows] + at] & _KEEP[np.minimum(size[rows] - at, 8)]
        out[rows] = mix((out[rows] + _M1) ^ lane)
        at += 8
        rows = rows[size[rows] > at]
    for i in np.flatnonzero(size > _LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(raw[begin[i] : begin[i] + size[i]].tobytes())
    return out


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every text's shingles in text order, repeats kept, and the n + 1 shingle offsets.

    A text with fewer words than ``length`` has its whole word sequence as its
    one shingle; a text without words has none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n)])
    if not len(words):
        return np.zeros(0, np.uint64), out_offsets
    runs = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length):
        runs = runs * _M1 + words[k : k + len(runs)]
    out = np.empty(out_offsets[-1], np.uint64)
    whole = counts >= length
    keep = np.zeros(len(words) + 1, np.int32)  # +1 where a text's shingles begin, -1 behind them
    np.add.at(keep, offsets[:-1][whole], 1)
    np.add.at(keep, offsets[:-1][whole] + n[whole], -1)
    long_rows = np.repeat(whole, n)
    out[long_rows] = mix(runs[np.cumsum(keep[: len(runs)]).astype(bool)])
    for i in np.flatnonzero((counts > 0) & ~whole):
        h = int(counts[i])
        for w in words[offsets[i] : offsets[i + 1]].tolist():
            h = (h * int(_M1) + w + 1) & 0xFFFFFFFFFFFFFFFF
        out[out_offsets[i]] = mix(np.array([h], np.uint64))[0]
    return out, out_offsets
