"""Find benchmark items that leaked into documents.

A leak is a window of a document, as long as the item, whose five-word
shingles are nearly those of the item. Windows are compared by 64-bit SimHash
fingerprints. An index on eight blocks of eight bits finds every item whose
fingerprint is within ``RADIUS`` bits: two such fingerprints differ in at most
``RADIUS // 8`` bits in one block at least. What the index finds is verified
by the exact weighted similarity of the shingles.

Windows with too few shingles of the benchmark as a whole can't be similar
enough to any item, so they are not fingerprinted. A document is judged on its
own, in one scan without a shuffle, however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.llm.words import SHINGLE_WORDS, shingle_hashes, text_bytes, word_hashes

#: Bits in which fingerprints may differ. A similarity of 0.8 changes about 10 of 64 bits, give or take 3.
RADIUS = 23
#: Items that are sent to all tasks at once; a larger benchmark takes more scans.
ITEMS_AT_ONCE = 20_000

_BLOCKS = 8
_PAIRS = 1 << 20  # windows times items looked up at a time


def _sums(shingles: np.ndarray) -> np.ndarray:
    """For each place and bit, how many more shingles before it have the bit than not."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each window of ``size`` shingles, as eight bytes."""
    sums = _sums(shingles)
    return np.packbits(sums[starts + size] > sums[starts], axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over joint weight, where a shingle weighs as often as it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(p, minlength=len(values)) for p in (place[: len(a)], place[len(a) :]))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


class BlockIndex:
    """Fingerprints by each of their blocks, with the items that are near a block's value."""

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.prints, self.radius = prints, radius
        values = np.arange(256, dtype=np.uint8)[:, None]
        near = np.bitwise_count(values ^ prints.T[:, None, :]) <= radius // _BLOCKS  # block, value, item
        entry, item = np.nonzero(near.reshape(_BLOCKS * 256, len(prints)))
        self.first, self.near = np.searchsorted(entry, np.arange(_BLOCKS * 256 + 1)), item.astype(np.int32)

    def within_radius(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a row of ``own`` and an item whose fingerprints are within the radius, nearest first."""
        entry = (own + np.arange(_BLOCKS) * 256).ravel()
        begin = self.first[entry]
        times = self.first[entry + 1] - begin
        within = np.arange(times.sum()) + np.repeat(begin - np.cumsum(times) + times, times)
        pairs = np.repeat(np.arange(len(entry)) // _BLOCKS, times) * len(self.prints) + self.near[within]
        window, item = np.divmod(np.unique(pairs), len(self.prints))
        distance = np.bitwise_count(own[window] ^ self.prints[item]).sum(1)
        order = np.argsort(distance, kind="stable")[: np.count_nonzero(distance <= self.radius)]
        return window[order], item[order]


class ItemIndex:
    """Benchmark items by their fingerprints, and which shingles the benchmark has."""

    def __init__(self, texts: list[str], threshold: float, radius: int = RADIUS) -> None:
        flat, bounds = shingle_hashes(*word_hashes(*text_bytes(pa.array(texts, pa.string()))))
        self.threshold = threshold
        self.items = [flat[a:b] for a, b in zip(bounds, bounds[1:])]
        self.shingles = np.unique(flat)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.shingles & np.uint64(0xFFFFF)] = True
        self.by_size: dict[int, tuple[np.ndarray, BlockIndex]] = {}
        sizes = np.diff(bounds)
        for size in np.unique(sizes[sizes > 0]).tolist():
            members = np.flatnonzero(sizes == size)
            prints = np.concatenate([fingerprints(self.items[i], np.array([0]), size) for i in members])
            self.by_size[size] = members, BlockIndex(prints, radius)

    def known(self, shingles: np.ndarray) -> np.ndarray:
        """The places of shingles that any item has."""
        maybe = np.flatnonzero(self.seen[shingles & np.uint64(0xFFFFF)])
        if not len(maybe):
            return maybe
        at = np.minimum(np.searchsorted(self.shingles, shingles[maybe]), len(self.shingles) - 1)
        return maybe[self.shingles[at] == shingles[maybe]]

    def leaks(self, document: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Item, first shingle, size and similarity of every item that a document holds, given its known places."""
        found: set[int] = set()
        for size, (members, index) in self.by_size.items():
            width = min(size, len(document))
            # So many shingles must be shared for the similarity asked for.
            least = max(int(np.ceil(self.threshold * (size + width) / (1 + self.threshold) - 1e-9)), 1)
            if len(known) < least:
                continue
            first, last = known[: len(known) - least + 1], known[least - 1 :]
            close = last - first < width
            steps = np.zeros(len(document) + 2, np.int64)  # up where windows with enough begin, down behind the last
            np.add.at(steps, np.maximum(last[close] - width + 1, 0), 1)
            np.add.at(steps, first[close] + 1, -1)
            starts = np.flatnonzero(np.cumsum(steps)[: len(document) - width + 1])
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                at_once = max(_PAIRS // len(members), 1)
                for k in range(0, len(run), at_once):
                    yield from self._verified(document, run[k : k + at_once], width, members, index, found)

    def _verified(
        self, document: np.ndarray, starts: np.ndarray, width: int, members: np.ndarray, index: BlockIndex, found: set[int]
    ) -> Iterator[tuple[int, int, int, float]]:
        own = fingerprints(document[starts[0] : starts[-1] + width], starts - starts[0], width)
        for window, item in zip(*index.within_radius(own), strict=True):
            number, a = int(members[item]), int(starts[window])
            if number not in found:
                if (alike := similarity(document[a : a + width], self.items[number])) >= self.threshold - 1e-9:
                    found.add(number)
                    yield number, a, width, alike


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """One row per document and benchmark item that it holds: ids, start_word, n_words and similarity.

    start_word counts from 0 and, with n_words, marks the first window found
    among the nearest fingerprints. NULL and empty texts and items match
    nothing. An item under five words only matches a document that consists of
    it. A repeated document or item gives its rows again. The benchmark goes to
    the tasks in blocks of ``ITEMS_AT_ONCE`` items, each with a scan of its own.
    """
    items = benchmark.select(item_column, F.coalesce(item_text_column, F.lit("")).alias("text"))
    rows = documents.select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))
    fields = [T.StructField(n, T.IntegerType()) for n in ("start_word", "n_words")]
    schema = T.StructType([rows.schema[0], items.schema[0], *fields, T.StructField("similarity", T.DoubleType())])

    def scan(block: list) -> DataFrame:
        numbers = [r[0] for r in block]
        shared = documents.sparkSession.sparkContext.broadcast(ItemIndex([r[1] for r in block], threshold))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                found = []
                words, word_offsets = word_hashes(*text_bytes(batch.column(1)))
                shingles, offsets = shingle_hashes(words, word_offsets)
                known, n_words = index.known(shingles), np.diff(word_offsets)
                bounds = np.searchsorted(known, offsets)
                for i in np.flatnonzero(np.diff(bounds)):
                    document = shingles[offsets[i] : offsets[i + 1]]
                    for item, start, size, alike in index.leaks(document, known[bounds[i] : bounds[i + 1]] - offsets[i]):
                        found.append((i, numbers[item], start, min(size + SHINGLE_WORDS - 1, int(n_words[i])), alike))
                own, *others = zip(*found, strict=True) if found else [()] * 5
                kinds = [kind.type for kind in to_arrow]
                columns = [batch.column(0).take(pa.array(own, pa.int64())), *map(pa.array, others, kinds[1:])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return rows.mapInArrow(search, schema)

    to_arrow = to_arrow_schema(schema)
    scans, block = [], []
    for row in items.toLocalIterator():
        block.append(row)
        if len(block) == ITEMS_AT_ONCE:
            scans, block = [*scans, scan(block)], []
    return reduce(DataFrame.union, [*scans, scan(block)] if block or not scans else scans)
