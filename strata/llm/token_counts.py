"""Count the tokens of a byte-level byte-pair vocabulary without producing them.

A text is split into words as the vocabulary's library does. In each word the
adjacent pair with the lowest merge rank is merged again and again: a heap
holds the pairs, a linked list the symbols that are left. Every merge takes
one symbol away, so the count is the number of bytes minus the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The words of byte-level vocabularies.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose counts a Python worker remembers; it forgets all of them beyond that.
REMEMBERED_WORDS = 1_000_000

_PAIR = 24  # bits of the second symbol of a pair
_PLACE = 40  # bits of a place in a word
_PLACES = (1 << _PLACE) - 1


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairMerges(dict):
    """Token counts by word, worked out when a word is first asked for."""

    def __init__(self, vocabulary: bytes) -> None:
        """vocabulary: the text of a ``tokenizers`` JSON file with a byte-level BPE model."""
        super().__init__()
        spec = json.loads(vocabulary)
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        if spec["normalizer"] or model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("the file is not a plain byte-level BPE vocabulary")
        symbols: dict[str, int] = _byte_letters()
        #: Ranks by pair of symbols, and the symbol that each rank makes.
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.made.append(symbols.setdefault(left + right, len(symbols)))
            self.ranks[symbols[left] << _PAIR | symbols[right]] = rank
        self.find_words = regex.compile(WORDS).findall
        added = sorted((x["content"] for x in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = self.merged_length(word.encode())
        return count

    def merged_length(self, word: bytes) -> int:
        """The symbols that remain of a word after all merges."""
        rank_of, made, symbols, end = self.ranks.get, self.made, list(word), len(word)
        # A heap entry is a rank and, in the low bits, the place of the pair: the leftmost wins a tie.
        heap = [r << _PLACE | i for i in range(end - 1) if (r := rank_of(symbols[i] << _PAIR | symbols[i + 1])) is not None]
        if not heap:
            return end
        heapify(heap)
        following, previous, left = list(range(1, end + 1)), list(range(-1, end)), end
        while heap:
            entry = heappop(heap)
            i, rank = entry & _PLACES, entry >> _PLACE
            j = following[i]
            if j >= end or symbols[i] < 0 or rank_of(symbols[i] << _PAIR | symbols[j]) != rank:
                continue  # one of the two is gone or has grown
            symbols[i], symbols[j] = merged, _ = made[rank], -1
            left -= 1
            following[i] = after = following[j]
            previous[after] = i
            if after < end and (r := rank_of(merged << _PAIR | symbols[after])) is not None:
                heappush(heap, r << _PLACE | i)
            before = previous[i]
            if before >= 0 and (r := rank_of(symbols[before] << _PAIR | merged)) is not None:
                heappush(heap, r << _PLACE | before)
        return left

    def count(self, text: str) -> int:
        """The tokens of a text; strings of special tokens count as one token each."""
        if self.special and (specials := self.special.findall(text)):
            return len(specials) + sum(map(self.count_plain, self.special.split(text)))
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        return sum(map(self.__getitem__, self.find_words(text)))


@cache
def load_merges(vocabulary: bytes) -> PairMerges:
    """The table of a vocabulary, built once in each Python worker, which keeps what it has counted."""
    return PairMerges(vocabulary)


def count_tokens(
    documents: DataFrame, vocabulary: bytes, *, id_column: str = "doc_id", text_column: str = "text", limit: int = 1024
) -> DataFrame:
    """One row per document: id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    NULL counts as an empty text, which has no tokens. Repeated rows are
    counted one by one; other columns are not read. Nothing is shuffled.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)  # as large as one vocabulary file

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = load_merges(shared.value)
        for batch in batches:
            ids, texts = batch.columns
            counts = pa.array((merges.count(t.as_py()) for t in texts), pa.int64())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, sizes, counts], names=[id_column, "n_bytes", "n_tokens"])

    rows = documents.select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))
    schema = T.StructType([rows.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
