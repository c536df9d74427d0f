"""Score documents by cross-entropy difference between two matched language models.

The target model learns from texts of the wanted kind, the background model
from the whole corpus. Both are bigram models over all words of the corpus, with
the same smoothing, and the background counts are scaled to the size of the
target. What a word costs the target model less the background model then only
tells how typical it is of the target. A document's score is the mean over its
words: low scores are worth keeping.

Most pairs of words are seen once, in the document to be scored. So each
document is scored by the counts of all others; its own would only tell whether
it is in the target.

Pairs of the most frequent words are counted in one table of fixed size. Every
other pair has a rarer word, and is sent to the bucket of that word, where its
counts are taken and looked up at once. No bucket is large, since no frequent
word has one, and the number of buckets grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import mix, text_bytes, word_hashes
from strata.sources.workspace import workspace

#: Words without a bucket. The counts of their pairs take 16 MB.
FREQUENT = 1022
#: Words of the corpus for each bucket.
BUCKET_WORDS = 400_000
#: Weight of the single-word model, in words, where a pair is rare.
SMOOTHING = 8.0

_RARER = 0  # the number of all words that are not frequent
_PART = 1 << 15  # documents numbered together, in 15 bits


def _numbers(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Numbers from 1 for the words of a sorted vocabulary, else 0."""
    low, out = np.uint64(0xFFFFF), np.zeros(len(hashes), np.int64)
    known = np.zeros(1 << 20, bool)
    known[vocabulary & low] = True
    maybe = np.flatnonzero(known[hashes & low])
    at = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), max(len(vocabulary) - 1, 0))
    out[maybe] = np.where(vocabulary[at] == hashes[maybe], at + 1, _RARER) if len(vocabulary) else _RARER
    return out


def _after(values: np.ndarray, offsets: np.ndarray, start: int) -> np.ndarray:
    """For each word the value of the word before it, or ``start`` for the first of a text."""
    before = np.concatenate([values[:1], values[:-1]])
    before[offsets[:-1][np.diff(offsets) > 0]] = start
    return before


def _tally(groups: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """How often each group occurs in the target and in the corpus."""
    return np.stack([np.bincount(groups[wanted], minlength=size), np.bincount(groups, minlength=size)]).astype(float)


def _own(groups: np.ndarray, owner: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """What each element's document adds to the target and corpus counts of its group."""
    _, place, n = np.unique(groups * (int(owner.max(initial=0)) + 1) + owner, return_inverse=True, return_counts=True)
    return np.stack([n[place] * wanted, n[place]])


def _pair_loss(pairs: np.ndarray, words: np.ndarray, scale: float, total: float) -> np.ndarray:
    """The difference of losses by the counts of pairs and of their second words, without the share of the first."""
    target, corpus = pairs * [[1], [scale]] + SMOOTHING * (words * [[1], [scale]] + 1) / total
    return np.log(corpus) - np.log(target)


def _before_loss(words: np.ndarray, scale: float) -> np.ndarray:
    """The share of the first words in the difference of losses, by how often any word follows them."""
    return np.log(words[0] + SMOOTHING) - np.log(words[1] * scale + SMOOTHING)


def frequent_words(texts: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """The sorted hashes of the most frequent words of the column text, the number of different words, and of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.unique(word_hashes(*text_bytes(batch.column(0)))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    counts, seen = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), Observation()
    best = counts.observe(seen, F.count("*").alias("different"), F.sum("n").alias("all")).orderBy(F.desc("n"), "word").limit(size).toArrow()
    return np.sort(best["word"].to_numpy().view(np.uint64)), seen.get["different"], seen.get["all"] or 0


def _frequent_pairs(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Target and corpus counts for each number before and number; the start of a text has the last number."""
    size = len(vocabulary) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = word_hashes(*text_bytes(batch.column("text")))
            words = _numbers(hashes, vocabulary)
            wanted = np.repeat(batch.column("target").to_numpy(zero_copy_only=False), np.diff(offsets))
            pairs, place = np.unique(_after(words, offsets, size - 1) * size + words, return_inverse=True)
            columns = [pairs, *_tally(place, wanted, len(pairs)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pair", "target", "corpus"])

    rows = texts.select("text", "target").mapInArrow(count, "pair long, target long, corpus long")
    found = rows.groupBy("pair").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus")).toArrow()
    table = np.zeros((2, size * size))
    table[:, found["pair"].to_numpy()] = found["target"].to_numpy(), found["corpus"].to_numpy()
    return table.reshape(2, size, size)


def score_documents(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", target_column: str = "target") -> DataFrame:
    """One row per document: id, n_words and loss_difference, the mean over its words.

    The target column is true for texts of the wanted kind. NULL, empty and
    blank texts have no words and the difference 0. Repeated rows are scored
    one by one; other columns are not read.
    """
    spark, path = documents.sparkSession, workspace(documents.sparkSession, "scored-texts")
    wanted = F.coalesce(target_column, F.lit(False)).alias("target")
    # Written once, so that each reading below finds the same rows in the same order.
    documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), wanted).write.option("compression", "zstd").parquet(path)
    texts = spark.read.parquet(path)

    vocabulary, different, n_words = frequent_words(texts, FREQUENT)
    table = _frequent_pairs(texts, vocabulary)
    scale, total = table[0].sum() / max(n_words, 1), table[0].sum() + different
    buckets, start = n_words // BUCKET_WORDS + 1, len(vocabulary) + 1
    shared = spark.sparkContext.broadcast((vocabulary, table))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table = shared.value
        follows, singles = table.sum(2), table.sum(1)
        parts = (batch.slice(at, _PART) for batch in batches for at in range(0, len(batch), _PART))
        for k, part in enumerate(parts):
            hashes, offsets = word_hashes(*text_bytes(part.column("text")))
            sizes, words = np.diff(offsets), _numbers(hashes, vocabulary)
            owner, good = np.repeat(np.arange(len(part)), sizes), part.column("target").to_numpy(zero_copy_only=False)
            before, earlier = _after(words, offsets, start), _after(hashes, offsets, 0)

            known = np.flatnonzero(before != _RARER)
            b, o = before[known], owner[known]
            sums = np.bincount(o, _before_loss(follows[:, b] - _own(b, o, good[o]), scale), len(part))
            known = known[words[known] != _RARER]
            b, w, o = before[known], words[known], owner[known]
            sums += np.bincount(o, _pair_loss(table[:, b, w] - _own(b * (start + 1) + w, o, good[o]), singles[:, w], scale, total), len(part))

            # A rarer word with the word before it (even), with a frequent word behind it, or with the end of the text (odd).
            rare, led = np.flatnonzero(words == _RARER), np.flatnonzero((before == _RARER) & (words != _RARER))
            ends = offsets[1:][sizes > 0] - 1
            ends = ends[words[ends] == _RARER]
            of = np.concatenate([hashes[rare], earlier[led], hashes[ends]])
            other = np.concatenate([(mix(earlier[rare]) >> np.uint64(33)) << np.uint64(1), (words[led] * 2 + 1).astype(np.uint64), np.ones(len(ends), np.uint64)])
            bucket, o = (of % np.uint64(buckets)).astype(np.int64), owner[np.concatenate([rare, led, ends])]
            order = np.argsort(bucket * _PART + o)
            keys = ((of >> np.uint64(32) << np.uint64(32)) | other)[order]
            places, (filled, cuts) = (o * 2 + good[o]).astype(np.uint16)[order], np.unique(bucket[order], return_index=True)
            cuts = [*cuts.tolist(), len(keys)]

            chunk = (TaskContext.get().partitionId() << 32) + k
            ids = pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes), pa.array(sums)], names=["id", "n", "sum"])
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, ids.schema) as stream:
                stream.write_batch(ids)
            head = out.getvalue().to_pybytes()
            spans = list(zip(cuts, cuts[1:], strict=False))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([chunk % buckets, *filled.tolist()], pa.int64()), pa.array([chunk] * (len(spans) + 1), pa.int64()),
                    pa.array([None, *(places[a:b].tobytes() for a, b in spans)], pa.binary()), pa.array([head, *(keys[a:b].tobytes() for a, b in spans)], pa.binary()),
                ],
                names=["bucket", "chunk", "places", "content"],
            )

    def weigh(rows: pa.Table) -> pa.Table:
        """Turn the pairs of a bucket into sums for each document; heads of chunks pass."""
        singles = shared.value[1].sum(1)
        heads, rows = rows.filter(rows["places"].is_null()), rows.filter(rows["places"].is_valid())
        places = [np.frombuffer(x, np.uint16).astype(np.int64) for x in rows["places"].to_pylist()]
        cuts = np.cumsum([0, *map(len, places)])
        keys, place = np.frombuffer(b"".join(rows["content"].to_pylist()), np.uint64), np.concatenate([np.zeros(0, np.int64), *places])
        owner, good = np.repeat(np.arange(len(places)), np.diff(cuts)) * _PART + (place >> 1), (place & 1).astype(bool)
        pairs, pair = np.unique(keys, return_inverse=True)
        word = np.unique(pairs >> np.uint64(32), return_inverse=True)[1][pair]
        other = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole, end = other % 2 == 0, other == 1

        _, mine = np.unique(word * (int(owner.max(initial=0)) + 1) + owner, return_inverse=True)
        n, m = int(word.max(initial=-1)) + 1, int(mine.max(initial=-1)) + 1
        single = _tally(word[whole], good[whole], n)[:, word] - _tally(mine[whole], good[whole], m)[:, mine]
        last = _tally(word[end], good[end], n)[:, word] - _tally(mine[end], good[end], m)[:, mine]
        second = np.where(whole, single, singles[:, np.where(whole, 0, other >> 1)])
        loss = np.where(end, 0, _pair_loss(_tally(pair, good, len(pairs))[:, pair] - _own(pair, owner, good), second, scale, total))
        loss += _before_loss(single - last, scale) * (whole.astype(int) - end)  # no word follows the last

        documents, sums = [], []
        for a, b in zip(cuts, cuts[1:], strict=False):
            found, at = np.unique(place[a:b] >> 1, return_inverse=True)
            documents.append(found.astype(np.uint16).tobytes())
            sums.append(np.bincount(at, loss[a:b]).astype(np.float16).tobytes())
        done = pa.table([rows["chunk"], pa.array(documents, pa.binary()), pa.array(sums, pa.binary())], names=["chunk", "places", "content"])
        return pa.concat_tables([heads.select(done.column_names), done])

    def gather(rows: pa.Table) -> pa.Table:
        """Add up the sums of a chunk's documents."""
        ids = pa.ipc.open_stream(rows.filter(rows["places"].is_null())["content"][0].as_py()).read_all()
        rows = rows.filter(rows["places"].is_valid())
        places = np.frombuffer(b"".join(rows["places"].to_pylist()), np.uint16)
        sums = ids["sum"].to_numpy() + np.bincount(places, np.frombuffer(b"".join(rows["content"].to_pylist()), np.float16), len(ids))
        return pa.table([ids["id"], ids["n"], pa.array(sums / np.maximum(ids["n"].to_numpy(), 1))], names=[id_column, "n_words", "loss_difference"])

    sent = texts.mapInArrow(spread, "bucket long, chunk long, places binary, content binary")
    weighed = sent.groupBy("bucket").applyInArrow(weigh, "chunk long, places binary, content binary")
    fields = [T.StructField("n_words", T.LongType()), T.StructField("loss_difference", T.DoubleType())]
    return weighed.groupBy("chunk").applyInArrow(gather, T.StructType([documents.select(id_column).schema[0], *fields]))
