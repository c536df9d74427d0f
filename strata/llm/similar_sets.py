"""Join documents whose sets of word shingles have a Jaccard similarity of at least 0.8, and group them.

Documents with equal sets count as one. The others are indexed by combinations
of two shingles that are neighbours when the set is sorted. Two similar sets
differ in at most a quarter as many shingles as they share, and each of those
parts one pair of neighbours, so most combinations are the same in both, and
the first part of them in any fixed order is sure to hold a shared one. A
passage that unrelated documents share leaves hardly a trace: its shingles
have other neighbours in each of them.

Frequent shingles are sorted apart from the rare ones. A document is indexed by
its rare ones; only where they are less than about half does the index also
take combinations of frequent ones.

Documents that meet in the index are gathered by the groups that they form
there, in blocks of bounded size, and compared exactly. No pair is lost and none
is written out: what leaves a block is one link per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.llm.words import mix, shingle_hashes, text_bytes, word_hashes
from strata.sources.workspace import workspace

#: Documents link from this share of common shingles on, in percent.
PERCENT = 80
#: Shingles in about so many documents are frequent. At most ``FREQUENT`` of them, the most
#: frequent, are told to all tasks (8 bytes each); the result is the same for any choice.
FREQUENT_FROM, FREQUENT = 24, 1 << 20
#: Shingles of the documents that one task compares, at most twice as many.
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    shingles, offsets = shingle_hashes(*word_hashes(*text_bytes(texts)))
    return (np.unique(shingles[a:b]) for a, b in zip(offsets, offsets[1:]))


def _digest(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def _pairs(shingles: np.ndarray) -> np.ndarray:
    """The hashes of neighbours in a sorted set, in an order of their own."""
    return np.sort(mix(shingles[:-1] * np.uint64(3) + mix(shingles[1:])))


def index_keys(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The index entries of a set: any two similar sets that aren't equal have one in common.

    With s shingles shared, s // 4 at most are in only one of the two sets.
    """
    n = len(shingles)
    shared = -(-PERCENT * n // 100)  # at least, with any similar set
    if n < 4:
        return shingles[:0]  # only an equal set is similar
    common = np.zeros(n, bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
    rare, lost = _pairs(shingles[~common]), n - shared + n // 4
    if len(rare) > lost:
        return rare[: lost + 1]  # so many rare neighbours can't all be parted
    often, kept = _pairs(shingles[common]), shared - 2 - shared // 4
    return np.concatenate([rare, often[: max(len(often) - kept + 1, 0)]])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each set; in the first row of a batch also the shingles that several of its texts have."""
    for batch in batches:
        sizes, digests, distinct = [], [], {}
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            digests.append(_digest(shingles))
            distinct.setdefault(digests[-1], shingles)
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *distinct.values()]), return_counts=True)
        several = counts > 2
        repeated = [{"shingle": s, "n": c} for s, c in zip(values[several].view(np.int64).tolist(), counts[several].tolist())]
        column = pa.array([repeated, *[None] * (len(sizes) - 1)][: len(sizes)], pa.list_(pa.struct({"shingle": pa.int64(), "n": pa.int64()})))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), column],
            names=["id", "n_shingles", "digest", "repeated"],
        )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key and digest: a link from each digest to the first one of its key."""
    last_key, last_first = None, None
    for batch in batches:
        key, digest = (c.to_numpy() for c in batch.columns)
        if not len(key):
            continue
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        firsts = digest[starts].copy()
        if key[0] == last_key:
            firsts[0] = last_first
        first = np.repeat(firsts, np.diff(np.append(starts, len(key))))
        last_key, last_first = key[-1], first[-1]
        links = np.unique(np.stack([digest, first], 1)[digest != first], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])


def _compare(block: pa.Table) -> pa.Table:
    """Links that join the sets of a block into the components that their similar pairs form."""
    digests = block["digest"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    first = np.concatenate([[0], np.cumsum(np.bincount(token))])
    waiting, links = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root], queue = False, [root]
        while queue and waiting.any():
            x = queue.pop()
            own = token[offsets[x] : offsets[x + 1]]
            shared = np.bincount(np.concatenate([holders[first[t] : first[t + 1]] for t in own]), minlength=len(sets))
            near = np.flatnonzero(waiting & (100 * shared >= PERCENT * (sizes[x] + sizes - shared)))
            waiting[near] = False
            queue.extend(near.tolist())
            links += [(digests[y], digests[root]) for y in near]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def similar_groups(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id that links lead to.

    Words are runs without white space, A-Z lower-cased; shingles have five. A
    text with fewer words has all of them as its one shingle. NULL, empty and
    blank texts have none and are linked with nothing. Rows that repeat an id
    each keep their row. Ids are integers; other columns are not read.
    """
    spark = documents.sparkSession
    base = workspace(spark, "similar-sets")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    schema = "id long, n_shingles long, digest long, repeated array<struct<shingle: long, n: long>>"
    rows.mapInArrow(_measure, schema).write.parquet(f"{base}/sets")
    sets = spark.read.parquet(f"{base}/sets")

    counts = sets.select(F.explode("repeated").alias("r")).groupBy("r.shingle").agg(F.sum("r.n").alias("n"))
    most = counts.where(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toPandas()
    frequent = spark.sparkContext.broadcast(np.sort(most.shingle.to_numpy(np.int64).view(np.uint64)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = {_digest(s): index_keys(s, frequent.value) for s in shingle_sets(batch.column(1)) if len(s)}
            flat = np.concatenate([np.zeros(0, np.uint64), *keys.values()]).view(np.int64)
            digests = np.repeat(np.fromiter(keys, np.int64, len(keys)), [len(k) for k in keys.values()])
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(digests)], names=["key", "digest"])

    entries = rows.mapInArrow(index, "key long, digest long").repartition("key").sortWithinPartitions("key", "digest")
    met = connected_components(entries.mapInArrow(_runs, "a long, b long"))

    # One document stands for each set that met another one.
    equal = sets.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"))
    met = met.withColumnRenamed("node", "digest").join(equal, "digest")
    blocks = met.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    met = met.join(blocks, "component").select("id", "digest", "component", "blocks")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in shingle_sets(batch.column(0))], pa.binary())
            yield pa.RecordBatch.from_arrays([found, *batch.columns[1:]], names=["shingles", "digest", "component", "blocks"])

    texts = rows.join(met, "id").select("text", "digest", "component", "blocks")
    held = texts.mapInArrow(gather, "shingles binary, digest long, component long, blocks int")
    # A component of several blocks is compared by pairs of blocks, so that every two documents meet.
    mine = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    held = held.withColumns({"mine": mine, "other": other})
    held = held.withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
    links = held.groupBy("component", "low", "high").applyInArrow(_compare, "a long, b long")
    joined = connected_components(links).withColumnRenamed("node", "digest")

    smallest = joined.join(equal, "digest").groupBy("component").agg(F.min("id").alias("smallest"))
    linked = joined.join(smallest, "component").select("digest", "smallest")
    alone = equal.join(linked, "digest", "left").select("digest", F.coalesce("smallest", "id").alias("component_id"))
    named = sets.where("n_shingles > 0").join(alone, "digest").select("id", "n_shingles", "component_id")
    blank = sets.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return named.union(blank).withColumnRenamed("id", id_column)
