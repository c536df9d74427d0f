"""Score texts for toxicity with weak supervision.

Many voters look at a text: word lists by theme and language, patterns of
abuse, and word stems that stand out in the labelled texts. A generative model
estimates from their votes, by expectation maximisation, how often each voter
fires on toxic and on clean texts, and how strongly voters repeat each other;
repeated evidence counts less. Its posterior labels train a linear classifier
on the stems of a text, which then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import stem_hashes, text_bytes

#: Insults, contempt and profanity, one voter for each list.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons stupid dumb dumbass imbecile fool foolish retard brainless clown clowns",
    "worth": "loser losers worthless pathetic useless scum trash garbage vermin filth filthy lowlife disgusting disgrace",
    "profanity": "fuck fucking fucker shit shitty bitch bastard asshole cunt dick damn crap piss whore slut",
    "threat": "kill die hang burn rot strangle shoot rape beat destroy",
    "german": "idiot idioten dumm dummkopf arschloch scheiße abschaum versager widerlich wertlos hurensohn schlampe",
    "french": "idiot idiote imbécile connard connasse salope merde pute ordure minable débile stupide",
    "spanish": "idiota imbécil estúpido estúpida tonto basura mierda puta cabrón gilipollas patético asqueroso",
}
#: Patterns of abuse, one voter for each (RE2 syntax, on lower-case text).
PATTERNS = {
    "address": r"\b(you|u|ur|your|youre|you're)( \w+){0,3} (idiot|moron|stupid|dumb|loser|pathetic|trash|scum|clown|ugly)",
    "dismissal": r"\b(shut up|go to hell|get lost|drop dead|nobody likes you|go away and die)\b",
    "shouting": r"[!?]{3,}",
}
#: Stems that the labelled texts show to be toxic, and how many of them vote.
STEMS, VOTING_STEMS = 1024, 48
#: Labelled rows of which at most so many are brought together to fit the models.
FIT_ROWS = 20_000
#: A stem must stand in so many labelled toxic texts.
LEAST_TEXTS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: sorted stem hashes, the weight of each, and a constant."""

    stems: np.ndarray
    weights: np.ndarray
    constant: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(texts)
        owner, stem = present_stems(data, offsets, self.stems)
        sums = np.bincount(owner, self.weights[stem], len(texts)) + self.constant
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def present_stems(data: np.ndarray, offsets: np.ndarray, stems: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of a text's number and the place in ``stems`` (sorted) of a stem that stands in it."""
    low = np.uint64(0xFFFF)
    known = np.zeros(1 << 16, bool)
    known[stems & low] = True
    pairs = [np.zeros(0, np.int64)]
    for hashes, owner in stem_hashes(data, offsets):
        maybe = np.flatnonzero(known[hashes & low])
        at = np.minimum(np.searchsorted(stems, hashes[maybe]), len(stems) - 1)
        hit = stems[at] == hashes[maybe]
        pairs.append(np.unique(owner[maybe[hit]] * len(stems) + at[hit]))
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(stems), 1))


def word_votes(texts: pa.Array) -> np.ndarray:
    """A row per text and a column per word list or pattern: whether it fires."""
    lower = pc.utf8_lower(texts)
    lists = [r"(^|[^\pL])(" + "|".join(words.split()) + r")($|[^\pL])" for words in LEXICONS.values()]
    return np.stack([pc.match_substring_regex(lower, p).to_numpy(zero_copy_only=False) for p in (*lists, *PATTERNS.values())], 1)


def estimate_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20, trust: float = 0.98) -> np.ndarray:
    """The probability that each text is toxic, by a generative model of its votes.

    A given label is the vote of one more voter, right in a share ``trust`` of
    the cases. All other rates are estimated. A voter that doesn't fire
    abstains. Voters that fire together more than the classes explain share
    their weight.
    """
    votes, labels = votes.astype(np.float64), labels.astype(bool)
    said = np.where(labels, np.log(trust / (1 - trust)), np.log((1 - trust) / trust))
    toxic, share = np.where(labels, trust, 1 - trust), np.ones(votes.shape[1])
    for _ in range(rounds):
        rates = [(p @ votes + 0.5) / (p.sum() + 1) for p in (toxic, 1 - toxic)]  # of firing, on toxic and clean texts
        rest = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        share = 1 / np.maximum(np.abs(rest.T @ rest / np.outer(spread, spread)).sum(0), 1)
        odds = np.log(toxic.mean() / (1 - toxic.mean())) + votes @ (share * np.log(rates[0] / rates[1])) + said
        toxic = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
    return toxic


def fit_linear(features: np.ndarray, targets: np.ndarray, penalty: float = 0.1, rounds: int = 10) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression on soft targets, by Newton's method."""
    x = np.ones((len(features), features.shape[1] + 1), np.float32)
    x[:, :-1] = features
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30)))
        curve = x.T @ (x * (p * (1 - p)).astype(np.float32)[:, None]) + np.diag(ridge)
        w = w - np.linalg.solve(curve, (p - targets).astype(np.float32) @ x + ridge * w)
    return w[:-1], float(w[-1])


def fit_toxicity(texts: DataFrame, *, text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit the model on labelled texts (label 1: toxic), of which there must be few enough to scan twice.

    Stems are counted on the executors; the driver gets, for each text, one
    bit for each chosen stem and voter. Without any toxic text the model calls
    every text clean.
    """
    rows = texts.select(F.coalesce(text_column, F.lit("")).alias("text"), F.col(label_column).cast("int").alias("label"))
    rows = rows.where("label is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, found = batch.column(1).to_numpy(), []
            for stems, owner in stem_hashes(*text_bytes(batch.column(0))):
                order = np.lexsort((owner, stems))
                s, o = stems[order], owner[order]
                new = np.concatenate([[True], (s[1:] != s[:-1]) | (o[1:] != o[:-1])])[: len(s)]
                found.append((s[new], labels[o[new]]))
            stems, label = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, int))
            different, place = np.unique(stems, return_inverse=True)
            sums = [np.bincount(place, label == k, len(different)).astype(np.int64) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (different.view(np.int64), *sums)], names=["stem", "toxic", "clean"])

    totals = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -5.0)
    counts = rows.mapInArrow(count, "stem long, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    excess = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    best = counts.where(F.col("t") >= min(LEAST_TEXTS, toxic)).select("stem", (F.col("t") * excess).alias("gain"))
    chosen = [r.stem for r in best.where("gain > 0").orderBy(F.desc("gain"), "stem").limit(STEMS).collect()]
    ranked = np.array(chosen or [0], np.int64).view(np.uint64)
    stems = np.sort(ranked)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((len(batch), len(stems)), bool)
            bits[present_stems(*text_bytes(batch.column(0)), stems)] = True
            packed = np.packbits(np.concatenate([bits, word_votes(batch.column(0))], 1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in packed], pa.binary()), batch.column(1)], names=["bits", "label"])

    seen = rows.mapInArrow(look, "bits binary, label int").toPandas()
    width = len(stems) + len(LEXICONS) + len(PATTERNS)
    bits = np.unpackbits(np.frombuffer(b"".join(seen.bits), np.uint8).reshape(len(seen), -1), axis=1)[:, :width]
    voting = np.searchsorted(stems, ranked[:VOTING_STEMS])
    posterior = estimate_labels(bits[:, [*voting, *range(len(stems), width)]], seen.label.to_numpy() == 1)
    weights, constant = fit_linear(bits[:, : len(stems)], posterior)
    return ToxicityModel(stems, weights, constant)


def sample_labelled(documents: DataFrame, labels: DataFrame, limit: int = FIT_ROWS) -> DataFrame:
    """At most ``limit`` labelled documents, chosen by a hash of their ids, with the columns text and toxic."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, score (0 to 1, higher: likelier toxic) and predicted (1 from 0.5 on).

    NULL counts as an empty text, which gets the score of a text without any
    known stem. Repeated rows are scored one by one; other columns are not
    read. Nothing is shuffled.
    """
    rows = documents.select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], names=[id_column, "score"])

    scored = rows.mapInArrow(score, T.StructType([rows.schema[0], T.StructField("score", T.DoubleType())]))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
