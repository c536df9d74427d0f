"""Locally consistent phrases and the likeness of fingerprints; all texts are made up for the test."""

import random

import numpy as np
import pyarrow as pa

from strata.llm import phrase_fingerprints
from strata.llm.phrase_fingerprints import fingerprint, fingerprint_likeness, fingerprints, likeness, phrase_names

ODD = [None, "", "a", "ab", "aaaaaaa", " ", "é漢🙂", "x" * 70000, "ab" * 9000, "two words", "two words"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 9))) for _ in range(n))


def names_of(text, levels=3):
    return phrase_names(pa.array([text], pa.string()), levels)[0]


def test_odd_texts():
    found = fingerprints(pa.array(ODD)).to_pylist()
    assert found[0] == found[1] == "" and found[9] == found[10]
    assert len(set(found)) == len(ODD) - 2 and all(len(f) % 8 == 0 for f in found)
    # A text has the same fingerprint alone as in a batch.
    assert found == [fingerprints(pa.array([t], pa.string()))[0].as_py() for t in ODD]
    empty = pa.array([], pa.string())
    assert len(fingerprints(empty)) == len(likeness(empty, empty)) == 0


def test_a_passage_has_the_same_phrases_wherever_it_stands():
    passage = prose(1, 400)
    inside = names_of(passage)[10:-10].tolist()
    for before in ("", "x", "some other words ", prose(2, 91), "aaaa"):
        names = names_of(before + passage + prose(3, 50)).tolist()
        at = names.index(inside[0])
        assert names[at : at + len(inside)] == inside


def test_phrases_are_short():
    text = prose(4, 5000)
    counts = [len(names_of(text, k)) for k in range(1, 4)]
    assert all(2 < a / b < 4 for a, b in zip([len(text), *counts], counts))


def test_likeness_estimates_the_shared_phrases():
    texts = [prose(k, 600) for k in range(40)]
    edited = [t[: len(t) * (k + 1) // 40] + prose(k + 100, 600)[: len(t) - len(t) * (k + 1) // 40] for k, t in enumerate(texts)]
    found = likeness(fingerprints(pa.array(texts)), fingerprints(pa.array(edited))).to_pylist()
    exact = []
    for a, b in zip(texts, edited):
        a, b = set(names_of(a).tolist()), set(names_of(b).tolist())
        exact.append(2 * len(a & b) / (len(a) + len(b)))
    assert np.abs(np.array(found) - exact).max() < 0.25 and np.abs(np.array(found) - exact).mean() < 0.07
    assert found[-1] == 1.0 and abs(exact[19] - 0.5) < 0.05


def test_long_texts_are_parsed_in_pieces(monkeypatch):
    text, other = prose(5, 3000), prose(6, 10)
    whole = fingerprints(pa.array([text]))
    monkeypatch.setattr(phrase_fingerprints, "_PIECE", 1000)
    a, b, c = fingerprints(pa.array([text, other, text]))
    assert a == c != b and likeness(pa.array([a]), whole)[0].as_py() > 0.8


def test_as_columns(spark):
    table = spark.createDataFrame([(1, "two words", "two words"), (2, None, "x"), (3, None, None)], "id long, a string, b string")
    rows = table.select("id", fingerprint("a").alias("a"), fingerprint("b").alias("b")).select("id", fingerprint_likeness("a", "b").alias("near")).collect()
    assert {r.id: r.near for r in rows} == {1: 1.0, 2: 0.0, 3: 1.0}
