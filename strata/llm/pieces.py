"""Encode and decode texts with a SentencePiece model on the tokenizers library.

The model file is read field by field and rebuilt for that library: the
character map and white space rules as a normaliser, the marker that stands
for a space, unigram scores or the merges that a BPE model's scores imply, and
bytes for characters without a piece. ``check_parity`` compares the result
with SentencePiece itself before it is used.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

#: The letter that stands for a space.
MARKER = "▁"
#: Characters encoded at a time, which bounds what a task holds.
SLICE_CHARS = 1 << 19

# Kinds of pieces and of models in the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2

#: Texts on which both libraries must agree, besides every piece of the model.
PROBES = ("", " ", "  two  spaces ", "line\nbreak\tand tab", "Ünïcödé 漢字 🙂", "a b", "<s> </s> <unk>", "▁mark", "1234.5")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield key >> 3, data[at : at + size]
        at += size


def read_model(data: bytes) -> tuple[list[tuple[str, float, int]], dict, dict]:
    """The pieces as (text, score, kind), the training settings and the normaliser's settings by field number."""
    pieces, trainer, normalizer = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            x = dict(_fields(value))
            pieces.append((x[1].decode(), struct.unpack("<f", x.get(2, b"\0" * 4))[0], x.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normalizer = dict(_fields(value))
    return pieces, trainer, normalizer


@cache
def read_rules(data: bytes) -> dict:
    """The settings of the normaliser by field number."""
    return read_model(data)[2]


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, best score first.

    Of equal scores SentencePiece takes the leftmost pair. Runs of spaces all
    score alike, so there the run at the left grows first: longer left parts
    come first here.
    """
    scores = {text: score for text, score, kind in pieces if kind == NORMAL}
    found = [
        (-score, -k, text[:k], text[k:])
        for text, score in scores.items()
        for k in range(1, len(text))
        if text[:k] in scores and text[k:] in scores
    ]
    return [(left, right) for _, _, left, right in sorted(found)]


@cache
def build_tokenizer(data: bytes) -> Tokenizer:
    """The tokenizers-library twin of a SentencePiece model, given the bytes of its file."""
    pieces, trainer, rules = read_model(data)
    if any(kind == USER_DEFINED for _, _, kind in pieces):
        raise ValueError("models with user-defined pieces are not supported")
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    in_bytes = any(kind == BYTE for _, _, kind in pieces)
    if trainer.get(3, UNIGRAM) == BPE:
        vocabulary = {text: i for i, (text, _, _) in enumerate(pieces)}
        model = models.BPE(vocabulary, _merges(pieces), unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=in_bytes)
    else:
        model = models.Unigram([(text, score) for text, score, _ in pieces], unknown, in_bytes)
    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(rules[2])] if rules.get(2) else []
    if rules.get(4, 1):  # remove extra white space
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if rules.get(3, 1):  # the first word has a marker, too
        steps += [normalizers.Prepend(MARKER)]
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if not any(re.search(f"[^{MARKER}]{MARKER}", text) for text, _, _ in pieces):
        # No piece reaches over the start of a word, so words can be encoded, and remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}+[^{MARKER}]*|[^{MARKER}]+"), "isolated")
    return tokenizer


@cache
def piece_bytes(data: bytes) -> list[bytes]:
    """What each piece number stands for, in UTF-8."""
    pieces, trainer, _ = read_model(data)
    unknown = trainer.get(44, " ⁇ ".encode())
    special = {BYTE: lambda t: bytes([int(t[3:5], 16)]), CONTROL: lambda t: b"", UNKNOWN: lambda t: unknown}
    return [special.get(kind, lambda t: t.replace(MARKER, " ").encode())(text) for text, _, kind in pieces]


def decode(data: bytes, ids: Iterable[int]) -> str:
    """The text of a sequence of piece numbers; bytes that form no character become U+FFFD."""
    text = b"".join(map(piece_bytes(data).__getitem__, ids)).decode("utf-8", "replace")
    return text[1:] if text[:1] == " " and read_rules(data).get(3, 1) else text


def check_parity(data: bytes) -> None:
    """Raise an error unless both libraries encode every piece of the model, alone and in a text, and all probes alike."""
    twin, origin = build_tokenizer(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    surfaces = [text.replace(MARKER, " ") for text, _, _ in read_model(data)[0]]
    texts = [*PROBES, *surfaces, *(" ".join(surfaces[i : i + 50]) for i in range(0, len(surfaces), 50))]
    encoded = twin.encode_batch_fast(texts, add_special_tokens=False)
    for text, mine, theirs in zip(texts, encoded, origin.encode(texts), strict=True):
        if mine.ids != theirs:
            raise ValueError(f"the rebuilt model encodes {text[:80]!r} otherwise than SentencePiece")
        if decode(data, theirs) != origin.decode(theirs):
            raise ValueError(f"the rebuilt model decodes {text[:80]!r} otherwise than SentencePiece")


def encode_documents(
    documents: DataFrame, model: bytes, *, id_column: str = "doc_id", text_column: str = "text", threads: int = 2
) -> DataFrame:
    """One row per document: id, piece_ids, n_pieces and round_trip.

    round_trip tells whether decoding gives the text back; only characters
    that a model's normaliser changes can stop it. NULL counts as an empty
    text, which has no pieces. Repeated rows are encoded one by one; other
    columns are not read. Nothing is shuffled. Each task encodes with
    ``threads`` threads, best as many as ``spark.task.cpus``.
    """
    check_parity(model)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # as large as one model file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.update(RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM="true")
        tokenizer, model = build_tokenizer(shared.value), shared.value
        for batch in batches:
            for rows in _slices(batch):
                texts = rows.column(1).to_pylist()
                ids = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                back = (decode(model, x) for x in ids)
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat)
                same = pa.array([a == b for a, b in zip(texts, back, strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays([rows.column(0), lists, pa.array(sizes), same], names=names)

    rows = documents.select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))
    kinds = {"piece_ids": T.ArrayType(T.IntegerType()), "n_pieces": T.LongType(), "round_trip": T.BooleanType()}
    names = [id_column, *kinds]
    return rows.mapInArrow(encode, T.StructType([rows.schema[0], *(T.StructField(n, k) for n, k in kinds.items())]))


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``SLICE_CHARS`` characters, one row at least."""
    ends, begin = np.cumsum([len(t.as_buffer()) for t in batch.column(1)]), 0
    while begin < len(ends):
        limit = SLICE_CHARS + (ends[begin - 1] if begin else 0)
        end = max(int(np.searchsorted(ends, limit, "right")), begin + 1)
        yield batch.slice(begin, end - begin)
        begin = end
