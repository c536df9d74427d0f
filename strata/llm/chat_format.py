"""Format conversations as marked-up text with a loss mask, a whole column batch at a time.

Every turn becomes ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break. The segments of all turns of a batch have
their lengths and cumulative offsets worked out in numpy, and their bytes are
scattered into one preallocated Arrow buffer: no string is built in Python.

Control strings inside roles and texts are escaped by a backslash put between
``<`` and ``|``, one more than stands there already, so they can neither end a
turn nor be lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.words import text_bytes

START, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose texts a model is trained on.
TRAINED_ROLE = "assistant"
#: A conversation of more bytes is handed on in several parts.
PART_BYTES = 32 << 20

_SCATTERED = 1 << 20  # bytes copied at a time, which bounds the index arrays


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<\\(\\*)\|", r"<\1|")


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Roles end at a line break, so line breaks inside them are written ``\\n``, and backslashes doubled."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _unescape_role(role: str) -> str:
    parts = unescape(pa.array([role]))[0].as_py().split("\\\\")
    return "\\".join(p.replace("\\n", "\n") for p in parts)


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy the runs of data that offsets bound to the places ``at`` in out."""
    shift = at - offsets[:-1]
    for a in range(0, len(data), _SCATTERED):
        b = min(a + _SCATTERED, len(data))
        first, last = np.searchsorted(offsets, [a, b - 1], "right") - 1
        sizes = np.diff(np.clip(offsets[first : last + 2], a, b))
        out[np.arange(a, b) + np.repeat(shift[first : last + 1], sizes)] = data[a:b]


def render(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The marked-up bytes of all turns, the n + 1 offsets of the turns, and where each escaped text begins and ends."""
    heads = pc.binary_join_element_wise(pa.scalar(START), _escape_roles(roles), pa.scalar("\n"), pa.scalar(""))
    segments = [text_bytes(heads), text_bytes(escape(texts)), text_bytes(pa.array([END] * len(roles), pa.string()))]
    sizes = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    out = np.empty(ends[-1, -1] if len(ends) else 0, np.uint8)
    for k, (data, offsets) in enumerate(segments):
        _scatter(out, ends[:, k] - sizes[:, k], data, offsets)
    return out, np.concatenate([[0], ends[:, 2]]), ends[:, 0], ends[:, 1]


def _characters(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many UTF-8 characters begin before each byte place."""
    counts = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=counts[1:])
    return counts[places]


def format_conversations(
    turns: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    trained_role: str = TRAINED_ROLE,
) -> DataFrame:
    """One row per conversation: id, part (0), formatted text, and the loss mask as a list of character spans.

    Turns stand in the order of the turn column, NULL first, equal turns by
    role and text; repeated rows stay. A NULL role or text is empty, and so is
    its segment. A conversation beyond ``PART_BYTES`` comes as several rows
    with parts counted from 0, which follow each other; spans count from the
    start of their part. So one task never holds a whole huge conversation. Turns
    without an id belong to no conversation and are left out.
    """
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column),
        F.col(turn_column).alias("turn"),
        F.coalesce(role_column, F.lit("")).alias("role"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    )
    ordered = rows.repartition(id_column).sortWithinPartitions(id_column, "turn", "role", "text")

    def format_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # turns of the last conversation, which may go on in the next batch
        held_id, part = None, 0

        def formatted(table: pa.Table, first_part: int) -> pa.RecordBatch:
            ids = table.column(0).combine_chunks()
            values = ids.to_numpy(zero_copy_only=False)
            data, offsets, begins, ends = render(table.column(1).combine_chunks(), table.column(2).combine_chunks())
            starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
            bounds = offsets[np.concatenate([starts, [len(values)]])]
            trained = np.flatnonzero(pc.equal(table.column(1), trained_role).to_numpy())
            owner = np.searchsorted(starts, trained, "right") - 1
            origin = _characters(data, bounds)[owner]
            spans = pa.StructArray.from_arrays(
                [pa.array(_characters(data, x[trained]) - origin) for x in (begins, ends)], ["begin", "end"]
            )
            text = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
            parts = np.zeros(len(starts), np.int32)
            parts[0] = first_part
            lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(starts) + 1)).astype(np.int32), spans)
            return pa.RecordBatch.from_arrays(
                [ids.take(starts), pa.array(parts), text.cast(pa.string()), lists], names=[id_column, "part", "formatted", "loss_spans"]
            )

        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            ids = table.column(0).to_numpy()
            if ids[0] != held_id:
                part = 0
            last = int(np.flatnonzero(ids != ids[-1])[-1]) + 1 if (ids != ids[-1]).any() else 0
            if last:
                yield formatted(table.slice(0, last), part)
                part = 0
            held, held_id = table.slice(last), ids[-1]
            if held.nbytes > PART_BYTES:
                yield formatted(held, part)
                held, part = None, part + 1
        if held is not None:
            yield formatted(held, part)

    span = T.ArrayType(T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType(
        [rows.schema[0], T.StructField("part", T.IntegerType()), T.StructField("formatted", T.StringType()), T.StructField("loss_spans", span)]
    )
    return ordered.select(id_column, "role", "text").mapInArrow(format_rows, schema)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made of."""
    turns = [t.split("\n", 1) for t in formatted.split(START)[1:]]
    texts = unescape(pa.array([text[: -len(END)] for _, text in turns], pa.string())).to_pylist()
    return [(_unescape_role(role), text) for (role, _), text in zip(turns, texts, strict=True)]


_DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def digest_conversations(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What the formatted text of each conversation says when read back, as counts and SHA-256 digests.

    Columns: id, n_turns, turns_sha256 (role, line break, text, line break of
    each turn), loss_chars and loss_sha256 (the text under the loss mask,
    unescaped) and formatted_chars. Takes the rows of ``format_conversations``
    with their order kept; the parts of a conversation run on.
    """

    def closed(row: list) -> tuple:
        return tuple(x.hexdigest() if hasattr(x, "hexdigest") else x for x in row)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: list | None = None  # id, turns, their hash, characters under the mask, their hash, all characters
        schema = None
        for batch in batches:
            done = []
            kinds = [batch.schema.field(0).type, *(pa.string() if "sha" in n else pa.int64() for n in _DIGEST_COLUMNS)]
            schema = pa.schema(zip([id_column, *_DIGEST_COLUMNS], kinds, strict=True))
            for conv, part, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part == 0:
                    if current:
                        done.append(closed(current))
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = read_turns(text)
                for role, said in turns:
                    current[2].update(f"{role}\n{said}\n".encode())
                trained = "".join(unescape(pa.array([text[s["begin"] : s["end"]] for s in spans], pa.string())).to_pylist())
                current[4].update(trained.encode())
                for k, n in ((1, len(turns)), (3, len(trained)), (5, len(text))):
                    current[k] += n
            yield _batch(done, schema)
        if current:
            yield _batch([closed(current)], schema)

    fields = [T.StructField(n, T.StringType() if "sha" in n else T.LongType()) for n in _DIGEST_COLUMNS]
    rows = conversations.select(id_column, "part", "formatted", "loss_spans")
    return rows.mapInArrow(digest, T.StructType([rows.schema[0], *fields]))
