"""Drop lines and sentences that other documents already have, also where a field differs.

Text is sorted into a tree of fixed depth, as log parsers do: by the number of tokens, then
by the leading and the closing ones, with digits generalised. What lies between is a
template's variable field, so each leaf of the tree is one template. A template that
recurs across documents stays in the document with the smallest id and is dropped from all others.

The unit is the sentence, and a line without an inner end of sentence is one. So a passage
that recurs behind other text, or with a word added, goes but for the sentence that differs.
Each unit has exactly one template, and the document that keeps a template
is never robbed of it: nothing goes from the whole corpus.

Everything is DataFrame expressions. Only hashes and ids of units are grouped, reduced to
minima that Spark combines before the shuffle, so a line in a third
of all documents is no hot spot, and no leaf is ever brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import workspace

#: Units of fewer tokens recur by chance; they go only where this many documents have them.
LEAST_TOKENS, MANY_DOCUMENTS = 5, 5
#: Shorter sentences are told apart by their neighbour in the line, too; from here on, templates have a variable field.
LEAST_SENTENCE = 8
#: Shares of a template's tokens that lead and close it.
LEADING, CLOSING = 0.4, 0.35
#: Bytes that count as a token where words aren't parted by spaces.
TOKEN_BYTES = 16

# A sentence with the white space behind it, or the end of a line. Together they are the whole text.
_UNIT = r"[^\n]*?(?:[.!?]++[ \t]++\n?|[。！？]++[ \t]*+\n?|\n)"
_SPACES = " \t\r\n"
_GONE = "￿"  # stands for the line feed of a dropped unit; no character of any script


def _units(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(_UNIT), F.lit(0))


def _tokens(text: Column) -> Column:
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    return F.greatest(spaces + 1, F.floor(F.octet_length(text) / TOKEN_BYTES).cast("int"))


def _templates(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each unit of all texts: id, version (a hash of the text), place, template, and whether it is short."""
    text = F.col(text_column)
    units = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), _units(F.regexp_replace(text, "[0-9]+", "0")).alias("units")
    )

    def with_neighbour(unit: Column, i: Column) -> Column:
        before, after = F.get("units", i - 1), F.get("units", i + 1)
        beside = F.when((i > 0) & ~before.endswith("\n"), before).when(~unit.endswith("\n"), after)
        return F.struct(F.trim(unit, F.lit(_SPACES)).alias("unit"), F.trim(beside, F.lit(_SPACES)).alias("beside"))

    units = units.select("id", "version", F.posexplode(F.transform("units", with_neighbour)).alias("place", "u")).select("id", "version", "place", "u.*")
    units = units.where("unit != ''").withColumn("n", _tokens(F.col("unit")))
    parted = F.col("n") >= LEAST_SENTENCE
    leading, closing = F.ceil(F.col("n") * LEADING).cast("int"), F.floor(F.col("n") * CLOSING).cast("int")
    ends = (F.call_function("substring_index", F.col("unit"), F.lit(" "), count) for count in (leading, -closing))
    field = F.xxhash64("n", *ends)
    template = F.when(parted, field).otherwise(F.xxhash64("n", "unit", "beside"))
    size = F.when(parted | F.col("beside").isNull(), F.col("n")).otherwise(F.col("n") + _tokens(F.col("beside")))
    return units.select("id", "version", "place", template.alias("template"), (size < LEAST_TOKENS).alias("short"))


def repeated_units(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text with something to drop: id, version (a hash of the text) and the places of what goes."""
    path = workspace(documents.sparkSession, "line-templates")
    _templates(documents.where(F.col(id_column).isNotNull()), id_column, text_column).write.parquet(path)
    units = documents.sparkSession.read.parquet(path)
    recurring = units.where("not short").groupBy("template").agg(F.min("id").alias("stays"), F.max("id").alias("last")).where("stays < last")
    held = units.where("short").select("template", "id").distinct()
    common = held.groupBy("template").agg(F.min("id").alias("stays"), F.count("*").alias("n")).where(F.col("n") >= MANY_DOCUMENTS)
    dropped = units.join(recurring.select("template", "stays").union(common.select("template", "stays")), "template").where("id > stays")
    return dropped.groupBy("id", "version").agg(F.collect_set("place").alias("places"))


def _without(units: Column, places: Column) -> Column:
    """The text of some units without others; a line of which nothing is left goes with its line feed."""
    kept = F.array_except(F.sequence(F.lit(0), F.size(units) - 1), places)
    ends = F.filter(places, lambda i: F.get(units, i).endswith("\n"))
    parts = F.concat(
        F.transform(kept, lambda i: F.struct(i.alias("place"), F.get(units, i).alias("unit"))),
        F.transform(ends, lambda i: F.struct(i.alias("place"), F.lit(_GONE).alias("unit"))),
    )
    joined = F.array_join(F.transform(F.sort_array(parts), lambda part: part["unit"]), "")
    whole = F.replace(F.regexp_replace(joined, f"([^\n{_GONE}]){_GONE}+", "$1\n"), F.lit(_GONE), F.lit(""))
    return F.regexp_replace(whole, r"\n\z", "")


def drop_repeated_lines(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the lines and sentences whose template an earlier document has; all rows and columns stay.

    Lines end at line feeds. What is repeated only within one document stays, and so does what
    has fewer than ``LEAST_TOKENS`` tokens, unless ``MANY_DOCUMENTS`` documents have it. A text
    of which nothing is left becomes empty; NULL and empty texts stay as they are, and so do rows without an id. Rows that
    repeat an id with the same text lose the same.
    """
    drops = repeated_units(documents, id_column=id_column, text_column=text_column)
    same = (documents[id_column] == drops["id"]) & (F.xxhash64(documents[text_column]) == drops["version"])
    joined = documents.join(drops, same, "left")
    # A lambda names the units, so that a text is cut once and not for every unit taken from it.
    shortened = F.transform(F.array(_units(documents[text_column])), lambda units: _without(units, drops["places"]))[0]
    changed = F.when(drops["places"].isNull(), documents[text_column]).otherwise(shortened)
    return joined.select(*(changed.alias(text_column) if c == text_column else documents[c] for c in documents.columns))
