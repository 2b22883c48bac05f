"""JSON files that wrap their documents in an envelope.

A file is one row holding the whole text.  Its documents are:

* a root array: its elements;
* a root object: the elements of its first member, in text order, whose value is an
  array (even an empty one); if no member is an array, the object itself;
* a root scalar or null: nothing.

Each file is parsed once into a VARIANT.  A text that has no such form, because it is too large
for one or an object in it repeats a key, is split first and its documents are parsed one
by one; a document that still has none is kept as text.  Text order of the members comes from
``json_object_keys`` because the variant encoding sorts object keys.  A file that is one row of
a table is read by one task; :mod:`viatico.sources.json_files` shares large files between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from viatico.functions import documents as J
from viatico.sources.landing import spread

ARRAY_OF_VARIANT = "array<variant>"
INVALID = "invalid JSON text"


def file_status(body: Column, doc: Column) -> Column:
    """``missing`` (no body), ``unreadable`` (not valid JSON) or NULL when parsed."""
    return F.when(body.isNull(), F.lit("missing")).when(doc.isNull(), F.lit("unreadable"))


def parse_error(body: Column, doc: Column) -> Column:
    """A short description of why a present body could not be used."""
    return (F.when(body.isNull(), F.lit(None))
            .when(doc.isNull(),
                  F.when(~J.is_strict_json(body), F.lit(INVALID))
                  .otherwise(F.lit("an object repeats a key"))))


def envelope_documents(body: Column, doc: Column) -> Column:
    """The documents a file yields, as ``array<variant>``; empty for scalars and nulls."""
    def first_of(members: Column) -> Column:
        lists = F.transform(F.json_object_keys(body), lambda k: F.element_at(members, k).try_cast(ARRAY_OF_VARIANT))
        return F.get(F.filter(lists, lambda found: found.isNotNull()), 0)

    # As the element of an array, the members are copied out of the document once and not for every key.
    from_object = F.get(F.transform(F.array(doc.try_cast("map<string,variant>")), first_of), 0)
    return F.coalesce(doc.try_cast(ARRAY_OF_VARIANT),
                      F.when(J.is_object(doc), F.coalesce(from_object, F.array(doc))),
                      F.array().cast(ARRAY_OF_VARIANT))


_STRING = r'([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_MARK = "~"


def first_list(body: Column) -> Column:
    """The text of the first member of a root object that is a list; NULL without any.

    Read as a map of texts, a list looks like a string that holds one, so all strings are marked first.
    """
    marked = F.regexp_replace(body, f'"{_STRING}', f'"{_MARK}$1"')
    members = F.map_values(F.from_json(marked, "map<string,string>", J.STRICT))
    text = F.get(F.filter(members, lambda member: F.startswith(member, F.lit("["))), F.lit(0))
    return F.regexp_replace(text, f'"{_MARK}{_STRING}', '"$1"')


def split_documents(body: Column) -> Column:
    """The documents of a root array or object as ``array<variant>``, each parsed by itself; NULL for other texts."""
    text = F.when(body.rlike(r"^\s*\["), body).when(body.rlike(r"^\s*\{"), first_list(body))
    documents = F.transform(F.from_json(text, "array<string>", J.STRICT), lambda element: F.when(
        element.isNull(), F.parse_json(F.lit("null"))).otherwise(F.coalesce(F.try_parse_json(element), element.cast("variant"))))
    single = F.when(body.rlike(r"^\s*\{"), F.array(body.cast("variant")))
    return F.when(J.is_strict_json(body), F.coalesce(documents, single))


def parse_files(files: DataFrame, keep: list[str] = ("file_id",)) -> DataFrame:
    """Each file with ``status`` (missing / unreadable / NULL), ``error`` and its ``documents`` array."""
    keep = list(keep)
    parsed = J.parse_once(spread(files), "body", keep=[*keep, "body"])
    body, doc = F.col("body"), F.col("doc")
    documents = F.when(doc.isNotNull(), envelope_documents(body, doc)).otherwise(split_documents(body))
    parsed = parsed.select(*keep, file_status(body, doc).alias("status"), parse_error(body, doc).alias("error"),
                           F.explode(F.array(documents)).alias("documents"))
    split = F.col("documents").isNotNull()
    return parsed.select(*keep, F.when(~split, F.col("status")).alias("status"),
                         F.when(~split, F.col("error")).alias("error"), "documents")


def scan_envelopes(files: DataFrame, keep: list[str] = ("file_id",)) -> DataFrame:
    """One row per document a file yields: ``keep`` columns, ``position`` (0-based) and ``doc``."""
    keep = list(keep)
    parsed = parse_files(files, keep)
    return parsed.select(*keep, F.posexplode("documents").alias("position", "doc")).withColumn(
        "position", F.col("position").cast("int"))


def field_count(doc: Column) -> Column:
    """Number of top-level keys of an object document, NULL for anything else."""
    return F.when(J.is_object(doc), F.size(doc.try_cast("map<string,variant>")).cast("int"))
