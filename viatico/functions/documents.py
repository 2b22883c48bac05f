"""Access to semi-structured documents held as Spark VARIANT values.

Documents are parsed once with ``try_parse_json``; fields are then read with
``variant_get`` paths, which Spark evaluates in the JVM without a Python round trip.
An absent key is SQL NULL while an explicit JSON null is a variant null, so
"present" and "null" stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def path(*keys: str) -> str:
    """A variant path selecting nested object keys, safe for accented names."""
    return "$" + "".join(f"['{k}']" for k in keys)


def get(doc: Column, *keys: str) -> Column:
    """The value at ``keys`` as a variant; SQL NULL when any level is absent."""
    return F.variant_get(doc, path(*keys), "variant")


def kind(value: Column) -> Column:
    """The variant's type name: OBJECT<..>, ARRAY<..>, STRING, BIGINT, DECIMAL(p,s), VOID, ..."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """Whether a value is an object.  ``kind`` would describe all that is in it, which takes longer than parsing it."""
    return F.when(value.isNotNull(), value.try_cast("struct<>").isNotNull())


def holds_other(doc: Column, *keys: str) -> Column:
    """Whether ``keys`` lead to a value that isn't an object.  An object isn't copied to find out."""
    return F.try_variant_get(doc, path(*keys), "struct<>").isNull() & get(doc, *keys).isNotNull()


def is_string(value: Column) -> Column:
    return kind(value) == F.lit("STRING")


def is_number(value: Column) -> Column:
    return kind(value).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")


def as_text(value: Column) -> Column:
    """A scalar as text; a JSON null gives SQL NULL."""
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    """A value as double; JSON null, absent or non-convertible gives NULL."""
    return F.try_variant_get(value, "$", "double")


def first_present(doc: Column, spellings: list[str], default: Column | None) -> Column:
    """The value (as variant) of the first spelling whose key is present, else ``default``.

    Presence is tested on the key, not on the value: ``{"a": null, "b": 1}`` with
    spellings ``[a, b]`` gives the JSON null of ``a``.
    """
    expr = None
    for key in spellings:
        value = get(doc, key)
        expr = F.when(value.isNotNull(), value) if expr is None else expr.when(value.isNotNull(), value)
    return expr.otherwise(default) if default is not None else expr


_END = "~end~"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowUnquotedControlChars": "false"}


def followed(body: Column) -> Column:
    """The text as first element of an array that a marker ends.

    Spark's parsers stop after the first value; the marker comes second only if nothing
    else follows that value.
    """
    return F.concat(F.lit("["), body, F.lit(f',"{_END}"]'))


def is_strict_json(body: Column) -> Column:
    """Whether a text is one strict JSON value, repeated keys allowed."""
    parts = F.from_json(followed(body), "array<string>", STRICT)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, F.lit(1)) == F.lit(_END)), F.lit(False))


def parse_failure(body: Column, doc: Column) -> Column:
    """Why a JSON text is not a usable object, or NULL when it is one.

    ``doc`` must come from :func:`parse_once`, which rejects anything but strict JSON
    (bare NaN, truncation, empty text) and any object that repeats a key.  The
    fallback checks run only on rejected texts; ``json_object_keys`` is NULL unless the
    root is an object.
    """
    return (
        F.when(
            doc.isNull(),
            F.when(~is_strict_json(body), F.lit("not_json"))
            .when(F.json_object_keys(body).isNull(), F.lit("not_object"))
            .otherwise(F.lit("repeated_key")),
        )
        .when(~is_object(doc), F.lit("not_object"))
    )


def parse_once(df: DataFrame, body: str, name: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """Add ``name``, the VARIANT parse of the JSON text in ``body``, computed once per row.

    The parse is produced by a generator (``explode`` of a one-element array).  A
    filter on anything derived from the document then stays above the generator;
    were it pushed into the scan, Catalyst would rewrite every reference to the
    document as a fresh parse of the raw text.
    """
    keep = list(keep) if keep is not None else df.columns
    parsed = F.transform(F.array(F.try_parse_json(followed(F.col(body)))), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == F.lit(_END), F.variant_get(v, "$[0]", "variant")))
    return df.select(*keep, F.explode(parsed).alias(name))
