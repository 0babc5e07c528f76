"""JSON message decoding as column expressions.

Messages arrive as text.  They are parsed once into a VARIANT and fields are
read from it by path, so a message is never re-parsed per field.  Reads are
lenient in the way the sources need: numbers may arrive quoted, and a field of
the wrong shape reads as null instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of a message before parsing.
PADDING = " \t\r\n"


def trimmed(text: Column | str) -> Column:
    """The message text without surrounding white space."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(PADDING))


def json_object(text: Column | str) -> Column:
    """VARIANT of a message that is a JSON object, else null.

    Arrays, scalars, truncated text, text after the object and nulls all give null.
    """
    t = trimmed(text)
    # The parser stops after one value, so the object is parsed as the first of two
    # elements; a third one means that the text held more than the object.
    listed = F.array(F.when(t.startswith("{"), F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]")))))
    return F.transform(listed, lambda v: F.when(node(v, "$[2]").isNull(), node(v, "$[0]")))[0]


def with_parsed(df: DataFrame, text_col: str = "value", name: str = "doc") -> DataFrame:
    """Adds `name`: the VARIANT of `text_col` when it is a JSON object, parsed once.

    The optimizer moves filters below projections by substituting the
    projected expressions into the predicate; for a parse that would mean one
    parse per predicate that reads a field.  Producing the VARIANT through a
    one-element explode (a Generate node, below which filters on its output
    cannot move) keeps every field read on the same, single parse.
    """
    parsed = F.explode(F.array(json_object(F.col(text_col))))
    return df.select("*", parsed.alias(name))


def field(doc: Column, path: str, type_: str = "string") -> Column:
    """Field at a JSON path cast to a Spark type; null when absent or not castable."""
    return F.try_variant_get(doc, path, type_)


def node(doc: Column, path: str) -> Column:
    """Field at a JSON path as a VARIANT (JSON null stays a variant null)."""
    return F.try_variant_get(doc, path, "variant")


def present(doc: Column, path: str) -> Column:
    """True when the key exists and its value is not JSON null; `{}` counts."""
    v = node(doc, path)
    return v.isNotNull() & ~F.is_variant_null(v)


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object (possibly empty)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column) -> Column:
    """True when a VARIANT holds a JSON string."""
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def nonempty_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object with at least one key."""
    return F.coalesce(F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0, F.lit(False))


def whole_number(doc: Column, path: str) -> Column:
    """A whole number written plainly or quoted (`12` or `"12"`), as bigint.

    Fractions, exponents and text give null.
    """
    return field(doc, path, "string").try_cast("bigint")


def money(doc: Column, path: str) -> Column:
    """An amount with two decimals, written plainly or quoted."""
    return field(doc, path, "decimal(16,2)")


def as_json_text(v: Column) -> Column:
    """A VARIANT back as JSON text (keys come out sorted)."""
    return F.to_json(v)
