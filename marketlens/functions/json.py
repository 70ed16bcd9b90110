"""JSON documents as Spark variants.

A body is parsed once with ``try_parse_json`` (null when malformed, truncated
or followed by anything else); fields are then read from the binary variant without parsing the
text again. Type checks use ``schema_of_variant`` on the single field, so a
numeric ``id`` is told apart from a string one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def parse_doc(body: Column | str) -> Column:
    """The body as a variant if it is one complete JSON value, else null. The
    parser stops after the first value, so the body is read as the first of
    exactly two elements of an array: text after it would add a third or break off."""
    b = F.col(body) if isinstance(body, str) else body
    both = F.try_parse_json(F.concat(F.lit("["), b, F.lit(',"#end"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == "#end") & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def is_object(doc: Column, body: Column | str) -> Column:
    """The body parsed as a whole and is a JSON object (not an array or scalar)."""
    b = F.col(body) if isinstance(body, str) else body
    return doc.isNotNull() & F.coalesce(b.rlike(r"^\s*\{"), F.lit(False))


def field(doc: Column, path: str) -> Column:
    """The value at ``path`` as a variant; SQL null when the key is absent,
    a variant null when the key holds JSON null."""
    return F.try_variant_get(doc, path, "variant")


def json_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(field(doc, path))


def is_string(doc: Column, path: str) -> Column:
    return F.coalesce(json_type(doc, path) == F.lit("STRING"), F.lit(False))


def is_number(doc: Column, path: str) -> Column:
    t = json_type(doc, path)
    return F.coalesce(t.isin(NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def string_at(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "string")


def nonempty_string_at(doc: Column, path: str) -> Column:
    """The string at ``path`` when it is a JSON string other than ''; else null."""
    s = string_at(doc, path)
    return F.when(is_string(doc, path) & (s != F.lit("")), s)


def has_key(doc: Column, path: str) -> Column:
    return field(doc, path).isNotNull()
