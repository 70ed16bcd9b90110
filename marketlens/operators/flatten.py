"""Flatten JSON documents whose fields are not known beforehand.

Every value gets the dotted path that leads to it: nested objects are entered, at
any depth, and arrays stay whole. The paths come from the documents, no list of
fields is given. From one row per document and path, ``wide_table`` makes one
column per path. ``json_flatten`` does the latter at once where the documents agree
on a schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import cut_lineage


def leaves(docs: DataFrame, key: str, doc: str) -> DataFrame:
    """``key``, ``path`` and ``value`` (a variant, JSON null included) of every value
    in the objects of column ``doc`` that isn't an object itself; ``any_null`` if the
    document has JSON null there.

    Objects are entered one level per round until none is left. Each level is
    checkpointed, so documents are parsed once whatever their depth. A key "a.b" and
    a key "b" in an object "a" give one path, where the nested one is the ``value``.
    """
    level = docs.select(key, F.lit("").alias("prefix"), F.col(doc).alias("node"))
    found, depth = None, 0
    while True:
        entries = level.select(key, "prefix", F.explode(F.try_variant_get("node", "$", "map<string,variant>")).alias("k", "value"))
        entries = cut_lineage(entries.select(
            key, F.concat("prefix", "k").alias("path"), "value",
            F.try_variant_get("value", "$", "map<string,variant>").isNotNull().alias("_object")))
        here = entries.where(~F.col("_object")).select(key, "path", "value", F.lit(depth).alias("_depth"))
        found = here if found is None else found.unionByName(here)
        level = entries.where(F.col("_object")).select(key, F.concat("path", F.lit(".")).alias("prefix"), F.col("value").alias("node"))
        if level.isEmpty():
            return found.groupBy(key, "path").agg(F.max_by("value", "_depth").alias("value"),
                                                  F.bool_or(F.is_variant_null("value")).alias("any_null"))
        depth += 1


def typed_values(held: DataFrame) -> DataFrame:
    """The values of ``leaves`` by kind, without those that are JSON null: ``kind``
    ('string', 'number', 'boolean' or 'array'), ``text_value``, ``number_value``,
    ``n_elements`` of an array, and ``json``, the value as JSON text."""
    name = F.schema_of_variant("value")
    kind = (F.when(name == "STRING", "string").when(name == "BOOLEAN", "boolean")
            .when(name.startswith("ARRAY"), "array").otherwise("number"))
    typed = held.where(~F.is_variant_null("value")).withColumn("kind", kind)
    return typed.select(
        *held.columns[:2], "kind",
        F.when(F.col("kind").isin("string", "boolean"), F.try_variant_get("value", "$", "string")).alias("text_value"),
        F.when(F.col("kind") == "number", F.try_variant_get("value", "$", "double")).alias("number_value"),
        F.when(F.col("kind") == "array", F.size(F.try_variant_get("value", "$", "array<variant>"))).alias("n_elements"),
        F.to_json("value").alias("json"))


def wide_table(values: DataFrame, key: str) -> DataFrame:
    """One row per document of ``typed_values`` and one column per path, null where a
    document lacks it. Numbers and booleans have columns of their type; a path with
    several kinds, or with arrays, has text. Of paths that differ in case only, the
    rarer ones get a number, as column names ignore case. Frequent paths come first.

    The application's own process receives the paths, not the values.
    """
    paths = values.groupBy("path").agg(F.collect_set("kind").alias("kinds"), F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), "path").collect()
    text = F.coalesce("text_value", "json")
    column = {"number": F.col("number_value"), "boolean": F.col("text_value").cast("boolean")}
    taken, columns = {key.lower()}, []
    for path, kinds, _ in paths:
        name, n = path, 1
        while name.lower() in taken:
            n += 1
            name = f"{path}_{n}"
        taken.add(name.lower())
        value = column.get(kinds[0], text) if len(kinds) == 1 else text
        columns.append(F.max(F.when(F.col("path") == F.lit(path), value)).alias(name))
    return values.groupBy(key).agg(*columns) if columns else values.select(key).distinct()


def document_schema(df: DataFrame, doc: str) -> str:
    """The merged type of the documents in column ``doc``, as a DDL string."""
    merged = df.agg(F.schema_of_variant_agg(doc)).first()[0]
    return merged.replace("OBJECT<", "STRUCT<") if merged else "STRUCT<>"


def _leaves(dtype: T.DataType, prefix: list[str]) -> list[list[str]]:
    if isinstance(dtype, T.StructType):
        out = []
        for f in dtype.fields:
            out.extend(_leaves(f.dataType, prefix + [f.name]))
        return out
    return [prefix]


def _path_col(base: Column, parts: list[str]) -> Column:
    col = base
    for p in parts:
        col = col.getField(p)
    return col


def json_flatten(df: DataFrame, doc: str, keep: Sequence[str] = (), schema: str | None = None) -> DataFrame:
    """``keep`` columns plus one column per leaf path of the documents in ``doc``
    (a variant column). Pass ``schema`` to skip the discovery aggregate."""
    ddl = schema or document_schema(df, doc)
    typed = df.select(*keep, F.try_variant_get(doc, "$", ddl).alias("_doc"))
    struct = typed.schema["_doc"].dataType
    if not isinstance(struct, T.StructType):
        return typed.select(*keep)
    cols = []
    for parts in _leaves(struct, []):
        leaf = _path_col(F.col("_doc"), parts)
        leaf_type = struct
        for p in parts:
            leaf_type = leaf_type[p].dataType
        if isinstance(leaf_type, T.VariantType):
            leaf = F.try_variant_get(leaf, "$", "string")
        cols.append(leaf.alias(".".join(parts)))
    return typed.select(*keep, *cols)


def available_columns(df: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """The wanted columns that exist, in wanted order (absent ones are left out)."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in wanted if c in present])
