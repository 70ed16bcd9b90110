"""Landed catalog API responses, parsed and classified.

The collector lands one row per HTTP call (search pages and item details). A
row is usable only when its status is 200, its body is a complete JSON object,
a search body holds a ``results`` array and an item body has a non-empty
string ``id``. Unusable rows are set aside with the first reason that applies,
so the rest of a run goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.json import is_object, nonempty_string_at, parse_doc
from marketlens.sources.tables import read_table

REASONS = ["http_status", "no_body", "bad_json", "no_results", "no_id"]


def rejection_reason(status: Column, body: Column, endpoint: Column, doc: Column) -> Column:
    """The first reason a landed response cannot be used, or null when it can."""
    results = F.try_variant_get(doc, "$.results", "array<variant>")
    return (F.when(status.isNull() | (status != 200), F.lit("http_status"))
            .when(body.isNull() | F.coalesce(body.rlike(r"^\s*$"), F.lit(True)), F.lit("no_body"))
            .when(~is_object(doc, body), F.lit("bad_json"))
            .when((endpoint == "search") & results.isNull(), F.lit("no_results"))
            .when((endpoint == "item") & nonempty_string_at(doc, "$.id").isNull(), F.lit("no_id")))


def classified(responses: DataFrame) -> DataFrame:
    """Responses with ``doc`` (parsed body) and ``reason`` (null when usable)."""
    doc = parse_doc("body")
    withdoc = responses.withColumn("doc", doc)
    return withdoc.withColumn(
        "reason", rejection_reason(F.col("status"), F.col("body"), F.col("endpoint"), F.col("doc")))


def landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """The landed responses under ``root``. From here on the session reads JSON
    objects that repeat a key, with its last value, as the collector does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_table(spark, root, "api_responses")


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """The landed responses under ``root``, classified."""
    return classified(landed_responses(spark, root))


def search_hits(responses: DataFrame) -> DataFrame:
    """One row per result element with a non-empty string id on a successful
    search page: response_id, run_stamp, term, page_offset, position, item_id.
    Positions count every element, with or without a usable id."""
    pages = (responses.where((F.col("endpoint") == "search") & (F.col("status") == 200))
             .select("response_id", "run_stamp", "term", "page_offset", "body", parse_doc("body").alias("_doc"))
             .where(is_object(F.col("_doc"), F.col("body"))))
    elems = pages.select(
        "response_id", "run_stamp", "term", "page_offset",
        F.posexplode(F.try_variant_get("_doc", "$.results", "array<variant>")).alias("_pos", "_elem"))
    return elems.select(
        "response_id", "run_stamp", "term", "page_offset",
        (F.col("_pos") + 1).cast("int").alias("position"),
        nonempty_string_at(F.col("_elem"), "$.id").alias("item_id")).where(F.col("item_id").isNotNull())


def valid_items(responses: DataFrame) -> DataFrame:
    """Usable item documents, the latest per (run_stamp, item_id) by fetched_at
    then response_id: run_stamp, item_id, response_id, doc."""
    items = classified(responses).where((F.col("endpoint") == "item") & F.col("reason").isNull())
    order = F.struct("fetched_at", "response_id")
    latest = items.groupBy("run_stamp", "item_id").agg(
        F.max_by(F.struct("response_id", "body"), order).alias("_d"))
    return latest.select("run_stamp", "item_id", F.col("_d.response_id").alias("response_id"),
                         parse_doc(F.col("_d.body")).alias("doc"))
