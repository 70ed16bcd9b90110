"""Catalog collector jobs over the landed API responses.

The collector searches each term in three pages of 50, de-duplicates the hits
per term, fetches each distinct item once and exports a flat table of chosen
fields. Here every stage is a DataFrame job over the landed responses of all
runs at once: explode the result arrays, de-duplicate per (run, term), join
the item documents (fetched once per run, joined to every term that found
them), flatten, summarise and audit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.json import has_key, is_number, is_object, nonempty_string_at, parse_doc
from marketlens.functions.money import round_half_away
from marketlens.operators.flatten import leaves, typed_values, wide_table
from marketlens.session import cut_lineage, fresh_dir
from marketlens.sinks.export import export_runs
from marketlens.sources.responses import classified, landed_responses, read_responses, search_hits, valid_items

PAGE_SIZE = 50
PAGE_OFFSETS = [0, 50, 100]
DEFAULT_SEARCH_BASE = "https://catalog.example/search"

# The collector's friendly messages for HTTP error statuses, and the fallback
# for any other status (the status replaces %d).
HTTP_ERROR_LABELS = {
    400: "Erro 400 - Erro de request",
    401: "Erro 401 - Usuário não autenticado",
    403: "Erro 403 - Usuário não autorizado",
    429: "Erro 429 - Muitas requisições, aguarde",
    500: "Erro 500 - Erro interno de servidor",
    503: "Erro 503 - Servidor indisponível",
    504: "Erro 504 - Gateway Timeout",
}
HTTP_ERROR_FALLBACK = "Erro %d - Erro desconhecido"

# Fields the export keeps, in order; the last one is the search term.
EXPORT_FIELDS = ["id", "title", "price", "condition", "seller.id", "permalink",
                 "warranty", "original_price", "termo_busca"]


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return landed_responses(spark, root)


# --- search pages --------------------------------------------------------------------


def search_result_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every successful search page exploded into one row per result id."""
    return search_hits(_responses(spark, root))


def distinct_hits(responses: DataFrame) -> DataFrame:
    """Distinct (run_stamp, term, item_id) hits with the number of pages holding each."""
    return (search_hits(responses).groupBy("run_stamp", "term", "item_id")
            .agg(F.count_distinct("page_offset").cast("int").alias("n_pages")))


def distinct_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Search hits de-duplicated within each run and term (never across terms)."""
    return distinct_hits(_responses(spark, root))


def search_hit_ranks(spark: SparkSession, root: str, limit: int = 150, offset: int = 0) -> DataFrame:
    """One slice of each run's per-term ranking of distinct hits, as paged
    requests of ``limit`` from ``offset`` would return it."""
    hits = search_hits(_responses(spark, root))
    best = hits.groupBy("run_stamp", "term", "item_id").agg(
        F.min(F.col("page_offset") + F.col("position")).cast("int").alias("raw_rank"))
    w = Window.partitionBy("run_stamp", "term").orderBy("raw_rank", "item_id")
    ranked = best.withColumn("hit_rank", F.row_number().over(w))
    return (ranked.where((F.col("hit_rank") > F.lit(offset)) & (F.col("hit_rank") <= F.lit(offset + limit)))
            .select("run_stamp", "term", "item_id", F.col("hit_rank").cast("int"), "raw_rank"))


def search_request_grid(spark: SparkSession, root: str, base: str = DEFAULT_SEARCH_BASE) -> DataFrame:
    """Every (run, term) crossed with the three page offsets, with page number and URL.

    The offsets are a literal array exploded per row, not a join. Terms are
    URL-encoded (form encoding: space as '+', reserved bytes as %XX)."""
    terms = _responses(spark, root).where(F.col("endpoint") == "search") \
        .select("run_stamp", "term").distinct()
    grid = terms.select("run_stamp", "term",
                        F.explode(F.array(*[F.lit(o) for o in PAGE_OFFSETS])).alias("page_offset"))
    url = F.concat(F.lit(base + "?q="), F.url_encode("term"), F.lit(f"&limit={PAGE_SIZE}&offset="),
                   F.col("page_offset").cast("string"))
    return grid.select("run_stamp", "term", F.col("page_offset").cast("int"),
                       (F.col("page_offset") / F.lit(PAGE_SIZE) + 1).cast("int").alias("page_number"),
                       url.alias("url"))


# --- response audits -------------------------------------------------------------------


def response_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Every unusable landed response with the first reason that applies."""
    rows = read_responses(spark, root)
    return rows.where(F.col("reason").isNotNull()) \
        .select("response_id", "run_stamp", "endpoint", "status", "reason")


def http_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed calls per endpoint and status, with the collector's friendly label."""
    failed = _responses(spark, root).where(F.col("status") != 200)
    counts = failed.groupBy("endpoint", "status").agg(F.count(F.lit(1)).alias("n"))
    labels = F.create_map(*[x for code, text in HTTP_ERROR_LABELS.items() for x in (F.lit(code), F.lit(text))])
    label = F.coalesce(F.try_element_at(labels, F.col("status")),
                       F.format_string(HTTP_ERROR_FALLBACK, F.col("status")))
    return counts.select("endpoint", "status", label.alias("label"), "n")


def http_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per request of a run: attempts, first and last status, and whether a
    retry recovered it."""
    rows = _responses(spark, root)
    order = F.struct("fetched_at", "response_id")
    agg = rows.groupBy("run_stamp", "endpoint", "request_url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min_by("status", order).alias("first_status"),
        F.max_by("status", order).alias("last_status"),
        F.max((F.col("status") == 200).cast("int")).alias("_ok"))
    succeeded = F.coalesce(F.col("_ok") == 1, F.lit(False))
    return agg.select("run_stamp", "endpoint", "request_url", "attempts", "first_status", "last_status",
                      succeeded.alias("succeeded"),
                      (succeeded & F.coalesce(F.col("first_status") != 200, F.lit(True))).alias("recovered"))


# --- item catalog export ----------------------------------------------------------------


def export_rows(responses: DataFrame) -> DataFrame:
    """The export: one row per (run_stamp, termo_busca, id) with every export
    field, for the distinct hits of each term that have a usable document in
    the same run. An item found under two terms is fetched once and appears
    under both."""
    hits = distinct_hits(responses).select("run_stamp", "term", "item_id")
    docs = valid_items(responses)
    joined = hits.join(docs, ["run_stamp", "item_id"])
    d = F.col("doc")
    flat = joined.select(
        "run_stamp",
        F.try_variant_get(d, "$.id", "string").alias("id"),
        F.try_variant_get(d, "$.title", "string").alias("title"),
        F.try_variant_get(d, "$.price", "decimal(18,2)").alias("price"),
        F.try_variant_get(d, "$.condition", "string").alias("condition"),
        F.try_variant_get(d, "$.seller.id", "string").alias("seller.id"),
        F.try_variant_get(d, "$.permalink", "string").alias("permalink"),
        F.try_variant_get(d, "$.warranty", "string").alias("warranty"),
        F.try_variant_get(d, "$.original_price", "decimal(18,2)").alias("original_price"),
        F.col("term").alias("termo_busca"),
        has_key(d, "$.title").alias("_has_title"), has_key(d, "$.price").alias("_has_price"),
        has_key(d, "$.condition").alias("_has_condition"), has_key(d, "$.seller.id").alias("_has_seller.id"),
        has_key(d, "$.permalink").alias("_has_permalink"), has_key(d, "$.warranty").alias("_has_warranty"),
        has_key(d, "$.original_price").alias("_has_original_price"),
        F.col("response_id").alias("_response_id"))
    # two requests may have got documents of one id: the one landed last counts
    keys = ["run_stamp", "termo_busca", "id"]
    rest = [c for c in flat.columns if c not in keys]
    last = flat.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in rest]), "_response_id").alias("_last"))
    return last.select(*keys, *[F.col("_last").getField(c).alias(c) for c in rest])


def present_fields(export: DataFrame) -> list[str]:
    """Export fields that at least one exported document holds (one small aggregate)."""
    optional = [f for f in EXPORT_FIELDS if f not in ("id", "termo_busca")]
    flags = export.agg(*[F.max(F.col(f"`_has_{f}`").cast("int")).alias(f) for f in optional]).first()
    keep = {f for f in optional if flags is not None and flags[f] == 1}
    return [f for f in EXPORT_FIELDS if f in ("id", "termo_busca") or f in keep]


def item_catalog_export(spark: SparkSession, root: str) -> DataFrame:
    """The collector's export for every run: the chosen fields that some
    document holds, in the chosen order, plus the run stamp."""
    # materialised once: the column check and the result read the same rows
    export = cut_lineage(export_rows(_responses(spark, root)))
    fields = present_fields(export)
    return export.select("run_stamp", *[F.col(f"`{f}`") for f in fields])


def catalog_collection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and term: exported items, failed responses and whether anything
    was collected; plus one total row per run (term null)."""
    # the log is parsed once; from then on rows hold ids only
    ids = F.transform(F.try_variant_get("doc", "$.results", "array<variant>"), lambda hit: nonempty_string_at(hit, "$.id"))
    rows = cut_lineage(classified(_responses(spark, root)).select(
        "run_stamp", "endpoint", "term", "item_id", "fetched_at", "response_id", F.col("reason").isNotNull().alias("rejected"),
        F.when(F.col("endpoint") == "search", F.array_distinct(F.array_compact(ids))).alias("hits"),
        F.when(F.col("endpoint") == "item", F.try_variant_get("doc", "$.id", "string")).alias("id")))
    searches, items = (rows.where(F.col("endpoint") == e) for e in ("search", "item"))
    hits = searches.where(~F.col("rejected")).select("run_stamp", "term", F.explode("hits").alias("item_id")).distinct()
    per_item = items.groupBy("run_stamp", "item_id").agg(
        F.max_by("id", F.when(~F.col("rejected"), F.struct("fetched_at", "response_id"))).alias("id"),
        F.count_if("rejected").alias("errors"))
    found = (hits.join(per_item, ["run_stamp", "item_id"]).groupBy("run_stamp", "term")
             .agg(F.count_distinct("id").alias("n_items"), F.sum("errors").alias("term_errors")))
    parts = [
        searches.groupBy("run_stamp", "term").agg(F.count_if("rejected").alias("term_errors"), F.count_if("rejected").alias("run_errors"),
                                                  F.lit(True).alias("searched")),
        found, items.groupBy("run_stamp").agg(F.count_if("rejected").alias("run_errors"))]
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    per_run = F.grouping("term") == 1
    both = counts.groupingSets([["run_stamp", "term"], ["run_stamp"]], "run_stamp", "term").agg(
        F.coalesce(F.sum("n_items"), F.lit(0)).alias("n_items"),
        F.coalesce(F.when(per_run, F.sum("run_errors")).otherwise(F.sum("term_errors")), F.lit(0)).alias("n_errors"),
        (per_run | F.coalesce(F.bool_or("searched"), F.lit(False))).alias("_kept"))
    return both.where("_kept").select("run_stamp", "term", "n_items", "n_errors", (F.col("n_items") > 0).alias("processed"))


def catalog_seller_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per run and term: exported items, distinct sellers and the largest seller's share."""
    export = export_rows(_responses(spark, root)).select(
        "run_stamp", F.col("termo_busca").alias("term"), F.col("`seller.id`").alias("seller"))
    per_seller = export.where(F.col("seller").isNotNull()).groupBy("run_stamp", "term", "seller") \
        .agg(F.count(F.lit(1)).alias("_k"))
    top = per_seller.groupBy("run_stamp", "term").agg(F.count(F.lit(1)).alias("n_sellers"),
                                                      F.max("_k").alias("_top"))
    totals = export.groupBy("run_stamp", "term").agg(F.count(F.lit(1)).alias("n_items"))
    joined = totals.join(top, ["run_stamp", "term"], "left")
    return joined.select("run_stamp", "term", F.col("n_items").cast("long"),
                         F.coalesce("n_sellers", F.lit(0)).cast("long").alias("n_sellers"),
                         F.coalesce(F.col("_top").cast("double") / F.col("n_items").cast("double"),
                                    F.lit(0.0)).alias("top_share"))


# --- runs over time ---------------------------------------------------------------------------


def catalog_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each run where an item's price differs from its latest earlier run."""
    rows = classified(_responses(spark, root))
    d = F.col("doc")
    priced = rows.where((F.col("endpoint") == "item") & F.col("reason").isNull() & is_number(d, "$.price"))
    latest = priced.groupBy("run_stamp", "item_id").agg(
        F.max_by(F.try_variant_get(d, "$.price", "decimal(18,2)"), F.struct("fetched_at", "response_id"))
        .alias("price"))
    w = Window.partitionBy("item_id").orderBy("run_stamp")
    prev = latest.select("item_id", "run_stamp", "price",
                         F.lag("run_stamp").over(w).alias("previous_run_stamp"),
                         F.lag("price").over(w).alias("previous_price"))
    return prev.where(F.col("previous_run_stamp").isNotNull() & ~F.col("price").eqNullSafe(F.col("previous_price"))) \
        .select("item_id", "run_stamp", "previous_run_stamp", "previous_price", "price")


def catalog_run_diff(spark: SparkSession, root: str) -> DataFrame:
    """Items added to or removed from a term's hits between consecutive runs
    that searched the term."""
    responses = _responses(spark, root)
    runs = responses.where(F.col("endpoint") == "search").select("term", "run_stamp").distinct()
    w = Window.partitionBy("term").orderBy("run_stamp")
    pairs = runs.withColumn("prev_run", F.lag("run_stamp").over(w)).where(F.col("prev_run").isNotNull())
    hits = search_hits(responses).select("run_stamp", "term", "item_id").distinct()
    now_hits = pairs.join(hits, ["run_stamp", "term"])
    prev_hits = pairs.join(hits.withColumnRenamed("run_stamp", "prev_run"), ["prev_run", "term"])
    added = now_hits.join(prev_hits.select("run_stamp", "term", "item_id"), ["run_stamp", "term", "item_id"],
                          "left_anti").select("run_stamp", "term", "item_id", F.lit("added").alias("change"))
    removed = prev_hits.join(now_hits.select("run_stamp", "term", "item_id"), ["run_stamp", "term", "item_id"],
                             "left_anti").select("run_stamp", "term", "item_id", F.lit("removed").alias("change"))
    return added.unionByName(removed)


def catalog_term_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Items a run found under two or more terms, with those terms."""
    hits = search_hits(_responses(spark, root)).select("run_stamp", "term", "item_id").distinct()
    per_item = hits.groupBy("run_stamp", "item_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_terms"), F.sort_array(F.collect_list("term")).alias("terms"))
    return per_item.where(F.col("n_terms") >= 2)


def catalog_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Items offered below their original price in a run, with the discount in percent."""
    docs = valid_items(_responses(spark, root))
    d = F.col("doc")
    price = F.try_variant_get(d, "$.price", "decimal(18,2)")
    original = F.try_variant_get(d, "$.original_price", "decimal(18,2)")
    priced = docs.where(is_number(d, "$.price") & is_number(d, "$.original_price")) \
        .select("run_stamp", "item_id", price.alias("price"), original.alias("original_price"))
    offered = priced.where((F.col("original_price") > F.col("price")) & (F.col("price") > 0))
    cents = (F.col("original_price") - F.col("price")) * F.lit(100)
    pct = round_half_away(cents * F.lit(100), F.col("original_price") * F.lit(100), 2)
    return offered.select("run_stamp", "item_id", "price", "original_price",
                          pct.cast("decimal(5,2)").alias("discount_pct"))


# --- document structure ---------------------------------------------------------------------


def item_field_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Dotted field paths of the item documents, with how many documents hold
    each and how many hold JSON null there."""
    rows = _responses(spark, root)
    docs = rows.where((F.col("endpoint") == "item") & (F.col("status") == 200)) \
        .select("response_id", parse_doc("body").alias("doc"), "body") \
        .where(is_object(F.col("doc"), F.col("body")))
    held = leaves(docs, "response_id", "doc")
    return held.groupBy("path").agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("any_null").alias("n_null"))


def item_documents_flat(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The usable item documents as one row per document and dotted path, by kind
    of value: response_id, path, kind, text_value, number_value, n_elements. The same
    values are written under ``target`` as a wide table with one column per path."""
    docs = classified(_responses(spark, root)).where((F.col("endpoint") == "item") & F.col("reason").isNull())
    values = cut_lineage(typed_values(leaves(docs, "response_id", "doc")))
    wide_table(values, "response_id").write.parquet(target or fresh_dir(spark, "item-documents"))
    return values.drop("json")


# --- SQL statements of the same results, used to test the jobs ----------------------------
# ``jb(body)`` stands for the body when it is valid JSON, else null.


def _jb(sql: str) -> str:
    return sql.replace("jb(body)", "(CASE WHEN json_valid(body) THEN body END)")

_PAGES_SQL = """
p AS (SELECT response_id, run_stamp, term, page_offset, body FROM api_responses
      WHERE endpoint = 'search' AND status = 200 AND json_valid(body) AND json_type(jb(body)) = 'OBJECT'
        AND json_type(jb(body), '$.results') = 'ARRAY'),
e AS (SELECT response_id, run_stamp, term, page_offset, i + 1 AS position,
             json_extract(body, '$.results[' || i || ']') AS el
      FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i FROM p)),
hits AS (SELECT response_id, run_stamp, term, page_offset, CAST(position AS INTEGER) AS position,
                json_extract_string(el, '$.id') AS item_id
         FROM e WHERE json_type(el, '$.id') = 'VARCHAR' AND json_extract_string(el, '$.id') <> '')
"""

SEARCH_RESULT_IDS_SQL = "WITH " + _PAGES_SQL + " SELECT * FROM hits"

DISTINCT_SEARCH_HITS_SQL = "WITH " + _PAGES_SQL + """
SELECT run_stamp, term, item_id, CAST(count(DISTINCT page_offset) AS INTEGER) AS n_pages
FROM hits GROUP BY 1, 2, 3
"""

SEARCH_HIT_RANKS_SQL = "WITH " + _PAGES_SQL + """,
b AS (SELECT run_stamp, term, item_id, min(page_offset + position) AS raw_rank FROM hits GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY run_stamp, term ORDER BY raw_rank, item_id) AS hit_rank FROM b)
SELECT run_stamp, term, item_id, hit_rank, raw_rank FROM r WHERE hit_rank BETWEEN 1 AND 150
"""

CATALOG_TERM_OVERLAP_SQL = "WITH " + _PAGES_SQL + """
SELECT run_stamp, item_id, CAST(count(DISTINCT term) AS INTEGER) AS n_terms, list_sort(list(DISTINCT term)) AS terms
FROM hits GROUP BY 1, 2 HAVING count(DISTINCT term) >= 2
"""

CATALOG_RUN_DIFF_SQL = "WITH " + _PAGES_SQL + """,
runs AS (SELECT DISTINCT term, run_stamp FROM api_responses WHERE endpoint = 'search'),
pr AS (SELECT term, run_stamp, lag(run_stamp) OVER (PARTITION BY term ORDER BY run_stamp) AS prev_run FROM runs),
h AS (SELECT DISTINCT run_stamp, term, item_id FROM hits)
SELECT pr.run_stamp, pr.term, h.item_id, 'added' AS change FROM pr JOIN h ON h.run_stamp = pr.run_stamp AND h.term = pr.term
WHERE pr.prev_run IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM h h2 WHERE h2.run_stamp = pr.prev_run AND h2.term = pr.term AND h2.item_id = h.item_id)
UNION ALL
SELECT pr.run_stamp, pr.term, h.item_id, 'removed' FROM pr JOIN h ON h.run_stamp = pr.prev_run AND h.term = pr.term
WHERE NOT EXISTS (
  SELECT 1 FROM h h2 WHERE h2.run_stamp = pr.run_stamp AND h2.term = pr.term AND h2.item_id = h.item_id)
"""

_REASON_SQL = """
CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
     WHEN body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'no_body'
     WHEN NOT (json_valid(body) AND json_type(jb(body)) = 'OBJECT') THEN 'bad_json'
     WHEN endpoint = 'search' AND coalesce(json_type(jb(body), '$.results'), '') <> 'ARRAY' THEN 'no_results'
     WHEN endpoint = 'item' AND NOT (coalesce(json_type(jb(body), '$.id'), '') = 'VARCHAR'
                                     AND json_extract_string(jb(body), '$.id') <> '') THEN 'no_id'
END
"""

RESPONSE_REJECTIONS_SQL = f"""
SELECT * FROM (SELECT response_id, run_stamp, endpoint, status, {_REASON_SQL} AS reason FROM api_responses)
WHERE reason IS NOT NULL
"""

HTTP_ERROR_SUMMARY_SQL = """
SELECT endpoint, status,
  CASE status WHEN 400 THEN 'Erro 400 - Erro de request' WHEN 401 THEN 'Erro 401 - Usuário não autenticado'
    WHEN 403 THEN 'Erro 403 - Usuário não autorizado' WHEN 429 THEN 'Erro 429 - Muitas requisições, aguarde'
    WHEN 500 THEN 'Erro 500 - Erro interno de servidor' WHEN 503 THEN 'Erro 503 - Servidor indisponível'
    WHEN 504 THEN 'Erro 504 - Gateway Timeout' ELSE 'Erro ' || status || ' - Erro desconhecido' END AS label,
  count(*) AS n
FROM api_responses WHERE status <> 200 GROUP BY endpoint, status
"""

HTTP_RETRY_OUTCOMES_SQL = """
SELECT run_stamp, endpoint, request_url, count(*) AS attempts,
  arg_min(status, (fetched_at, response_id)) AS first_status, arg_max(status, (fetched_at, response_id)) AS last_status,
  bool_or(status = 200) AS succeeded,
  bool_or(status = 200) AND arg_min(status, (fetched_at, response_id)) <> 200 AS recovered
FROM api_responses GROUP BY 1, 2, 3
"""

_VALID_ITEMS_SQL = f"""
v AS (SELECT * FROM api_responses WHERE endpoint = 'item' AND ({_REASON_SQL}) IS NULL)
"""

CATALOG_PRICE_HISTORY_SQL = "WITH " + _VALID_ITEMS_SQL + """,
pv AS (SELECT * FROM v WHERE json_type(jb(body), '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')),
l AS (SELECT run_stamp, item_id,
        CAST(arg_max(CAST(json_extract(body, '$.price') AS DOUBLE), (fetched_at, response_id)) AS DECIMAL(18,2)) AS price
      FROM pv GROUP BY 1, 2),
w AS (SELECT item_id, run_stamp, price, lag(run_stamp) OVER (PARTITION BY item_id ORDER BY run_stamp) AS previous_run_stamp,
             lag(price) OVER (PARTITION BY item_id ORDER BY run_stamp) AS previous_price FROM l)
SELECT item_id, run_stamp, previous_run_stamp, previous_price, price FROM w
WHERE previous_run_stamp IS NOT NULL AND price IS DISTINCT FROM previous_price
"""

CATALOG_DISCOUNTS_SQL = "WITH " + _VALID_ITEMS_SQL + """,
l AS (SELECT run_stamp, item_id, arg_max(body, (fetched_at, response_id)) AS body FROM v GROUP BY 1, 2),
n AS (SELECT run_stamp, item_id,
        CAST(CAST(json_extract(body, '$.price') AS DOUBLE) AS DECIMAL(18,2)) AS price,
        CAST(CAST(json_extract(body, '$.original_price') AS DOUBLE) AS DECIMAL(18,2)) AS original_price
      FROM l WHERE json_type(jb(body), '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND json_type(jb(body), '$.original_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT run_stamp, item_id, price, original_price,
       CAST(round((original_price - price) * 100 / original_price, 2) AS DECIMAL(5,2)) AS discount_pct
FROM n WHERE original_price > price AND price > 0
"""


SEARCH_RESULT_IDS_SQL = _jb(SEARCH_RESULT_IDS_SQL)
DISTINCT_SEARCH_HITS_SQL = _jb(DISTINCT_SEARCH_HITS_SQL)
SEARCH_HIT_RANKS_SQL = _jb(SEARCH_HIT_RANKS_SQL)
CATALOG_TERM_OVERLAP_SQL = _jb(CATALOG_TERM_OVERLAP_SQL)
CATALOG_RUN_DIFF_SQL = _jb(CATALOG_RUN_DIFF_SQL)
RESPONSE_REJECTIONS_SQL = _jb(RESPONSE_REJECTIONS_SQL)
CATALOG_PRICE_HISTORY_SQL = _jb(CATALOG_PRICE_HISTORY_SQL)
CATALOG_DISCOUNTS_SQL = _jb(CATALOG_DISCOUNTS_SQL)


_EXPORT_SQL = _PAGES_SQL + f""",
v AS (SELECT run_stamp, item_id, arg_max(body, (fetched_at, response_id)) AS body
      FROM api_responses WHERE endpoint = 'item' AND ({_REASON_SQL}) IS NULL GROUP BY 1, 2),
dh AS (SELECT DISTINCT run_stamp, term, item_id FROM hits),
export AS (SELECT DISTINCT dh.run_stamp, dh.term, json_extract_string(v.body, '$.id') AS id,
                  json_extract_string(v.body, '$.seller.id') AS seller
           FROM dh JOIN v ON v.run_stamp = dh.run_stamp AND v.item_id = dh.item_id)
"""

CATALOG_COLLECTION_SUMMARY_SQL = "WITH " + _EXPORT_SQL + f""",
rej AS (SELECT * FROM (SELECT run_stamp, endpoint, term, item_id, {_REASON_SQL} AS reason FROM api_responses)
        WHERE reason IS NOT NULL),
terms AS (SELECT DISTINCT run_stamp, term FROM api_responses WHERE endpoint = 'search'),
items AS (SELECT run_stamp, term, count(*) AS n FROM export GROUP BY 1, 2),
se AS (SELECT run_stamp, term, count(*) AS n FROM rej WHERE endpoint = 'search' GROUP BY 1, 2),
ie AS (SELECT dh.run_stamp, dh.term, count(*) AS n FROM rej r
       JOIN dh ON r.endpoint = 'item' AND r.run_stamp = dh.run_stamp AND r.item_id = dh.item_id GROUP BY 1, 2),
pt AS (SELECT t.run_stamp, t.term, coalesce(items.n, 0) AS n_items, coalesce(se.n, 0) + coalesce(ie.n, 0) AS n_errors
       FROM terms t LEFT JOIN items ON items.run_stamp = t.run_stamp AND items.term = t.term
       LEFT JOIN se ON se.run_stamp = t.run_stamp AND se.term = t.term
       LEFT JOIN ie ON ie.run_stamp = t.run_stamp AND ie.term = t.term),
rr AS (SELECT run_stamp, count(*) AS n FROM rej GROUP BY 1)
SELECT run_stamp, term, n_items, n_errors, n_items > 0 AS processed FROM pt
UNION ALL
SELECT pt.run_stamp, NULL, sum(n_items), coalesce(max(rr.n), 0), bool_or(n_items > 0)
FROM pt LEFT JOIN rr ON rr.run_stamp = pt.run_stamp GROUP BY pt.run_stamp
"""

CATALOG_SELLER_CONCENTRATION_SQL = "WITH " + _EXPORT_SQL + """,
per AS (SELECT run_stamp, term, seller, count(*) AS k FROM export WHERE seller IS NOT NULL GROUP BY 1, 2, 3),
tot AS (SELECT run_stamp, term, count(*) AS n_items FROM export GROUP BY 1, 2)
SELECT tot.run_stamp, tot.term, n_items, count(per.seller) AS n_sellers,
       coalesce(max(per.k)::DOUBLE / n_items, 0.0) AS top_share
FROM tot LEFT JOIN per ON per.run_stamp = tot.run_stamp AND per.term = tot.term
GROUP BY tot.run_stamp, tot.term, n_items
"""

CATALOG_COLLECTION_SUMMARY_SQL = _jb(CATALOG_COLLECTION_SUMMARY_SQL)
CATALOG_SELLER_CONCENTRATION_SQL = _jb(CATALOG_SELLER_CONCENTRATION_SQL)


def catalog_csv_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write each collector run's export as spreadsheet-friendly CSV under
    ``<out_root>/<run_stamp>_output`` (runs without items write nothing)
    and return the written rows read back, with the run they belong to."""
    out_root = out_root or fresh_dir(spark, "catalog-export")
    export = item_catalog_export(spark, root)
    fields = [c for c in export.columns if c != "run_stamp"]
    paths = export_runs(export, out_root)
    schema = ", ".join(f"`{c}` string" for c in fields)
    if not paths:
        return spark.createDataFrame([], f"run_stamp string, {schema}")
    rows = spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema(schema).csv(paths)
    # file names are URL-encoded, where a plus sign stands for itself
    folder = F.regexp_extract(F.input_file_name(), "([^/]*)_output/[^/]*$", 1)
    return rows.select(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("run_stamp"), *[F.col(f"`{c}`") for c in fields])
