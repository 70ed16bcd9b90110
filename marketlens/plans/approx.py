"""Approximate summaries with stated error bounds.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): a sketch is
built per listing and month on the map side and only sketches are shuffled,
so a listing with a third of all sales costs one sketch per partition.
Price quantiles are exact: counts per (listing, price), a join on those
counts, and a running count across range partitions. Heavy listings are
counted exactly with partial aggregation, which already meets the stated
bound.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import exact_total, fits_money
from marketlens.functions.text import norm_enum
from marketlens.plans.common import completed_sales, current_posts
from marketlens.operators.ranking import global_running_sum
from marketlens.session import cut_lineage
from marketlens.sources.responses import landed_responses, search_hits
from marketlens.sources.tables import read_table

# HLL sketch size (log2 of buckets): relative standard error about 1.6%, so a
# 10% error is more than six standard errors away.
HLL_LG_K = 12
# Quantiles reported per category.
QUANTILES = ("0.5", "0.9")
HEAVY_SHARE = 0.01


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per seller and month over completed sales.

    Repeated sale rows cannot change a distinct count, so no de-duplication
    shuffle is needed before sketching."""
    purchases = read_table(spark, root, "purchases")
    revenue = exact_total("quantity", "unit_price")
    sales = purchases.where((norm_enum("sale_status") == "completed") & F.col("sale_date").isNotNull()
                            & (F.col("quantity") > 0) & (F.col("unit_price") > 0) & fits_money(revenue))
    per_post = sales.groupBy("post_id", F.year("sale_date").alias("yr"), F.month("sale_date").alias("mes")) \
        .agg(F.hll_sketch_agg("buyer_id", HLL_LG_K).alias("_sk"), F.count(F.lit(1)).alias("_n"))
    merged = (per_post.join(current_posts(read_table(spark, root, "posts"), ["seller_id"]), "post_id")
              .groupBy("yr", "mes", "seller_id").agg(F.hll_union_agg("_sk").alias("_sk")))
    return merged.select(F.col("yr").cast("int"), F.col("mes").cast("int"), "seller_id",
                         F.hll_sketch_estimate("_sk").cast("double").alias("n_buyers"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of completed unit prices per category, with
    the exact number of sales.

    The values are exact (the price at position ceil(q x n) of the sorted
    prices). Sales are first counted per (listing, price), so a listing
    holding a third of all sales becomes a handful of rows before it meets the
    listing-to-category join; the counts are summed per (category, price) and
    a running count across range partitions finds each target position, so no
    category is sorted inside one task."""
    sales = completed_sales(read_table(spark, root, "purchases"), need_date=False, need_fit=False) \
        .select("post_id", "unit_price")
    per_price = sales.groupBy("post_id", "unit_price").agg(F.count(F.lit(1)).alias("_w"))
    products = read_table(spark, root, "products").select("product_id", "category_id") \
        .where(F.col("category_id").isNotNull())
    listing_category = current_posts(read_table(spark, root, "posts"), ["product_id"]).join(products, "product_id")
    weighted = (per_price.join(listing_category, "post_id")
                .groupBy("category_id", "unit_price").agg(F.sum("_w").alias("_w")))
    running = global_running_sum(weighted, ["category_id"], ["unit_price"], "_w", "_cum", total_name="_n")
    # exact decimal arithmetic: 0.9 x 70 must be 63, not 63.00000000000001
    targets = {q: F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(Decimal(q))) for q in QUANTILES}
    picked = running.groupBy("category_id").agg(
        F.first("_n").alias("n_sales"),
        *[F.min(F.when(F.col("_cum") >= target, F.col("unit_price"))).alias(f"_q{i}")
          for i, target in enumerate(targets.values())])
    return picked.select("category_id", F.col("n_sales").cast("long"),
                         F.col("_q0").cast("double").alias("p50"), F.col("_q1").cast("double").alias("p90"))


def approx_heavy_listings(spark: SparkSession, root: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Listings holding at least ``share`` of all completed sales."""
    sales = read_table(spark, root, "purchases").where(norm_enum("sale_status") == "completed") \
        .select("sale_id", "post_id").dropDuplicates(["sale_id"])
    counts = cut_lineage(sales.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    heavy = counts.where(F.col("n") >= F.lit(share * total))
    return heavy.select("post_id", F.col("n").cast("double").alias("approx_sales"),
                        (F.col("n") / F.lit(float(total) if total else 1.0)).alias("share"))


def approx_distinct_items_per_term(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct items per search term over all runs, with the exact
    number of runs that found something for it."""
    hits = search_hits(landed_responses(spark, root))
    return hits.groupBy("term").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", HLL_LG_K)).cast("double").alias("n_items"),
        F.count_distinct("run_stamp").alias("n_runs"))


# --- exact statements the estimates are tested against --------------------------------------

DISTINCT_BUYERS_EXACT_SQL = """
WITH s AS (SELECT DISTINCT sale_id, post_id, buyer_id, sale_date FROM purchases
           WHERE lower(trim(sale_status)) = 'completed' AND sale_date IS NOT NULL AND quantity > 0
             AND unit_price > 0 AND quantity * unit_price <= 99999999.99),
lp AS (SELECT post_id, arg_max(seller_id, updated_at) AS seller_id FROM posts GROUP BY post_id)
SELECT year(sale_date) AS yr, month(sale_date) AS mes, seller_id, count(DISTINCT buyer_id) AS n
FROM s JOIN lp USING (post_id) GROUP BY 1, 2, 3
"""

PRICE_RANKS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, post_id, unit_price FROM purchases
           WHERE lower(trim(sale_status)) = 'completed' AND quantity > 0 AND unit_price > 0),
lp AS (SELECT post_id, arg_max(product_id, updated_at) AS product_id FROM posts GROUP BY post_id)
SELECT p.category_id, CAST(s.unit_price AS DOUBLE) AS price
FROM s JOIN lp USING (post_id) JOIN products p ON p.product_id = lp.product_id WHERE p.category_id IS NOT NULL
"""

LISTING_SALES_SQL = """
SELECT post_id, count(*) AS n FROM (SELECT DISTINCT sale_id, post_id FROM purchases
WHERE lower(trim(sale_status)) = 'completed') GROUP BY post_id
"""


PRICE_QUANTILES_SQL = """
WITH s AS (SELECT DISTINCT sale_id, post_id, unit_price FROM purchases
           WHERE lower(trim(sale_status)) = 'completed' AND quantity > 0 AND unit_price > 0),
lp AS (SELECT post_id, arg_max(product_id, updated_at) AS product_id FROM posts GROUP BY post_id),
x AS (SELECT p.category_id, s.unit_price FROM s JOIN lp USING (post_id) JOIN products p ON p.product_id = lp.product_id
      WHERE p.category_id IS NOT NULL),
r AS (SELECT category_id, unit_price, row_number() OVER (PARTITION BY category_id ORDER BY unit_price) AS rn,
             count(*) OVER (PARTITION BY category_id) AS n FROM x)
SELECT category_id, max(n) AS n_sales,
       CAST(min(unit_price) FILTER (WHERE rn = ceil(0.5 * n)) AS DOUBLE) AS p50,
       CAST(min(unit_price) FILTER (WHERE rn = ceil(0.9 * n)) AS DOUBLE) AS p90
FROM r GROUP BY category_id
"""
