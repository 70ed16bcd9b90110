"""The wide sales table that reports read.

One row per sale with everything that reports group by. Each side is reduced to one
row per key before it joins, so no sale is doubled or lost. The table is bucketed by
``sale_id``: reports join it with other tables of sales without moving it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import exact_total, fits_money
from marketlens.functions.text import norm_enum
from marketlens.plans.common import current_posts
from marketlens.plans.hierarchy import CATEGORY_PATHS_SQL, category_paths
from marketlens.plans.sales import payments_per_sale, shipments_per_sale
from marketlens.session import fresh_dir
from marketlens.sinks.storage import write_bucketed
from marketlens.sources.tables import read_table


def sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every sale, whatever its status or faults, with its listing's seller and product,
    the product's category and path, payments and last delivery status."""
    total = exact_total("quantity", "unit_price")
    sales = read_table(spark, root, "purchases").dropDuplicates(["sale_id"]).select(
        "sale_id", "sale_date", norm_enum("sale_status").alias("sale_status"), "buyer_id", "post_id", "quantity",
        F.when(fits_money(total), total.cast("decimal(10,2)")).alias("sale_total"))
    # listings are few beside sales: they meet their products and categories first
    listings = (current_posts(read_table(spark, root, "posts"), ["seller_id", "product_id"])
                .join(read_table(spark, root, "products").select("product_id", "category_id"), "product_id", "left")
                .join(category_paths(spark, root).select("category_id", "hierarchy_path"), "category_id", "left"))
    amounts = [F.coalesce(F.col(c).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)")).alias(c) for c in ("paid", "refunded")]
    return (sales.join(listings, "post_id", "left")
            .join(payments_per_sale(read_table(spark, root, "payments")), "sale_id", "left")
            .join(shipments_per_sale(read_table(spark, root, "shipments")), "sale_id", "left")
            .select("sale_id", "sale_date", "sale_status", "buyer_id", "post_id", "seller_id", "product_id", "category_id",
                    "hierarchy_path", "quantity", "sale_total", *amounts,
                    norm_enum("delivery_status").alias("last_delivery_status")))


def sales_fact_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the wide sales table under ``target`` and return it."""
    return write_bucketed(sales_facts(spark, root), target or fresh_dir(spark, "sales-facts"), ["sale_id"])


SALES_FACT_TABLE_SQL = f"""
WITH paths AS ({CATEGORY_PATHS_SQL}),
s AS (SELECT DISTINCT sale_id, buyer_id, post_id, quantity, unit_price, sale_date, sale_status FROM purchases),
lp AS (SELECT post_id, arg_max(seller_id, updated_at) AS seller_id, arg_max(product_id, updated_at) AS product_id
       FROM (SELECT post_id, updated_at, seller_id, product_id FROM posts) GROUP BY post_id),
p AS (SELECT DISTINCT transaction_id, sale_id, transaction_amount, lower(trim(transaction_status)) AS st FROM payments),
a AS (SELECT sale_id, sum(transaction_amount) FILTER (WHERE st = 'completed') AS paid,
             sum(transaction_amount) FILTER (WHERE st = 'refunded') AS refunded FROM p GROUP BY sale_id),
sh AS (SELECT sale_id, lower(trim(arg_max(delivery_status, (updated_at, tracking_id)))) AS st FROM shipments GROUP BY sale_id)
SELECT s.sale_id, sale_date, lower(trim(sale_status)) AS sale_status, buyer_id, s.post_id, seller_id, lp.product_id, category_id,
  hierarchy_path, quantity,
  CASE WHEN abs(quantity * unit_price) <= 99999999.99 THEN CAST(quantity * unit_price AS DECIMAL(10,2)) END AS sale_total,
  CAST(coalesce(paid, 0) AS DECIMAL(38,2)) AS paid, CAST(coalesce(refunded, 0) AS DECIMAL(38,2)) AS refunded,
  sh.st AS last_delivery_status
FROM s LEFT JOIN lp USING (post_id) LEFT JOIN products ON products.product_id = lp.product_id
  LEFT JOIN paths USING (category_id) LEFT JOIN a ON a.sale_id = s.sale_id LEFT JOIN sh ON sh.sale_id = s.sale_id
"""
