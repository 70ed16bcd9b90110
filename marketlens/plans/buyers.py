"""What buyers do next: who comes back, and which products the same buyers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.common import completed_sales, current_posts
from marketlens.session import cut_lineage
from marketlens.sources.tables import read_table

# Products of one buyer that meet in one task; more are split into groups of about this size.
BASKET = 1000


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyers by the month of their first completed sale: how many of them buy in
    each month from then on, and for how much. Months without a sale give no row."""
    month = F.trunc("sale_date", "month")
    monthly = (completed_sales(read_table(spark, root, "purchases")).groupBy("buyer_id", month.alias("month"))
               .agg(F.sum("revenue").alias("revenue")))
    first = monthly.groupBy("buyer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    rows = monthly.join(first, "buyer_id").groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_buyers"), F.sum("revenue").cast("decimal(38,2)").alias("total_sales"))
    # everyone buys in the first month, so its row has the size of the cohort
    sizes = rows.where("months_since = 0").select("cohort_month", F.col("n_buyers").alias("cohort_size"))
    return rows.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "n_buyers", "cohort_size",
        (F.col("n_buyers") / F.col("cohort_size")).alias("retention"), "total_sales")


BUYER_COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT sale_id, buyer_id, CAST(date_trunc('month', sale_date) AS DATE) AS m, quantity * unit_price AS revenue
           FROM purchases WHERE lower(trim(sale_status)) = 'completed' AND sale_date IS NOT NULL
             AND quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 99999999.99),
f AS (SELECT buyer_id, min(m) AS cohort_month FROM s GROUP BY buyer_id),
n AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
  count(DISTINCT s.buyer_id) AS n_buyers, cohort_size, count(DISTINCT s.buyer_id) / cohort_size AS retention,
  CAST(sum(revenue) AS DECIMAL(38,2)) AS total_sales
FROM s JOIN f USING (buyer_id) JOIN n USING (cohort_month) GROUP BY 1, 2, cohort_size
"""


def pairs_per_buyer(bought: DataFrame, basket: int = BASKET) -> DataFrame:
    """``product_a`` < ``product_b`` for every two products of a buyer in ``bought``
    (distinct ``buyer_id``, ``product_id``).

    Every pair is made once, whatever its number. A buyer of very many products has
    them in groups, and each two groups meet under a key of their own, so that no
    task has to make all pairs of one buyer.
    """
    groups = bought.groupBy("buyer_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(basket)).cast("int").alias("n"))
    placed = bought.join(groups, "buyer_id").select(
        "buyer_id", "product_id", F.pmod(F.hash("product_id"), F.col("n")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
    left = placed.select("buyer_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("product_id").alias("product_a"))
    right = placed.select("buyer_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    return left.join(right, ["buyer_id", "i", "j"]).where("product_a < product_b").select("product_a", "product_b")


def products_bought_together(spark: SparkSession, root: str, basket: int = BASKET) -> DataFrame:
    """Every two products that someone bought both of: by how many buyers, and how
    much more often than if buyers chose them independently (lift)."""
    sales = completed_sales(read_table(spark, root, "purchases")).select("buyer_id", "post_id").distinct()
    listings = current_posts(read_table(spark, root, "posts"), ["product_id"])
    bought = cut_lineage(sales.join(listings, "post_id").select("buyer_id", "product_id").distinct())
    popular = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    everyone = bought.select("buyer_id").distinct().count()
    pairs = pairs_per_buyer(bought, basket).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_buyers"))
    for side in ("a", "b"):
        pairs = pairs.join(popular.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    chance = F.col("n_a").cast("double") * F.col("n_b")
    return pairs.select("product_a", "product_b", "n_buyers", (F.col("n_buyers").cast("double") * everyone / chance).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT buyer_id, post_id FROM purchases WHERE lower(trim(sale_status)) = 'completed'
             AND sale_date IS NOT NULL AND quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 99999999.99),
lp AS (SELECT post_id, arg_max(product_id, updated_at) AS product_id FROM posts GROUP BY post_id),
b AS (SELECT DISTINCT buyer_id, product_id FROM s JOIN lp USING (post_id)),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_buyers
      FROM b x JOIN b y ON x.buyer_id = y.buyer_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_buyers,
       n_buyers::DOUBLE * (SELECT count(DISTINCT buyer_id) FROM b) / (na.n::DOUBLE * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
