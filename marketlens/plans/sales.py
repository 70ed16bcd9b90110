"""Seller and sale jobs: monthly rankings, birthdays, revenue, payments,
shipments and snapshot price checks.

Every revenue job follows one plan shape: filter the sales at the scan,
de-duplicate them by ``sale_id``, pre-aggregate them per listing and month,
and only then join the listings (one row each), products and categories.
Joining after the pre-aggregation keeps the joins free of skew even when one
listing carries a third of all sales.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.dates import as_date, between_dates, in_year, utc_now
from marketlens.functions.money import exact_total, fits_money
from marketlens.functions.text import fold_key, norm_enum
from marketlens.operators.latest import latest_by
from marketlens.operators.ranking import global_row_number, top_k_per_group
from marketlens.plans.common import completed_sales, current_posts, sales_by_post_month
from marketlens.session import cut_lineage
from marketlens.sources.tables import read_table

DEFAULT_CATEGORY = "Smartphones Android"


def categories_named(categories: DataFrame, name: str) -> DataFrame:
    """Categories whose name equals ``name`` ignoring case, accents and outer space."""
    return categories.where(fold_key("category_name") == fold_key(F.lit(name)))


def monthly_category_ranking(sales: DataFrame, posts: DataFrame, products: DataFrame,
                             category_ids: DataFrame, k: int) -> DataFrame:
    """Top ``k`` sellers per month among sales whose product lies in ``category_ids``."""
    # The pre-aggregated sales are small and read twice (for the listing ids
    # and for the totals), so they are materialised once: one pass over sales.
    per_post = cut_lineage(sales_by_post_month(sales))
    in_scope = (products.select("product_id", "category_id")
                .join(category_ids, "category_id", "left_semi"))
    # Only listings that sold in the period need their latest version: the
    # version feed is narrowed to those ids before the latest-version aggregate.
    sold = per_post.select("post_id").distinct()
    listings = current_posts(posts.join(sold, "post_id", "left_semi")).join(in_scope, "product_id", "left_semi")
    per_seller = (per_post.join(listings, "post_id")
                  .groupBy("mes", "seller_id")
                  .agg(F.sum("total_sales").alias("total_sales")))
    ranked = top_k_per_group(per_seller, ["mes"], [F.desc("total_sales"), F.asc("seller_id")], k,
                             rank_col="posicao")
    return (ranked.select(F.col("mes").cast("int"), F.col("posicao").cast("int"),
                          F.col("seller_id").alias("vendedor_id"),
                          F.col("total_sales").cast("decimal(38,2)").alias("total_vendido"))
            .orderBy("mes", "posicao"))


def top_sellers_monthly(spark: SparkSession, root: str, name: str = DEFAULT_CATEGORY,
                        year: int = 2020, k: int = 5) -> DataFrame:
    """For one category (matched by name, all nodes of that name, no descendants)
    and one year, the top ``k`` sellers of each month by completed revenue.

    Columns: mes, posicao, vendedor_id, total_vendido; ordered by mes, posicao.
    """
    category_ids = categories_named(read_table(spark, root, "categories"), name).select("category_id")
    return monthly_category_ranking(year_sales(spark, root, year), read_table(spark, root, "posts"),
                                    read_table(spark, root, "products"), category_ids, k)


def year_sales(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Completed sales of one calendar year; the year is a date range that the
    Parquet scan uses to skip row groups."""
    return completed_sales(read_table(spark, root, "purchases").where(in_year("sale_date", year)))


TOP_SELLERS_MONTHLY_SQL = """
WITH sales AS (
  SELECT DISTINCT sale_id, post_id, quantity, unit_price, sale_date FROM purchases
  WHERE lower(trim(sale_status)) = 'completed'
    AND sale_date >= DATE '2020-01-01' AND sale_date < DATE '2021-01-01'
    AND quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 99999999.99),
lp AS (SELECT post_id, arg_max(seller_id, updated_at) AS seller_id,
              arg_max(product_id, updated_at) AS product_id FROM posts GROUP BY post_id),
cat AS (SELECT category_id FROM categories
        WHERE lower(strip_accents(trim(category_name))) = 'smartphones android'),
agg AS (
  SELECT month(s.sale_date) AS mes, lp.seller_id, sum(s.quantity * s.unit_price) AS total
  FROM sales s JOIN lp USING (post_id)
  JOIN products p ON p.product_id = lp.product_id
  JOIN cat ON cat.category_id = p.category_id
  GROUP BY 1, 2)
SELECT mes, posicao, vendedor_id, total_vendido FROM (
  SELECT mes, row_number() OVER (PARTITION BY mes ORDER BY total DESC, seller_id) AS posicao,
         seller_id AS vendedor_id, total AS total_vendido FROM agg)
WHERE posicao <= 5 ORDER BY mes, posicao
"""


def seller_sale_counts(sales: DataFrame, posts: DataFrame) -> DataFrame:
    """Completed sales per seller (rows, not units)."""
    per_post = sales.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    sold = posts.join(per_post.select("post_id"), "post_id", "left_semi")
    return (per_post.join(current_posts(sold, ["seller_id"]), "post_id")
            .groupBy("seller_id").agg(F.sum("n").alias("n_sales")))


def birthday_sellers(spark: SparkSession, root: str, as_of=None, start="2020-01-01",
                     end="2020-01-31", threshold: int = 1500) -> DataFrame:
    """Sellers born on the month and day of ``as_of`` (today when omitted) with
    strictly more than ``threshold`` completed sales between ``start`` and ``end``.

    A 29 February birthday matches only on 29 February. A member without sales
    counts 0.
    """
    day = as_date(as_of) if as_of is not None else utc_now().date()
    members = (read_table(spark, root, "members")
               .where(F.coalesce(F.col("is_seller"), F.lit(False))
                      & (F.month("birth_date") == F.lit(day.month))
                      & (F.dayofmonth("birth_date") == F.lit(day.day)))
               .select("customer_id", "first_name", "last_name", "birth_date", "customer_email")
               .dropDuplicates(["customer_id"]))
    sales = completed_sales(read_table(spark, root, "purchases")
                            .where(between_dates("sale_date", start, end)))
    counts = seller_sale_counts(sales, read_table(spark, root, "posts"))
    return (members.join(counts, members["customer_id"] == counts["seller_id"], "left")
            .where(F.coalesce(F.col("n_sales"), F.lit(0)) > F.lit(threshold))
            .select("customer_id", "first_name", "last_name", "birth_date", "customer_email"))


def seller_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """(yr, mes, seller_id, n_sales, total_sales) over all completed sales."""
    per_post = sales_by_post_month(completed_sales(read_table(spark, root, "purchases")))
    return (per_post.join(current_posts(read_table(spark, root, "posts"), ["seller_id"]), "post_id")
            .groupBy("yr", "mes", "seller_id")
            .agg(F.sum("n_sales").alias("n_sales"), F.sum("total_sales").alias("total_sales")))


def seller_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue and sale count per seller and calendar month."""
    totals = seller_monthly_totals(spark, root)
    return totals.select(F.col("yr").cast("int"), F.col("mes").cast("int"), "seller_id",
                         F.col("n_sales").cast("long"),
                         F.col("total_sales").cast("decimal(38,2)").alias("total_sales"))


SELLER_MONTHLY_REVENUE_SQL = """
WITH sales AS (
  SELECT DISTINCT sale_id, post_id, quantity, unit_price, sale_date FROM purchases
  WHERE lower(trim(sale_status)) = 'completed' AND sale_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 99999999.99),
lp AS (SELECT post_id, arg_max(seller_id, updated_at) AS seller_id FROM posts GROUP BY post_id)
SELECT year(sale_date) AS yr, month(sale_date) AS mes, seller_id,
       count(*) AS n_sales, sum(quantity * unit_price) AS total_sales
FROM sales JOIN lp USING (post_id) GROUP BY 1, 2, 3
"""


def seller_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every seller ranked by completed revenue within each year, with percentile.

    The ranking is numbered across range partitions, so a year with millions
    of sellers is never sorted inside one task.
    """
    yearly = (seller_monthly_totals(spark, root)
              .groupBy("yr", "seller_id").agg(F.sum("total_sales").alias("total_sales")))
    out = global_row_number(yearly, ["yr"], [F.desc("total_sales"), F.asc("seller_id")], "position",
                            size_name="n_sellers")
    pct = F.when(F.col("n_sellers") > 1,
                 (F.col("position") - 1).cast("double") / (F.col("n_sellers") - 1).cast("double")) \
        .otherwise(F.lit(0.0))
    return out.select(F.col("yr").cast("int"), "seller_id",
                      F.col("total_sales").cast("decimal(38,2)").alias("total_sales"),
                      F.col("position").cast("int"), F.col("n_sellers").cast("long"),
                      pct.alias("pct_rank"))


SELLER_REVENUE_RANK_SQL = """
WITH sales AS (
  SELECT DISTINCT sale_id, post_id, quantity, unit_price, sale_date FROM purchases
  WHERE lower(trim(sale_status)) = 'completed' AND sale_date IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 99999999.99),
lp AS (SELECT post_id, arg_max(seller_id, updated_at) AS seller_id FROM posts GROUP BY post_id),
y AS (SELECT year(sale_date) AS yr, seller_id, sum(quantity * unit_price) AS total_sales
      FROM sales JOIN lp USING (post_id) GROUP BY 1, 2),
r AS (SELECT yr, seller_id, total_sales,
             row_number() OVER (PARTITION BY yr ORDER BY total_sales DESC, seller_id) AS position,
             count(*) OVER (PARTITION BY yr) AS n_sellers FROM y)
SELECT yr, seller_id, total_sales, position, n_sellers,
       CASE WHEN n_sellers > 1 THEN (position - 1)::DOUBLE / (n_sellers - 1) ELSE 0.0 END AS pct_rank
FROM r
"""


def sale_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each sale's stored total (quantity x unit_price in the money type) and
    whether the exact product overflows that type."""
    sales = read_table(spark, root, "purchases").select("sale_id", "quantity", "unit_price") \
        .dropDuplicates(["sale_id"])
    product = exact_total("quantity", "unit_price")
    return sales.select(
        "sale_id", "quantity", "unit_price",
        F.when(fits_money(product), product.cast("decimal(10,2)")).alias("sale_total"),
        (product.isNotNull() & ~fits_money(product)).alias("overflow"))


SALE_TOTALS_SQL = """
SELECT DISTINCT sale_id, quantity, unit_price,
  CASE WHEN abs(quantity * unit_price) <= 99999999.99 THEN CAST(quantity * unit_price AS DECIMAL(10,2)) END AS sale_total,
  (quantity * unit_price) IS NOT NULL AND abs(quantity * unit_price) > 99999999.99 AS overflow
FROM purchases
"""


def payments_per_sale(payments: DataFrame) -> DataFrame:
    """Per sale: what its payments collected and refunded (null if none did), and
    how many there are. Repeated rows count once."""
    status = norm_enum("transaction_status")
    return (payments.select("transaction_id", "sale_id", "transaction_amount", "transaction_status")
            .dropDuplicates(["transaction_id"]).groupBy("sale_id").agg(
                F.sum(F.when(status == "completed", F.col("transaction_amount"))).alias("paid"),
                F.sum(F.when(status == "refunded", F.col("transaction_amount"))).alias("refunded"),
                F.count(F.lit(1)).alias("n_transactions")))


def shipments_per_sale(shipments: DataFrame) -> DataFrame:
    """Per sale: its latest shipment's status and delivery date, and how many there are."""
    return latest_by(shipments, ["sale_id"], ["updated_at", "tracking_id"], ["delivery_status", "actual_delivery"],
                     extra=[F.count(F.lit(1)).alias("n_shipments")])


def sale_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each sale's total against what its payments collected and refunded.

    Payments are aggregated per sale before the join, so a sale with several
    payments still gives one row and no amount is counted twice.
    """
    sales = (read_table(spark, root, "purchases").select("sale_id", "quantity", "unit_price")
             .dropDuplicates(["sale_id"])
             .select("sale_id", exact_total("quantity", "unit_price").alias("sale_total")))
    per_sale = payments_per_sale(read_table(spark, root, "payments"))
    zero = F.lit(0).cast("decimal(38,2)")
    joined = sales.join(per_sale, "sale_id", "left")
    paid = F.coalesce(F.col("paid").cast("decimal(38,2)"), zero)
    total = F.col("sale_total").cast("decimal(38,2)")
    state = (F.when(paid == 0, "unpaid").when(paid < total, "partial")
             .when(paid == total, "paid").when(paid > total, "overpaid"))
    return joined.select(
        "sale_id", total.alias("sale_total"), paid.alias("paid"),
        F.coalesce(F.col("refunded").cast("decimal(38,2)"), zero).alias("refunded"),
        F.coalesce(F.col("n_transactions"), F.lit(0)).cast("long").alias("n_transactions"),
        state.alias("state"))


SALE_PAYMENT_RECONCILIATION_SQL = """
WITH s AS (SELECT DISTINCT sale_id, quantity, unit_price FROM purchases),
p AS (SELECT DISTINCT transaction_id, sale_id, transaction_amount, transaction_status FROM payments),
a AS (SELECT sale_id,
        sum(CASE WHEN lower(trim(transaction_status)) = 'completed' THEN transaction_amount END) AS paid,
        sum(CASE WHEN lower(trim(transaction_status)) = 'refunded' THEN transaction_amount END) AS refunded,
        count(*) AS n_transactions FROM p GROUP BY sale_id)
SELECT s.sale_id, CAST(quantity * unit_price AS DECIMAL(38,2)) AS sale_total,
  CAST(coalesce(paid, 0) AS DECIMAL(38,2)) AS paid, CAST(coalesce(refunded, 0) AS DECIMAL(38,2)) AS refunded,
  coalesce(n_transactions, 0) AS n_transactions,
  CASE WHEN coalesce(paid, 0) = 0 THEN 'unpaid'
       WHEN coalesce(paid, 0) < quantity * unit_price THEN 'partial'
       WHEN coalesce(paid, 0) = quantity * unit_price THEN 'paid'
       WHEN coalesce(paid, 0) > quantity * unit_price THEN 'overpaid' END AS state
FROM s LEFT JOIN a USING (sale_id)
"""


def sale_fulfilment_state(spark: SparkSession, root: str) -> DataFrame:
    """Per sale: shipment count, latest delivery status and whether it was
    delivered; payment count and latest payment status. Both child tables are
    reduced to one row per sale before the joins."""
    sales = read_table(spark, root, "purchases").select("sale_id").distinct()
    ship = shipments_per_sale(read_table(spark, root, "shipments"))
    payments = (read_table(spark, root, "payments")
                .select("transaction_id", "sale_id", "transaction_status", "transaction_date")
                .dropDuplicates(["transaction_id"]))
    pay = latest_by(
        payments, ["sale_id"],
        [F.col("transaction_date").isNotNull(), "transaction_date", "transaction_id"],
        ["transaction_status"], extra=[F.count(F.lit(1)).alias("n_transactions")])
    joined = sales.join(ship, "sale_id", "left").join(pay, "sale_id", "left")
    last_delivery = norm_enum("delivery_status")
    return joined.select(
        "sale_id",
        F.coalesce(F.col("n_shipments"), F.lit(0)).cast("long").alias("n_shipments"),
        last_delivery.alias("last_delivery_status"),
        F.coalesce((last_delivery == "delivered") & F.col("actual_delivery").isNotNull(),
                   F.lit(False)).alias("delivered"),
        F.coalesce(F.col("n_transactions"), F.lit(0)).cast("long").alias("n_transactions"),
        norm_enum("transaction_status").alias("last_transaction_status"))


SALE_FULFILMENT_STATE_SQL = """
WITH s AS (SELECT DISTINCT sale_id FROM purchases),
sh AS (SELECT sale_id, count(*) AS n_shipments,
         arg_max(delivery_status, (updated_at, tracking_id)) AS st,
         arg_max(actual_delivery IS NOT NULL, (updated_at, tracking_id)) AS has_delivery
       FROM shipments GROUP BY sale_id),
p AS (SELECT DISTINCT transaction_id, sale_id, transaction_status, transaction_date FROM payments),
pa AS (SELECT sale_id, count(*) AS n_transactions,
         arg_max(transaction_status, (transaction_date IS NOT NULL, coalesce(transaction_date, TIMESTAMPTZ '1970-01-01'), transaction_id)) AS ts
       FROM p GROUP BY sale_id)
SELECT s.sale_id, coalesce(n_shipments, 0) AS n_shipments, lower(trim(st)) AS last_delivery_status,
  coalesce(lower(trim(st)) = 'delivered' AND has_delivery, false) AS delivered,
  coalesce(n_transactions, 0) AS n_transactions, lower(trim(ts)) AS last_transaction_status
FROM s LEFT JOIN sh USING (sale_id) LEFT JOIN pa USING (sale_id)
"""


def carrier_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and shipping month: shipments, deliveries, late deliveries
    and the mean delay against the estimate (negative when early)."""
    shipments = read_table(spark, root, "shipments").where(F.col("shipping_date").isNotNull())
    delivered = (norm_enum("delivery_status") == "delivered") & F.col("actual_delivery").isNotNull()
    delay = F.datediff("actual_delivery", "estimated_delivery")
    return (shipments.groupBy("carrier_id", F.year("shipping_date").alias("yr"),
                              F.month("shipping_date").alias("mes"))
            .agg(F.count(F.lit(1)).alias("n_shipments"),
                 F.count(F.when(delivered, 1)).alias("n_delivered"),
                 F.count(F.when(delivered & (F.col("actual_delivery") > F.col("estimated_delivery")), 1))
                 .alias("n_late"),
                 F.avg(F.when(delivered & F.col("estimated_delivery").isNotNull(), delay.cast("double")))
                 .alias("avg_delay_days"))
            .select("carrier_id", F.col("yr").cast("int"), F.col("mes").cast("int"),
                    F.col("n_shipments").cast("long"), F.col("n_delivered").cast("long"),
                    F.col("n_late").cast("long"), "avg_delay_days"))


CARRIER_DELIVERY_PERFORMANCE_SQL = """
SELECT carrier_id, year(shipping_date) AS yr, month(shipping_date) AS mes, count(*) AS n_shipments,
  count(*) FILTER (WHERE lower(trim(delivery_status)) = 'delivered' AND actual_delivery IS NOT NULL) AS n_delivered,
  count(*) FILTER (WHERE lower(trim(delivery_status)) = 'delivered' AND actual_delivery IS NOT NULL
                   AND actual_delivery > estimated_delivery) AS n_late,
  avg(CASE WHEN lower(trim(delivery_status)) = 'delivered' AND actual_delivery IS NOT NULL
           AND estimated_delivery IS NOT NULL THEN (actual_delivery - estimated_delivery)::DOUBLE END) AS avg_delay_days
FROM shipments WHERE shipping_date IS NOT NULL GROUP BY 1, 2, 3
"""


BIRTHDAY_SELLERS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, first_name, last_name, birth_date, customer_email FROM members
           WHERE coalesce(is_seller, false)
             AND month(birth_date) = month(CAST(timezone('UTC', current_timestamp) AS DATE))
             AND day(birth_date) = day(CAST(timezone('UTC', current_timestamp) AS DATE))),
sales AS (SELECT DISTINCT sale_id, post_id FROM purchases
          WHERE lower(trim(sale_status)) = 'completed' AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2020-01-31'
            AND quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 99999999.99),
lp AS (SELECT post_id, arg_max(seller_id, updated_at) AS seller_id FROM posts GROUP BY post_id),
n AS (SELECT seller_id, count(*) AS n FROM sales JOIN lp USING (post_id) GROUP BY 1)
SELECT customer_id, first_name, last_name, birth_date, customer_email
FROM m LEFT JOIN n ON n.seller_id = m.customer_id WHERE coalesce(n.n, 0) > 1500
"""
