"""Building blocks shared by the sales, category and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import exact_total, fits_money
from marketlens.functions.text import norm_enum
from marketlens.operators.latest import latest_by


def completed_sales(purchases: DataFrame, *, need_date: bool = True, need_positive: bool = True,
                    need_fit: bool = True) -> DataFrame:
    """Distinct completed sales with their exact revenue.

    A sale is one distinct ``sale_id`` (repeated export rows are copies) whose
    status is 'completed' after trimming and lower-casing. By default the sale
    also needs a date, a positive quantity and price, and a total that fits the
    money type. Adds ``revenue`` (quantity x unit_price, exact).
    """
    cond = norm_enum("sale_status") == F.lit("completed")
    if need_date:
        cond = cond & F.col("sale_date").isNotNull()
    if need_positive:
        cond = cond & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    revenue = exact_total("quantity", "unit_price")
    if need_fit:
        cond = cond & fits_money(revenue)
    return (purchases.where(cond)
            .dropDuplicates(["sale_id"])
            .withColumn("revenue", revenue))


def current_posts(posts: DataFrame, columns=("product_id", "seller_id")) -> DataFrame:
    """Each listing's latest version (greatest ``updated_at``)."""
    return latest_by(posts, ["post_id"], ["updated_at"], list(columns))


def sales_by_post_month(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales per listing and calendar month before any join, so a
    listing holding a large share of all sales becomes a few rows."""
    return (sales.groupBy("post_id", F.year("sale_date").alias("yr"), F.month("sale_date").alias("mes"))
            .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("revenue").alias("total_sales")))
