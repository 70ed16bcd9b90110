"""What prices do: demand around price changes, and each product's best offer over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.text import norm_enum
from marketlens.operators.ranking import global_row_number
from marketlens.plans.common import completed_sales
from marketlens.plans.history import changes_of
from marketlens.session import cut_lineage
from marketlens.sources.tables import read_table


def price_change_effect(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """Units and revenue of a listing in the ``days`` before and after each change of its price.

    Sales are summed per listing and day first. Running totals over those days then
    give every period as a difference, however many changes and sales lie close together.
    """
    changes = changes_of(read_table(spark, root, "item_history")).drop("delta")
    daily = (completed_sales(read_table(spark, root, "purchases")).groupBy("post_id", F.to_date("sale_date").alias("day"))
             .agg(F.sum("quantity").cast("long").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    no_sales = [F.lit(0).cast("long").alias("units"), F.lit(0).cast("decimal(38,2)").alias("revenue")]
    # each change asks for the totals of all days before its period, before the change, and before the period's end
    asked = changes.select("*", F.posexplode(F.array(*[F.date_add("snapshot_date", n) for n in (-days, 0, days)])).alias("edge", "day"), *no_sales)
    until = Window.partitionBy("post_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    day = F.datediff("day", F.lit("1970-01-01")).alias("day")
    totals = (asked.unionByName(daily, allowMissingColumns=True).select("*", day.alias("_day")).drop("day").withColumnRenamed("_day", "day")
              .withColumns({"units": F.coalesce(F.sum("units").over(until), F.lit(0)),
                            "revenue": F.coalesce(F.sum("revenue").over(until), F.lit(0))}).where("edge IS NOT NULL"))
    at = {(name, edge): F.max(F.when(F.col("edge") == edge, F.col(name))) for name in ("units", "revenue") for edge in range(3)}
    return totals.groupBy(*changes.columns).agg(
        *[(at[name, edge + 1] - at[name, edge]).cast(kind).alias(f"{name}_{when}")
          for name, kind in (("units", "long"), ("revenue", "decimal(38,2)")) for edge, when in enumerate(("before", "after"))])


PRICE_CHANGE_EFFECT_SQL = """
WITH h AS (SELECT post_id, snapshot_date, arg_max(post_price, recorded_at) AS post_price FROM item_history GROUP BY 1, 2),
c AS (SELECT * FROM (SELECT *, lag(post_price) OVER (PARTITION BY post_id ORDER BY snapshot_date) AS previous_price FROM h)
      WHERE previous_price <> post_price),
s AS (SELECT DISTINCT sale_id, post_id, CAST(sale_date AS DATE) AS d, quantity AS q, quantity * unit_price AS r
      FROM purchases WHERE lower(trim(sale_status)) = 'completed' AND sale_date IS NOT NULL
        AND quantity > 0 AND unit_price > 0 AND quantity * unit_price <= 99999999.99)
SELECT c.post_id, snapshot_date, previous_price, post_price,
  coalesce(sum(q) FILTER (WHERE d < snapshot_date), 0), coalesce(sum(q) FILTER (WHERE d >= snapshot_date), 0),
  coalesce(sum(r) FILTER (WHERE d < snapshot_date), 0), coalesce(sum(r) FILTER (WHERE d >= snapshot_date), 0)
FROM c LEFT JOIN s ON s.post_id = c.post_id AND d >= snapshot_date - 14 AND d < snapshot_date + 14
GROUP BY 1, 2, 3, 4
"""


def listing_periods(posts: DataFrame) -> DataFrame:
    """The listing versions that are offers, each with the time from which and until which it holds."""
    following = Window.partitionBy("post_id").orderBy("updated_at")
    return (posts.dropDuplicates(["post_id", "updated_at"])
            .select("product_id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(following).alias("valid_to"),
                    F.struct("post_price", "post_id", "seller_id").alias("offer"), norm_enum("post_status").alias("status"))
            .where("status = 'active' AND offer.post_price > 0 AND product_id IS NOT NULL").drop("status"))


# The aligned blocks of 1, 2, 4, ... instants that make up the instants from lo to hi: at most two of each size.
BLOCKS = """explode(flatten(transform(sequence(0, {levels}), k -> transform(
    array(named_struct('first', shiftright(lo + shiftleft(1L, k) - 1, k), 'last', shiftright(hi, k))),
    x -> named_struct('level', k, 'left', if(x.first < x.last AND x.first % 2 = 1, x.first, null),
                      'right', if(x.first < x.last AND x.last % 2 = 1, x.last - 1, null)))))) AS block"""


def best_at_each_instant(periods: DataFrame) -> DataFrame:
    """``product_id``, ``i``, ``at`` and ``best``: the cheapest offer from each instant
    on at which an offer of the product begins or ends; null where there is none.

    Comparing all offers of a product with all its instants would grow with the square
    of a popular product. Instead an offer is noted at the few blocks of instants that
    it fills, and an instant looks at the blocks around it, one of each size.
    """
    times = periods.select("product_id", F.explode(F.array("valid_from", "valid_to")).alias("at")).where("at IS NOT NULL").distinct()
    instants = cut_lineage(global_row_number(times, ["product_id"], ["at"], "i", size_name="n"))
    levels = (instants.agg(F.max("n")).first()[0] or 1).bit_length()
    begin = instants.select("product_id", F.col("at").alias("valid_from"), F.col("i").alias("lo"), "n")
    end = instants.select("product_id", F.col("at").alias("valid_to"), F.col("i").alias("_hi"))
    placed = (periods.join(begin, ["product_id", "valid_from"]).join(end, ["product_id", "valid_to"], "left")
              .withColumn("hi", F.coalesce("_hi", F.col("n") + 1)))
    blocks = (placed.select("product_id", "offer", F.expr(BLOCKS.format(levels=levels)))
              .select("product_id", "offer", F.col("block.level").alias("level"), F.explode(F.array("block.left", "block.right")).alias("block"))
              .where("block IS NOT NULL").groupBy("product_id", "level", "block").agg(F.min("offer").alias("offer")))
    around = instants.select("product_id", "i", F.expr(f"explode(sequence(0, {levels})) AS level")).withColumn("block", F.expr("shiftright(i, level)"))
    best = around.join(blocks, ["product_id", "level", "block"]).groupBy("product_id", "i").agg(F.min("offer").alias("best"))
    return instants.drop("n").join(best, ["product_id", "i"], "left")


def best_offers_of(posts: DataFrame) -> DataFrame:
    """The longest periods in which a product's cheapest active offer stays the same, from listing versions."""
    best = cut_lineage(best_at_each_instant(listing_periods(posts)))
    before = best.select("product_id", (F.col("i") + 1).alias("i"), F.col("best").alias("_before"))
    changes = best.join(before, ["product_id", "i"], "left").where(~F.col("best").eqNullSafe(F.col("_before")))
    numbered = cut_lineage(global_row_number(changes.select("product_id", "at", "best"), ["product_id"], ["at"], "k"))
    following = numbered.select("product_id", (F.col("k") - 1).alias("k"), F.col("at").alias("valid_to"))
    return (numbered.where("best IS NOT NULL").join(following, ["product_id", "k"], "left")
            .select("product_id", F.col("at").alias("valid_from"), "valid_to", "best.post_id", "best.seller_id", "best.post_price"))


def product_best_offers(spark: SparkSession, root: str) -> DataFrame:
    """For each product, which listing was its cheapest active offer, from whom, at what price and for how long."""
    return best_offers_of(read_table(spark, root, "posts"))


PRODUCT_BEST_OFFERS_SQL = """
WITH v AS (SELECT *, lead(updated_at) OVER (PARTITION BY post_id ORDER BY updated_at) AS until
           FROM (SELECT DISTINCT post_id, updated_at, product_id, seller_id, post_price, post_status FROM posts)),
o AS (SELECT * FROM v WHERE lower(trim(post_status)) = 'active' AND post_price > 0),
t AS (SELECT product_id, updated_at AS moment FROM o UNION SELECT product_id, until FROM o WHERE until IS NOT NULL),
b AS (SELECT t.product_id, moment, min({'p': post_price, 'l': post_id, 's': seller_id}) FILTER (WHERE post_id IS NOT NULL) AS best
      FROM t LEFT JOIN o ON o.product_id = t.product_id AND updated_at <= moment AND (until IS NULL OR moment < until) GROUP BY 1, 2),
c AS (SELECT *, lag(best) OVER (PARTITION BY product_id ORDER BY moment) AS prior FROM b),
d AS (SELECT *, lead(moment) OVER (PARTITION BY product_id ORDER BY moment) AS valid_to FROM c WHERE best IS DISTINCT FROM prior)
SELECT product_id, moment, valid_to, best.l, best.s, best.p FROM d WHERE best IS NOT NULL
"""
