import itertools

import pytest
from pyspark.sql import functions as F

from marketlens.plans import buyers, facts
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (facts.sales_fact_table, facts.SALES_FACT_TABLE_SQL),
    (buyers.buyer_cohort_retention, buyers.BUYER_COHORT_RETENTION_SQL),
    (buyers.products_bought_together, buyers.PRODUCTS_BOUGHT_TOGETHER_SQL)])
def test_matches_sql(spark, sf001, duck001, odd, duck_odd, job, sql):
    assert_same(job(spark, sf001), duck001, sql)
    assert_same(job(spark, odd), duck_odd, sql)


def test_reports_join_the_fact_table_in_place(spark, sf0001):
    table = facts.sales_fact_table(spark, sf0001)
    payments = spark.read.parquet(f"{sf0001}/payments.parquet").groupBy("sale_id").count()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = table.join(payments, "sale_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_every_pair_of_a_large_basket_once(spark):
    # made up: one buyer of 60 products in groups of about 7, and one of 3
    bought = spark.range(60).select(F.lit(1).alias("buyer_id"), F.col("id").alias("product_id")) \
        .union(spark.range(3).select(F.lit(2), "id"))
    got = sorted(map(tuple, buyers.pairs_per_buyer(bought, 7).collect()))
    assert got == sorted([*itertools.combinations(range(60), 2), *itertools.combinations(range(3), 2)])
