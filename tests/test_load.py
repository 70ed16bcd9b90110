import datetime as dt

from pyspark.sql import functions as F

from marketlens.plans import load
from marketlens.sinks.storage import write_bucketed
from marketlens.sources.tables import read_table


def test_reset_tables_twice_gives_same_empty_tables(spark, sf0001):
    first = load.reset_marketplace_tables(spark, sf0001, "marketlens_test_db").collect()
    second = load.reset_marketplace_tables(spark, sf0001, "marketlens_test_db").collect()
    assert first == second
    cols = {(r.table_name, r.column_name): (r.position, r.data_type) for r in first}
    assert cols[("purchases", "sale_total")] == (6, "decimal(10,2)")
    assert cols[("purchases", "unit_price")][0] == 5
    assert cols[("categories", "hierarchy_path")] == (4, "string")
    assert cols[("members", "customer_id")] == (1, "bigint")
    assert cols[("purchases", "quantity")][1] == "int"
    assert all(r.n_rows == 0 for r in first)
    assert len({r.table_name for r in first}) == 10


def test_fill_load_defaults_only_fills_missing_dates(spark, sf0001):
    now = dt.datetime(2022, 3, 4, 23, 59, 0)
    got = load.fill_load_defaults(spark, sf0001, now)
    src = read_table(spark, sf0001, "purchases")
    assert got.count() == src.count()
    assert got.where(F.col("sale_date").isNull()).count() == 0
    filled = got.join(src.where(F.col("sale_date").isNull()).select("sale_id"), "sale_id", "left_semi")
    assert {r.sale_date for r in filled.collect()} <= {dt.date(2022, 3, 4)}


def test_marketplace_load_accounts_for_every_key(spark, sf0001, scratch):
    now = dt.datetime(2022, 1, 1)
    target = "file://" + scratch + "/load"
    summary = {r.table_name: r for r in load.marketplace_load(spark, sf0001, target, now).collect()}
    assert set(summary) == set(load.MARKETPLACE_TABLES)
    for t, r in summary.items():
        assert r.n_loaded + r.n_quarantined <= r.n_input
        assert r.n_loaded > 0
    posts = spark.read.parquet(target + "/posts")
    assert posts.select("post_status").distinct().where(~F.col("post_status").isin("active", "inactive")).count() == 0
    assert posts.groupBy("post_id").count().where("count > 1").count() == 0
    q = spark.read.parquet(target + "/_quarantine")
    assert q.where(F.array_contains("rules", "foreign_key:post_id")).count() > 0
    # every reduced row is either loaded or quarantined, never both
    reduced = {"purchases": read_table(spark, sf0001, "purchases").distinct().count(),
               "posts": read_table(spark, sf0001, "posts").select("post_id").distinct().count(),
               "item_history": read_table(spark, sf0001, "item_history")
               .select("post_id", "snapshot_date").distinct().count()}
    for t, n in reduced.items():
        assert summary[t].n_loaded + summary[t].n_quarantined == n
    loaded_keys = {r.sale_id for r in spark.read.parquet(target + "/purchases").collect()}
    quarantined_keys = {r.row_key for r in q.where(F.col("table_name") == "purchases").collect()}
    assert not {str(k) for k in loaded_keys} & quarantined_keys


def test_checks_leave_whole_rows_in_place(spark, scratch):
    sales = spark.createDataFrame([(1, 7, 5), (1, 8, 5), (2, 7, 6), (None, 7, 6), (3, None, 5)], "sale_id long, buyer_id long, post_id long")
    rows = sales.selectExpr("coalesce(sale_id, -1L) AS _part", "*", "repeat('x', 9) AS note", "array() :: array<string> AS _rules")
    parents = {"members": spark.sql("SELECT 7L AS customer_id"), "posts": spark.sql("SELECT 5L AS post_id")}
    landed = write_bucketed(rows.repartition("_part"), f"file://{scratch}/rows", ["_part"])
    checked = load._flag_values(landed, "purchases", parents, f"file://{scratch}/faults")
    got = {(r.sale_id, r.buyer_id): r._rules for r in checked.collect()}
    assert got == {(1, 7): ["primary_key"], (1, 8): ["primary_key", "foreign_key:buyer_id"], (2, 7): ["foreign_key:post_id"],
                   (None, 7): ["foreign_key:post_id"], (3, None): []}
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert "LeftOuter" in plan and "Exchange" not in plan


def test_surrogate_keys_continue_above_maximum(spark):
    existing = spark.createDataFrame([(5,), (9,)], "product_id long")
    new = spark.createDataFrame([(100, dt.datetime(2021, 1, 2)), (50, dt.datetime(2021, 1, 2)),
                                 (70, dt.datetime(2021, 1, 1))], "product_id long, created_at timestamp")
    got = {r.product_id: r.new_id for r in load.assign_surrogate_keys(new, existing).collect()}
    assert got == {70: 10, 50: 11, 100: 12}
    none = spark.createDataFrame([], "product_id long")
    assert {r.new_id for r in load.assign_surrogate_keys(new, none).collect()} == {1, 2, 3}


def test_fill_load_defaults_matches_sql(spark, sf001, duck001):
    from tests.compare import assert_same

    assert_same(load.fill_load_defaults(spark, sf001), duck001, load.FILL_LOAD_DEFAULTS_SQL)


def test_reset_tables_matches_sql(spark, sf001, duck001):
    from tests.compare import assert_same

    assert_same(load.reset_marketplace_tables(spark, sf001, "marketlens_sql_db"), duck001,
                load.RESET_MARKETPLACE_TABLES_SQL)
