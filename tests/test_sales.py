from marketlens.plans import sales
from tests.compare import assert_same


def test_top_sellers_monthly_matches_sql(spark, sf001, duck001):
    df = sales.top_sellers_monthly(spark, sf001)
    assert df.columns == ["mes", "posicao", "vendedor_id", "total_vendido"]
    assert_same(df, duck001, sales.TOP_SELLERS_MONTHLY_SQL)


def test_top_sellers_rows_are_ordered(spark, sf001):
    rows = sales.top_sellers_monthly(spark, sf001).collect()
    keys = [(r.mes, r.posicao) for r in rows]
    assert keys == sorted(keys) and rows
    assert all(1 <= r.posicao <= 5 for r in rows)


def test_seller_monthly_revenue_matches_sql(spark, sf001, duck001):
    assert_same(sales.seller_monthly_revenue(spark, sf001), duck001, sales.SELLER_MONTHLY_REVENUE_SQL)


def test_seller_revenue_rank_matches_sql(spark, sf001, duck001):
    assert_same(sales.seller_revenue_rank(spark, sf001), duck001, sales.SELLER_REVENUE_RANK_SQL)


def test_sale_totals_matches_sql(spark, sf001, duck001):
    assert_same(sales.sale_totals(spark, sf001), duck001, sales.SALE_TOTALS_SQL)


def test_sale_payment_reconciliation_matches_sql(spark, sf001, duck001):
    assert_same(sales.sale_payment_reconciliation(spark, sf001), duck001,
                sales.SALE_PAYMENT_RECONCILIATION_SQL)


def test_sale_fulfilment_state_matches_sql(spark, sf001, duck001):
    assert_same(sales.sale_fulfilment_state(spark, sf001), duck001, sales.SALE_FULFILMENT_STATE_SQL)


def test_carrier_delivery_performance_matches_sql(spark, sf001, duck001):
    assert_same(sales.carrier_delivery_performance(spark, sf001), duck001,
                sales.CARRIER_DELIVERY_PERFORMANCE_SQL)
