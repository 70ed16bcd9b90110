import pytest

from marketlens.plans import catalog, hierarchy, indicators, sales
from tests.compare import assert_same

CASES = [
    (catalog.catalog_collection_summary, catalog.CATALOG_COLLECTION_SUMMARY_SQL),
    (catalog.catalog_seller_concentration, catalog.CATALOG_SELLER_CONCENTRATION_SQL),
    (indicators.indicator_key_conflicts, indicators.INDICATOR_KEY_CONFLICTS_SQL),
    (indicators.indicator_load, indicators.INDICATOR_LOAD_SQL),
    (indicators.indicator_yearly_change, indicators.INDICATOR_YEARLY_CHANGE_SQL),
    (indicators.regional_access_change, indicators.REGIONAL_ACCESS_CHANGE_SQL),
    (hierarchy.category_cycles, hierarchy.CATEGORY_CYCLES_SQL),
    (sales.birthday_sellers, sales.BIRTHDAY_SELLERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_sql_sf01(spark, sf01, duck01, job, sql):
    assert_same(job(spark, sf01), duck01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
